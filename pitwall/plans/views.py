"""Wide views and place reports over the conformed model."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.text import full_name
from pitwall.operators.distance_join import nearest_point, within_distance
from pitwall.plans.query import query

# Default parameters of the place reports (a country code of the gazetteer
# and a name pattern); callers normally pass their own.
DEFAULT_COUNTRY = "AB"
DEFAULT_CITY_PATTERN = "S%"


def _country_names(m) -> DataFrame:
    return F.broadcast(m.countries.select("code", F.trim("name").alias("country_name"),
                                          "continent_name"))


@query
def results_full(m) -> DataFrame:
    """Every entry with race, season, circuit, driver, constructor, their countries and status.

    The fact is joined to plain projections of the driver and constructor
    tables (sized from their scans, so broadcast when small and shuffled by
    key when not); countries are attached afterwards through the fixed
    nationality map and country list, which are always broadcast.  A
    nationality mapped to two countries repeats the entry once per country.
    """
    nat = F.broadcast(m.nationality)
    cn = _country_names(m)
    d = (m.raw("drivers")
         .select(F.lower(F.trim("driver_id")).alias("driver_ref"),
                 full_name("given_name", "family_name").alias("driver_name"),
                 F.lower(F.trim("nationality")).alias("__dnat"))
         .filter(F.col("driver_ref") != ""))
    c = (m.raw("constructors")
         .select(F.lower(F.trim("constructor_id")).alias("constructor_ref"),
                 F.trim("name").alias("constructor_name"),
                 F.lower(F.trim("nationality")).alias("__cnat"))
         .filter(F.col("constructor_ref") != ""))
    dn = nat.select(F.col("nat_key").alias("__dnat"), F.col("country_code").alias("__dcc"))
    cnn = nat.select(F.col("nat_key").alias("__cnat"), F.col("country_code").alias("__ccc"))
    return (m.entries.join(m.written("circuit_names"), "circuit_ref", "left")
            .join(d, "driver_ref", "inner").join(c, "constructor_ref", "inner")
            .join(dn, "__dnat", "left").join(cnn, "__cnat", "left")
            .join(cn.select(F.col("code").alias("__dcc"), F.col("country_name").alias("driver_country")),
                  "__dcc", "left")
            .join(cn.select(F.col("code").alias("__ccc"), F.col("country_name").alias("constructor_country")),
                  "__ccc", "left")
            .select("race_id", "season", "round", "race_name", "race_date", "circuit_ref", "circuit_name",
                    "driver_ref", "driver_name", "driver_country", "constructor_ref", "constructor_name",
                    "constructor_country", "grid", "position", "position_order", "points", "laps", "status"))


@query
def constructor_driver_history(m) -> DataFrame:
    """Distinct (constructor, driver) pairs that raced together."""
    pairs = m.delivered_entries.select("constructor_ref", "driver_ref").distinct()
    return (pairs.join(m.written("constructor_names"), "constructor_ref", "left")
            .join(m.written("driver_names"), "driver_ref", "left")
            .select("constructor_ref", "constructor_name", "driver_ref", "driver_name"))


def entry_recency():
    """Ordering struct whose minimum is the latest entry: season, then race date (nulls last), then round."""
    return F.struct((-F.col("season")).alias("a"), F.col("race_date").isNull().alias("b"),
                    (-F.datediff(F.col("race_date"), F.lit("1970-01-01").cast("date"))).alias("c"),
                    (-F.col("round")).alias("d"))


def latest_team(recency: str):
    """Aggregate for the constructor (name, ref) of the latest entry; ties go to the smaller name, then ref."""
    return F.min(F.struct(F.col(recency).alias("o"), F.col("constructor_name").alias("name"), F.col("constructor_ref").alias("ref")))


def latest_constructor_of(m) -> DataFrame:
    """driver_ref -> the constructor of its latest entry.

    Entries are reduced to one row per driver and constructor before names
    are joined, so a constructor or driver with a huge number of entries never
    lands whole in one task.
    """
    pairs = m.delivered_entries.groupBy("driver_ref", "constructor_ref").agg(F.min(entry_recency()).alias("__o"))
    return (pairs.join(m.constructor_names, "constructor_ref", "left").groupBy("driver_ref").agg(latest_team("__o").alias("__t"))
            .select("driver_ref", F.col("__t.ref").alias("constructor_ref"), F.col("__t.name").alias("constructor_name"),
                    (-F.col("__t.o.a")).alias("season")))


@query
def driver_latest_constructor(m) -> DataFrame:
    """The constructor each driver drove for most recently."""
    return latest_constructor_of(m)


@query
def circuit_full(m) -> DataFrame:
    """Circuits with matched city, its country and continent; unknown places give nulls."""
    city = m.cities_final.select(F.col("geoname_id").alias("city_id"), F.col("name").alias("city_name"),
                                 F.col("country_code").alias("__cc"))
    cn = _country_names(m).withColumnRenamed("code", "__cc")
    return (m.circuits_final.join(city, "city_id", "left").join(cn, "__cc", "left")
            .select("circuit_ref", "name", "lat", "lon", "city_id", "city_name", "country_name",
                    "continent_name"))


@query
def country_cities_with_coordinates(m, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cities of one country with both coordinates."""
    return (m.for_country(country_code).cities_final
            .filter((F.col("country_code") == F.lit(country_code)) & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull())
            .select("geoname_id", "name", "population", "latitude", "longitude"))


@query
def large_cities_of_country(m, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cities of one country with at least 100 000 inhabitants and coordinates."""
    return (country_cities_with_coordinates.build(m, country_code)
            .filter(F.col("population") >= 100000))


@query
def country_medium_large_airports(m, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Medium and large airports with coordinates whose matched city lies in the country."""
    return _medium_large_airports(m, country_code).drop("iata_code")


def _medium_large_airports(m, country_code: str) -> DataFrame:
    m = m.for_country(country_code)
    city = (m.cities_final.filter(F.col("country_code") == F.lit(country_code))
            .select(F.col("geoname_id").alias("city_id"), F.col("name").alias("city_name")))
    return (m.airports_final
            .filter(F.col("type").isin("medium_airport", "large_airport") & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull())
            .join(city, "city_id", "inner")
            .select("id", "ident", "name", "type", "latitude", "longitude", "city_id", "city_name",
                    "iata_code"))


@query
def airports_without_city(m) -> DataFrame:
    """Airports with coordinates that no city was matched to."""
    return (m.airports_matched
            .filter(F.col("city_id").isNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("id", "ident", "name", "latitude", "longitude", "iso_country"))


@query
def country_airports_snapshot(m, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Airports whose matched city lies in one country, with city, country and continent."""
    m = m.for_country(country_code)
    city = (m.cities_final.filter(F.col("country_code") == F.lit(country_code))
            .select(F.col("geoname_id").alias("city_id"), F.col("name").alias("city_name"),
                    F.col("country_code").alias("__cc")))
    cn = _country_names(m).withColumnRenamed("code", "__cc")
    return (m.airports_final.join(city, "city_id", "inner").join(cn, "__cc", "left")
            .select("id", "ident", "name", "type", "latitude", "longitude", "city_name", "country_name",
                    "continent_name"))


def refresh_snapshot(df: DataFrame, path: str) -> None:
    """Materialise a report as a new version under `path`, which counts once it is complete.

    Readers find the version before until then.  Earlier versions stay, for
    jobs that still read them; their owner clears them.
    """
    version = uuid.uuid4().hex
    df.write.parquet(os.path.join(path, "data", version))
    (df.sparkSession.range(1).select(F.current_timestamp().alias("written_at"), F.lit(version).alias("version"))
     .write.mode("append").parquet(os.path.join(path, "versions")))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a report written by `refresh_snapshot`."""
    latest = spark.read.parquet(os.path.join(path, "versions")).agg(F.max_by("version", "written_at")).first()[0]
    return spark.read.parquet(os.path.join(path, "data", latest))


@query
def host_country_place_counts(m) -> DataFrame:
    """Per country name hosting a circuit: its cities and the airports attached to them."""
    cities = m.cities_final.select("geoname_id", "country_code")
    hosts = (m.circuits_final.select(F.col("city_id").alias("geoname_id"))
             .join(cities, "geoname_id", "inner").select("country_code").distinct())
    host_cities = cities.join(hosts, "country_code", "left_semi")
    names = _country_names(m).select(F.col("code").alias("country_code"), "country_name")
    city_counts = (host_cities.groupBy("country_code").agg(F.count("*").alias("n_cities")))
    airport_counts = (m.airports_final.select(F.col("city_id").alias("geoname_id"))
                      .join(host_cities, "geoname_id", "inner")
                      .groupBy("country_code").agg(F.count("*").alias("n_airports")))
    return (city_counts.join(airport_counts, "country_code", "left").join(names, "country_code", "inner")
            .groupBy("country_name")
            .agg(F.sum("n_cities").cast("bigint").alias("city_count"),
                 F.coalesce(F.sum("n_airports"), F.lit(0)).cast("bigint").alias("airport_count")))


@query
def unlinked_airports_near_large_cities(m, country_code: str = DEFAULT_COUNTRY,
                                        radius_m: float = 10000.0) -> DataFrame:
    """City-less airports within 10 km of a large city of the country, all pairs."""
    cities = large_cities_of_country.build(m, country_code).select(
        F.col("geoname_id").alias("city_id"), F.col("name").alias("city_name"), "population",
        F.col("latitude").alias("__clat"), F.col("longitude").alias("__clon"))
    airports = airports_without_city.build(m).select(
        F.col("id").alias("airport_id"), F.col("name").alias("airport_name"), "latitude", "longitude")
    pairs = within_distance(cities, airports, radius_m, probe_lat="__clat", probe_lon="__clon",
                            point_lat="latitude", point_lon="longitude", distance_col="distance_m")
    return pairs.select("airport_id", "airport_name", "latitude", "longitude", "city_id", "city_name",
                        "population", "distance_m")


@query
def airports_to_fix(m, country_code: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct city-less airports near a large city of the country."""
    return (unlinked_airports_near_large_cities.build(m, country_code)
            .select(F.col("airport_id").alias("id"), F.col("airport_name").alias("name"), "latitude",
                    "longitude").distinct()
            .select("id", "name", "latitude", "longitude", F.lit(None).cast("bigint").alias("city_id")))


@query
def airports_near_city(m, country_code: str = DEFAULT_COUNTRY, pattern: str = DEFAULT_CITY_PATTERN,
                       radius_m: float = 100000.0) -> DataFrame:
    """Medium/large airports within 100 km of the country's cities whose name matches a pattern.

    The pattern is matched case-insensitively over the whole trimmed name, '%'
    for any text and '_' for one character; other characters are literal.
    """
    cities = (country_cities_with_coordinates.build(m, country_code)
              .filter(F.ilike(F.col("name"), F.lit(pattern), F.lit("\u0001")))
              .select(F.col("geoname_id").alias("city_id"), F.col("name").alias("city_name"),
                      F.col("latitude").alias("__clat"), F.col("longitude").alias("__clon")))
    airports = (_medium_large_airports(m, country_code)
                .select(F.col("id").alias("airport_id"), "iata_code", F.col("name").alias("airport_name"),
                        F.col("city_name").alias("city_airport"), F.col("type").alias("airport_type"),
                        "latitude", "longitude"))
    pairs = within_distance(cities, airports, radius_m, probe_lat="__clat", probe_lon="__clon",
                            point_lat="latitude", point_lon="longitude", distance_col="__m")
    return pairs.select("city_id", "city_name", "airport_id", "iata_code", "airport_name", "city_airport",
                        "airport_type", F.round(F.col("__m") / 1000.0, 3).alias("distance_km"))


def _nearest_airport(m, types: tuple[str, ...]) -> DataFrame:
    """The nearest airport of the given types, in any country, to each located circuit."""
    circuits = m.circuits.select("circuit_ref", F.col("lat").cast("double").alias("__clat"),
                                 F.col("lon").cast("double").alias("__clon"))
    airports = m.airports_matched.filter(F.col("type").isin(*types)).select(
        F.col("id").alias("airport_id"), F.trim("name").alias("airport_name"), "iata_code", "latitude", "longitude")
    best = nearest_point(circuits, airports, probe_id="circuit_ref", point_id="airport_id", probe_lat="__clat",
                         probe_lon="__clon", point_lat="latitude", point_lon="longitude")
    return best.join(airports, "airport_id").select(
        "circuit_ref", "airport_id", "airport_name", "iata_code", F.round(F.col("distance_m") / 1000.0, 3).alias("distance_km"))


@query
def circuit_nearest_airport(m) -> DataFrame:
    """Nearest medium or large airport (any country, however far) of each located circuit, for travel planning.

    Ties on distance go to the smaller airport id.
    """
    return _nearest_airport(m, ("medium_airport", "large_airport"))


@query
def circuit_travel_plan(m, radius_m: float = 50_000.0, population: int = 100_000) -> DataFrame:
    """For every race the nearest large airport to its circuit and the large cities around it.

    Both are found once per circuit and then joined to its races.  Races at a
    circuit without coordinates have no airport and an empty list of cities.
    """
    circuits = m.circuits.select("circuit_ref", F.col("lat").cast("double").alias("__clat"),
                                 F.col("lon").cast("double").alias("__clon"))
    cities = m.cities_final.filter(F.col("population") >= population).select(
        "geoname_id", F.trim("name").alias("name"), "population", "latitude", "longitude")
    near = within_distance(circuits, cities, radius_m, probe_lat="__clat", probe_lon="__clon", point_lat="latitude",
                           point_lon="longitude", distance_col="__m")
    city = F.struct(F.round(F.col("__m") / 1000.0, 3).alias("distance_km"), "geoname_id", "name", "population")
    lists = near.groupBy("circuit_ref").agg(F.array_sort(F.collect_set(city)).alias("__cities"))
    shown = F.transform("__cities", lambda c: F.struct(c.geoname_id.alias("geoname_id"), c["name"].alias("name"),
                                                       c.population.alias("population"), c.distance_km.alias("distance_km")))
    airports = _nearest_airport(m, ("large_airport",)).select("circuit_ref", "airport_id", "airport_name",
                                                              F.col("distance_km").alias("airport_km"))
    kind = "array<struct<geoname_id:bigint,name:string,population:bigint,distance_km:double>>"
    return (m.races.join(m.circuit_names, "circuit_ref", "left").join(airports, "circuit_ref", "left")
            .join(lists, "circuit_ref", "left")
            .select("race_id", "season", "round", F.trim("race_name").alias("race_name"), "circuit_ref", "circuit_name",
                    "airport_id", "airport_name", "airport_km",
                    F.coalesce(shown, F.array()).cast(kind).alias("cities")))
