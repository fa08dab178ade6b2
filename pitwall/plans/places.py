"""Attach airports and circuits to gazetteer cities.

Airports carry only a municipality text: they are matched by *name
variants* through equi-joins on (country, name).  Circuits carry a locality
and coordinates: they take the nearest city of their country, preferring
cities named like the locality.  Neither step pairs whole groups: the
ranking of same-named cities is reduced to one best city per (country,
name) before the airports join, and the circuit search grows rings around
each circuit (see `operators.nearest`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import blank_to_null, col_of
from pitwall.operators.nearest import best_in_group, nearest_in_group


def name_variants(m: Column | str) -> Column:
    """Distinct non-blank variants of a place text: as is, without parenthesised parts,
    before the first comma, before the first slash; each trimmed."""
    m = col_of(m)
    forms = F.array(
        m,
        F.regexp_replace(m, r"\s*\([^)]*\)", ""),
        F.split_part(m, F.lit(","), F.lit(1)),
        F.split_part(m, F.lit("/"), F.lit(1)),
    )
    trimmed = F.transform(forms, lambda x: F.trim(x))
    return F.array_distinct(F.filter(trimmed, lambda x: x.isNotNull() & (x != "")))


def place_name_variants(airports: DataFrame) -> DataFrame:
    """One row per (airport id, variant of its municipality)."""
    return (airports.filter(F.col("municipality").isNotNull())
            .select("id", F.explode(name_variants("municipality")).alias("variant")))


def _city_rank(cities: DataFrame) -> DataFrame:
    """Ascending rank columns: larger population first (nulls last)."""
    return (cities.withColumn("__pop_null", F.col("population").isNull())
            .withColumn("__pop_neg", -F.col("population")))


def city_name_keys(cities: DataFrame) -> DataFrame:
    """(country_code, name_key, city columns) with one row per name and per ascii name of a city."""
    names = F.explode(F.array_distinct(F.array("name", "ascii_name")))
    return cities.filter(F.col("country_code").isNotNull()).withColumn("name_key", names).filter(F.col("name_key").isNotNull())


# Group key standing for "any city of the country" (no city name contains it).
_ANY = "\u0001*"


def load_airports_matched(airports: DataFrame, cities: DataFrame) -> DataFrame:
    """Airports with the city of their country whose name matches a municipality variant.

    The best city per (country, name key) is chosen first (largest population,
    then smallest id), so the join emits one row per airport variant.
    """
    a = (airports
         .select("id", blank_to_null("ident").alias("ident"), blank_to_null("type").alias("type"),
                 "name", F.col("latitude_deg").alias("latitude"), F.col("longitude_deg").alias("longitude"),
                 F.trim("iso_country").alias("iso_country"), "municipality", "iata_code")
         .filter(F.col("ident").isNotNull()))
    keyed = _city_rank(city_name_keys(cities))
    best_by_key = (keyed.groupBy("country_code", "name_key")
                   .agg(F.min(F.struct("__pop_null", "__pop_neg", "geoname_id")).alias("__best")))
    variants = a.select("id", "iso_country", F.explode(name_variants("municipality")).alias("name_key"))
    match = (variants.join(best_by_key, (variants["iso_country"] == best_by_key["country_code"])
                           & (variants["name_key"] == best_by_key["name_key"]), "inner")
             .groupBy("id").agg(F.min("__best").alias("__best"))
             .select("id", F.col("__best.geoname_id").alias("city_id")))
    return (a.join(match, "id", "left")
            .select("id", "ident", "type", F.trim("name").alias("name"), "latitude", "longitude",
                    "iso_country", "municipality", "city_id", "iata_code"))


def load_circuits_matched(circuits: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Circuits with the best city of their country: same locality name first, then nearest.

    `circuits` is the output of `conform.load_circuits`.  Within each
    candidate set the order is planar squared degree distance (nulls last),
    then larger population, then smaller id.
    """
    names = countries.select(F.col("code").alias("__cc"), F.trim("name").alias("__cname"))
    # A circuit's country text may name several countries: one probe row per country.
    located = (circuits.join(F.broadcast(names), circuits["country"] == F.col("__cname"), "inner")
               .select("circuit_ref", F.col("__cc").alias("__country_code"), "locality",
                       F.col("lon").cast("double").alias("__x"), F.col("lat").cast("double").alias("__y")))
    # Both candidate sets in one search, as disjoint groups: (country, city name)
    # for the same-named cities and (country, ANY) for all cities of the country.
    sep = "\u0001"
    probes = (located.select(F.concat("circuit_ref", F.lit(sep + "named")).alias("__probe"), "__country_code",
                             F.col("locality").alias("__key"), "__x", "__y")
              .unionByName(located.select(F.concat("circuit_ref", F.lit(sep + "all")).alias("__probe"),
                                          "__country_code", F.lit(_ANY).alias("__key"), "__x", "__y")))
    cols = ["geoname_id", "country_code", "__key", "latitude", "longitude", "population"]
    pts = _city_rank(city_name_keys(cities).withColumnRenamed("name_key", "__key").select(*cols)
                     .unionByName(cities.filter(F.col("country_code").isNotNull())
                                  .withColumn("__key", F.lit(_ANY)).select(*cols)))
    keys = [("__country_code", "country_code"), ("__key", "__key")]
    rank = ["__pop_null", "__pop_neg"]
    near = nearest_in_group(probes, pts, keys=keys, probe_id="__probe", probe_x="__x", probe_y="__y",
                            point_id="geoname_id", point_x="longitude", point_y="latitude", point_rank=rank)
    any_ = best_in_group(probes, pts, keys=keys, probe_id="__probe", point_id="geoname_id", point_rank=rank)
    found = (near.select("__probe", F.lit("near").alias("__how"), "geoname_id")
             .unionByName(any_.select("__probe", F.lit("any").alias("__how"), "geoname_id"))
             .select(F.split_part("__probe", F.lit(sep), F.lit(1)).alias("circuit_ref"),
                     F.concat(F.split_part("__probe", F.lit(sep), F.lit(2)), F.lit("_"), F.col("__how")).alias("__tag"),
                     "geoname_id")
             .groupBy("circuit_ref")
             .agg(*[F.max(F.when(F.col("__tag") == t, F.col("geoname_id"))).alias(t)
                    for t in ("named_near", "named_any", "all_near", "all_any")]))
    city = F.coalesce("named_near", "named_any", "all_near", "all_any")
    return (circuits.join(found, "circuit_ref", "left")
            .select("circuit_ref", "name", "lat", "lon", city.alias("city_id")))
