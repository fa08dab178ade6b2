"""Conform raw tables into the dimensional model.

Each function takes raw (as-delivered) DataFrames and returns a conformed
one.  Lookups that must keep unmatched rows are left joins; lookups that
drop unresolved rows are semi joins, so a dimension never multiplies fact
rows.  Only the fixed reference tables (countries, nationality map, time
zones: a few hundred rows that do not grow with the data) carry a
broadcast hint; every growing table is joined by key and left to adaptive
execution, which broadcasts it only when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.dates import safe_date, safe_time
from pitwall.functions.numbers import safe_decimal, safe_int
from pitwall.functions.text import (blank_to_null, capitalize_words, continent_name, norm_key,
                                    safe_text)
from pitwall.operators.packing import distinct_rows
from pitwall.session import shuffle_partitions


# ---------------------------------------------------------------- reference data

def canonical_nationality(nationality_map: DataFrame) -> DataFrame:
    """One nationality text per country code: the byte-smallest normalised one, word-capitalised."""
    return (nationality_map
            .select(F.trim("country_code").alias("country_code"),
                    F.lower(F.trim("nationality")).alias("nat"))
            .filter(F.col("country_code") != "")
            .groupBy("country_code").agg(F.min("nat").alias("nat"))
            .select("country_code", capitalize_words("nat").alias("nationality")))


def load_countries(countries: DataFrame, nationality_map: DataFrame) -> DataFrame:
    """Country dimension with continent name, canonical nationality and code-ordered number.

    Countries are a fixed table of a few hundred rows, so numbering them with
    one ordered window is a single small task.
    """
    c = (countries
         .select(F.trim("code").alias("code"), blank_to_null("name").alias("name"),
                 F.trim("continent").alias("continent_code"),
                 blank_to_null("wikipedia_link").alias("wikipedia_link"))
         .filter(F.col("code") != ""))
    nat = F.broadcast(canonical_nationality(nationality_map))
    return (c.join(nat.withColumnRenamed("country_code", "code"), "code", "left")
            .select(F.row_number().over(Window.orderBy("code")).cast("int").alias("country_no"),
                    "code", "name", "continent_code",
                    continent_name("continent_code").alias("continent_name"),
                    "nationality", "wikipedia_link"))


def nationality_lookup(nationality_map: DataFrame, countries: DataFrame) -> DataFrame:
    """(nat_key, country_code) pairs whose code is a known country; small and fixed."""
    codes = countries.select("code")
    return (nationality_map
            .select(F.lower(F.trim("nationality")).alias("nat_key"),
                    F.trim("country_code").alias("country_code"))
            .join(codes.withColumnRenamed("code", "country_code"), "country_code", "left_semi")
            .distinct())


def load_time_zones(time_zones: DataFrame) -> DataFrame:
    """Distinct zones with numeric hour offsets (decimal(6,2))."""
    return (time_zones
            .select(F.trim("time_zone_id").alias("time_zone"),
                    safe_decimal("gmt_offset", "decimal(6,2)").alias("gmt_offset"),
                    safe_decimal("dst_offset", "decimal(6,2)").alias("dst_offset"),
                    safe_decimal("raw_offset", "decimal(6,2)").alias("raw_offset"))
            .filter(F.col("time_zone") != "")
            .distinct())


def _flag_in(df: DataFrame, col: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean `flag`: df[col] occurs among the single column of `keys` (no row multiplication)."""
    k = keys.toDF("__k").distinct().withColumn(flag, F.lit(True))
    return (df.join(F.broadcast(k), df[col] == k["__k"], "left").drop("__k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def load_cities(cities: DataFrame, countries: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Gazetteer cities with country and zone kept only when they resolve exactly."""
    c = cities.select("geoname_id", "name", "ascii_name", "latitude", "longitude", "feature_class",
                      "feature_code", "country_code", "time_zone", "population")
    c = _flag_in(c, "country_code", countries.select("code"), "__cc_ok")
    c = _flag_in(c, "time_zone", time_zones.select("time_zone_id"), "__tz_ok")
    return c.select(
        "geoname_id", blank_to_null("name").alias("name"), blank_to_null("ascii_name").alias("ascii_name"),
        "latitude", "longitude", F.trim("feature_class").alias("feature_class"),
        F.trim("feature_code").alias("feature_code"),
        F.when(F.col("__cc_ok"), F.col("country_code")).alias("country_code"),
        F.when(F.col("__tz_ok"), F.col("time_zone")).alias("time_zone"),
        "population")


def load_constructors(constructors: DataFrame, nat_lookup: DataFrame) -> DataFrame:
    """Constructors with normalised ref and country through the nationality map."""
    c = (constructors
         .select(norm_key("constructor_id").alias("constructor_ref"), blank_to_null("name").alias("name"),
                 F.lower(F.trim("nationality")).alias("nat_key"),
                 blank_to_null("wikipedia_url").alias("wikipedia_url"))
         .filter(F.col("constructor_ref") != ""))
    return (c.join(F.broadcast(nat_lookup), "nat_key", "left")
            .select("constructor_ref", "name", "country_code", "wikipedia_url"))


def load_drivers(drivers: DataFrame, nat_lookup: DataFrame) -> DataFrame:
    """Drivers with normalised ref, trimmed names, strict birth date and country."""
    d = (drivers
         .select(norm_key("driver_id").alias("driver_ref"), blank_to_null("given_name").alias("given_name"),
                 blank_to_null("family_name").alias("family_name"),
                 safe_date("date_of_birth").alias("date_of_birth"),
                 F.lower(F.trim("nationality")).alias("nat_key"))
         .filter(F.col("driver_ref") != ""))
    return (d.join(F.broadcast(nat_lookup), "nat_key", "left")
            .select("driver_ref", "given_name", "family_name", "date_of_birth", "country_code"))


def load_seasons(races: DataFrame, standings: DataFrame) -> DataFrame:
    """Distinct seasons of races and standings, numbered 1..n by year.

    The distinct set is at most one row per year, so the final numbering
    window runs on a tiny input.
    """
    years = (races.select(F.col("season").alias("year"))
             .union(standings.select(F.col("season").alias("year")))
             .filter(F.col("year").isNotNull()).distinct())
    return years.select(F.col("year").cast("int").alias("year"),
                        F.row_number().over(Window.orderBy("year")).cast("int").alias("season_no"))


def load_circuits(circuits: DataFrame) -> DataFrame:
    """Circuits with lower-cased ref and exact decimal coordinates (before place matching)."""
    return (circuits
            .select(norm_key("circuit_id").alias("circuit_ref"), "name",
                    safe_decimal("lat", "decimal(10,7)").alias("lat"),
                    safe_decimal("long", "decimal(10,7)").alias("lon"),
                    F.trim("locality").alias("locality"), F.trim("country").alias("country"))
            .filter(F.col("circuit_ref") != ""))


def load_races(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races whose circuit resolves, with strict date and time-of-day text."""
    refs = circuits.select(norm_key("circuit_id").alias("circuit_ref"))
    return (races
            .select("race_id", F.col("season").cast("int").alias("season"),
                    F.col("round").cast("int").alias("round"),
                    blank_to_null("race_name").alias("race_name"),
                    safe_date("race_date").alias("race_date"), safe_time("race_time").alias("race_time"),
                    norm_key("circuit_id").alias("circuit_ref"))
            .join(refs, "circuit_ref", "left_semi")
            .select("race_id", "season", "round", "race_name", "race_date", "race_time", "circuit_ref"))


RESULT_COLUMNS = ("race_id", "driver_ref", "constructor_ref", "grid", "position", "position_order",
                  "points", "laps", "status", "received_at")


#: What a result refers to, in the order in which failures are looked for.
REFERENCES = ("race", "driver", "constructor", "status")


def typed_results(raw: DataFrame, *more: Column) -> DataFrame:
    """Raw results rows with values read by the lenient rules (no resolution, no dedup), and `more` columns."""
    return raw.select(
        "race_id", norm_key("driver_id").alias("driver_ref"),
        norm_key("constructor_id").alias("constructor_ref"),
        safe_int("grid").alias("grid"), blank_to_null("position").alias("position"),
        safe_int("position_order").alias("position_order"),
        safe_decimal("points", "decimal(10,2)").alias("points"), safe_int("laps").alias("laps"),
        blank_to_null("status").alias("status"), "received_at", *more)


def with_failed_reference(typed: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Typed results with their race's columns and the first reference that fails: race, driver, constructor or status.

    `drivers` and `constructors` hold each known ref once.  They should be written tables (`Model.written`), as
    Spark splits a hot ref only where the other side of the join comes straight from its scan.
    """
    t = (typed.join(races.withColumn("__race", F.lit(True)), "race_id", "left")
         .join(drivers.withColumn("__driver", F.lit(True)), "driver_ref", "left")
         .join(constructors.withColumn("__constructor", F.lit(True)), "constructor_ref", "left"))
    reason = (F.when(F.col("__race").isNull(), "race").when(F.col("__driver").isNull(), "driver")
              .when(F.col("__constructor").isNull(), "constructor").when(F.col("status").isNull(), "status"))
    return t.withColumn("failed_reference", reason).drop("__race", "__driver", "__constructor")


def ref_keys(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Non-blank normalised refs of a raw dimension, the keys that facts resolve against by semi joins.

    Repeated refs stay: a semi join doesn't mind them, and Spark splits a hot
    key only when both sides of the join come straight from their scans.
    """
    return df.select(norm_key(col).alias(alias)).filter(F.col(alias) != "")


def conform_entries(raw: DataFrame, races: DataFrame, driver_refs: DataFrame,
                    constructor_refs: DataFrame, copies: bool = False) -> DataFrame:
    """Results fact rows with their race's season, round, name, date and circuit.

    The race join is an inner equi-join on the unique race_id, so it both
    resolves the race and attaches its columns; driver and constructor
    resolution are semi joins on plain ref keys, so a dimension never
    multiplies fact rows and a hot constructor or driver key is split by
    adaptive skew-join handling.  With `copies`, identical raw rows stay as
    often as they were delivered, which saves looking for them.
    """
    typed = typed_results(raw).filter(F.col("status").isNotNull()) if copies else typed_once(raw)
    rc = races.select("race_id", "season", "round", "race_name", "race_date", "circuit_ref")
    return (typed.join(rc, "race_id", "inner")
            .join(driver_refs, "driver_ref", "left_semi")
            .join(constructor_refs, "constructor_ref", "left_semi"))


def typed_once(raw: DataFrame) -> DataFrame:
    """Typed results that have a status, identical raw rows once.

    Copies are found by a hash of the whole raw row among the entries of one
    race, driver and constructor.  The other columns are the same in all
    copies; as aggregates, those that a report doesn't use leave the plan, so
    that tasks hold and send narrow rows.  Rows are dealt out by the hash before
    they are grouped: as copies are few, grouping them where they are read would
    hold nearly every row of a file part in memory.
    """
    # A hash passes over nulls, so it also gets where they are.
    copy = F.xxhash64(*raw.columns, *(F.col(c).isNull() for c in raw.columns)).alias("__copy")
    keys = ["race_id", "driver_ref", "constructor_ref"]
    return (typed_results(raw, copy).filter(F.col("status").isNotNull())
            .repartition(shuffle_partitions(raw.sparkSession), "__copy").groupBy(*keys, "__copy")
            .agg(*(F.max(c).alias(c) for c in RESULT_COLUMNS if c not in keys)).drop("__copy"))


def distinct_by_season(raw: DataFrame, races: DataFrame) -> DataFrame:
    """Identical raw results once, whole and in order of season and race from task to task.

    One shuffle serves the search for copies and a table written by season.
    Rows of a race resemble each other, so they also take less room together.
    A race with very many rows is split by driver.
    """
    seasons = races.groupBy("race_id").agg(F.min("season").alias("__season"))
    by_season = lambda rows: rows.repartitionByRange(shuffle_partitions(raw.sparkSession), "__season", "race_id", "driver_id")
    return distinct_rows(raw.join(seasons, "race_id", "left"), ("driver_id",), by_season).select(*raw.columns)


# Base-2 logarithm of a sketch's size: counts up to about 16 000 are exact, larger ones within 1%.
SKETCH_SIZE = 14


def driver_sketches(entries: DataFrame) -> DataFrame:
    """Theta sketch of the drivers of every season and constructor, of bounded size however many entries there are."""
    return entries.groupBy("season", "constructor_ref").agg(F.theta_sketch_agg("driver_ref", SKETCH_SIZE).alias("drivers"))


def load_results(raw: DataFrame, races: DataFrame, driver_refs: DataFrame, constructor_refs: DataFrame) -> DataFrame:
    """Results fact: identical raw rows once, only entries whose references all resolve."""
    return conform_entries(raw, races, driver_refs, constructor_refs).select(*RESULT_COLUMNS)


def clean_results_values(raw: DataFrame) -> DataFrame:
    """Every raw results row with its values read leniently; repeats kept."""
    return raw.select(
        "race_id", "driver_id", safe_int("grid").alias("grid"), safe_text("position").alias("position"),
        safe_int("position_order").alias("position_order"), safe_decimal("points").alias("points"),
        safe_int("laps").alias("laps"), safe_text("status").alias("status"), "received_at")


def load_standings(standings: DataFrame, driver_refs: DataFrame, constructor_refs: DataFrame) -> DataFrame:
    """Typed driver and constructor standings; rows of unknown entities kept with linked=false."""
    keys = (driver_refs.select(F.lit("driver").alias("kind"), F.col("driver_ref").alias("entity_ref"))
            .union(constructor_refs.select(F.lit("constructor").alias("kind"),
                                           F.col("constructor_ref").alias("entity_ref")))
            .distinct().withColumn("linked", F.lit(True)))
    s = (standings.distinct()
         .select("kind", F.col("season").cast("int").alias("season"), F.col("round").cast("int").alias("round"),
                 norm_key("entity_id").alias("entity_ref"), safe_int("position").alias("position"),
                 safe_decimal("points", "decimal(10,2)").alias("points"), safe_int("wins").alias("wins")))
    return (s.join(keys, ["kind", "entity_ref"], "left")
            .select("kind", "season", "round", "entity_ref", "position", "points", "wins",
                    F.coalesce("linked", F.lit(False)).alias("linked")))


def standing_id(kind="kind", season="season", round_="round", entity_ref="entity_ref"):
    """Standings row id: its natural key as text, so it is unique and independent of file order."""
    return F.concat_ws("/", kind, season, round_, entity_ref)


def load_status(results: DataFrame) -> DataFrame:
    """Distinct non-blank trimmed statuses (case kept)."""
    return results.select(blank_to_null("status").alias("status")).filter(F.col("status").isNotNull()).distinct()


def load_airport_types(airports: DataFrame) -> DataFrame:
    """Distinct non-blank trimmed airport types (case kept)."""
    return airports.select(blank_to_null("type").alias("type")).filter(F.col("type").isNotNull()).distinct()


def load_feature_codes(feature_codes: DataFrame) -> DataFrame:
    """Split 'A.ADM1' into class 'A' and code 'ADM1' with its name and description."""
    full = F.trim("feature_full")
    return (feature_codes
            .select(F.split_part(full, F.lit("."), F.lit(1)).alias("feature_class"),
                    F.split_part(full, F.lit("."), F.lit(2)).alias("feature_code"),
                    blank_to_null("name").alias("name"), blank_to_null("description").alias("description"))
            .filter(F.col("feature_class") != ""))


def load_languages(languages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(language names, ISO codes joined to their language by name)."""
    names = (languages.select(blank_to_null("language_name").alias("name"))
             .filter(F.col("name").isNotNull()).distinct())
    numbered = names.select(F.row_number().over(Window.orderBy("name")).alias("language_id"), "name")
    codes = (languages
             .select(blank_to_null("iso_639_3").alias("iso_639_3"), blank_to_null("iso_639_2").alias("iso_639_2"),
                     blank_to_null("iso_639_1").alias("iso_639_1"), blank_to_null("language_name").alias("name"))
             .join(numbered, "name", "inner")
             .select("iso_639_3", "iso_639_2", "iso_639_1", "language_id"))
    return numbered, codes


def load_qualifying(qualifying: DataFrame, races: DataFrame, driver_refs: DataFrame,
                    constructor_refs: DataFrame) -> DataFrame:
    """Qualifying rows whose race, driver and constructor resolve; lap times kept as text."""
    q = qualifying.select(
        F.col("race_id").cast("string").alias("__race"), norm_key("driver_id").alias("driver_ref"),
        norm_key("constructor_id").alias("constructor_ref"), safe_int("position").alias("position"),
        safe_text("q1").alias("q1"), safe_text("q2").alias("q2"), safe_text("q3").alias("q3"))
    q = q.withColumn("race_id", safe_int("__race").cast("bigint")).drop("__race")
    return (q.join(races.select("race_id"), "race_id", "left_semi")
            .join(driver_refs, "driver_ref", "left_semi")
            .join(constructor_refs, "constructor_ref", "left_semi")
            .select("race_id", "driver_ref", "constructor_ref", "position", "q1", "q2", "q3"))
