"""City de-duplication: map, remap of references, and the deduplicated table.

Cities of one country with the same normalised name are one place; the
kept city is the most populous (nulls last), then one having coordinates,
then the smallest id.  The choice per group is a partial-aggregating min of
an ordering struct followed by a key join, never a window over the group,
so a country holding a third of all cities is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dedup_key(cities: DataFrame) -> DataFrame:
    return (cities.filter(F.col("country_code").isNotNull()
                          & (F.col("name").isNotNull() | F.col("ascii_name").isNotNull()))
            .withColumn("__key", F.lower(F.coalesce("ascii_name", "name"))))


def city_dedup_map(cities: DataFrame) -> DataFrame:
    """duplicate_id -> keep_id for every non-kept city of a (country, name) group."""
    c = _dedup_key(cities)
    order = F.struct(F.col("population").isNull().alias("a"), (-F.col("population")).alias("b"),
                     (F.col("latitude").isNull() | F.col("longitude").isNull()).alias("c"),
                     F.col("geoname_id").alias("d"))
    keep = (c.groupBy("country_code", "__key").agg(F.min(order).alias("__k"))
            .select("country_code", "__key", F.col("__k.d").alias("keep_id")))
    return (c.join(keep, ["country_code", "__key"], "inner")
            .filter(F.col("geoname_id") != F.col("keep_id"))
            .select(F.col("geoname_id").alias("duplicate_id"), "keep_id", "country_code", "name", "ascii_name"))


def remap_city(df: DataFrame, dedup_map: DataFrame, city_col: str = "city_id") -> DataFrame:
    """Point `city_col` at the kept city wherever it names a duplicate."""
    m = dedup_map.select(F.col("duplicate_id").alias("__dup"), F.col("keep_id").alias("__keep"))
    # Rows without a city are spread by a negative key of their own, which no city has.
    key = F.coalesce(F.col(city_col), -F.abs(F.xxhash64(*df.columns)) - 1)
    return (df.join(m, key == m["__dup"], "left")
            .withColumn(city_col, F.coalesce("__keep", city_col)).drop("__dup", "__keep"))


def city_dedup_remap(airports: DataFrame, circuits: DataFrame, dedup_map: DataFrame) -> DataFrame:
    """Airports and circuits whose matched city is a duplicate, with the city before and after."""
    m = dedup_map.select(F.col("duplicate_id").alias("city_before"), F.col("keep_id").alias("city_after"))
    a = airports.select(F.lit("airport").alias("entity"), F.col("id").cast("string").alias("entity_key"),
                        F.col("city_id").alias("city_before"))
    c = circuits.select(F.lit("circuit").alias("entity"), F.col("circuit_ref").alias("entity_key"),
                        F.col("city_id").alias("city_before"))
    return a.unionByName(c).join(m, "city_before", "inner").select("entity", "entity_key", "city_before",
                                                                    "city_after")


def city_dedup_apply(cities: DataFrame, dedup_map: DataFrame) -> DataFrame:
    """Conformed cities minus the mapped duplicates."""
    return (cities.join(dedup_map.select(F.col("duplicate_id").alias("geoname_id")), "geoname_id", "left_anti")
            .select("geoname_id", "name", "ascii_name", "latitude", "longitude", "country_code", "time_zone",
                    "population"))
