"""Readers for the raw tables.

A `TableSource` hands out the raw, as-delivered DataFrame of each named
table.  Two layouts are supported: a folder holding one Parquet file (or
folder) per table, and the loaders' original delimited text files staged
with declared all-text schemas (see `staged`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class TableSource:
    """Raw tables by name."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError


# Declared layout of the raw tables as delivered.  Reading with a declared
# schema skips footer inference on the driver and fails fast on a changed feed.
RAW_SCHEMAS = {
    "countries": "source_id bigint, code string, name string, continent string, wikipedia_link string, "
                 "keywords string",
    "nationality_map": "nationality string, country_code string",
    "time_zones": "country_code string, time_zone_id string, gmt_offset string, dst_offset string, "
                  "raw_offset string",
    "cities": "geoname_id bigint, name string, ascii_name string, alternate_names string, latitude double, "
              "longitude double, feature_class string, feature_code string, country_code string, "
              "admin1_code string, population bigint, time_zone string, modification_date string",
    "airports": "id bigint, ident string, type string, name string, latitude_deg double, longitude_deg double, "
                "elevation_ft bigint, continent string, iso_country string, iso_region string, "
                "municipality string, scheduled_service string, icao_code string, iata_code string, "
                "gps_code string, local_code string, home_link string, wikipedia_link string, keywords string",
    "circuits": "circuit_id string, name string, lat string, long string, locality string, country string, "
                "wikipedia_url string",
    "constructors": "constructor_id string, name string, nationality string, wikipedia_url string",
    "drivers": "driver_id string, given_name string, family_name string, nationality string, "
               "date_of_birth string",
    "races": "race_id bigint, season int, round int, race_name string, race_date string, race_time string, "
             "circuit_id string",
    "results": "race_id bigint, driver_id string, constructor_id string, grid string, position string, "
               "position_order string, points string, laps string, status string, received_at timestamp_ntz",
    "standings": "kind string, season int, round int, entity_id string, position string, points string, "
                 "wins string",
    "driver_uploads": "batch_id bigint, row_no int, constructor_ref string, driver_ref string, "
                      "given_name string, family_name string, date_of_birth string, country_id string",
}


class ParquetFolder(TableSource):
    """One `<name>.parquet` per table under `root`, read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in RAW_SCHEMAS:
            reader = reader.schema(RAW_SCHEMAS[name])
        return reader.parquet(self.path(name))


class FrameSource(TableSource):
    """Tables given directly as DataFrames (tests, streaming batches)."""

    def __init__(self, frames: dict[str, DataFrame], fallback: TableSource | None = None):
        self.frames = dict(frames)
        self.fallback = fallback

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback.table(name)


class CountryScope(TableSource):
    """The raw tables restricted to one country's cities and airports.

    City de-duplication groups and airport-to-city candidates never cross a
    country, so every per-country answer computed from the scoped tables
    equals the same answer computed from all of them.  The city predicate is
    a plain equality on a raw column, so it reaches the Parquet scan.
    """

    def __init__(self, base: TableSource, country_code: str):
        self.base = base
        self.country_code = country_code

    def table(self, name: str) -> DataFrame:
        from pyspark.sql import functions as F

        df = self.base.table(name)
        if name == "cities":
            return df.filter(F.col("country_code") == F.lit(self.country_code))
        if name == "airports":
            return df.filter(F.trim("iso_country") == F.lit(self.country_code))
        return df
