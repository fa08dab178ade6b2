"""Staged delimited files: the loaders' raw CSV/TSV inputs.

Every staged file is read with a declared all-text schema bound *by
position* (headers in the files differ from the column names), with RFC
4180 quoting (`escape='"'`), quoted line breaks, and FAILFAST so a row with
too few or too many fields stops the load instead of being padded or cut.
`StagedFiles` then exposes each file under the raw table name and column
types the rest of the library expects, using only lenient casts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.numbers import safe_bigint, safe_decimal, safe_int
from pitwall.sources.records import read_records
from pitwall.sources.tables import TableSource


def text_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Column order of each raw file, as delivered.
STAGED_SCHEMAS = {
    "countries": text_schema("source_id", "code", "name", "continent", "wikipedia_link", "keywords"),
    "time_zones": text_schema("country_code", "time_zone_id", "gmt_offset", "dst_offset", "raw_offset"),
    "feature_codes": text_schema("feature_full", "name", "description"),
    "languages": text_schema("iso_639_3", "iso_639_2", "iso_639_1", "language_name"),
    "cities": text_schema(
        "geoname_id", "name", "ascii_name", "alternate_names", "latitude", "longitude",
        "feature_class", "feature_code", "country_code", "cc2", "admin1_code", "admin2_code",
        "admin3_code", "admin4_code", "population", "elevation", "dem", "time_zone",
        "modification_date"),
    "airports": text_schema(
        "id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft",
        "continent", "iso_country", "iso_region", "municipality", "scheduled_service",
        "icao_code", "iata_code", "gps_code", "local_code", "home_link", "wikipedia_link",
        "keywords"),
    "circuits": text_schema("circuit_id", "name", "lat", "long", "locality", "country", "wikipedia_url"),
    "constructors": text_schema("constructor_id", "name", "nationality", "wikipedia_url"),
    "drivers": text_schema("driver_id", "given_name", "family_name", "nationality", "date_of_birth"),
    "races": text_schema("race_id", "season", "round", "race_name", "race_date", "race_time", "circuit_id"),
    "results": text_schema(
        "race_id", "driver_id", "constructor_id", "grid", "position", "position_order",
        "points", "laps", "status"),
    "qualifying": text_schema("race_id", "driver_id", "constructor_id", "position", "q1", "q2", "q3"),
    "driver_standings": text_schema("season", "round", "driver_id", "position", "points", "wins"),
    "constructor_standings": text_schema("season", "round", "constructor_id", "position", "points", "wins"),
}

# File name and layout of each staged file: (file, delimiter, has header).  Files in ONE_LINE have no free
# text, so a row is a line and Spark can split them; in the others a quoted field may hold line breaks.  Those in
# FIXED don't grow and are read in one task; the records of the rest are found in parallel.
ONE_LINE = frozenset({"results", "qualifying", "driver_standings", "constructor_standings"})
FIXED = frozenset({"countries", "time_zones", "feature_codes", "languages"})
STAGED_FILES = {
    "countries": ("countries.csv", ",", True),
    "time_zones": ("timeZones.tsv", "\t", True),
    "feature_codes": ("featureCodes_en.tsv", "\t", False),
    "languages": ("iso-languagecodes.tsv", "\t", True),
    "cities": ("cities.tsv", "\t", False),
    "airports": ("airports.csv", ",", True),
    "circuits": ("circuits.csv", ",", True),
    "constructors": ("constructors.csv", ",", True),
    "drivers": ("drivers.csv", ",", True),
    "races": ("races.csv", ",", True),
    "results": ("results.csv", ",", True),
    "qualifying": ("qualifying.csv", ",", True),
    "driver_standings": ("driver_standings.csv", ",", True),
    "constructor_standings": ("constructor_standings.csv", ",", True),
}

# Country of each nationality that drivers and constructors name, for deliveries without such a table.
NATIONALITIES = {
    "american": "US", "argentine": "AR", "argentinian": "AR", "australian": "AU", "austrian": "AT", "belgian": "BE",
    "brazilian": "BR", "british": "GB", "canadian": "CA", "chilean": "CL", "chinese": "CN", "colombian": "CO",
    "czech": "CZ", "danish": "DK", "dutch": "NL", "east german": "DE", "emirati": "AE", "finnish": "FI", "french": "FR",
    "german": "DE", "hong kong": "HK", "hungarian": "HU", "indian": "IN", "indonesian": "ID", "irish": "IE",
    "italian": "IT", "japanese": "JP", "liechtensteiner": "LI", "malaysian": "MY", "mexican": "MX", "monegasque": "MC",
    "new zealander": "NZ", "polish": "PL", "portuguese": "PT", "rhodesian": "ZW", "romanian": "RO", "russian": "RU",
    "south african": "ZA", "spanish": "ES", "swedish": "SE", "swiss": "CH", "thai": "TH", "uruguayan": "UY",
    "venezuelan": "VE",
}


def read_staged(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                header: bool = True, multi_line: bool = True) -> DataFrame:
    """All-text read of one delimited file, columns bound by position; a row with more or fewer fields is an error."""
    return (spark.read.schema(schema)
            .option("header", header).option("enforceSchema", True)
            .option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line).option("mode", "FAILFAST").option("columnPruning", False)
            .csv(path))


def read_free_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """What `read_staged` returns for files with quoted line breaks, in many tasks."""
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST"}
    return read_records(spark, path, sep, header).select(F.from_csv("record", schema.toDDL(), options).alias("r")).select("r.*")


class StagedFiles(TableSource):
    """Raw tables read from the staged files of one folder.

    `more` names columns that a delivery adds behind the usual ones of a file,
    such as `{"results": ["received_at"]}`.  `nationalities` (nationality,
    country_code) replaces the built-in table.
    """

    def __init__(self, spark: SparkSession, folder: str, more: dict[str, list[str]] | None = None,
                 nationalities: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.more = more or {}
        self.nationalities = nationalities

    def staged(self, key: str) -> DataFrame:
        fname, sep, header = STAGED_FILES[key]
        schema = text_schema(*STAGED_SCHEMAS[key].names, *self.more.get(key, []))
        path = os.path.join(self.folder, fname)
        if key in ONE_LINE or key in FIXED:
            return read_staged(self.spark, path, schema, sep, header, key in FIXED)
        return read_free_text(self.spark, path, schema, sep, header)

    def table(self, name: str) -> DataFrame:
        if name == "nationality_map":
            return self.nationalities if self.nationalities is not None else self.spark.createDataFrame(
                list(NATIONALITIES.items()), "nationality string, country_code string")
        if name == "standings":
            d = self.staged("driver_standings").withColumnRenamed("driver_id", "entity_id")
            c = self.staged("constructor_standings").withColumnRenamed("constructor_id", "entity_id")
            parts = [x.select(F.lit(k).alias("kind"), safe_int("season").alias("season"),
                              safe_int("round").alias("round"), "entity_id", "position", "points", "wins")
                     for k, x in (("driver", d), ("constructor", c))]
            return parts[0].unionByName(parts[1])
        df = self.staged(name)
        if name == "countries":
            return df.withColumn("source_id", safe_bigint("source_id"))
        if name == "cities":
            return df.select(
                safe_bigint("geoname_id").alias("geoname_id"), "name", "ascii_name", "alternate_names",
                safe_decimal("latitude", "double").alias("latitude"),
                safe_decimal("longitude", "double").alias("longitude"),
                "feature_class", "feature_code", "country_code", "admin1_code",
                safe_bigint("population").alias("population"), "time_zone", "modification_date")
        if name == "airports":
            return (df.withColumn("id", safe_bigint("id"))
                    .withColumn("latitude_deg", safe_decimal("latitude_deg", "double"))
                    .withColumn("longitude_deg", safe_decimal("longitude_deg", "double"))
                    .withColumn("elevation_ft", safe_bigint("elevation_ft")))
        if name == "races":
            return (df.withColumn("race_id", safe_bigint("race_id"))
                    .withColumn("season", safe_int("season")).withColumn("round", safe_int("round")))
        if name == "qualifying":
            return df.withColumn("race_id", safe_bigint("race_id"))
        if name == "results":
            arrival = F.col("received_at") if "received_at" in df.columns else F.lit(None)
            return (df.withColumn("race_id", safe_bigint("race_id"))
                    .withColumn("received_at", arrival.try_cast("timestamp_ntz")))
        return df


# Upload files: required columns after header normalisation.
UPLOAD_COLUMNS = ("driver_ref", "given_name", "family_name", "date_of_birth", "country_id")


def normalise_header(name: str) -> str:
    """Header cell as the upload form names it: BOM dropped, trimmed, lower-case, '-'/' ' to '_'."""
    n = name.replace("﻿", "").strip().lower()
    for ch in (" ", "-"):
        n = n.replace(ch, "_")
    return n


def read_upload(spark: SparkSession, path: str, batch_id: int, constructor_ref: str) -> DataFrame:
    """One uploaded driver file as `driver_uploads` rows.

    Cells are trimmed and blank lines skipped by the CSV reader.  A file
    lacking a required column (an empty file lacks them all) is rejected
    whole with a ValueError naming the missing columns, and reading one whose
    rows have more or fewer fields than its header fails.  `row_no` is the
    data line order within the file (read in a single partition: one upload
    is one small file).
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("ignoreLeadingWhiteSpace", True)
           .option("ignoreTrailingWhiteSpace", True).option("mode", "FAILFAST").option("columnPruning", False).csv(path))
    cols = [normalise_header(c) for c in raw.columns]
    missing = [c for c in UPLOAD_COLUMNS if c not in cols]
    if missing:
        raise ValueError(f"upload {path} lacks required columns: {', '.join(missing)}")
    df = raw.toDF(*cols).coalesce(1)
    return df.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        (F.monotonically_increasing_id() + 1).cast("int").alias("row_no"),
        F.lit(constructor_ref).alias("constructor_ref"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in UPLOAD_COLUMNS])
