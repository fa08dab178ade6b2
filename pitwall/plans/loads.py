"""Load jobs: each conformed table of the model as a job of (spark, folder).

The same plans back the model the reports use; these entry points expose
them one table at a time (for writing or inspection) with the published
column set.  `write_table` persists one, partitioned where the table is
large and queried by season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans import conform, places
from pitwall.plans.query import query


@query
def load_countries(m) -> DataFrame:
    """Country dimension with continent, canonical nationality and code-ordered number."""
    return m.countries


@query
def canonical_nationality(m) -> DataFrame:
    """One canonical nationality text per country code of the nationality map."""
    return conform.canonical_nationality(m.raw("nationality_map"))


@query
def load_time_zones(m) -> DataFrame:
    """Time-zone dimension with decimal hour offsets."""
    return m.time_zones


@query
def load_cities(m) -> DataFrame:
    """Gazetteer cities with exactly resolved country and zone."""
    return m.cities


@query
def load_airports_matched(m) -> DataFrame:
    """Airports with the city matched by municipality name variants."""
    return m.airports_matched.select("id", "ident", "type", "name", "latitude", "longitude", "iso_country",
                                     "municipality", "city_id")


@query
def load_circuits_matched(m) -> DataFrame:
    """Circuits with the best city of their country."""
    return m.circuits_matched


@query
def load_constructors(m) -> DataFrame:
    """Constructors with normalised ref and country through the nationality map."""
    return m.constructors


@query
def load_drivers(m) -> DataFrame:
    """Drivers with normalised ref, trimmed names, strict birth date and country."""
    return m.drivers


@query
def load_seasons(m) -> DataFrame:
    """Season dimension from races and standings."""
    return m.seasons


@query
def load_races(m) -> DataFrame:
    """Races whose circuit resolves, with strict date and time."""
    return m.races


@query
def load_results(m) -> DataFrame:
    """Results fact: exact redeliveries once, only resolvable entries."""
    return m.results


@query
def load_standings(m) -> DataFrame:
    """Typed standings of both kinds, unknown entities kept as unlinked."""
    return m.standings


@query
def load_status(m) -> DataFrame:
    """Finishing-status dimension."""
    return conform.load_status(m.raw("results"))


@query
def load_airport_types(m) -> DataFrame:
    """Airport-type dimension."""
    return conform.load_airport_types(m.raw("airports"))


@query
def clean_results_values(m) -> DataFrame:
    """Every raw results row read by the lenient value rules."""
    return conform.clean_results_values(m.raw("results"))


@query
def place_name_variants(m) -> DataFrame:
    """Municipality name variants per airport."""
    return places.place_name_variants(m.raw("airports"))


@query
def load_feature_codes(m) -> DataFrame:
    """Kinds of places: class and code with their name and description."""
    return conform.load_feature_codes(m.raw("feature_codes"))


@query
def load_languages(m) -> DataFrame:
    """ISO language codes with the name and number of their language."""
    names, codes = conform.load_languages(m.raw("languages"))
    return codes.join(names, "language_id")


@query
def results_dropped_references(m) -> DataFrame:
    """Distinct raw results rows the fact load drops, per first failing reference."""
    return dropped_reference_counts(m)


@query
def races_dropped_unknown_circuit(m) -> DataFrame:
    """One row: raw races dropped because their circuit ref resolves to no circuit."""
    refs = conform.ref_keys(m.raw("circuits"), "circuit_id", "circuit_ref")
    return (m.raw("races").select(F.lower(F.trim("circuit_id")).alias("circuit_ref"))
            .join(refs, "circuit_ref", "left_anti").agg(F.count(F.lit(1)).alias("dropped_races")))


@query
def orphan_standings_by_kind(m) -> DataFrame:
    """Standings rows (identical rows once) whose entity resolves to no driver or constructor, per kind."""
    return (m.standings.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("linked")).alias("orphan_rows")))


def dropped_reference_counts(m) -> DataFrame:
    """Distinct raw results rows dropped by the fact load, counted per first failing reference."""
    marked = conform.with_failed_reference(conform.typed_results(conform.distinct_by_season(m.raw("results"), m.races)), m.races.select("race_id"),
                                           m.written("known_drivers"), m.written("known_constructors"))
    return count_failures(marked)


def count_failures(marked: DataFrame) -> DataFrame:
    """Rows per failing reference."""
    return (marked.filter("failed_reference is not null").groupBy(F.col("failed_reference").alias("reference"))
            .agg(F.count("*").alias("dropped_rows")))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), gathered: bool = False) -> None:
    """Write one conformed table as Parquet, replacing it whole.

    Rows of a partitioned table are brought together by partition first, so the
    number of files follows the data; Spark splits large partitions again.  Rows
    that are `gathered` already, with few partitions in a task, are written as they come.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
