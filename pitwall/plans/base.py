"""Build the whole base: every conformed, matched, de-duplicated and repaired table, written once.

The order matters and is encoded in the model: places are matched against
the conformed cities before de-duplication, matches are remapped to the kept
cities, and only then is the deduplicated city table written.  Each table is
one Spark job; the large fact is partitioned by season so season reports
prune partitions.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pitwall.plans import conform
from pitwall.plans.loads import orphan_standings_by_kind, races_dropped_unknown_circuit, write_table
from pitwall.plans.model import Model
from pitwall.plans.qualifying import load_qualifying
from pitwall.plans.quality import mojibake_repair, null_reference_metrics, row_count_metrics
from pitwall.session import work_dir
from pitwall.sources.staged import StagedFiles


def build_all(m: Model, out: str, parallel: int = 4) -> DataFrame:
    """Write every table of the base under `out`; return (table, rows) for what was written.

    Tables are written in dependency waves; the writes of one wave are
    independent and submitted concurrently (Spark runs jobs from several
    threads side by side, which keeps the cluster busy while small tables
    write).  Each written table replaces the model's plan for it, so later
    waves read the written data instead of recomputing it: conformed cities
    feed airport and circuit matching, de-duplication and the final city
    table, and airports and circuits are remapped before cities are replaced.
    """
    spark = m.spark
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame, part: tuple[str, ...] = (), attr: str | None = None, gathered: bool = False) -> DataFrame:
        path = os.path.join(out, name)
        write_table(df, path, part, gathered)
        back = spark.read.parquet(path)
        counts[name] = back.count()
        if attr:
            m.__dict__[attr] = back
        return back

    def wave(*jobs) -> None:
        # Plans are built here, in one thread; only the writes run concurrently.
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            for f in [pool.submit(write, *job) for job in jobs]:
                f.result()

    # The results are joined to the races, which Spark sends to all tasks only if they come straight from a small table.
    m.__dict__["races"] = write("races", m.races, ("season",)).select(*m.races.columns)
    # One pass over the feed writes the rows kept and counts those dropped.  Its tasks follow the seasons, so the
    # results are written by season without another shuffle.
    marked = conform.with_failed_reference(conform.typed_results(conform.distinct_by_season(m.raw("results"), m.races)),
                                           m.races.select("race_id", "season"), m.written("known_drivers"), m.written("known_constructors"))
    dropped = Observation("results-dropped")
    kept = (marked.observe(dropped, *(F.count_if(F.col("failed_reference") == r).alias(r) for r in conform.REFERENCES))
            .filter("failed_reference is null").select(*conform.RESULT_COLUMNS, "season"))
    language_names, language_codes = conform.load_languages(m.raw("languages"))
    standings = m.standings.withColumn("standing_id", conform.standing_id())
    wave(("metrics_before", row_count_metrics.build(m)),
         ("countries", m.countries, (), "countries"),
         ("time_zones", m.time_zones, (), "time_zones"),
         ("airport_types", conform.load_airport_types(m.raw("airports"))),
         ("status", conform.load_status(m.raw("results"))),
         ("seasons", m.seasons, (), "seasons"),
         ("constructors", m.constructors, (), "constructors"),
         ("drivers", m.drivers, (), "drivers"),
         ("races_dropped", races_dropped_unknown_circuit.build(m)),
         ("results", kept, ("season",), None, True),
         ("languages", language_names),
         ("language_codes", language_codes),
         ("feature_codes", conform.load_feature_codes(m.raw("feature_codes"))),
         ("qualifying", load_qualifying.build(m)),
         ("standings", standings, (), "standings"),
         ("cities_conformed", m.cities, (), "cities"))
    failures = [(reference, rows) for reference, rows in dropped.get.items() if rows]
    circuits_matched = m.circuits_matched          # runs its search rounds (eager)
    wave(("standing_links", m.standings.filter("linked").select("standing_id", "kind", "entity_ref")),
         ("orphan_standings", orphan_standings_by_kind.build(m)),
         ("results_dropped", spark.createDataFrame(failures, "reference string, dropped_rows long")),
         ("driver_sketches", conform.driver_sketches(spark.read.parquet(os.path.join(out, "results")))),
         ("airports_matched", m.airports_matched, (), "airports_matched"),
         ("circuits_matched", circuits_matched, (), "circuits_matched"),
         ("city_dedup_map", m.dedup_map, (), "dedup_map"))
    repaired = mojibake_repair.build(m).select("circuit_ref", F.col("name_after").alias("__fixed"))
    wave(("airports", m.airports_final),
         ("circuits", m.circuits_final.join(repaired, "circuit_ref", "left")
          .withColumn("name", F.coalesce("__fixed", "name")).drop("__fixed")),
         ("cities", m.cities_final),
         ("null_reference_metrics", null_reference_metrics.build(m)))
    after = spark.createDataFrame([(counts["countries"], counts["drivers"], counts["constructors"],
                                    counts["cities"], counts["airports"], counts["circuits"], counts["city_dedup_map"])],
                                  "countries_after long, drivers_after long, constructors_after long, "
                                  "cities_after long, airports_after long, circuits_after long, "
                                  "city_duplicates_treated long")
    write("metrics_after", after)
    return spark.createDataFrame(sorted(counts.items()), "table string, rows bigint")


def build_base(spark, folder: str, out: str | None = None) -> DataFrame:
    """Build the base from the raw tables under `folder` into `out` (a new work folder by default)."""
    m = Model.from_folder(spark, folder)
    return build_all(m, out or work_dir(spark, "base"))


#: The tables of the base that hold delivered data, as opposed to metrics, maps and steps between.
BASE_TABLES = ("countries", "time_zones", "languages", "feature_codes", "cities", "airports", "circuits", "constructors",
               "drivers", "seasons", "status", "races", "results", "qualifying", "standings")


def load_source_files(spark, folder: str, out: str | None = None, more: dict[str, list[str]] | None = None,
                      nationalities: DataFrame | None = None) -> DataFrame:
    """Build the base from the delivered comma- and tab-separated files under `folder`; returns the rows of each table.

    `more` and `nationalities` are those of `StagedFiles`.
    """
    written = build_all(Model(spark, StagedFiles(spark, folder, more, nationalities)), out or work_dir(spark, "base"))
    return written.filter(F.col("table").isin(*BASE_TABLES)).select(F.col("table").alias("table_name"), F.col("rows").alias("row_count"))
