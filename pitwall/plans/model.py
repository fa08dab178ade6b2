"""The conformed model: every dimension and fact, built lazily from raw tables.

`Model` holds no data.  Each attribute is a DataFrame *plan* built on first
use from the raw source and memoised, so reports that share a model share
plan objects, and Catalyst prunes each report's plan down to the columns
and rows it needs.  Nothing here collects or caches.  The iterative steps
(nearest-city search for circuits, order-dependent upload acceptance) run
their rounds when first used and keep each round's table under the
session's checkpoint folder.
"""

from __future__ import annotations

import os
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.numbers import safe_int
from pitwall.functions.text import full_name
from pitwall.plans import conform, dedup, places
from pitwall.sources.tables import CountryScope, ParquetFolder, TableSource

# Reference date for "date in the future" checks when a caller gives none.
DEFAULT_AS_OF = date(2026, 12, 31)


class Model:
    def __init__(self, spark: SparkSession, source: TableSource):
        self.spark = spark
        self.source = source
        self._raw: dict[str, DataFrame] = {}
        self._scoped: dict[str, Model] = {}
        self._written: dict[str, DataFrame] = {}
        self._stored_entries = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Model":
        return cls(spark, ParquetFolder(spark, folder))

    def use_base(self, base: str) -> "Model":
        """Read the conformed tables from a base written by `plans.base.build_base` under `base`.

        Reports then skip conforming and de-duplicating the raw feeds, and a
        filter on season prunes the season partitions of the fact and races
        (dynamic partition pruning for the latest-season reports).
        """
        read = self.spark.read.parquet
        for attr, table in (("countries", "countries"), ("time_zones", "time_zones"), ("seasons", "seasons"),
                            ("constructors", "constructors"), ("drivers", "drivers"),
                            ("cities", "cities_conformed"), ("airports_matched", "airports_matched"),
                            ("circuits_matched", "circuits_matched"), ("dedup_map", "city_dedup_map")):
            self.__dict__[attr] = read(os.path.join(base, table))
        races = read(os.path.join(base, "races")).select(
            "race_id", "season", "round", "race_name", "race_date", "race_time", "circuit_ref")
        self.__dict__["races"] = races
        self.__dict__["standings"] = read(os.path.join(base, "standings")).drop("standing_id")
        self.__dict__["driver_sketches"] = read(os.path.join(base, "driver_sketches"))
        fact = read(os.path.join(base, "results"))
        self.__dict__["results"] = fact.select(*conform.RESULT_COLUMNS)
        self.__dict__["entries"] = fact.join(
            races.select("race_id", "round", "race_name", "race_date", "circuit_ref"), "race_id", "inner")
        return self._read_entries()

    def materialize(self, *attrs: str) -> "Model":
        """Write the named conformed tables once (under the checkpoint folder) and read them back.

        For jobs that run many reports over one input: the fact's
        de-duplication and resolution, for instance, then run once
        (`m.materialize("entries")`) instead of once per report.
        """
        from pitwall.operators.lineage import cut_lineage

        for attr in attrs:
            self.__dict__[attr] = cut_lineage(getattr(self, attr), f"model-{attr}")
        if "entries" in attrs and "results" not in attrs:
            self.__dict__["results"] = self.entries.select(*conform.RESULT_COLUMNS)
        if "entries" in attrs:
            return self._read_entries()

    def _read_entries(self) -> "Model":
        """Take all kinds of entries from the stored ones, where copies are gone."""
        self._stored_entries = True
        self.__dict__["delivered_entries"] = self.entries
        self.__dict__["won_entries"] = self.entries.filter(F.col("position_order") == 1)
        return self

    def written(self, attr: str) -> DataFrame:
        """A small table of names or keys, written once for all reports of this model.

        The results are joined to it by refs of which one may hold a large
        share of them.  Spark splits such a ref only if the other side of the
        join comes straight from a scan, not from a grouping.
        """
        from pitwall.operators.lineage import cut_lineage

        if attr not in self._written:
            self._written[attr] = cut_lineage(getattr(self, attr), f"model-{attr}")
        return self._written[attr]

    def for_country(self, country_code: str) -> "Model":
        """A model of the same input restricted to one country's cities and airports (one per country)."""
        if country_code not in self._scoped:
            self._scoped[country_code] = Model(self.spark, CountryScope(self.source, country_code))
        return self._scoped[country_code]

    def raw(self, name: str) -> DataFrame:
        """The raw table as delivered (one DataFrame object per table and model)."""
        if name not in self._raw:
            self._raw[name] = self.source.table(name)
        return self._raw[name]

    # ------------------------------------------------------------ reference
    @cached_property
    def countries(self) -> DataFrame:
        return conform.load_countries(self.raw("countries"), self.raw("nationality_map"))

    @cached_property
    def nationality(self) -> DataFrame:
        return conform.nationality_lookup(self.raw("nationality_map"), self.countries)

    @cached_property
    def time_zones(self) -> DataFrame:
        return conform.load_time_zones(self.raw("time_zones"))

    # ------------------------------------------------------------ places
    @cached_property
    def cities(self) -> DataFrame:
        return conform.load_cities(self.raw("cities"), self.countries, self.raw("time_zones"))

    @cached_property
    def airports_matched(self) -> DataFrame:
        return places.load_airports_matched(self.raw("airports"), self.cities)

    @cached_property
    def circuits(self) -> DataFrame:
        return conform.load_circuits(self.raw("circuits"))

    @cached_property
    def circuits_matched(self) -> DataFrame:
        return places.load_circuits_matched(self.circuits, self.cities, self.countries)

    @cached_property
    def dedup_map(self) -> DataFrame:
        return dedup.city_dedup_map(self.cities)

    @cached_property
    def cities_final(self) -> DataFrame:
        return dedup.city_dedup_apply(self.cities, self.dedup_map)

    @cached_property
    def airports_final(self) -> DataFrame:
        return dedup.remap_city(self.airports_matched, self.dedup_map)

    @cached_property
    def circuits_final(self) -> DataFrame:
        return dedup.remap_city(self.circuits_matched, self.dedup_map)

    # ------------------------------------------------------------ racing
    @cached_property
    def constructors(self) -> DataFrame:
        return conform.load_constructors(self.raw("constructors"), self.nationality)

    @cached_property
    def drivers(self) -> DataFrame:
        return conform.load_drivers(self.raw("drivers"), self.nationality)

    @cached_property
    def races(self) -> DataFrame:
        return conform.load_races(self.raw("races"), self.raw("circuits"))

    @cached_property
    def seasons(self) -> DataFrame:
        return conform.load_seasons(self.raw("races"), self.raw("standings"))

    @cached_property
    def latest_season(self) -> DataFrame:
        """One row, one column `season`: the largest season of races and standings."""
        return (self.raw("races").select("season").union(self.raw("standings").select("season"))
                .agg(F.max("season").cast("int").alias("season")))

    @cached_property
    def driver_refs(self) -> DataFrame:
        return conform.ref_keys(self.raw("drivers"), "driver_id", "driver_ref")

    @cached_property
    def constructor_refs(self) -> DataFrame:
        return conform.ref_keys(self.raw("constructors"), "constructor_id", "constructor_ref")

    @cached_property
    def known_drivers(self) -> DataFrame:
        """Each driver ref once."""
        return self.driver_refs.distinct()

    @cached_property
    def known_constructors(self) -> DataFrame:
        """Each constructor ref once."""
        return self.constructor_refs.distinct()

    @cached_property
    def entries(self) -> DataFrame:
        """Results with their race's season, round, name, strict date and circuit ref."""
        return conform.conform_entries(self.raw("results"), self.races, self.driver_refs, self.constructor_refs)

    @cached_property
    def delivered_entries(self) -> DataFrame:
        """`entries` in which redelivered rows may repeat: for minima, maxima and distinct values, which copies don't change.

        Looking for copies shuffles all entries; these aggregates shrink them where they are read.
        """
        return conform.conform_entries(self.raw("results"), self.races, self.driver_refs, self.constructor_refs, copies=True)

    @cached_property
    def won_entries(self) -> DataFrame:
        """Entries that came first; copies are looked for among them alone."""
        won = self.raw("results").filter(safe_int("position_order") == 1)
        return conform.conform_entries(won, self.races, self.driver_refs, self.constructor_refs)

    def entries_of(self, season: int) -> DataFrame:
        """Entries of one season.  Its races are few, so its results are picked before copies are looked for."""
        if self._stored_entries:
            return self.entries.filter(F.col("season") == F.lit(season))
        races = self.races.filter(F.col("season") == F.lit(season))
        raw = self.raw("results").join(F.broadcast(races.select("race_id")), "race_id", "left_semi")
        return conform.conform_entries(raw, races, self.driver_refs, self.constructor_refs)

    @cached_property
    def results(self) -> DataFrame:
        return self.entries.select(*conform.RESULT_COLUMNS)

    @cached_property
    def driver_sketches(self) -> DataFrame:
        return conform.driver_sketches(self.entries)

    @cached_property
    def standings(self) -> DataFrame:
        return conform.load_standings(self.raw("standings"), self.driver_refs, self.constructor_refs)

    # ------------------------------------------------------------ shared layers
    @cached_property
    def driver_names(self) -> DataFrame:
        """One row per driver ref with its display name (first row if a nationality maps twice)."""
        return (self.raw("drivers")
                .select(F.lower(F.trim("driver_id")).alias("driver_ref"),
                        full_name("given_name", "family_name").alias("driver_name"))
                .filter(F.col("driver_ref") != "")
                .groupBy("driver_ref").agg(F.min("driver_name").alias("driver_name")))

    @cached_property
    def constructor_names(self) -> DataFrame:
        """One row per constructor ref with its trimmed name."""
        return (self.raw("constructors")
                .select(F.lower(F.trim("constructor_id")).alias("constructor_ref"),
                        F.trim("name").alias("constructor_name"))
                .filter(F.col("constructor_ref") != "")
                .groupBy("constructor_ref").agg(F.min("constructor_name").alias("constructor_name")))

    @cached_property
    def circuit_names(self) -> DataFrame:
        """One row per circuit ref with its trimmed name."""
        return (self.circuits.select("circuit_ref", F.trim("name").alias("circuit_name"))
                .groupBy("circuit_ref").agg(F.min("circuit_name").alias("circuit_name")))

    def as_of(self, value: date | str | None) -> date:
        if value is None:
            return DEFAULT_AS_OF
        return value if isinstance(value, date) else date.fromisoformat(str(value))

