"""Dashboards and reports over the results fact.

Per-entity reports are built in their *all-entities* form (grouped by the
entity too); the single-entity form a dashboard shows is the same frame
filtered on the entity key, a filter Catalyst pushes below the aggregation
and down to the scan.  Aggregations are partial (map-side) so a constructor
holding a large share of all entries is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.conform import SKETCH_SIZE
from pitwall.plans.query import query
from pitwall.plans.views import entry_recency, latest_team

POINTS = "decimal(12,2)"


def _wins():
    return F.count_if(F.col("position_order") == 1).cast("bigint")


def _latest_entries(m) -> DataFrame:
    """Entries of the largest year of races and standings.

    The year is read once (a one-row aggregate) and applied as a literal, so
    the filter reaches the scans: season partitions of a written fact are
    pruned, and on raw input it is pushed into the races scan.
    """
    latest = m.latest_season.first()["season"]
    return m.entries.limit(0) if latest is None else m.entries_of(int(latest))


@query
def entity_counts(m) -> DataFrame:
    """One row: number of drivers, constructors and seasons."""
    return (m.drivers.agg(F.count("*").alias("drivers"))
            .crossJoin(m.constructors.agg(F.count("*").alias("constructors")))
            .crossJoin(m.seasons.agg(F.count("*").alias("seasons"))))


@query
def latest_season_races(m) -> DataFrame:
    """Races of the latest season having entries, with circuit, date, time and most laps."""
    laps = (_latest_entries(m).groupBy("race_id").agg(F.max("laps").alias("max_laps")))
    return (m.races.join(laps, "race_id", "inner").join(m.circuit_names, "circuit_ref", "left")
            .select("season", "race_id", "round", "race_name", "circuit_name", "race_date", "race_time",
                    "max_laps"))


@query
def constructor_points_by_season(m) -> DataFrame:
    """Per (season, constructor): exact points total, wins and entries."""
    agg = (m.entries.groupBy("season", "constructor_ref")
           .agg(F.sum("points").cast(POINTS).alias("total_points"), _wins().alias("wins"),
                F.count("*").alias("entries")))
    return (agg.join(m.constructor_names, "constructor_ref", "left")
            .select("season", "constructor_ref", "constructor_name", "total_points", "wins", "entries"))


@query
def latest_constructor_points(m) -> DataFrame:
    """Points per constructor in the latest season.

    Dashboards show it by points descending (nulls first), then name.  The
    order is presentation only, so the job itself does not pay for a global sort.
    """
    agg = (_latest_entries(m).groupBy("season", "constructor_ref")
           .agg(F.sum("points").cast(POINTS).alias("total_points")))
    return (agg.join(m.constructor_names, "constructor_ref", "left")
            .select("season", "constructor_ref", "constructor_name", "total_points"))


@query
def latest_driver_points(m) -> DataFrame:
    """Points per driver in the latest season, with the driver's most recent constructor."""
    # Whoever is listed raced in the latest season, so the latest constructor is found there too.
    pairs = (_latest_entries(m).groupBy("season", "driver_ref", "constructor_ref")
             .agg(F.sum("points").alias("points"), F.min(entry_recency()).alias("__o"))
             .join(m.constructor_names, "constructor_ref", "left"))
    return (pairs.groupBy("season", "driver_ref")
            .agg(F.sum("points").cast(POINTS).alias("total_points"), latest_team("__o").alias("__t"))
            .join(m.driver_names, "driver_ref", "left")
            .select("season", "driver_ref", "driver_name", F.col("__t.name").alias("latest_constructor"), "total_points"))


@query
def constructor_dashboard(m) -> DataFrame:
    """Per constructor: wins, distinct drivers, first and last season; zero row without entries."""
    agg = m.delivered_entries.groupBy("constructor_ref").agg(
        F.count_distinct("driver_ref").alias("drivers"), F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    wins = m.won_entries.groupBy("constructor_ref").agg(F.count("*").alias("wins"))
    return (m.constructors.select("constructor_ref", F.col("name").alias("constructor_name"))
            .join(agg, "constructor_ref", "left").join(wins, "constructor_ref", "left")
            .select("constructor_ref", "constructor_name", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
                    F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers"),
                    F.col("first_season").cast("int"), F.col("last_season").cast("int")))


@query
def status_counts(m) -> DataFrame:
    """Entries per finishing status (shown by count descending, then status)."""
    return m.results.groupBy("status").agg(F.count("*").alias("entries"))


@query
def constructor_driver_count(m) -> DataFrame:
    """Distinct drivers per constructor, zero included."""
    n = (m.delivered_entries.select("constructor_ref", "driver_ref").distinct()
         .groupBy("constructor_ref").agg(F.count("*").alias("drivers")))
    return (m.constructors.select("constructor_ref", F.col("name").alias("constructor_name"))
            .join(n, "constructor_ref", "left")
            .select("constructor_ref", "constructor_name",
                    F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers")))


@query
def approx_constructor_driver_count(m) -> DataFrame:
    """Distinct drivers per constructor, merged from the theta sketches of its seasons.

    A written base keeps these sketches, so that no result is read there.  Without one, they are
    made in one pass over the results.
    """
    count = F.theta_sketch_estimate(F.theta_union_agg("drivers", SKETCH_SIZE))
    return m.driver_sketches.groupBy("constructor_ref").agg(F.round(count).cast("bigint").alias("approx_drivers"))


@query
def races_total(m) -> DataFrame:
    """One row: number of races whose circuit resolves."""
    return m.races.agg(F.count("*").alias("races"))


def _race_laps(m) -> DataFrame:
    """Per race of the race table: most laps and distinct drivers of its entries."""
    per_race = (m.delivered_entries.groupBy("race_id")
                .agg(F.max("laps").alias("max_laps"), F.count_distinct("driver_ref").alias("drivers")))
    return (m.races.join(per_race, "race_id", "left").join(m.circuit_names, "circuit_ref", "left")
            .select("race_id", "circuit_name", "race_name", "season", "max_laps",
                    F.coalesce("drivers", F.lit(0)).cast("bigint").alias("drivers")))


@query
def race_details(m) -> DataFrame:
    """Per race: circuit, season, most laps and distinct drivers (races without results included)."""
    return _race_laps(m)


def exact_mean_2dp(total, count):
    """Mean of integers rounded half away from zero to 2 decimals, computed exactly."""
    scaled = (F.abs(total).cast("decimal(38,0)") * 200 + count).cast("decimal(38,0)")
    d = (F.lit(2) * count).cast("decimal(38,0)")
    q = ((scaled - F.pmod(scaled, d)) / d).cast("decimal(38,0)")  # exact integer division
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / 100).cast("decimal(14,2)"))


def _circuit_summary() -> list:
    return [F.min("max_laps").alias("min_laps"), exact_mean_2dp(F.sum("max_laps"), F.count("max_laps")).alias("avg_laps"),
            F.max("max_laps").alias("max_laps")]


@query
def races_by_circuit(m) -> DataFrame:
    """Per circuit name: races, and min / exact average / max of each race's most laps."""
    return _race_laps(m).groupBy("circuit_name").agg(F.count("*").alias("races"), *_circuit_summary())


def _nulls_last(*columns: str) -> list:
    """Fields that sort an array of structs by the columns, nulls last."""
    return [f for i, c in enumerate(columns) for f in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"k{i}"))]


@query
def races_by_circuit_nested(m) -> DataFrame:
    """Three-level race report: overall total, per circuit summary, races nested by circuit name."""
    item = F.struct("race_id", "race_name", "season", "max_laps", "drivers").alias("v")
    return (_race_laps(m).groupBy("circuit_name")
            .agg(F.count("*").alias("races_count"), *_circuit_summary(),
                 F.sort_array(F.collect_list(F.struct(*_nulls_last("season", "race_name", "race_id"), item))).alias("__l"))
            .crossJoin(races_total.build(m).withColumnRenamed("races", "total_races"))
            .select("total_races", "circuit_name", "races_count", "min_laps", "avg_laps", "max_laps",
                    F.transform("__l", lambda x: x["v"]).alias("races")))


def write_document(df: DataFrame, path: str) -> None:
    """Write a nested report as one JSON-lines document (a folder, one object per row), replaced whole.

    Each task writes its own part, so no single task holds the whole report.
    """
    df.write.mode("overwrite").json(path)


@query
def constructor_driver_wins(m) -> DataFrame:
    """Wins per (constructor, driver) pair with entries, zero included."""
    pair = ["constructor_ref", "driver_ref"]
    wins = m.won_entries.groupBy(*pair).agg(F.count("*").alias("wins"))
    return (m.delivered_entries.select(*pair).distinct().join(wins, pair, "left").join(m.driver_names, "driver_ref", "left")
            .select(*pair, "driver_name", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins")))


@query
def constructor_status_count(m) -> DataFrame:
    """Entries per (constructor, status)."""
    return m.results.groupBy("constructor_ref", "status").agg(F.count("*").alias("entries"))


@query
def driver_status_count(m) -> DataFrame:
    """Entries per (driver, status)."""
    return m.results.groupBy("driver_ref", "status").agg(F.count("*").alias("entries"))


def _driver_seasons(m) -> DataFrame:
    """Per driver and season: season total and `scored`, the sorted list of its scoring races.

    One pass over the fact gives both: entries are summed per race first.
    """
    races = (m.entries.groupBy("driver_ref", "season", "race_id", "round", "race_name", "circuit_ref")
             .agg(F.sum("points").alias("points"), F.sum(F.when(F.col("points") > 0, F.col("points"))).cast(POINTS).alias("race_points"))
             .join(m.written("circuit_names"), "circuit_ref", "left"))
    item = F.struct(*_nulls_last("round", "race_name"), "race_id", "round", "race_name", "circuit_name", "race_points")
    return (races.groupBy("driver_ref", "season")
            .agg(F.coalesce(F.sum("points"), F.lit(0)).cast(POINTS).alias("season_points"),
                 F.sort_array(F.collect_list(F.when(F.col("race_points").isNotNull(), item))).alias("scored")))


@query
def driver_points_by_year_race(m) -> DataFrame:
    """Per driver and season: season total and each scoring race; seasons without points kept."""
    return (_driver_seasons(m).select("driver_ref", "season", "season_points", F.explode_outer("scored").alias("r"))
            .select("driver_ref", "season", "season_points", "r.race_id", "r.round", "r.race_name", "r.circuit_name", "r.race_points"))


@query
def driver_points_by_year_nested(m) -> DataFrame:
    """Per driver and season: season total and the sorted list of scoring races."""
    race = lambda r: F.struct(*[r[c].alias(c) for c in ("round", "race_name", "circuit_name", "race_points")])
    return _driver_seasons(m).select("driver_ref", "season", "season_points", F.transform("scored", race).alias("races"))


@query
def driver_points_last_round(m) -> DataFrame:
    """Driver standings after each season's last round (largest round over both kinds)."""
    s = m.standings
    last = s.groupBy("season").agg(F.max("round").alias("round"))
    return (s.filter((F.col("kind") == "driver") & F.col("linked"))
            .join(last, ["season", "round"], "inner")
            .join(m.driver_names, F.col("entity_ref") == F.col("driver_ref"), "inner")
            .select("season", "driver_ref", "driver_name", "points"))


@query
def poles_per_driver(m) -> DataFrame:
    """Entries starting first on the grid, per driver having at least one."""
    return (m.results.filter(F.col("grid") == 1).groupBy("driver_ref").agg(F.count("*").alias("poles"))
            .join(m.driver_names, "driver_ref", "left")
            .select("driver_ref", "driver_name", "poles"))


def _driver_cells(m) -> DataFrame:
    """Per driver, season and circuit name: points, wins, races and `__t`, the team of the latest entry.

    One pass over the fact: entries are summed before names are joined.  Both
    sums group within a driver's season, so entries are dealt out by that once.
    """
    summed = (m.entries.repartition("driver_ref", "season").groupBy("driver_ref", "season", "circuit_ref", "constructor_ref")
              .agg(F.sum("points").alias("points"), _wins().alias("wins"), F.count("*").alias("races"),
                   F.min(entry_recency()).alias("__o")))
    return (summed.join(m.circuit_names, "circuit_ref", "left").join(m.constructor_names, "constructor_ref", "left")
            .groupBy("driver_ref", "season", "circuit_name")
            .agg(F.coalesce(F.sum("points"), F.lit(0)).cast(POINTS).alias("points"), F.sum("wins").alias("wins"),
                 F.sum("races").alias("races"), latest_team("__o").alias("__t")))


@query
def driver_performance(m) -> DataFrame:
    """Points, wins and races of every driver per season and circuit: the dashboard's table, without its header.

    Drivers without entries have no rows.
    """
    return _driver_cells(m).drop("__t")


@query
def driver_dashboard(m, as_of=None, tables: str | None = None) -> DataFrame:
    """Per driver and (season, circuit name): points, wins and races, with career span and latest constructor.

    Drivers are the loaded drivers plus those accepted from uploads; a driver
    without entries gets one row with null season and circuit.  The latest
    constructor comes from the driver's entries, else from its latest accepted
    upload.  With `tables`, the folder of `driver_registration`, accepted
    drivers are read there; without it, all uploads are decided first.
    """
    from pitwall.plans.registration import DRIVER_COLUMNS, registered
    from pitwall.plans.uploads import accepted_drivers, constructor_links, upload_decisions

    if tables and registered(m.spark, tables, "files") is not None:
        added, links = (registered(m.spark, tables, table) for table in ("drivers", "links"))
    else:
        decisions = upload_decisions(m, as_of)
        added, links = accepted_drivers(decisions, m.countries), constructor_links(decisions)
    people = (m.drivers.select(*DRIVER_COLUMNS).unionByName(added.select(*DRIVER_COLUMNS))
              .select("driver_ref", F.concat(F.col("given_name"), F.lit(" "), F.col("family_name"))
                      .alias("driver_name")))
    # Cells keep their latest entry, so the career span and the latest constructor come from a
    # window over a driver's cells, of which there is at most one per season and circuit name.
    per_driver = Window.partitionBy("driver_ref")
    cells = (_driver_cells(m).withColumn("first_season", F.min("season").over(per_driver))
             .withColumn("last_season", F.max("season").over(per_driver))
             .withColumn("entry_constructor", F.min("__t").over(per_driver)["name"]).drop("__t"))
    upload_latest = (links.join(m.constructor_names, "constructor_ref", "left")
                     .groupBy("driver_ref")
                     .agg(F.min(F.struct((-F.col("batch_id")).alias("b"), F.col("constructor_name").alias("n")))
                          .alias("__u"))
                     .select("driver_ref", F.col("__u.n").alias("upload_constructor")))
    return (people.join(cells, "driver_ref", "left").join(upload_latest, "driver_ref", "left")
            .select("driver_ref", "driver_name",
                    F.coalesce("entry_constructor", "upload_constructor").alias("latest_constructor"),
                    F.col("first_season").cast("int"), F.col("last_season").cast("int"), "season",
                    "circuit_name", "points", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
                    F.coalesce("races", F.lit(0)).cast("bigint").alias("races")))


@query
def driver_standings_progression(m) -> DataFrame:
    """Position, points and wins of every known driver after each standings round of each season."""
    return (m.standings.filter((F.col("kind") == "driver") & F.col("linked"))
            .join(m.driver_names, F.col("entity_ref") == F.col("driver_ref"), "inner")
            .select("season", "round", "driver_ref", "driver_name", "position", "points", "wins"))
