"""Data-quality jobs: snapshot metrics, city de-duplication, constraint reports, name repair.

The model declares keys, references and limits that a Spark table does not
enforce; these jobs measure them instead.  Each report scans a table once
(several checks of one table share the pass) and unions one small
aggregate per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import blank_to_null, norm_key
from pitwall.plans import dedup
from pitwall.plans.query import query

REPLACEMENT_CHAR = "�"

# Hand-written circuit names for refs whose delivered name lost its accented
# letters to a broken encoding (circuit ref -> correct name).
CIRCUIT_NAME_FIXES = {
    "galvez": "Autódromo Oscar y Juan Gálvez",
    "rodriguez": "Autódromo Hermanos Rodríguez",
    "montjuic": "Montjuïc circuit",
    "jacarepagua": "Autódromo Internacional Nelson Piquet",
    "estoril": "Autódromo do Estoril (Estoril Circuit)",
    "portimao": "Autódromo Internacional do Algarve",
}


# ---------------------------------------------------------------- de-duplication

@query
def city_dedup_map(m) -> DataFrame:
    """Duplicate city -> kept city, per (country, normalised name)."""
    return m.dedup_map


@query
def city_dedup_remap(m) -> DataFrame:
    """Airports and circuits repointed from a duplicate city to the kept one."""
    return dedup.city_dedup_remap(m.airports_matched, m.circuits_matched, m.dedup_map)


@query
def city_dedup_apply(m) -> DataFrame:
    """The deduplicated city table."""
    return m.cities_final


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias(name))


@query
def row_count_metrics(m) -> DataFrame:
    """One row of dimension counts before and after city de-duplication."""
    before = {
        "countries": _count(m.countries, "countries"),
        "drivers": _count(m.drivers, "drivers"),
        "constructors": _count(m.constructors, "constructors"),
        "cities": _count(m.raw("cities"), "cities"),
        "airports": _count(m.raw("airports").filter(F.trim("ident") != ""), "airports"),
        "circuits": _count(m.circuits, "circuits"),
    }
    treated = _count(m.dedup_map, "city_duplicates_treated")
    row = treated
    for frame in before.values():
        row = row.crossJoin(frame)
    cols = [F.col(k).alias(f"{k}_before") for k in before]
    after = [(F.col(k) - F.col("city_duplicates_treated") if k == "cities" else F.col(k)).alias(f"{k}_after")
             for k in before]
    return row.select(*cols, *after, "city_duplicates_treated")


@query
def null_reference_metrics(m) -> DataFrame:
    """Drivers and constructors whose nationality resolves to no country."""
    def one(df, label):
        return df.agg(F.lit(label).alias("entity_type"), F.count("*").alias("total_records"),
                      F.count_if(F.col("country_code").isNull()).alias("records_without_country"))
    return one(m.drivers, "drivers").unionByName(one(m.constructors, "constructors"))


# ---------------------------------------------------------------- constraint reports

@query
def fk_orphan_report(m) -> DataFrame:
    """Rows whose reference resolves to nothing, per relation (zeros included).

    References are counted per value before they are looked up, so a value
    that a large share of rows names is one row in the join.
    """
    nationality = F.lower(F.trim("nationality"))
    entity = lambda kind: F.when(F.col("kind") == kind, norm_key("entity_id"))
    # Table -> relation -> (reference, table it names, key there).
    relations = {
        "results": {"results_race": (F.col("race_id"), "races", F.col("race_id")),
                    "results_driver": (norm_key("driver_id"), "drivers", norm_key("driver_id")),
                    "results_constructor": (norm_key("constructor_id"), "constructors", norm_key("constructor_id"))},
        "races": {"races_circuit": (norm_key("circuit_id"), "circuits", norm_key("circuit_id"))},
        "standings": {"standings_driver": (entity("driver"), "drivers", norm_key("driver_id")),
                      "standings_constructor": (entity("constructor"), "constructors", norm_key("constructor_id"))},
        "cities": {"cities_country": (F.col("country_code"), "countries", F.col("code")),
                   "cities_time_zone": (F.col("time_zone"), "time_zones", F.col("time_zone_id"))},
        "airports": {"airports_country": (F.trim("iso_country"), "countries", F.col("code"))},
        "circuits": {"circuits_country": (F.trim("country"), "countries", F.trim("name"))},
        "drivers": {"drivers_nationality": (nationality, "nationality_map", nationality)},
        "constructors": {"constructors_nationality": (nationality, "nationality_map", nationality)},
    }
    pair = lambda relation, key: F.struct(F.lit(relation).alias("relation"), key.cast("string").alias("key"))
    named = reduce(DataFrame.unionByName, [
        m.raw(table).select(F.explode(F.array(*[pair(r, ref) for r, (ref, _, _) in refs.items()])).alias("p")).select("p.*")
        for table, refs in relations.items()])
    known = reduce(DataFrame.unionByName, [
        m.raw(target).select(pair(r, key).alias("p")).select("p.*")
        for refs in relations.values() for r, (_, target, key) in refs.items()])
    orphans = (named.filter("key is not null").groupBy("relation", "key").agg(F.count("*").alias("n"))
               .join(known, ["relation", "key"], "left_anti").groupBy("relation").agg(F.sum("n").alias("n")))
    every = m.spark.createDataFrame([(r,) for refs in relations.values() for r in refs], "relation string")
    return every.join(orphans, "relation", "left").select("relation", F.coalesce("n", F.lit(0)).cast("bigint").alias("orphan_rows"))


@query
def unique_violation_report(m) -> DataFrame:
    """Key values occurring more than once where the model declares a key unique."""
    def dup(df: DataFrame, key, check: str) -> DataFrame:
        k = df.select(key.cast("string").alias("key_value")).filter(F.col("key_value").isNotNull())
        return (k.groupBy("key_value").agg(F.count("*").alias("occurrences"))
                .filter(F.col("occurrences") >= 2)
                .select(F.lit(check).alias("check"), "key_value", "occurrences"))

    st = m.raw("standings").distinct()
    parts = [
        dup(m.raw("countries"), blank_to_null("code"), "countries_code"),
        dup(m.raw("countries"), blank_to_null("name"), "countries_name"),
        dup(m.raw("cities"), F.col("geoname_id"), "cities_id"),
        dup(m.raw("airports"), blank_to_null("ident"), "airports_ident"),
        dup(m.raw("circuits"), F.lower(blank_to_null("circuit_id")), "circuits_ref"),
        dup(m.raw("constructors"), F.lower(blank_to_null("constructor_id")), "constructors_ref"),
        dup(m.raw("constructors"), blank_to_null("name"), "constructors_name"),
        dup(m.raw("drivers"), F.lower(blank_to_null("driver_id")), "drivers_ref"),
        dup(m.raw("races"), F.col("race_id"), "races_id"),
        dup(st, F.concat_ws("|", F.trim("kind"), F.col("season").cast("string"), F.col("round").cast("string"),
                            norm_key("entity_id")), "standings_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@query
def domain_violation_report(m) -> DataFrame:
    """Counts of values breaking required-field and length limits; rules without violations omitted."""
    def length_over(col, n):
        return F.count_if(F.char_length(blank_to_null(col)) > n)

    def required(col):
        return F.count_if(blank_to_null(col).isNull())

    aggs = [
        ("countries", [("countries_name_len", length_over("name", 150))]),
        ("cities", [("cities_name_len", length_over("name", 255)),
                    ("cities_ascii_name_len", length_over("ascii_name", 255))]),
        ("airports", [("airports_ident_len", length_over("ident", 20)),
                      ("airports_name_len", length_over("name", 255))]),
        ("circuits", [("circuits_ref_len", length_over("circuit_id", 100)),
                      ("circuits_name_len", length_over("name", 255))]),
        ("constructors", [("constructors_name_required", required("name")),
                          ("constructors_name_len", length_over("name", 255))]),
        ("drivers", [("drivers_given_required", required("given_name")),
                     ("drivers_family_required", required("family_name")),
                     ("drivers_given_len", length_over("given_name", 255)),
                     ("drivers_family_len", length_over("family_name", 255)),
                     ("drivers_ref_len", length_over("driver_id", 255))]),
        ("races", [("races_name_len", length_over("race_name", 255))]),
    ]
    row = None
    names = []
    for table, rules in aggs:
        a = m.raw(table).agg(*[expr.alias(name) for name, expr in rules])
        names += [n for n, _ in rules]
        row = a if row is None else row.crossJoin(a)
    stack = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    return (row.select(F.expr(f"stack({len(names)}, {stack}) as (rule, violations)"))
            .filter(F.col("violations") > 0))


# ---------------------------------------------------------------- broken names

@query
def mojibake_rows(m) -> DataFrame:
    """Circuits whose names hold the Unicode replacement character."""
    return (m.raw("circuits").filter(F.col("name").contains(REPLACEMENT_CHAR))
            .select(norm_key("circuit_id").alias("circuit_ref"), "name"))


def repair_names(circuits: DataFrame, fixes: DataFrame) -> DataFrame:
    """Circuit names with broken characters repaired.

    A hand-written fix (ref -> name) wins.  Otherwise each broken word is
    matched against the words of all intact circuit names: when exactly one
    intact word has the same letters around the broken ones, it replaces the
    broken word.  Candidates are found by an equi-join on the word's length and
    its longest run of intact letters at their position.
    """
    c = circuits.select(norm_key("circuit_id").alias("circuit_ref"), F.col("name").alias("name_before"))
    words = (c.filter(~F.col("name_before").contains(REPLACEMENT_CHAR))
             .select(F.explode(F.split("name_before", " ")).alias("w")).filter(F.col("w") != "").distinct())
    broken = (c.filter(F.col("name_before").contains(REPLACEMENT_CHAR))
              .select("circuit_ref", "name_before",
                      F.posexplode(F.split("name_before", " ")).alias("i", "bw")))
    runs = F.transform(F.split("bw", REPLACEMENT_CHAR), lambda r: F.struct(F.char_length(r).alias("size"), r.alias("run")))
    any_letter = F.replace(F.regexp_replace("bw", r"([\\%_])", r"\\$1"), F.lit(REPLACEMENT_CHAR), F.lit("_"))
    keys = (broken.filter(F.col("bw").contains(REPLACEMENT_CHAR))
            .select("circuit_ref", "i", "bw", any_letter.alias("pattern"), F.char_length("bw").alias("len"), F.array_max(runs).alias("r"))
            .select("circuit_ref", "i", "pattern", "len", F.expr("instr(bw, r.run)").alias("start"), "r.size", "r.run")
            .filter("size > 0"))
    places = keys.select("len", "start", "size").distinct()  # intact words are cut only where a broken one needs it
    vocab = (words.withColumn("len", F.char_length("w")).join(places, "len")
             .select("w", "len", "start", F.expr("substring(w, start, size)").alias("run")))
    cand = (keys.join(vocab, ["len", "start", "run"], "inner").filter(F.expr("w like pattern"))
            .groupBy("circuit_ref", "i").agg(F.countDistinct("w").alias("n"), F.min("w").alias("w"))
            .filter(F.col("n") == 1).select("circuit_ref", "i", "w"))
    rebuilt = (broken.join(cand, ["circuit_ref", "i"], "left")
               .groupBy("circuit_ref", "name_before")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", F.coalesce("w", "bw").alias("t")))),
                                             lambda x: x["t"]), " ").alias("guess")))
    out = (c.join(fixes.select(F.col("circuit_ref"), F.col("name").alias("fixed")), "circuit_ref", "left")
           .join(rebuilt.select("circuit_ref", "guess"), "circuit_ref", "left"))
    guess_ok = F.col("guess").isNotNull() & ~F.col("guess").contains(REPLACEMENT_CHAR)
    return out.select(
        "circuit_ref", "name_before",
        F.coalesce("fixed", F.when(guess_ok, F.col("guess")), "name_before").alias("name_after"),
        F.when(F.col("fixed").isNotNull(), "fix_map").when(guess_ok, "vocabulary")
        .when(F.col("name_before").contains(REPLACEMENT_CHAR), "unrepaired").alias("method"))


@query
def mojibake_repair(m, fixes: dict[str, str] | None = None) -> DataFrame:
    """Circuits whose names held broken characters, before and after repair.

    `fixes` gives the right name for circuit refs; by default CIRCUIT_NAME_FIXES.
    """
    fixes = CIRCUIT_NAME_FIXES if fixes is None else fixes
    table = m.spark.createDataFrame(list(fixes.items()), "circuit_ref string, name string")
    return repair_names(m.raw("circuits"), table).filter(F.col("method").isNotNull())
