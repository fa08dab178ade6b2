"""Name repair and constraint reports on small frames built by the test.

The circuit names with replacement characters below are made up for the test.
"""

from __future__ import annotations

from pitwall.plans.model import Model
from pitwall.plans.quality import mojibake_repair, repair_names
from pitwall.sources.tables import FrameSource


def test_repair_names(spark):
    circuits = spark.createDataFrame(
        [("a1", "Ring Alpha"), ("b1", "Rin� Beta"), ("c1", "Circuit Gamma"), ("d1", "Cir�uit Delta"),
         ("e1", "X�"), ("galvez", "Aut�dromo G�lvez"), ("f1", "Park Cay"), ("g1", "Park Cey"),
         ("h1", "Park C�y")],
        "circuit_id string, name string")
    fixes = spark.createDataFrame([("galvez", "Autódromo Gálvez")], "circuit_ref string, name string")
    got = {r.circuit_ref: (r.name_after, r.method) for r in repair_names(circuits, fixes).collect()}
    assert got["b1"] == ("Ring Beta", "vocabulary")
    assert got["d1"] == ("Circuit Delta", "vocabulary")
    assert got["galvez"] == ("Autódromo Gálvez", "fix_map")
    assert got["e1"] == ("X�", "unrepaired")
    assert got["h1"] == ("Park C�y", "unrepaired")      # two intact words fit: ambiguous
    assert got["a1"] == ("Ring Alpha", None)


def test_words_with_several_broken_characters(spark):
    names = {"a": "Autodrom Nord", "b": "A\ufffdtodr\ufffdm S\ufffd\ufffd", "c": "\ufffd\ufffdrd", "d": "\ufffd\ufffd",
             "e": "100%_x a\\b", "f": "1\ufffd0%\ufffdx a\ufffdb", "g": "%\ufffdrd"}
    circuits = spark.createDataFrame(list(names.items()), "circuit_id string, name string")
    none = spark.createDataFrame([], "circuit_ref string, name string")
    got = {r.circuit_ref: (r.name_after, r.method) for r in repair_names(circuits, none).collect()}
    assert got["b"] == (names["b"], "unrepaired")       # its second word fits none
    assert got["c"] == ("Nord", "vocabulary")
    assert got["d"] == (names["d"], "unrepaired")       # nothing left to go by
    assert got["f"] == (names["e"], "vocabulary")
    assert got["g"] == (names["g"], "unrepaired")       # a percent sign stands for itself


def test_names_given_by_the_caller(spark):
    circuits = spark.createDataFrame([("A1 ", "R\ufffdng"), ("galvez", "G\ufffdlvez")], "circuit_id string, name string")
    rows = mojibake_repair.build(Model(spark, FrameSource({"circuits": circuits})), fixes={"a1": "Ring"}).collect()
    assert sorted((r.circuit_ref, r.name_after, r.method) for r in rows) == [
        ("a1", "Ring", "fix_map"), ("galvez", "G\ufffdlvez", "unrepaired")]
