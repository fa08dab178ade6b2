"""Files with quoted line breaks are cut into the same rows by many tasks as by Spark's reader in one."""

from __future__ import annotations

import random

import pytest

from pitwall.sources.records import CONTINUED, Quotes, WHOLE
from pitwall.sources.staged import read_free_text, read_staged, text_schema


def test_quotes_open_only_at_the_start_of_a_field():
    q = Quotes(",")
    closed = ['a,b', '5" pipe,b', '"a","b"', '"a""b",c', 'a,""', '""', '"a,b",c"d']
    opened = ['"a', 'a,"b', '"a""', '"a","b,c', '"']
    assert not any(q.open_after(line, False) for line in closed) and all(q.open_after(line, False) for line in opened)
    assert [q.open_after(line, True) for line in ('x', 'x""y', 'x"', 'x",b', 'x","y', '""",a')] == [True, True, False, False, True, False]
    assert list(q.records(['x', 'y",1', 'a,2'], True)) == [(CONTINUED, 'x\ny",1'), (WHOLE, 'a,2')]


@pytest.mark.parametrize("sep,end", [(",", "\n"), ("\t", "\r\n")])
def test_rows_equal_those_of_the_plain_reader(spark, tmp_path, sep, end):
    draw = random.Random(7)
    texts = ["plain", "", "two\nlines", "a\n\nb", 'say "hi"', sep, "ünï", '"\n"', "x" * 50]  # made up for the test
    quoted = lambda t: '"' + t.replace('"', '""').replace("\n", end) + '"' if t and (set(t) & {'"', "\n", sep} or draw.random() < .2) else t
    folder = tmp_path / "files"
    folder.mkdir()
    for file in range(2):
        rows = [sep.join(quoted(t) for t in (str(i), draw.choice(texts), draw.choice(texts), 'in"side')) for i in range(3000)]
        rows.insert(1500, sep.join(["long", quoted("line\n" * 2000), "", ""]))  # crosses several blocks
        (folder / f"{file}.csv").write_bytes(end.join(['a,"head\ner"'.replace(",", sep), *rows, ""]).encode())
    schema = text_schema("a", "b", "c", "d")
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 20
        got = read_free_text(spark, str(folder), schema, sep).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    want = read_staged(spark, str(folder), schema, sep).collect()
    # The plain reader changes some \r\n within fields, so long fields are compared with what was written.
    texts = lambda rows: sorted(repr(r).replace("\\r\\n", "\\n") for r in rows if r.a != "long")
    assert len(got) == len(want) == 6002 and texts(got) == texts(want)
    assert [r.b for r in got if r.a == "long"] == [f"line{end}" * 2000] * 2


def test_a_row_with_too_many_fields_is_an_error(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_free_text(spark, str(tmp_path / "bad.csv"), text_schema("a", "b")).collect()
