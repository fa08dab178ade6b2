"""Records of delimited files whose quoted fields hold line breaks, found in parallel.

Whether a line break ends a record depends on all quotes before it, so Spark's
own reader takes such a file in one task.  Here the lines are written once, in
chunks, each with the answer to one question for both cases: if it begins
between records, or inside a quoted field, does it end inside one?  These answers
in order give the true beginning of every chunk.  Then each chunk is cut
into its records alone; only what crosses an edge is joined afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.lineage import cut_lineage

#: What a chunk holds of a record: all of it, what goes on from the chunk before, or what the next one goes on with.
WHOLE, CONTINUED, BEGUN = 0, 1, 2


class Quotes:
    """Where quoted fields end.  A quote opens a field only as its first character; two of them stand for one."""

    def __init__(self, sep: str):
        sep = re.escape(sep)
        rest = rf"[^{sep}]*+"
        inside = r'(?:[^"]|"")*+"'
        field = rf'(?:"{inside}{rest}|[^"{sep}]{rest}|)'
        self.complete = {False: re.compile(rf"{field}(?:{sep}{field})*+\Z"),
                         True: re.compile(rf"{inside}{rest}(?:{sep}{field})*+\Z")}

    def open_after(self, line: str, is_open: bool) -> bool:
        """Whether the line ends inside a quoted field."""
        return self.complete[is_open].match(line) is None if '"' in line else is_open

    def records(self, lines: list[str], is_open: bool) -> Iterator[tuple[int, str]]:
        """The records of a chunk, and its parts of those that cross its edges."""
        held, crosses = [], is_open
        for line in lines:
            held.append(line)
            is_open = self.open_after(line, is_open)
            if not is_open:
                yield (CONTINUED if crosses else WHOLE), "\n".join(held).removesuffix("\r")
                held, crosses = [], False
        if held:
            yield (CONTINUED if crosses else BEGUN), "\n".join(held)


def chunks(spark: SparkSession, path: str, quotes: Quotes) -> DataFrame:
    """The lines of all files in order of (file, start, no), some thousand in a row."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        no = 0
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for (file, start), group in groupby(rows, key=lambda row: row[:2]):
                lines = [line for _, _, line in group]
                ends = []
                for is_open in (False, True):
                    for line in lines:
                        is_open = quotes.open_after(line, is_open)
                    ends.append(is_open)
                no += 1
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "no": no, "lines": lines,
                                                   "if_closed": ends[0], "if_open": ends[1]}], schema)

    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("no", pa.int64()), ("lines", pa.list_(pa.string())),
                        ("if_closed", pa.bool_()), ("if_open", pa.bool_())])
    lines = spark.read.text(path, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", F.make_valid_utf8("value"))
    return cut_lineage(lines.mapInArrow(join, "file string, start long, no long, lines array<string>, "
                                              "if_closed boolean, if_open boolean"), "file-lines")


def beginnings(cut: DataFrame) -> DataFrame:
    """Whether each chunk begins inside a quoted field, and whether it is its file's first.

    A chunk keeps the state, turns it over or ends in the same one either way.  So
    the last chunk of the third kind decides, with the number of turns since.
    """
    order = Window.partitionBy("file").orderBy("start", "no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("if_closed") == F.col("if_open")
    turns = cut.select("file", "start", "no", "if_closed", same.alias("same")).withColumn(
        "turns", F.count_if(~F.col("same") & F.col("if_closed")).over(order))
    last = F.last(F.when(F.col("same"), F.struct("if_closed", "turns")), ignorenulls=True).over(before)
    since = F.coalesce(F.lag("turns").over(order), F.lit(0)) - F.coalesce(F.col("last.turns"), F.lit(0))
    return (turns.withColumn("last", last).select(
        "file", "start", "no", (F.coalesce(F.col("last.if_closed"), F.lit(False)) != (since % 2 == 1)).alias("is_open"),
        (F.row_number().over(order) == 1).alias("is_first")))


def read_records(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """One row `record` for each record of the file or files at `path`, without headers and empty lines.

    Line breaks within fields stay as they are.
    """
    quotes = Quotes(sep)
    cut = chunks(spark, path, quotes)
    begins = cut_lineage(beginnings(cut), "line-states")  # small: a row for some thousand lines

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(quotes.records(row["lines"], row["is_open"]))[int(header and row["is_first"]):]
                parts, records = zip(*found, strict=True) if found else ((), ())
                same = [pa.array([row[c]] * len(found), t) for c, t in (("file", pa.string()), ("start", pa.int64()), ("no", pa.int64()))]
                yield pa.RecordBatch.from_arrays([*same, pa.array(parts, pa.int32()), pa.array(records, pa.string())],
                                                 ["file", "start", "no", "part", "record"])

    found = cut_lineage(cut.select("file", "start", "no", "lines").join(begins, ["file", "start", "no"]).mapInArrow(
        split, "file string, start long, no long, part int, record string"), "file-records")
    order = Window.partitionBy("file").orderBy("start", "no", "part")
    crossing = found.filter(F.col("part") != WHOLE).withColumn("number", F.count_if(F.col("part") == BEGUN).over(order))
    parts = F.array_sort(F.collect_list(F.struct("start", "no", "part", "record")))
    joined = crossing.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
    return found.filter(F.col("part") == WHOLE).select("record").union(joined.select("record")).filter("record != ''")
