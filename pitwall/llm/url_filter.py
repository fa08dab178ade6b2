"""Judging URLs by host rules and, beyond them, by character language models.

The longest rule that fits a URL decides.  Other URLs are scored by two
smoothed variable-order Markov models over characters, one of accepted and
one of rejected URLs (those that rules decided): the difference of their
log-likelihoods, per character, is compared with a threshold calibrated on
the same URLs.  Counts come from all URLs that rules decide.  The alphabet is
folded to 40 symbols and contexts have at most two, so a model has no more
than 40 + 40^2 + 40^3 entries whatever the input.

A null URL, or one without `://`, has an empty host and path.  Without
examples of both kinds every score is 0 and the verdict is `allow`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import map_batches, read_table

SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789./-"
N = len(SYMBOLS) + 1  # the last symbol stands for every other character
ORDER = 3
#: Scores per character lie in this range, cut into so many bins for calibration.
SPAN, BINS = 8.0, 4096


@dataclass(frozen=True)
class Rule:
    """`verdict` for URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty when it has no `://`."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Name and verdict of the longest rule that fits; null if none does."""
    fitting = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def symbols(text: str) -> np.ndarray:
    """Symbol numbers of the lower-cased text, between two boundary marks."""
    table = np.full(128, N - 1)
    table[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
    codes = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le"), np.uint32)
    return table[np.minimum(codes, 127)]


def grams(text: str, order: int) -> np.ndarray:
    """Numbers of the n-grams that end at each character after the leading marks."""
    s = symbols(text)
    out = np.zeros(len(s) - 2, np.int64)
    for back in range(order - 1, -1, -1):
        out = out * N + s[2 - back:len(s) - back]
    return out


def gram_counts(judged: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the allowed and the blocked URLs, summed per batch before the shuffle."""
    def count(batch: pa.RecordBatch) -> list:
        keys, counts = [], []
        for verdict in ("allow", "block"):
            urls = [u for u, v in zip(*(c.to_pylist() for c in batch.columns), strict=True) if v == verdict]
            for order in range(1, ORDER + 1):
                found = np.concatenate([grams(u, order) for u in urls]) if urls else np.zeros(0, np.int64)
                gram, n = np.unique(found, return_counts=True)
                keys.append((gram * 4 + order) * 2 + (verdict == "block"))
                counts.append(n)
        return [pa.array(np.concatenate(keys)), pa.array(np.concatenate(counts))]

    return map_batches(judged, count, "gram bigint, n bigint", rows=10_000).groupBy("gram").agg(F.sum("n").alias("n"))


def fit(counts: list[tuple[int, int]]) -> np.ndarray:
    """Log-likelihood ratio (block less allow) of each character after two others, with Witten-Bell smoothing."""
    models = []
    for kind in (0, 1):
        lower = np.full(N, 1 / N)
        for order in range(1, ORDER + 1):
            seen = np.zeros(N ** order)
            for gram, n in counts:
                if gram % 2 == kind and gram // 2 % 4 == order:
                    seen[gram // 8] = n
            seen = seen.reshape(-1, N)
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            below = np.tile(lower.reshape(-1, N), (max(1, len(seen) // max(1, lower.size // N)), 1))
            lower = (seen + np.maximum(kinds, 1) * below) / (total + np.maximum(kinds, 1))
        models.append(lower.ravel())
    return np.log(models[1] / models[0])


def score(df: DataFrame, ratio: np.ndarray, url: str, keep: list[str]) -> DataFrame:
    """`keep` and the `score` of each URL: positive where it looks rejected; empty ones score 0."""
    def rows(batch: pa.RecordBatch) -> list:
        scores = [float(ratio[grams(u or "", ORDER)].mean()) for u in batch.column(0).to_pylist()]
        return [*batch.columns[1:], pa.array(scores, pa.float64())]

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    return map_batches(df.select(F.col(url).alias("_scored"), *keep), rows, f"{schema}, score double")


def calibrated(scored: DataFrame) -> float:
    """The score that best separates the two kinds by balanced accuracy, from a histogram of all judged URLs."""
    at = F.floor((F.col("score") / SPAN + 1) / 2 * BINS)
    bins = (scored.groupBy(F.least(F.greatest(at, F.lit(0)), F.lit(BINS - 1)).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("a"), F.count_if(F.col("verdict") == "block").alias("b")))
    allow, block = np.zeros(BINS), np.zeros(BINS)
    for row in bins.collect():
        allow[row.bin], block[row.bin] = row.a, row.b
    right = np.cumsum(allow) / max(1, allow.sum()) + 1 - np.cumsum(block) / max(1, block.sum())
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float(((best[0] + best[-1]) / 2 + 1) / BINS * 2 - 1) * SPAN  # the middle of equally good cuts


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, fitting rule, score and verdict of every row; other columns are left out."""
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(key), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumn("fitting", rule).select(
        key, "url", "host", "path", F.col("fitting.name").alias("rule"), F.col("fitting.verdict").alias("verdict"))
    judged = parts.filter("verdict is not null").select("url", "verdict")
    counts = [tuple(r) for r in gram_counts(judged.filter("url is not null")).collect()]
    if {g % 2 for g, _ in counts} != {0, 1}:
        return parts.select(key, "host", "path", "rule", F.lit(0.0).alias("score"),
                            F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    ratio = fit(counts)
    limit = calibrated(score(judged, ratio, "url", ["verdict"]))
    scored = score(parts, ratio, "url", [key, "host", "path", "rule", "verdict"])
    guess = F.when(F.col("score") > limit, "block").otherwise("allow")
    return scored.select(key, "host", "path", "rule", "score", F.coalesce("verdict", guess).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read_table(spark, folder, "pages"))
