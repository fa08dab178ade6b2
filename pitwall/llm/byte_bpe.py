"""Byte-level BPE encoding and decoding with a rank file.

Texts are cut into pieces by the vocabulary's split pattern.  Each distinct
piece is contracted in DuckDB by a recursive query: its token-position rows
join the table of merges, and the leftmost pair of least rank is merged,
until no pair is left.  Decoding joins token positions with the vocabulary
and concatenates the bytes by an ordered aggregation.  Spark spreads the
texts; every task runs its own in-process DuckDB on one thread.

Null and empty texts have no tokens.  Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import map_batches, read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The classes of SPLIT_PATTERN among the code points below 256.
LATIN_CLASSES = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾", r"\s": "\t-\r \x85\xa0"}

#: Pieces a worker keeps encoded between batches, and their most characters; others are encoded again when they recur.
KEPT_PIECES, KEPT_LENGTH = 300_000, 32

#: From this many bytes on, equal pairs of a piece are merged together where order can't matter.
LONG_PIECE = 4096
#: The recursive query keeps every state of a piece, which grows with its squared length; pieces share a query up to this sum.
MOST_SQUARES = 2 ** 26

MERGE_SHORT = """
with recursive state as (
    select word, tokens from pieces
    union all
    select s.word, s.tokens[1:m.i - 1] || [m.merged] || s.tokens[m.i + 2:len(s.tokens)]
    from state s join (
        select word, min(rank * 1099511627776 + i) as least,
               (least >> 40)::int as merged, least & 1099511627775 as i
        from (select word, unnest(range(1, len(tokens))) as i, unnest(tokens[1:len(tokens) - 1]) as a,
                     unnest(tokens[2:len(tokens)]) as b from state) p
        join merges on pair = a::bigint * 16777216 + b
        group by word) m on s.word = m.word)
select word, arg_min(tokens, len(tokens)) as tokens from state group by word"""

#: One pass over positions: pairs of the least rank that don't overlap are merged; only the first if `alone`.
MERGE_LONG = """
with pairs as (
    select word, i, token, rank, alone, min(rank) over (partition by word) as least
    from (select word, i, token, token::bigint * 16777216 + lead(token) over (partition by word order by i) as pair
          from state) left join merges using (pair)),
runs as (
    select *, i - row_number() over (partition by word, rank is not distinct from least order by i) as run from pairs),
chosen as (
    select word, i, token, least,
           least is not null and rank is not distinct from least
           and (i - min(i) over (partition by word, run, rank is not distinct from least)) % 2 = 0
           and (not alone or i = min(i) filter (rank = least) over (partition by word)) as merged
    from runs),
kept as (
    select word, i, case when merged then least else token end as token,
           coalesce(lag(merged) over (partition by word order by i), false) as gone
    from chosen where least is not null)
select word, row_number() over (partition by word order by i) as i, token::int as token from kept where not gone"""

#: One thread probes the vocabulary in the order of the positions, so the pieces are aggregated in that order.
DECODE = """
select doc, string_agg(piece, '') as decoded
from (select doc, unnest(ids) as id from coded) join vocabulary using (id)
group by doc"""


class Codec:
    """The merge table and vocabulary of one rank file, in an in-process DuckDB."""

    def __init__(self, path: str):
        import duckdb
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.exact = regex.compile(SPLIT_PATTERN)
        latin = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{''.join(LATIN_CLASSES.values())}]")
        latin = latin.replace(r"\S", f"[^{LATIN_CLASSES[r'\s']}]")
        for name, members in LATIN_CLASSES.items():
            latin = latin.replace(name, f"[{members}]")
        self.latin = re.compile(latin)
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.execute("set disabled_optimizers = 'join_order,build_side_probe_side'")  # keeps the order of rows
        self._load_tables()

    def _load_tables(self) -> None:
        rows = [(a, b, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None]
        left, right, rank = (np.array(x, np.int64) for x in zip(*rows, strict=True))
        # A merge made in several places at once must not open a pair of lower rank.
        alone = np.zeros(int(rank.max()) + 1, bool)
        alone[left[left > rank]] = True
        alone[right[right > rank]] = True
        merges = pa.table({"pair": left * 16777216 + right, "rank": rank, "alone": alone[rank]})
        vocabulary = pa.table({"id": pa.array(self.ranks.values(), pa.int32()),
                               "piece": [t.decode("latin-1") for t in self.ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"create table {name} as select * from given")
            self.db.unregister("given")

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.exact.findall(text)
        return self.latin.findall(text)

    def contract(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [np.array([self.ranks[p]] if p in self.ranks else [], np.int32) for p in pieces]
        waiting = [i for i, p in enumerate(pieces) if p not in self.ranks and len(p) < LONG_PIECE]
        part = np.cumsum([len(pieces[i]) ** 2 for i in waiting]) // MOST_SQUARES
        for number in np.unique(part):
            short = [waiting[k] for k in np.flatnonzero(part == number)]
            sizes = np.array([0, *(len(pieces[i]) for i in short)], np.int32).cumsum(dtype=np.int32)
            tokens = self.single[np.frombuffer(b"".join(pieces[i] for i in short), np.uint8)]
            self.db.register("pieces", pa.table({"word": pa.array(short, pa.int32()),
                                                 "tokens": pa.ListArray.from_arrays(pa.array(sizes), pa.array(tokens))}))
            done = self.db.sql(MERGE_SHORT).to_arrow_table().combine_chunks()
            self.db.unregister("pieces")
            lists = done.column("tokens").chunk(0)
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            for k, word in enumerate(done.column("word").to_pylist()):
                out[word] = flat[ends[k]:ends[k + 1]]
        for i, piece in enumerate(pieces):
            if piece not in self.ranks and len(piece) >= LONG_PIECE:
                out[i] = self._contract_long(piece)
        return out

    def _contract_long(self, piece: bytes) -> np.ndarray:
        tokens = self.single[np.frombuffer(piece, np.uint8)]
        while True:
            state = pa.table({"word": np.zeros(len(tokens), np.int32), "i": np.arange(len(tokens)), "token": tokens})
            self.db.register("state", state)
            merged = self.db.sql(MERGE_LONG + " order by i").to_arrow_table().column("token").to_numpy()
            self.db.unregister("state")
            if not len(merged):
                return tokens
            tokens = merged

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as the bytes of 32-bit integers."""
        cut = [self.split(t or "") for t in texts]
        new = set().union(*cut)
        if len(self.known) + len(new - self.known.keys()) > KEPT_PIECES:
            self.known.clear()
        fresh = list(new - self.known.keys())
        for piece, ids in zip(fresh, self.contract([p.encode() for p in fresh]), strict=True):
            self.known[piece] = ids.tobytes()
        out = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in fresh:
            if len(piece) > KEPT_LENGTH:
                del self.known[piece]
        return out

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Bytes of each list of token ids."""
        self.db.register("coded", pa.table({"doc": np.arange(len(ids)), "ids": ids}))
        done = self.db.sql(DECODE).to_arrow_table()
        self.db.unregister("coded")
        out = [b""] * len(ids)
        for doc, text in zip(done.column("doc").to_pylist(), done.column("decoded").to_pylist(), strict=True):
            out[doc] = text.encode("latin-1")
        return out


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file, made once per worker process."""
    return Codec(path)


def as_lists(ids: list[bytes]) -> pa.ListArray:
    """The bytes of 32-bit integers as lists of them."""
    ends = np.array([0, *map(len, ids)], np.int64).cumsum() // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode(docs: DataFrame, rank_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The key and the token `ids` of every row; other columns are left out.

    `rank_path` is the rank file, at the same path on every executor.
    """
    def rows(batch: pa.RecordBatch) -> list:
        return [batch.column(0), as_lists(codec(rank_path).encode(batch.column(1).to_pylist()))]

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), rows, f"`{key}` {kind}, ids array<int>")


def decode(coded: DataFrame, rank_path: str, key: str = "doc_id") -> DataFrame:
    """The key, the `ids` and the `decoded` bytes of every row that `encode` made."""
    def rows(batch: pa.RecordBatch) -> list:
        return [batch.column(0), batch.column(1), codec(rank_path).decode(batch.column(1))]

    kind = coded.schema[key].dataType.simpleString()
    return map_batches(coded.select(key, "ids"), rows, f"`{key}` {kind}, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, token `ids`, the bytes `decoded` from them, and whether those are the text again.

    Both ways share one worker and its codec, which halves the memory of `encode` followed by `decode`.
    """
    def rows(batch: pa.RecordBatch) -> list:
        texts, tool = batch.column(1).to_pylist(), codec(rank_path)
        ids = as_lists(tool.encode(texts))
        decoded = tool.decode(ids)
        return [batch.column(0), ids, decoded, [a == (b or "").encode() for a, b in zip(decoded, texts, strict=True)]]

    return map_batches(docs.select("doc_id", "text"), rows,
                       "doc_id bigint, ids array<int>, decoded binary, restored boolean", rows=1000)


def default_rank_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, folder: str, rank_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = rank_path or default_rank_path()
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return round_trip(read_table(spark, folder, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
