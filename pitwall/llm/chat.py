"""Formatting conversations as token sequences with a loss mask.

Each text is encoded by itself and the template's marks are spliced in as
reserved ids beyond the vocabulary, so no text can ever produce a mark.  Where
the sequence is rendered as text, marks that occur inside a text are escaped by
a backslash after their first character, which reading back removes.  The loss
mask covers the texts of assistants: +1 where one starts, -1 where it ends,
and the running sum in between.

Turns follow each other by turn number, then role and text.  A null text or
role counts as empty, rows without conv_id form one conversation.  A
conversation may be longer than memory: it is handled in parts of whole turns.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Marks of the template; mark number i has id (size of the vocabulary) + i.
MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: What opens a turn of each role, and what closes any turn.  Other roles are written out between two `<s>`.
OPENING = {"user": "[INST]", "assistant": "[/INST]", "system": "<<SYS>>"}
CLOSING, NAMED = "</s>", "<s>"

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MARK = re.compile("|".join(rf"({re.escape(m[0])})(\\*)({re.escape(m[1:])})" for m in MARKS))


def escape(text: str) -> str:
    """The text with one more backslash inside everything that looks like a mark."""
    return _MARK.sub(lambda m: (g := [x for x in m.groups() if x is not None])[0] + "\\" + g[1] + g[2], text)


def unescape(text: str) -> str:
    """What `escape` was given."""
    return _MARK.sub(lambda m: (g := [x for x in m.groups() if x is not None])[0] + g[1][1:] + g[2], text)


@lru_cache(maxsize=2)
def encoding(rank_path: str):
    """The tokenizer of a rank file, made once per worker process."""
    import tiktoken

    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={m: len(ranks) + i for i, m in enumerate(MARKS)})


def assemble(turns: list[tuple[str, str]], rank_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of (role, text) turns."""
    tokenizer = encoding(rank_path)
    mark = {m: [tokenizer.encode_single_token(m)] for m in MARKS}
    segments, learnt = [], []
    for role, text in turns:
        head = [mark[OPENING[role]]] if role in OPENING else [
            mark[NAMED], tokenizer.encode_ordinary(escape(role)), mark[NAMED]]
        segments += [*head, tokenizer.encode_ordinary(escape(text)), mark[CLOSING]]
        learnt += [False] * len(head) + [role == "assistant", False]
    ends = np.array([0, *map(len, segments)]).cumsum()
    steps = np.zeros(ends[-1] + 1, np.int8)
    for i in np.flatnonzero(learnt):
        steps[ends[i]] += 1
        steps[ends[i + 1]] -= 1
    return np.concatenate([np.array(s, np.int32) for s in segments]), steps[:-1].cumsum().astype(bool)


def format_conversations(rows: DataFrame, rank_path: str) -> DataFrame:
    """Token `ids` and `loss` mask of every conversation, by `part`; a part holds whole turns, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = (), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                parts: list[tuple[int | None, int, list]] = []
                for conv, role, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True):
                    if not parts or (conv,) != last:
                        part = part + 1 if (conv,) == last else 0
                        last = (conv,)
                        parts.append((conv, part, []))
                    parts[-1][2].append((role or "", text or ""))
                made = [assemble(turns, rank_path) for _, _, turns in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[0] for p in parts], pa.int64()), pa.array([p[1] for p in parts], pa.int64()),
                     pa.array([m[0] for m in made], pa.list_(pa.int32())),
                     pa.array([m[1] for m in made], pa.list_(pa.bool_()))], names=["conv_id", "part", "ids", "loss"])

    ordered = (rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(run, "conv_id bigint, part bigint, ids array<int>, loss array<boolean>")


def read_part(ids: np.ndarray, loss: np.ndarray, rank_path: str) -> tuple[list[tuple[str, str]], list[str], int]:
    """Turns, texts under the loss mask, and length of the rendered text of one part."""
    tokenizer = encoding(rank_path)
    first = tokenizer.encode_single_token(MARKS[0])
    roles = {m: role for role, m in OPENING.items()}
    at = np.flatnonzero(ids >= first)
    rendered, turns, name = 0, [], None
    for start, end in zip(at, [*at[1:], len(ids)], strict=True):
        mark, text = MARKS[ids[start] - first], tokenizer.decode(ids[start + 1:end].tolist())
        rendered += len(mark) + len(text)
        if mark in roles:
            turns.append((roles[mark], unescape(text)))
        elif mark == NAMED and name is None:
            name = unescape(text)
        elif mark == NAMED:
            turns.append((name, unescape(text)))
            name = None
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss.astype(np.int8), [0]]))).reshape(-1, 2)
    return turns, [unescape(tokenizer.decode(ids[a:b].tolist())) for a, b in edges], rendered


def digests(formatted: DataFrame, rank_path: str) -> DataFrame:
    """Counts and digests of what the token sequences say, a row per conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def close() -> None:
            if current:
                conv, n, turns, chars, loss, rendered = current
                rows.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), rendered))

        for batch in batches:
            for i in range(batch.num_rows):
                conv = batch.column(0)[i].as_py()
                if current is None or current[0] != conv:
                    close()
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns, learnt, rendered = read_part(batch.column(2)[i].values.to_numpy(),
                                                    batch.column(3)[i].values.to_numpy(zero_copy_only=False), rank_path)
                current[1] += len(turns)
                for role, text in turns:
                    current[2].update(f"{role}\n{text}\n".encode())
                for text in learnt:
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += rendered
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)
                rows = []
        close()
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    ordered = formatted.select("conv_id", "part", "ids", "loss")
    return ordered.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                              "loss_sha256 string, formatted_chars bigint")


def conversation_digests(rows: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Format all conversations and return what reading the sequences back gives."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digests(format_conversations(rows, path), path)
