"""Finding and masking secrets in texts.

Three kinds are found by their form: values assigned to a name such as
`password`, access key ids and long hexadecimal runs.  Further candidates in
base64 or hexadecimal are decoded, and reported only where their structure
confirms them: a DER-encoded private key whose nested lengths add up, an
OpenSSH key with its length-prefixed fields, or a signed token whose header
is JSON that names an algorithm.

Spans are counted in code points, the end exclusive.  Null and empty texts
have none; repeated rows are reported alike.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.frames import map_batches, read_table, text_function

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "der", "openssh", "jwt")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12

TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: DER sequences start with 0x30 (`M` in base64), OpenSSH keys with `openssh-key-v1`; lines may be broken.
ENCODED_START = re.compile(r"(?:M[C-I]|b3BlbnNzaC1rZXktdjE)(?=[A-Za-z0-9+/]{28})")
ENCODED = re.compile(r"[A-Za-z0-9+/]+(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
#: A sequence of any length that starts with a small version number.
DER_START = re.compile(rb"0(?:[\0-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\0-\3]", re.DOTALL)
ENCODED_HEX = re.compile(r"30[0-9A-Fa-f]{62,}")

SSH_MAGIC = b"openssh-key-v1\0"


def der_length(data: bytes, at: int) -> tuple[int, int] | None:
    """Start and end of the content of the DER value at `at`; null if it doesn't fit."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start:start + n]), start + n
    return (start, start + size) if start + size <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """A sequence that fills the data, starts with a small version number, and holds values whose lengths add up."""
    if not data or data[0] != 0x30 or (outer := der_length(data, 0)) is None or outer[1] != len(data):
        return False
    at, tags = outer[0], []
    while at < outer[1]:
        if (inner := der_length(data, at)) is None:
            return False
        if not tags and (data[at] != 0x02 or inner[1] - inner[0] != 1 or data[inner[0]] > 3):
            return False
        tags.append(data[at])
        at = inner[1]
    return len(tags) >= 3


def is_ssh_key(data: bytes) -> bool:
    """Cipher, key derivation and its options, each after its length, follow the magic string."""
    at = len(SSH_MAGIC)
    if not data.startswith(SSH_MAGIC):
        return False
    for _ in range(3):
        size = int.from_bytes(data[at:at + 4])
        if at + 4 + size > len(data) or len(data) < at + 4:
            return False
        at += 4 + size
    return 1 <= int.from_bytes(data[at:at + 4]) <= 16


def is_signed_token(candidate: str) -> bool:
    """The first part decodes to a JSON object with an algorithm, and the second to a JSON object."""
    try:
        head, body = (json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4))) for p in candidate.split(".")[:2])
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def encoded_keys(text: str) -> list[tuple[int, int, str]]:
    """Spans of private keys in base64, wherever in a run of its characters they start."""
    spans, end = [], 0
    for start in ENCODED_START.finditer(text):
        at = start.start()
        if at < end or start[0][0] == "M" and not DER_START.match(base64.b64decode(text[at:at + 12])):
            continue
        m = ENCODED.match(text, at)
        packed = re.sub(r"[\r\n=]", "", m[0])
        try:
            data = base64.b64decode(packed + "=" * (-len(packed) % 4))
        except binascii.Error:
            continue
        if kinds := [kind for kind, ok in (("der", is_der_key), ("openssh", is_ssh_key)) if ok(data)]:
            spans += [(at, m.end(), kind) for kind in kinds]
            end = m.end()
    return spans


def find(text: str | None) -> list[tuple[int, int, str]]:
    """All spans as (start, end, kind), by start and then by kind as listed in KINDS."""
    text = text or ""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    spans += [(m.start(), m.end(), "jwt") for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    spans += encoded_keys(text)
    for m in ENCODED_HEX.finditer(text):
        if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            spans.append((m.start(), m.end(), "der"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each run of overlapping spans replaced by the kind of its first one in brackets."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def listed(spans: list[tuple[int, int, str]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Counts and spans of every document; columns other than doc_id and text are left out."""
    def rows(batch: pa.RecordBatch) -> list:
        found = [find(t) for t in batch.column(1).to_pylist()]
        base = [[s for s in spans if s[2] in KINDS[:3]] for spans in found]
        counts = [[sum(s[2] == kind for s in spans) for spans in base] for kind in KINDS[:3]]
        digests = [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base]
        return [batch.column(0), *counts, digests, [listed(spans) for spans in found]]

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id bigint, n_assign bigint, n_access bigint, "
                       "n_hex bigint, base_sha256 string, spans string")


def masked(docs: DataFrame) -> DataFrame:
    """The documents with every secret masked; texts without one, null ones too, stay as they are."""
    mask_all = text_function(lambda texts: [mask(t, spans) if t and (spans := find(t)) else t for t in texts], "string")
    return docs.withColumn("text", mask_all("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan(read_table(spark, folder, "documents"))
