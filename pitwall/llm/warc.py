"""Writing pages to WARC archives and reading them back.

A Zstandard dictionary is built from a bounded sample of the pages and stored
in a skippable frame at the head of every archive; each record is a frame of
its own, compressed with it.  Of pages with equal payloads of some size, the
one with the largest id is written in full and the others refer to it.

Every task writes archives with names of their own and reports them; only
reported archives are read, so a repeated task leaves no double records.

A null html is an empty payload.  A page without id or url has no such
header.  Repeated rows of the largest id are all written in full.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.frames import read_table
from pitwall.operators.lineage import cut_lineage
from pitwall.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
DICTIONARY_BYTES = 64 * 1024
#: The dictionary is built from at most so many pages of at most so many bytes.
SAMPLE_PAGES, SAMPLE_BYTES = 400, 32 * 1024
SHORTEST_REVISIT = 1000
#: A new archive is begun after so many payload bytes.
ARCHIVE_BYTES = 256 * 1024 * 1024
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary of what a sample of the records has in common; empty if there is no text."""
    sample = (pages.select("html").filter(F.octet_length("html").between(1, SAMPLE_BYTES))
              .orderBy(F.xxhash64("html")).limit(SAMPLE_PAGES).collect())
    records = [HTTP_HEAD + row.html.encode() for row in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:  # too few or too short records to train on
        return b"".join(records)[-DICTIONARY_BYTES:]


def header(fields: dict[str, object]) -> bytes:
    """WARC header lines; fields without a value are left out and line breaks in values are escaped."""
    lines = [f"{k}: {str(v).replace('\r', '%0D').replace('\n', '%0A')}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page that has it."""
    name = lambda n: None if n is None else f"<urn:page:{n}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
              "WARC-Target-URI": url, "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": name(refers_to), "WARC-Payload-Length": len(payload),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return header(fields) + block + b"\r\n\r\n"


def read_archive(source: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    words = zstandard.ZstdCompressionDict(source.read(size)) if size else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(
        source, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            key, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[key] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block.partition(b"\r\n\r\n")[2]


def with_references(pages: DataFrame) -> DataFrame:
    """The pages with `refers_to`: the largest id with the same payload, where that is another page's."""
    hashed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    copies = (hashed.filter(F.octet_length("html") >= SHORTEST_REVISIT).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"))
    # Written first: a join of two plain scans can be split where many pages are equal.
    copies = cut_lineage(copies, "warc-copies")
    return hashed.join(copies, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives under `folder`, a URI that executors reach; returns path and records of each."""
    words = build_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        out, path, done, size = None, "", 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, done, size = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(path)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
                payload = (html or "").encode()
                out.write(packer.compress(record(page_id, url, payload, refers_to, date)))
                done, size = done + 1, size + len(payload)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [done]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [done]})

    spark = pages.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return cut_lineage(with_references(pages).mapInArrow(write, "path string, records bigint"), "warc-written")


def read_archives(written: DataFrame, folder: str) -> DataFrame:
    """A row per record of the archives; size and digest of responses are taken from the payload itself."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        number = lambda name: int(name.rpartition(":")[2].rstrip(">")) if name else None
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows = []
            with store.open_input_stream(path) as source:
                for fields, payload in read_archive(source):
                    if full := fields["WARC-Type"] == "response":
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    else:
                        size = int(fields["WARC-Payload-Length"])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((number(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), size, digest,
                                 "response" if full else "revisit", number(fields.get("WARC-Refers-To"))))
                    if len(rows) == 10_000:
                        yield as_batch(rows)
                        rows = []
            yield as_batch(rows)

    archives = max(1, written.count())
    return written.select("path").repartition(archives).mapInArrow(read, RECORDS)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = [f.split()[0] for f in RECORDS.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared work folder, and return what reading them gives."""
    target = work_dir(spark, "warc")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    return read_archives(write_archives(read_table(spark, folder, "pages"), target), target)
