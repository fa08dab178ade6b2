"""Operations on documents against brute-force versions, on small rows with nulls, repeats, ties and long texts."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import byte_bpe, decontamination, fingerprint, secrets, toxicity

#: Made up: ordinary, empty, repeated and very long texts, and one that shares most words with another.
BASE = " ".join(f"w{i}" for i in range(60))
LONG = " ".join(f"n{i % 977}x{i % 31}" for i in range(30_000))
TEXTS = [None, "", " \n\t", "one", "One", "a b c d e", BASE, BASE + " extra", BASE.upper(), BASE.replace("w30", "zz"),
         " ".join(f"w{i}" for i in range(20)), LONG, LONG + " end", "é ü \U0001f600 don't  stop\x00", "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(6, BASE, "x", 1), (None, BASE, None, None), (None, "lone", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, n_words bigint").repartition(3)


def test_bpe_equals_the_public_tokenizer(docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    tokenizer = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = Counter((r.doc_id, tuple(tokenizer.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in byte_bpe.round_trip(docs, path).collect()) == texts
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in byte_bpe.decode(
        byte_bpe.encode(docs, path), path).collect()) == texts


def test_benchmark_hits_equal_brute_force(spark, docs):
    items = [(1, BASE[40:160]), (2, "ONE"), (2, "one"), (None, "b c d"), (3, None), (4, "--"), (5, LONG[:400]), (6, "lone wolf")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = low(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    want = Counter()
    for row in docs.collect():
        words, hit, met = low(row.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    met |= owners - {None}
        want[row.doc_id, len(words), len(hit), tuple(sorted(met))] += 1
    found = decontamination.with_hits(decontamination.search(docs, benchmark)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == want
    clean = decontamination.without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for (_, words, hit, _), n in want.items() if not (hit and 20 * hit >= words))
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_secrets_are_confirmed_by_their_structure(spark):
    part = lambda s: base64.urlsafe_b64encode(s.encode()).decode().rstrip("=")
    # Made up for the test: none of these is a real credential.
    token = f"{part('{"alg":"HS256"}')}.{part('{"sub":"nobody"}')}.c2ln"
    body = b"\x02\x01\x00" + b"\x04\x20" + bytes(32) + b"\x05\x00"
    der = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    text = f"é Password = 'abcdefghijkl' {token} AKIA{'A' * 14} {der} {'0f' * 8} {der[:-8]}AAAAAAAA eyJhbGci.x.y secret=short"
    kinds = [kind for _, _, kind in secrets.find(text)]
    assert kinds == ["assign", "jwt", "access", "der", "hex"]
    start, end, _ = secrets.find(text)[0]
    assert text[start:end] == "Password = 'abcdefghijkl"
    docs = spark.createDataFrame([(1, text, "k"), (2, None, None), (3, "", None)], "doc_id bigint, text string, spans string")
    masked = {r.doc_id: r.text for r in secrets.masked(docs).collect()}
    assert secrets.find(masked[1]) == [] and (masked[2], masked[3]) == (None, "")
    rows = {r.doc_id: r for r in secrets.scan(docs).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex, rows[2].spans) == (1, 1, 1, "")
    assert rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_short_private_keys_are_secrets():
    # Made up for the test: keys of zeros for the curve P-256, without their public part.
    curve = bytes.fromhex("06082a8648ce3d030107")
    sec1 = b"\x30\x31\x02\x01\x01\x04\x20" + bytes(32) + b"\xa0\x0a" + curve
    inner = b"\x30\x25\x02\x01\x01\x04\x20" + bytes(32)
    pkcs8 = b"\x30\x41\x02\x01\x00\x30\x13" + bytes.fromhex("06072a8648ce3d0201") + curve + b"\x04\x27" + inner
    for key, start in ((sec1, "MDEC"), (pkcs8, "MEEC")):
        encoded = base64.b64encode(key).decode()
        assert encoded.startswith(start)
        for before in ("key: ", "/HOME/"):  # the second one looks like the start of a key itself
            text = f"{before}{encoded} end"
            assert secrets.find(text) == [(len(before), len(before) + len(encoded), "der")]
            assert secrets.mask(text, secrets.find(text)) == f"{before}[der] end"


def test_toxicity_learns_terms_and_their_disguises(spark):
    # Made up: "grumzel" stands for an insult.
    rows = [(i, f"the {a}{i % 7} day {b} is fine word{i} and w{'x' * (i % 9)}ord grumzel{'s' if i % 2 else ''} here" if i % 4 == 0 else
             f"the {a}{i % 7} day {b} is fine word{i} grumpy here") for i in range(400)
            for a, b in [("abcdefgh"[i % 8] * 4, "ijklmnop"[i // 8 % 8] * 4)]]
    rows = [(i, t.replace("grumzel", "lmnopqrs"[i // 4 % 8] * 3 + " grumzel")) for i, t in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn(docs, labels)
    assert lexicon.score("what a GRUMZEL") > 0.3 and lexicon.score("what a gruмzel") > 0.3
    assert max(lexicon.score(t) for t in (None, "", "a grumpy day", "x" * 50_000)) < 0.3
    assert toxicity.without_toxic(docs, labels).count() == 300
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 400


def test_fingerprints_follow_shared_passages():
    a, b = LONG[:5000], LONG[60_000:65_000]
    assert fingerprint.likeness(fingerprint.fingerprint(a), fingerprint.fingerprint(a)) == 1
    assert 0.3 < fingerprint.likeness(fingerprint.fingerprint(a), fingerprint.fingerprint(a[:2500] + b[:2500])) < 0.7
    assert fingerprint.likeness(fingerprint.fingerprint(a), fingerprint.fingerprint("other " * 800)) < 0.05
    assert fingerprint.fingerprint("") == fingerprint.fingerprint("") != fingerprint.fingerprint("x")
    codes = np.frombuffer(a.encode("utf-32-le"), np.uint32)
    shifted = fingerprint.anchors(fingerprint.prefix_sums(codes[100:]))["hash"]
    assert np.isin(shifted, fingerprint.anchors(fingerprint.prefix_sums(codes))["hash"]).all()


def test_likeness_doesnt_depend_on_length():
    random = np.random.default_rng(4)
    text = "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz  "), 4000))
    of = fingerprint.fingerprint
    assert 0.4 < fingerprint.likeness(of(text[:999]), of(text[:2000])) < 0.6
    for size in (200, 1900, 2100, 4000):
        edited = "".join("#" if i % 45 == 0 else c for i, c in enumerate(text[:size]))
        assert fingerprint.likeness(of(text[:size]), of(edited)) > 0.6


def test_anchors_equal_brute_force():
    text = "the same words come again and again, the same words with other ends"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    sums, k, s = fingerprint.prefix_sums(codes), fingerprint.KMER, fingerprint.INNER
    one = lambda at: fingerprint.anchors(fingerprint.prefix_sums(codes[at:at + k]))  # a k-mer's choice depends on it alone
    chosen = [at for at in range(len(text) - k + 1) if len(one(at))]
    found = fingerprint.anchors(sums)
    assert np.cumsum(found["gap"]).tolist() == chosen and 0 < len(chosen) < len(text) // 2 and s < k
    assert found["hash"].tolist() == [int(one(at)["hash"][0]) for at in chosen]


def test_comparison_of_odd_texts(spark):
    rows = [(1, None, "", None, 0), (1, None, "", None, 0), (None, "é" * 50, None, "é" * 50, 1), (2, "a b", "a b", "c", 2)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, next_text string, fingerprint int")
    found = {r.doc_id: r for r in fingerprint.compare(texts).collect()}
    assert (found[1].near_edited, found[1].near_next, found[1].n_chars) == (1, 1, 0)
    assert (found[None].near_edited, found[None].near_next) == (0, 1) and (found[2].near_edited, found[2].near_next) == (1, 0)
    assert fingerprint.compare(texts).count() == 4 and fingerprint.compare(texts.limit(0)).count() == 0


def test_long_pieces_without_a_break_are_encoded_whole():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    tokenizer = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random = np.random.default_rng(6)
    runs = lambda size, count: " ".join("".join(map(chr, random.integers(0x4E00, 0x9FA5, size))) for _ in range(count))
    letters = " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 3000)) for _ in range(12))
    texts = [runs(30, 500), runs(1300, 2), letters]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in byte_bpe.codec(path).encode(texts)] == [
        tokenizer.encode_ordinary(t) for t in texts]


def test_encoding_keeps_no_long_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    tool, texts = byte_bpe.Codec(path), [f"short {'long' * 50}{'x' * i}" for i in range(20)]  # made up
    ids = byte_bpe.as_lists(tool.encode(texts))
    assert max(map(len, tool.known)) <= byte_bpe.KEPT_LENGTH and "short" in tool.known
    assert [b.decode() for b in tool.decode(ids)] == texts
