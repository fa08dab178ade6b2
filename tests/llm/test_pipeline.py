"""The stages one after the other, on rows made up for the test: nulls, empty and repeated texts, extra columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from pitwall.llm import decontamination, secrets, toxicity

KIND = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, given int"
PROSE = [" ".join(f"plain{(7 * i + j * j) % 211}" for j in range(40)) for i in range(60)]
INSULTS = [f"{' '.join(f'w{i}{j}' for j in 'abcdefgh')} you blorgfaced snurk{'abcdefgh'[i % 8]} of a blorghead" for i in range(60)]
PASSAGE = " ".join(f"question{i}" for i in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    texts = [None, "", " ", *PROSE, *INSULTS, PASSAGE, f"{PROSE[0]} more", PROSE[1], "password = hunter2hunter2hunter2"]
    rows = [(i, t, "en", None, 1, "x", i) for i, t in enumerate(texts)] + [(3, PROSE[0], "en", "s", None, None, None),
                                                                         (None, "no id", None, None, None, None, None)]
    spark.createDataFrame(rows, KIND).repartition(4).write.parquet(f"{out}/documents.parquet")
    labels = [(i, 1, int(t in INSULTS)) for i, t in enumerate(texts) if t in PROSE[:50] + INSULTS[:50]] + [(None, None, None), (3, 1, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (None, "")], "item_id bigint, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_every_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        docs = corpus_pipeline.cut_lineage(after, name)
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    clean = {t for _, t in kept["toxicity"]}
    assert not clean & set(INSULTS) and clean >= {None, "", " ", *PROSE, PASSAGE, "no id"}
    single = [t for _, t in kept["ngram_jaccard_join"]]
    assert sum(t in (PROSE[0], f"{PROSE[0]} more") for t in single) == 2  # both rows of the kept document's id
    assert single.count(PROSE[1]) == 1 and single.count(None) == 1 and "no id" in single
    assert {t for _, t in kept["ngram_jaccard_join"]} - {t for _, t in kept["benchmark_decontamination"]} == {PASSAGE}
    assert ("password = hunter2hunter2hunter2" in single) and "[assign]" in {t for _, t in kept["secret_scans"]}
    done = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id or -1 for r in done) == sorted(i or -1 for i, _ in kept["secret_scans"])
    assert all(r.restored and r.n_tokens == len(r.ids) for r in done)


def test_filters_decide_like_the_reports(spark, folder):
    docs = corpus_pipeline.read_table(spark, folder, "documents").filter("doc_id is not null").dropDuplicates(["doc_id"])
    labels, benchmark = (corpus_pipeline.read_table(spark, folder, name) for name in ("labels", "benchmark"))
    ids = lambda rows: sorted(r.doc_id for r in rows.collect())
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    assert ids(toxicity.without_toxic(docs, labels)) == ids(scored.filter(scored.score < toxicity.LIMIT))
    found = decontamination.with_hits(decontamination.search(docs, benchmark))
    assert ids(decontamination.without_contaminated(docs, benchmark)) == ids(found.filter(~decontamination.is_contaminated()))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in secrets.masked(docs).collect():
        assert r.text == (secrets.mask(texts[r.doc_id], secrets.find(texts[r.doc_id])) if texts[r.doc_id] else texts[r.doc_id])
