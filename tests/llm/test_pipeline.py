"""The pipeline's decisions take effect stage by stage, and clean documents survive."""

from __future__ import annotations

import corpus_pipeline
import pytest

from tests.llm.conftest import prose


@pytest.fixture()
def tables(spark, make_docs, scratch):
    leak = prose(400, 40)
    rows = [(i, prose(i, 120)) for i in range(40)]
    rows += [(100, rows[3][1]), (101, rows[3][1] + " and one more"), (102, "too short"), (103, None),
             (104, f"{prose(104, 60)} {leak} {prose(105, 60)}"),
             (105, f"{prose(106, 90)} é{rows[5][1][100:400]}é \ufffd {prose(107, 90)}")]
    docs = make_docs(rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, dict(rows)


def test_stages_keep_columns_and_clean_documents(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = [{102, 103}, {100, 101}, set(), {104}]
    ids = set(texts)
    for (_, stage), rejected in zip(corpus_pipeline.STAGES, gone, strict=False):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        ids -= rejected
        assert {r.doc_id for r in kept.collect()} == ids
        docs = kept
    left = {r.doc_id: r for r in docs.collect()}
    assert all(left[i].text == texts[i] for i in range(40))
    assert "\ufffd" in left[105].text and texts[5][100:400] not in left[105].text and left[105].n_chars == len(left[105].text)


def test_the_whole_run_ends_in_tokens(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(40), 105} and all(found[i].text == texts[i] for i in range(40))
    assert all(4 * r.n_tokens == len(r.token_ids) > 0 for r in found.values())


def test_odd_documents_pass_every_stage(spark, make_docs, odd_rows, scratch):
    rows = [*odd_rows, (None, prose(900, 50)), (None, None), (40, prose(901, 50)), (40, prose(901, 50))]
    docs = make_docs(rows).select("doc_id", "text", "lang", "source", "n_chars")
    items = spark.createDataFrame([(1, prose(400, 40)), (None, None)], "item_id long, text string")
    for name, frame in (("some", docs), ("none", docs.limit(0))):
        frame.write.parquet(f"{scratch}/{name}/documents.parquet")
        items.write.parquet(f"{scratch}/{name}/benchmark.parquet")
    found = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    texts = {doc_id: text for doc_id, text in rows if doc_id is not None}
    # Too short or repetitive ones and copies go; the very long text, both rows of one id and those without one stay.
    assert sorted((r.doc_id for r in found), key=str) == [-4, 40, 40, 5, None, None]
    assert all(r.text == texts[r.doc_id] for r in found if r.doc_id is not None)
    assert {r.text for r in found if r.doc_id is None} == {prose(900, 50), ""}
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
