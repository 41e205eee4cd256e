from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.rows import stage_to_storage
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents, apply_random_edits
from tests.llm.test_language_id import make_language_text

SCHEMA = "doc_id long, text string, lang string, source string, topic int"


def test_each_stage_processes_previous_stage_output(spark):
    texts = {
        doc_id: make_language_text(("ka", "zr")[doc_id % 2], 200, doc_id)
        for doc_id in range(60)
    }
    rows = [
        (
            doc_id,
            texts[doc_id],
            ("ka", "zr")[doc_id % 2],
            "web" if doc_id % 3 else None,
            7,
        )
        for doc_id in texts
    ]
    texts_to_drop = {
        100: None,
        101: "12 34 ?!",
        102: texts[0].replace(" ", "\n"),
        103: apply_random_edits(texts[1], 0, 2),
    }
    rows += [
        (doc_id, text, None, "web", 7) for doc_id, text in texts_to_drop.items()
    ] + [rows[5]]
    docs_df, ids_by_stage = documents(spark, rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, stage_to_storage(
            stage(spark, docs_df, "")
        )
        assert name == "pack" or docs_df.columns == input_columns
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert ids_by_stage["language_id"] == sorted([*texts, 5, 102, 103])
    assert ids_by_stage["exact_dedup"] == [*texts, 103]
    assert ids_by_stage["near_dedup"] == list(texts)
    assert (
        set(ids_by_stage["mix_sources"]) < set(texts)
        and 20 <= len(ids_by_stage["mix_sources"]) <= 40
    )
    assert set(ids_by_stage["pack"]) == set(ids_by_stage["mix_sources"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_adds_no_documents_for_edge_case_rows(spark, name, stage):
    rows = [
        (doc_id, text, "xx" if doc_id == 904 else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    result_df = stage(spark, documents(spark, rows, SCHEMA), "")
    input_ids = Counter((doc_id,) for doc_id, _ in EDGE_CASE_ROWS)
    assert (
        to_multiset(result_df.where("piece = 0"), "doc_id") == input_ids
        if name == "pack"
        else to_multiset(result_df, "doc_id") <= input_ids
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
