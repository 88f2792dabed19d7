"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import hashlib
import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_shingles,
    tokenize,
)

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

# Expected output IDs per stage for the edge-case rows. In mixing, one copy of the very long text meets its source's quota.
EXPECTED_EDGE_CASE_IDS = {
    "toxicity": [doc_id for doc_id, _, _ in EDGE_CASE_ROWS],
    "exact_dedup": [*EDGE_CASE_DOCUMENTS.keys() - {2, 5}],
    "near_dedup": [*EDGE_CASE_DOCUMENTS.keys() - {5}],
    "mixing": [*EDGE_CASE_DOCUMENTS, *EDGE_CASE_DOCUMENTS.keys() - {2, 6}],
    "bpe": [doc_id for doc_id, _, _ in EDGE_CASE_ROWS],
}


@needs_tokenizer
def test_pipeline_end_to_end_on_sample_data(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).drop("token_ids").collect()
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    toxic_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{sample_dir}/labels.parquet")
        .filter("toxic = 1")
        .collect()
    }
    copy_counts = Counter(row.doc_id for row in rows)

    assert set(copy_counts.values()) == {1, 2} and len(copy_counts) > len(texts) / 2
    assert len(toxic_ids & copy_counts.keys()) < 0.15 * len(toxic_ids)
    assert len(
        {frozenset(make_shingles(texts[doc_id])) for doc_id in copy_counts}
    ) == len(copy_counts)
    for row in rows:
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
        assert row.n_tokens >= len(tokenize(texts[row.doc_id]))


@pytest.mark.parametrize(
    "name",
    [*list(EXPECTED_EDGE_CASE_IDS)[:-1], pytest.param("bpe", marks=needs_tokenizer)],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, odd_docs, no_docs, name
):
    assert list(dict(corpus_pipeline.STAGES)) == list(EXPECTED_EDGE_CASE_IDS)
    stage = dict(corpus_pipeline.STAGES)[name]
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(4, 0), (6, None)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = stage(spark, odd_docs, str(tmp_path))
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(EXPECTED_EDGE_CASE_IDS[name])
    if name != "bpe":
        assert result_df.columns == odd_docs.columns
        assert {row[column] for row in rows for column in CLASHING_COLUMNS} == {"extra"}
    assert stage(spark, no_docs, str(tmp_path)).collect() == []
