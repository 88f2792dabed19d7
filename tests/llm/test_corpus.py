"""Test document selection by ID (with and without broadcast), batch size limits and word hashing."""

from collections import Counter

import random

import pyarrow as pa
import pytest

from hearthline.llm import batches, corpus
from hearthline.llm.words import split_words
from tests.llm.texts import EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS, tokenize
from tests.support.plans import get_query_plan


@pytest.fixture(params=[True, False], ids=["broadcast", "shuffled"])
def ids_are_few(request, monkeypatch, configure) -> bool:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if not request.param:
        monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    return request.param


def test_filter_and_exclude_by_ids_are_complementary(spark, odd_docs, ids_are_few):
    ids_df = spark.createDataFrame([(4,), (4,), (6,), (None,), (99,)], "doc_id long")
    matched_df = corpus.filter_by_ids(odd_docs, ids_df)
    unmatched_df = corpus.exclude_by_ids(odd_docs, ids_df)
    expected = Counter([4, 4, 6])
    assert Counter(row.doc_id for row in matched_df.collect()) == expected
    assert (
        Counter(row.doc_id for row in unmatched_df.collect())
        == Counter(row[0] for row in EDGE_CASE_ROWS) - expected
    )
    for df in (matched_df, unmatched_df):
        assert df.columns == odd_docs.columns
        assert ("hashpartitioning" not in get_query_plan(df)) == ids_are_few


def test_deduplicate_keeps_one_document_per_id(odd_docs, ids_are_few):
    assert sorted(
        corpus.deduplicate_by_id(odd_docs).select("doc_id", "text").collect()
    ) == sorted(EDGE_CASE_DOCUMENTS.items())


def test_default_batch_size_limit_applies_unless_session_overrides_it(spark):
    def get_batch_sizes(input_batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in input_batches)

    for session_limit, expected in ((None, 2 * batches.SLICE_BYTES), ("1m", 2**20)):
        session = spark.newSession()
        if session_limit:
            session.conf.set(
                "spark.sql.execution.arrow.maxBytesPerBatch", session_limit
            )
        batches.limit_batch_size(session)
        df = session.range(0, 100, 1, 1).selectExpr("repeat('a', 100000)")
        assert max(
            df.mapInArrow(get_batch_sizes, "size long").collect()
        ).size == pytest.approx(expected, rel=0.1)


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aA\0é \n", [30, 3, 2, 1, 3, 1], k=rng.randrange(200)))
        for _ in range(2_000)
    ]
    hashes = split_words(pa.array(texts)).hashes.tolist()
    words = [word for text in texts for word in tokenize(text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
