"""Test that sources reach their target sizes through deterministic replication and weighted sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthline.llm import jobs, mixing
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    tokenize,
)
from tests.support.plans import get_executed_nodes


def build_mix_plan(
    docs_df, weight_cycle=jobs.SOURCE_WEIGHTS, config=mixing.MixConfig()
):
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, weight_cycle), config
    )


def assert_near_targets(plan_df) -> None:
    stats_df = plan_df.groupBy("source", "target", "source_size").agg(
        F.sum("taken"), F.sum("size"), F.max("size")
    )
    for (
        _,
        target,
        source_size,
        sampled_size,
        total_size,
        max_doc_size,
    ) in stats_df.collect():
        assert (
            total_size == source_size and abs(sampled_size - target) <= max_doc_size / 2
        )


def test_redistributes_excess_from_capped_sources(spark):
    # Split 1,500 words by weights 3, 1, 2, 3. "B" hits its cap immediately; the null source only after redistribution.
    sizes = {"B": 50, "a": 400, "b": 270, None: 280}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    plan_df = build_mix_plan(
        make_documents_df(
            spark,
            [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)],
        )
    )
    targets = dict(plan_df.select("source", "target").distinct().collect())
    assert targets == pytest.approx({"B": 100, "a": 300, "b": 540, None: 560})
    assert_near_targets(plan_df)


def test_sampling_is_proportional_to_importance_and_deterministic(spark):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark, {doc_id: "word " * rng.choice([1, 3]) for doc_id in range(4_000)}
    )
    config = mixing.MixConfig(total=1.5, importance="size")
    plan_by_id = collect_by_id(build_mix_plan(docs_df, [1], config))
    # Sample half of all words with probability proportional to document size: 0.2 for one word and 0.6 for three.
    for size, rate in {1: 0.2, 3: 0.6}.items():
        copies = Counter(row.copies for row in plan_by_id.values() if row.size == size)
        assert copies.keys() == {1, 2} and copies[2] / copies.total() == pytest.approx(
            rate, abs=0.03
        )
    assert (
        collect_by_id(build_mix_plan(docs_df.repartition(5), [1], config)) == plan_by_id
    )


def test_excludes_sources_without_weights(spark):
    docs_df = make_documents_df(spark, [(1, "a b", "listed"), (2, "c d", "unlisted")])
    weights_df = spark.createDataFrame(
        [("listed", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    assert (
        mixing.mix_documents(docs_df, weights_df).collect()
        == [(1, "a b", "listed")] * 2
    )


def test_replicates_rows_as_planned_without_shuffle(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "word " * rng.randrange(9) or None, rng.choice([*"aabc", None]))
        for doc_id in range(600)
    ]
    docs_df = make_documents_df(spark, rows)
    mixed_df = mixing.mix_documents(
        docs_df, mixing.assign_cyclic_weights(docs_df, jobs.SOURCE_WEIGHTS)
    )
    plan_by_id = collect_by_id(build_mix_plan(docs_df))
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        {row: plan_by_id[row[0]].copies for row in rows}
    )
    assert not any(node.startswith("Exchange") for node in get_executed_nodes(mixed_df))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    plan_df = build_mix_plan(odd_docs)
    sizes = {doc_id: row.size for doc_id, row in collect_by_id(plan_df).items()}
    assert sizes == {
        doc_id: len(tokenize(text)) for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    }
    assert_near_targets(plan_df)
    assert build_mix_plan(no_docs).collect() == []


def test_job_meets_targets_on_sample_data(spark, sample_dir):
    plan_df = jobs.source_mix(spark, sample_dir)
    assert_near_targets(plan_df)
    rows = plan_df.collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )


def test_sample_matches_reference_pareto_sampling(spark):
    sizes = dict(enumerate(random.Random(3).choices(range(1, 60), k=300)))
    docs_df = make_documents_df(
        spark, {doc_id: "word " * size for doc_id, size in sizes.items()}
    )
    hashes = docs_df.selectExpr("doc_id", "xxhash64(doc_id, 0)").collect()
    draws = {doc_id: hash_value % 2**64 / 2**64 for doc_id, hash_value in hashes}
    word_budget, weighted_size = sum(sizes.values()) / 2, sum(
        size * math.log1p(size) for size in sizes.values()
    )

    def compute_pareto_rank(doc_id: int) -> float:
        inclusion_prob = word_budget * math.log1p(sizes[doc_id]) / weighted_size
        return (
            draws[doc_id]
            / (1 - draws[doc_id])
            / (inclusion_prob / (1 - inclusion_prob))
        )

    expected = {}
    for doc_id in sorted(sizes, key=compute_pareto_rank):
        expected[doc_id] = 1 + (sizes[doc_id] / 2 <= word_budget)
        word_budget -= sizes[doc_id]
    assert (
        dict(build_mix_plan(docs_df, [1]).select("doc_id", "copies").collect())
        == expected
    )
