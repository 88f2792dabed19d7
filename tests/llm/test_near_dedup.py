"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from hearthline.llm import hamming, jobs, near_dedup
from hearthline.sources.folders import Scratch
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
    make_shingles,
)


def deduplicate_brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    shingles = {
        doc_id: set(map(hash, make_shingles(text))) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(filter(shingles.get, shingles), 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if 4 * min_size >= 3 * max_size and 7 * len(
            shingles[left_id] & shingles[right_id]
        ) >= 3 * (min_size + max_size):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


@pytest.fixture
def small_blocks(monkeypatch, configure):
    monkeypatch.setattr(hamming, "MAX_BLOCK_MEMBERS", 8)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})


@pytest.mark.parametrize(
    "index", [hamming.MultiIndex(3, 4, 1), hamming.MultiIndex(2, 6, 2)]
)
def test_index_finds_exactly_the_pairs_within_max_hamming_distance(
    spark, small_blocks, index
):
    rng = random.Random(1)
    signatures = {
        doc_id: rng.choices(range(2), k=index.length) for doc_id in range(130)
    }
    signatures_df = spark.createDataFrame(
        [*signatures.items()], "doc_id long, signature array<smallint>"
    )
    signatures_df = signatures_df.withColumns(
        {"weight": lit(1), "group": col("doc_id")}
    )
    with Scratch(spark, "test") as scratch:
        bucket_members = hamming.find_shared_buckets(signatures_df, index, scratch)
        rows = hamming.find_hub_candidates(
            signatures_df, bucket_members, index
        ).collect()
        rows += hamming.find_remaining_candidates(
            signatures_df, bucket_members, index, scratch
        ).collect()
    assert {
        frozenset((row.doc_id, partner)) for row in rows for partner in row.partners
    } == {
        frozenset(pair)
        for pair in combinations(signatures, 2)
        if sum(a != b for a, b in zip(*map(signatures.get, pair))) <= index.max_distance
    }
    assert {(row.cell, partner) for row in rows for partner in row.partners} <= {
        (row.cell, row.doc_id) for row in rows
    }


def test_handles_dense_clusters_transitive_chains_and_boilerplate(spark, small_blocks):
    rng = random.Random(2)
    base_words, boilerplate, chain_words = (
        generate_words(rng, 150),
        generate_words(rng, 100),
        generate_words(rng, 100),
    )
    texts = [apply_random_edits(rng, base_words, rng.randint(1, 6)) for _ in range(120)]
    texts += [
        [*boilerplate, *generate_words(rng, rng.randint(10, 60))] for _ in range(60)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(40)]
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    assert collect_by_id(
        near_dedup.find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == deduplicate_brute_force(texts)


def test_threshold_is_inclusive_and_short_texts_require_full_match(spark):
    texts = {
        1: "a b c d e f g",
        2: "A b\tc d e f g h",
        3: "q r s t u v",
        4: "q r s t u v w",
    }
    texts |= {5: "É x", 6: "É X", 7: "é x"}
    groups = dict(
        near_dedup.find_near_duplicate_groups(make_documents_df(spark, texts))
        .select("doc_id", "component_id")
        .collect()
    )
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_by_id(
        near_dedup.find_near_duplicate_groups(odd_docs)
    ) == deduplicate_brute_force(EDGE_CASE_DOCUMENTS)
    assert near_dedup.find_near_duplicate_groups(no_docs).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(
        jobs.near_copies(spark, sample_dir)
    ) == deduplicate_brute_force(texts)
