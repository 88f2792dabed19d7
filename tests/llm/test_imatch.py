"""Test that I-Match fingerprints depend on exactly the mid-frequency lexicon terms and tolerate edits."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from hearthline.llm import imatch, jobs
from hearthline.operators import skew
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    generate_words,
)
from tests.support.plans import get_query_plan


def group_ids_by_value(values_by_id: dict) -> set[frozenset]:
    groups = defaultdict(set)
    for key, value in values_by_id.items():
        groups[value].add(key)
    return set(map(frozenset, groups.values()))


def test_fingerprints_match_when_lexicon_terms_are_equal(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = dict(docs_df.select("doc_id", "text").collect())
    terms_by_id = {
        doc_id: set(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    doc_freqs = Counter(term for terms in terms_by_id.values() for term in terms)
    lexicon = {
        term
        for term, count in doc_freqs.items()
        if len(texts) ** 0.2 <= count <= len(texts) ** 0.8
    }
    assert imatch.build_lexicon(docs_df).count() == len(lexicon)

    result_df = jobs.document_fingerprints(spark, sample_dir)
    expected = {
        doc_id: frozenset(terms & lexicon) or texts[doc_id]
        for doc_id, terms in terms_by_id.items()
    }
    assert group_ids_by_value(dict(result_df.collect())) == group_ids_by_value(expected)
    assert not re.search("Python|Pandas|Arrow|RDD", get_query_plan(result_df))


def test_similarity_decreases_as_more_terms_are_replaced(spark):
    rng = random.Random(1)
    vocabulary = sorted(set(generate_words(rng, 6_000)))
    replacement_counts = [0, 1, 60, 120]
    texts = {}
    for family in range(100):
        words = rng.sample(vocabulary, 240)
        texts[10 * family + 9] = " ".join(["the", *words[:120]])
        for variant, count in enumerate(replacement_counts):
            texts[10 * family + variant] = ", ".join(
                ["THE", f"typo{family}x{variant}", *words[count : 120 + count][::-1]]
            )
    fingerprints_df = imatch.compute_fingerprints(
        make_documents_df(spark, texts)
    ).withColumn("family", expr("doc_id DIV 10"))
    originals_df = fingerprints_df.where("doc_id % 10 = 9").selectExpr(
        "family", "fingerprint AS original"
    )
    pairs_df = fingerprints_df.where("doc_id % 10 < 9").join(originals_df, "family")
    rows = pairs_df.withColumn(
        "likeness", imatch.likeness(col("fingerprint"), col("original"))
    ).collect()
    unchanged, one_replaced, half_replaced, all_replaced = (
        [row for row in rows if row.doc_id % 10 == variant] for variant in range(4)
    )

    assert all(
        row.fingerprint == row.original and row.likeness == 1 for row in unchanged
    )
    assert (
        min(row.likeness for row in one_replaced)
        > 0.7
        > max(row.likeness for row in half_replaced)
    )
    assert sum(row.likeness > 0 for row in half_replaced) >= 98 and all(
        row.likeness == 0 for row in all_replaced
    )
    broad_matches = [
        {*row.fingerprint.split(",")[1:5]} & {*row.original.split(",")[1:5]}
        for row in one_replaced
    ]
    # One term was removed and one added. Each of the four subsets excludes both with probability 1/9.
    assert sum(map(bool, broad_matches)) / len(broad_matches) == pytest.approx(
        1 - (8 / 9) ** 4, abs=0.12
    )


def test_handles_edge_cases_empty_input_and_lexicon_too_large_to_broadcast(
    odd_docs, no_docs, monkeypatch
):
    result = collect_by_id(imatch.compute_fingerprints(odd_docs))
    fingerprints = {doc_id: row.fingerprint for doc_id, row in result.items()}
    assert group_ids_by_value(fingerprints) == group_ids_by_value(
        {doc_id: text or "" for doc_id, text in EDGE_CASE_DOCUMENTS.items()}
    )
    assert imatch.compute_fingerprints(no_docs).collect() == []
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert collect_by_id(imatch.compute_fingerprints(odd_docs)) == result


def test_signatures_match_when_subset_terms_are_equal(spark):
    rng = random.Random(2)
    vocabulary = [f"term{i}" for i in range(40)]
    terms_by_id = {
        doc_id: rng.sample(vocabulary, rng.randint(1, 6)) for doc_id in range(400)
    }
    hashed_df = spark.createDataFrame(zip(vocabulary), ["term"]).selectExpr(
        "*", "shiftrightunsigned(xxhash64(term), 1) h"
    )
    broad_subsets_expr = (
        "filter(sequence(1, 4), subset -> pmod(xxhash64(h, subset - 1), 3) > 0)"
    )
    rows = hashed_df.selectExpr("*", broad_subsets_expr).collect()
    subsets = {
        term: [0, *broad_subsets, 5 + int(12 * (63 - math.log2(term_hash)))]
        for term, term_hash, broad_subsets in rows
    }
    expected = defaultdict(frozenset)
    for doc_id, terms in terms_by_id.items():
        for term in terms:
            for subset in subsets[term]:
                expected[doc_id, subset] |= {term}
    fingerprints = imatch.compute_fingerprints(
        make_documents_df(
            spark, {doc_id: " ".join(terms) for doc_id, terms in terms_by_id.items()}
        )
    ).collect()
    signatures = (
        (doc_id, *part.split(":"))
        for doc_id, fingerprint in fingerprints
        for part in fingerprint.split(",")
    )
    assert group_ids_by_value(
        {(doc_id, int(subset)): value for doc_id, subset, value in signatures}
    ) == group_ids_by_value(expected)
