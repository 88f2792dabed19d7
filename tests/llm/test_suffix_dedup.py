"""Tests for substring deduplication, checked against a brute-force scan of every position."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from hearthline.llm import hot_keys, jobs, suffix_dedup
from hearthline.llm.prefix_free import PrefixFreeParser
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    generate_words,
)


def deduplicate_brute_force(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if (window := text[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(window)
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results[doc_id] = (
            len(text),
            removed_mask.sum(),
            n_spans,
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def summarize_result(result_df) -> dict[int, tuple]:
    return {
        doc_id: (row.n_bytes, row.n_removed, len(row.spans), row.kept)
        for doc_id, row in collect_by_id(result_df).items()
    }


def test_removes_duplicate_substrings(spark):
    docs_df = make_documents_df(
        spark, {1: "abcdefXabcd", 2: "cdefab", 3: "aaaaaa", 4: "abc", 5: "abc"}
    )
    result = collect_by_id(
        suffix_dedup.remove_duplicate_substrings(
            docs_df, min_bytes=4, trigger_bytes=2, modulus=2
        )
    )
    deduplicated = {doc_id: row.kept for doc_id, row in result.items()}
    assert deduplicated == {1: b"abcdefX", 2: b"ab", 3: b"a", 4: b"abc", 5: b"abc"}
    assert result[1].spans == [(7, 11)]


@pytest.mark.parametrize(
    "length, trigger, modulus", [(12, 3, 4), (12, 12, 1), (14, 1, 1_000)]
)
def test_matches_brute_force_on_binary_alphabet_across_parser_settings(
    spark, configure, length, trigger, modulus
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(length + trigger)
    texts = {
        rng.randrange(10**6): "".join(rng.choices("a\0", k=rng.randrange(70)))
        for _ in range(90)
    }
    result_df = suffix_dedup.remove_duplicate_substrings(
        make_documents_df(spark, texts), length, trigger, modulus
    )
    assert summarize_result(result_df) == deduplicate_brute_force(texts, length)


def test_hot_key_salting_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "PROBE_EVERY", 1)
    monkeypatch.setattr(hot_keys, "MAX_ROWS_PER_KEY", 40)
    captured_hot_keys = []

    def find_hot_keys_spy(*args):
        captured_hot_keys.append(hot_keys.find_hot_keys(*args))
        return captured_hot_keys[0]

    monkeypatch.setattr(suffix_dedup, "find_hot_keys", find_hot_keys_spy)
    rng = random.Random(3)
    boilerplates = [generate_words(rng, 40), generate_words(rng, 16), ["again"] * 90]
    texts = {
        n: " ".join(
            [
                *generate_words(rng, 25),
                *rng.choice(boilerplates),
                *generate_words(rng, n % 30),
            ]
        )
        for n in range(240)
    }
    assert summarize_result(
        suffix_dedup.remove_duplicate_substrings(make_documents_df(spark, texts))
    ) == deduplicate_brute_force(texts, 100)
    assert len(captured_hot_keys[0]) > 0


def test_every_window_belongs_to_exactly_one_phrase():
    data = np.random.default_rng(4).integers(0, 4, 100_000).astype(np.uint8)
    offsets = np.array([0, 0, 99, 199, 40_000, 40_050, 100_000])
    phrases = PrefixFreeParser(100, 32, 64).parse(data, offsets)
    window_starts = [
        start + i
        for start, count in zip(phrases.start, phrases.count)
        for i in range(count)
    ]
    assert window_starts == [99, *range(199, 39_901), *range(40_050, 99_901)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert summarize_result(
        suffix_dedup.remove_duplicate_substrings(odd_docs)
    ) == deduplicate_brute_force(EDGE_CASE_DOCUMENTS, 100)
    assert suffix_dedup.remove_duplicate_substrings(no_docs).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: (doc_id, *counts, hashlib.sha256(deduplicated).hexdigest())
        for doc_id, (*counts, deduplicated) in deduplicate_brute_force(
            texts, 100
        ).items()
    }
    assert collect_by_id(jobs.repeated_bytes(spark, sample_dir)) == expected
