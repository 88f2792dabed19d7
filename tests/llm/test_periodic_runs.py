"""Tests for periodic run detection via Lyndon roots, checked against a brute-force search over all periods."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from hearthline.llm.lyndon import compute_lyndon_groups, find_runs
from hearthline.llm.periodic_runs import most_repeated_run, find_periodic_runs
from tests.llm.plain import find_runs_brute_force, collapse_runs, split_exact_words
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_words,
)
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_query_plan


def make_repetitive_sequence(rng: random.Random, depth: int) -> list[int]:
    """Recursively repeat blocks over a small alphabet to produce nested and overlapping runs."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    block = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in make_repetitive_sequence(rng, depth - 1)
    ]
    return (block * 5)[: rng.randint(len(block), 4 * len(block) + 1)]


def test_grouping_finds_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        text = make_repetitive_sequence(rng, rng.randrange(4))[:60]
        lengths, groups = compute_lyndon_groups(np.array(text))
        ends = [
            next(
                end
                for end in range(start + 1, len(text) + 1)
                if text[end:] < text[start:]
            )
            for start in range(len(text))
        ]
        assert (np.arange(len(text)) + lengths).tolist() == ends
        words = [tuple(text[start:end]) for start, end in enumerate(ends)]
        assert len(set(words)) == len(set(groups)) == len(set(zip(words, groups)))


@pytest.mark.parametrize(
    ("min_length", "min_repeats"), [(2, 2), (5, 3), (24, 3), (1, 5)]
)
def test_finds_each_run_exactly_once(min_length, min_repeats):
    rng = random.Random(2)
    for _ in range(400):
        text = [-1, *make_repetitive_sequence(rng, rng.randrange(5))[:400], -2]
        runs = find_runs(np.array(text), min_length, min_repeats)
        assert list(zip(*runs.tolist())) == find_runs_brute_force(
            text, min_length, min_repeats
        )


def test_runs_do_not_cross_document_boundaries(spark):
    rng = random.Random(3)
    word_sequences = (
        map(
            ["la", "La", "l\xa0é"].__getitem__,
            make_repetitive_sequence(rng, rng.randrange(5))[:500],
        )
        for _ in range(200)
    )
    texts = dict(
        enumerate(
            "".join(rng.choice([" ", "\n\t", "\x0b"]) + word for word in words)
            for words in word_sequences
        )
    )
    texts |= {200: "x " * 23, 201: "x " * 23, 202: "x " * 24, 203: "x\x1cy " * 30}
    runs_df = find_periodic_runs(make_documents_df(spark, texts))
    for doc_id, row in collect_by_id(runs_df).items():
        words = split_exact_words(texts[doc_id])
        assert row[1:] == (
            len(words),
            find_runs_brute_force(words),
            collapse_runs(words, find_runs_brute_force(words)),
        )
    assert "Exchange" not in get_query_plan(runs_df)


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = {
        1: "a b " * 12 + "c d e " * 12 + "f g h " * 11,
        2: "a b " * 12 + "c d e " * 12 + "c",
        3: "a b",
    }
    most_repeated_df = find_periodic_runs(make_documents_df(spark, texts)).select(
        "doc_id", most_repeated_run(col("runs"))
    )
    assert dict(most_repeated_df.collect()) == {1: (0, 24, 2), 2: (24, 37, 3), 3: None}


def test_finds_and_collapses_very_long_runs(spark):
    rng = random.Random(4)
    prefix = generate_words(rng, 50_000)
    repeated_block = generate_words(rng, 40_000)
    result = collect_by_id(
        find_periodic_runs(
            make_documents_df(
                spark, {1: " ".join(prefix + repeated_block * 3), 2: "ha " * 200_000}
            )
        )
    )
    assert result[1][2:] == (
        [(50_000, 120_000, 40_000)],
        " ".join(prefix + repeated_block),
    )
    assert result[2][2:] == ([(0, 200_000, 1)], "ha")


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, len(split_exact_words(text)), [], " ".join(split_exact_words(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(find_periodic_runs(odd_docs)) == collect_sorted_rows(
        expected
    )
    assert find_periodic_runs(odd_docs.filter("text IS NULL")).collect() == [
        (1, 0, [], "")
    ]
    assert find_periodic_runs(no_docs).collect() == []
