"""Tests for the recall and precision of repeated passage detection."""

import logging
import random
from collections import defaultdict

import numpy as np
import pytest

from hearthline.llm import further_sources, hot_keys, jobs, passages
from hearthline.llm.compact_windows import find_cartesian_nodes
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
    make_shingles,
    tokenize,
)


def join_words(words_by_id: dict[int, list[str]]) -> dict[int, str]:
    return {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}


def find_repeated_words(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, word index) for every word in a repeated window, using brute force.

    A window is repeated if an earlier document has a similar passage with the same first and last shingles.
    """
    inverted_index = defaultdict(list)
    repeated = set()
    for doc_id in sorted(texts):
        words = tokenize(texts[doc_id])
        tokens = [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        for i in range(len(tokens) - 45):
            window, last_token = set(tokens[i : i + 46]), tokens[i + 45]
            spans = (
                source[start : start + 61]
                for source, start in inverted_index.get(tokens[i], ())
            )
            candidates = (
                set(span[: end + 1])
                for span in spans
                if last_token in span
                for end in find_token_positions(last_token, span)
            )
            if any(
                len(window & candidate) >= 0.75 * len(window | candidate)
                for candidate in candidates
            ):
                repeated.update((doc_id, word_index) for word_index in range(i, i + 50))
        for i, token in enumerate(tokens):
            inverted_index[token].append((tokens, i))
    return repeated


def find_token_positions(target: int, tokens: list[int]) -> list[int]:
    return [i for i, token in enumerate(tokens) if token == target]


def evaluate_passage_recall(spark, texts: dict[int, str]) -> float:
    return compute_recall(
        passages.find_repeated_passages(make_documents_df(spark, texts)), texts
    )


def compute_recall(matches_df, texts: dict[int, str]) -> float:
    removed = set()
    ground_truth = find_repeated_words(texts)
    for row in matches_df.collect():
        start, stop = (
            len(tokenize(texts[row.doc_id].encode()[:offset]))
            for offset in (row.start, row.stop)
        )
        removed.update((row.doc_id, word_index) for word_index in range(start, stop))
    return len(removed & ground_truth) / len(ground_truth)


def test_cartesian_nodes_give_min_hash_of_every_long_subsequence():
    hashes = np.random.default_rng(1).integers(0, 40, 150).astype(
        np.uint64
    ) << np.uint64(40)
    nodes = find_cartesian_nodes(
        hashes, np.array([0, 70, 75]), np.array([66, 71, 150]), 10
    ).T
    for low, high in ((0, 66), (75, 150)):
        for start in range(low, high):
            for stop in range(start + 10, high + 1):
                (root,) = [
                    root
                    for left, root, right in nodes
                    if left <= start <= root < stop <= right
                ]
                assert hashes[root] == hashes[start:stop].min()


def test_removes_only_copied_words(spark):
    rng = random.Random(2)
    long_passage = generate_words(rng, 50)
    short_passage = generate_words(rng, 49)
    repeated_block = generate_words(rng, 70)
    prefix = generate_words(rng, 90)
    suffix = generate_words(rng, 90)
    texts = {
        1: [
            *generate_words(rng, 70),
            *long_passage,
            *generate_words(rng, 70),
            *short_passage,
        ],
        2: [
            *prefix,
            *(word.replace("a", "A") + "\n" for word in long_passage),
            *suffix,
        ],
        3: [*generate_words(rng, 70), *short_passage, *generate_words(rng, 70)],
        4: [*repeated_block, *repeated_block],
        5: ["word"] * 400,
        6: ["word"] * 300,
    }
    result = collect_by_id(
        passages.remove_passages(make_documents_df(spark, join_words(texts)))
    )
    assert {doc_id: row.text.split() for doc_id, row in result.items()} == texts | {
        2: [*prefix, *suffix],
        6: [],
    }


def test_removes_passage_at_large_offset_in_long_documents(spark):
    rng = random.Random(6)
    passage = generate_words(rng, 3_000)
    prefix = generate_words(rng, 22_000)
    suffix = generate_words(rng, 10)
    texts = {
        1: [*generate_words(rng, 10_000), *passage],
        2: [*prefix, *passage, *suffix],
    }
    result = collect_by_id(
        passages.remove_passages(make_documents_df(spark, join_words(texts)))
    )
    assert {doc_id: row.text.split() for doc_id, row in result.items()} == texts | {
        2: [*prefix, *suffix]
    }


def test_matches_edited_passages_to_their_source(spark):
    rng = random.Random(3)
    texts = {}
    for source_id in range(40):
        passage = generate_words(rng, 200)
        # Replace every 45th word so that no 50-word window matches exactly.
        edited_copy = [
            word if i % 45 != 44 else "changed" for i, word in enumerate(passage)
        ]
        texts[source_id] = [
            *generate_words(rng, 60),
            *passage,
            *generate_words(rng, 60),
        ]
        texts[100 + source_id] = [
            *generate_words(rng, 60),
            *edited_copy,
            *generate_words(rng, 60),
        ]
    texts = join_words(texts)
    matches = passages.find_repeated_passages(make_documents_df(spark, texts)).collect()
    assert {(row.doc_id, row.source_id) for row in matches} == {
        (100 + source_id, source_id) for source_id in range(40)
    }
    assert (
        sum(
            len(tokenize(texts[row.doc_id].encode()[row.start : row.stop]))
            for row in matches
        )
        > 0.98 * 200 * 40
    )
    for row in matches:
        shingles = make_shingles(texts[row.doc_id].encode()[row.start : row.stop])
        assert len(shingles) >= 46 and len(
            shingles & make_shingles(texts[row.source_id])
        ) >= 0.75 * len(shingles)


def test_removes_exact_copy_despite_earlier_fragments(spark):
    rng = random.Random(4)
    passage = generate_words(rng, 60)
    suffix = generate_words(rng, 30)
    texts = {
        i: [*generate_words(rng, 40), *passage[i : i + 12], *generate_words(rng, 40)]
        for i in range(49)
    }
    texts |= {98: [*generate_words(rng, 30), *passage], 99: [*passage, *suffix]}
    result = collect_by_id(
        passages.remove_passages(make_documents_df(spark, join_words(texts)))
    )
    assert {doc_id: row.text.split() for doc_id, row in result.items()} == texts | {
        99: suffix
    }


@pytest.mark.parametrize("quoted, step", [(35, 25), (12, 4)])
def test_finds_edited_copy_despite_earlier_fragments(spark, quoted, step):
    # Synthetic documents in ID order: fragments of a passage, the full passage, and a copy with its middle word changed.
    rng = random.Random(7)
    fragments, texts, expected = {}, {}, set()
    for base_id in range(0, 10_000, 100):
        passage = generate_words(rng, 60)
        edited_copy = [*passage[:30], "changed", *passage[31:]]
        for start in range(0, 61 - quoted, step):
            fragments[base_id + start] = [
                *generate_words(rng, 40),
                *passage[start : start + quoted],
                *generate_words(rng, 40),
            ]
        for doc_id, words in ((base_id + 98, passage), (base_id + 99, edited_copy)):
            texts[doc_id] = [
                *generate_words(rng, rng.choice([0, 70])),
                *words,
                *generate_words(rng, rng.choice([0, 70])),
            ]
        source_shingles, copy_shingles = (
            make_shingles(" ".join(words)) for words in (passage, edited_copy)
        )
        assert len(source_shingles & copy_shingles) >= 0.75 * len(
            source_shingles | copy_shingles
        )
        expected.add((base_id + 99, base_id + 98))

    def find_matching_pairs(corpus: dict[int, list[str]]) -> set[tuple[int, int]]:
        matches = passages.find_repeated_passages(
            make_documents_df(spark, join_words(corpus))
        ).collect()
        for row in matches:
            shingles = make_shingles(
                " ".join(corpus[row.doc_id]).encode()[row.start : row.stop]
            )
            assert (
                len(shingles) >= 46
                and len(shingles - make_shingles(" ".join(corpus[row.source_id]))) == 5
            )
        return {(row.doc_id, row.source_id) for row in matches}

    pairs_with_fragments = find_matching_pairs(fragments | texts)
    assert len(pairs_with_fragments) >= 0.97 * len(expected)
    assert find_matching_pairs(texts) <= pairs_with_fragments <= expected


def test_periodic_sequence_does_not_match_short_source_with_scattered_tokens():
    periodic_tokens = np.arange(60, dtype=np.uint64) % 2
    source = np.array([0, 7, 8, 9, 1], np.uint64)
    assert (
        list(
            passages._find_similar_parts(
                periodic_tokens, source, passages.PassageSearchConfig()
            )
        )
        == []
    )


def test_hot_key_salting_does_not_change_result(spark, monkeypatch):
    rng = random.Random(5)
    boilerplate = generate_words(rng, 150)
    docs_df = make_documents_df(
        spark,
        join_words(
            {
                n: [
                    *generate_words(rng, 30),
                    *apply_random_edits(rng, boilerplate, n % 2),
                ]
                for n in range(100)
            }
        ),
    )
    baseline = collect_by_id(passages.remove_passages(docs_df))
    assert [doc_id for doc_id, row in baseline.items() if not row.n_removed] == [0]
    monkeypatch.setattr(hot_keys, "PROBE_EVERY", 1)
    monkeypatch.setattr(hot_keys, "MAX_ROWS_PER_KEY", 40)
    assert collect_by_id(passages.remove_passages(docs_df)) == baseline


def test_comparisons_scale_linearly_with_near_duplicate_cluster_size(
    spark, caplog, record_property
):
    caplog.set_level(logging.INFO, further_sources.log.name)
    comparisons_per_copy = []
    for n_copies in (150, 300, 600):
        rng = random.Random(8)
        template = generate_words(rng, 200)
        caplog.clear()
        texts = join_words(
            {doc_id: apply_random_edits(rng, template, 8) for doc_id in range(n_copies)}
        )
        matches_df = passages.find_repeated_passages(make_documents_df(spark, texts))
        assert n_copies > 150 or compute_recall(matches_df, texts) >= 0.95
        comparisons_per_copy.append(
            sum(
                record.args[1]
                for record in caplog.records
                if "comparisons" in record.msg
            )
            / n_copies
        )
    record_property("comparisons per copy", comparisons_per_copy)
    # An all-pairs search would need 75, 150 and 300 comparisons per copy.
    assert (
        0 < max(comparisons_per_copy) < 12
        and comparisons_per_copy[-1] < 1.5 * comparisons_per_copy[0]
    )


def test_recall_on_cluster_with_recurring_edits_across_many_tiles(
    spark, monkeypatch, record_property
):
    monkeypatch.setattr(further_sources, "TILE_BYTES", 20_000)
    rng = random.Random(9)
    template = generate_words(rng, 90)
    texts = {
        n: [rng.choice("abc") if rng.random() < 0.05 else word for word in template]
        for n in range(400)
    }
    record_property(
        "recall", recall := evaluate_passage_recall(spark, join_words(texts))
    )
    assert recall >= 0.9


def test_recall_on_heavily_edited_pairs(spark, record_property):
    rng = random.Random(10)
    templates = [generate_words(rng, 200) for _ in range(100)]
    texts = {
        doc_id: apply_random_edits(rng, templates[doc_id // 2], 5)
        for doc_id in range(200)
    }
    record_property(
        "recall", recall := evaluate_passage_recall(spark, join_words(texts))
    )
    assert recall >= 0.95


def test_recall_on_sample_data(spark, sample_dir, record_property):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    record_property("recall", recall := evaluate_passage_recall(spark, texts))
    assert recall >= 0.98


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    cleaned_texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(passages.remove_passages(odd_docs)).items()
    }
    assert cleaned_texts == {
        doc_id: text or "" for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    } | {5: ""}
    assert passages.remove_passages(no_docs).collect() == []


def test_job_removes_all_exact_repeats_and_preserves_most_sample_text(
    spark, sample_dir
):
    report = collect_by_id(jobs.repeated_passages(spark, sample_dir))
    seen_windows, seen_shingles = set(), set()
    for doc in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        windows = set(map(hash, make_shingles(doc.text, 50)))
        shingles = make_shingles(doc.text)
        if len(tokenize(doc.text)) >= 50:
            assert (
                not windows
                & seen_windows
                & set(map(hash, make_shingles(report[doc.doc_id].text, 50)))
            )
            seen_windows |= windows
        assert not report[doc.doc_id].n_removed or shingles & seen_shingles
        seen_shingles |= shingles
    assert (
        0
        < sum(row.n_removed for row in report.values())
        < 0.25 * sum(row.n_bytes for row in report.values())
    )
