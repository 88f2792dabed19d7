"""Pure Python reference implementations of Merkle trees and periodic run detection."""

import hashlib
import re
from collections.abc import Iterable, Sequence

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: Sequence) -> str:
    return sha256(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_merkle_tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Build the full tree and return its root and each leaf's proof as (left, right) siblings per level."""
    level, proofs, span = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            group_start = node_index - node_index % arity
            proof.append(
                (
                    level[group_start:node_index],
                    level[node_index + 1 : group_start + arity],
                )
            )
        level, span = [
            sha256(level[i : i + arity]) for i in range(0, len(level), arity)
        ], span * arity
    return level[0], proofs


def build_reference_manifest(
    rows: Sequence[Sequence], arity: int = 8
) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each row's (ID, leaf, subroot, proof). Rows must follow `DOCUMENT_SCHEMA`."""
    subtrees = []
    for lang in sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    ):
        members = sorted(
            (row[0] is not None, row[0], hash_leaf(row))
            for row in rows
            if row[2] == lang
        )
        subtrees.append(
            (members, *build_merkle_tree([leaf for *_, leaf in members], arity))
        )
    root, subroot_proofs = build_merkle_tree(
        [subroot for _, subroot, _ in subtrees], arity
    )
    return root, [
        (doc_id, leaf, subroot, leaf_proof + subroot_proof)
        for (members, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(members, leaf_proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: Iterable[tuple]) -> str:
    for left, right in proof:
        node_hash = sha256([*left, node_hash, *right])
    return node_hash


def split_exact_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_brute_force(
    words: Sequence, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Find periodic runs by trying every period at every position, keeping each run's smallest period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(left == right for left, right in zip(words, words[period:]))
        for match in re.finditer(
            b"\1{%d,}" % (max(min_length, min_repeats * period) - period), match_mask
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
