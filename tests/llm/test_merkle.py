"""Test that a manifest storing only some levels matches the full tree's roots and proofs. All rows are synthetic."""

import random

import pytest

from hearthline.errors import InputError
from hearthline.llm.merkle import MerkleTreeConfig, build_manifest, read_manifest
from tests.llm.plain import (
    DOCUMENT_SCHEMA,
    compute_root_from_proof,
    hash_leaf,
    build_reference_manifest,
)
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def make_grouped_rows(group_sizes: dict[str | None, int]) -> list[tuple]:
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    random.Random(1).shuffle(langs)
    return [(7 * i - 50, "web", lang, i, f"Text {i} é") for i, lang in enumerate(langs)]


def normalize_proofs(proofs) -> list[tuple]:
    return sorted(
        ((*row[:3], [tuple(step) for step in row[3]]) for row in proofs), key=repr
    )


@pytest.mark.parametrize(("arity", "stride"), [(8, 3), (2, 4), (3, 2)])
def test_root_and_proofs_match_full_tree(spark, configure, arity, stride):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_sizes = {
        "en": 513,
        None: 64,
        "": 1,
        "Z": 2,
        "de": 8,
        "é": 9,
        "\uffff": 65,
        "🙂": 16,
        "fr": 17,
        "+": 3,
    }
    rows = make_grouped_rows(group_sizes)
    manifest = build_manifest(
        table(spark, rows), shape=MerkleTreeConfig(arity=arity, stride=stride)
    )
    expected_root, expected_proofs = build_reference_manifest(rows, arity)
    assert manifest.root == expected_root
    assert normalize_proofs(manifest.proofs().collect()) == normalize_proofs(
        expected_proofs
    )


def test_persisted_manifest_stores_strided_levels_and_proves_requested_rows(
    spark, tmp_path
):
    rows = make_grouped_rows({"en": 200, "de": 5})
    manifest_dir = tmp_path / "manifest"
    build_manifest(
        table(spark, rows), str(manifest_dir), MerkleTreeConfig(arity=2, stride=4)
    )
    assert sorted(level.name for level in (manifest_dir / "rows").iterdir()) == [
        "level-00",
        "level-04",
        "level-08",
    ]
    manifest = read_manifest(spark, str(manifest_dir))
    assert [level.count() for level in manifest.row_levels] == [205, 14, 2]
    requested_ids = [rows[3][0], rows[190][0], rows[190][0], 1]
    proofs = manifest.proofs(
        spark.createDataFrame(zip(requested_ids), "doc_id long")
    ).collect()
    assert normalize_proofs(proofs) == normalize_proofs(
        proof
        for proof in build_reference_manifest(rows, 2)[1]
        if proof[0] in requested_ids
    )
    assert [compute_root_from_proof(row.leaf, row.proof) for row in proofs] == [
        manifest.root
    ] * 2
    with pytest.raises(InputError, match="no complete manifest"):
        read_manifest(spark, str(manifest_dir / "rows"))


def test_audit_fails_only_modified_and_missing_rows(spark):
    rows = make_grouped_rows({"en": 20, "de": 3})
    changed = (*rows[0][:4], "Other")
    moved = (*rows[1][:2], "fr", *rows[1][3:])
    added = (1, None, None, None, None)
    modified_df = table(spark, [changed, moved, added, *rows[3:]])
    manifest = build_manifest(table(spark, rows))
    audit = collect_by_id(manifest.audit(modified_df))
    assert {doc_id: row.verified for doc_id, row in audit.items()} == {
        row[0]: row in rows[3:] for row in rows
    }
    assert audit[changed[0]].folded_root == compute_root_from_proof(
        hash_leaf(changed), audit[changed[0]].proof
    )
    assert audit[rows[2][0]].folded_root is None
    assert dict(manifest.unlisted(modified_df).collect()) == {
        row[0]: hash_leaf(row) for row in (changed, moved, added)
    }


def test_manifest_includes_all_edge_case_rows(spark):
    rows = [
        (doc_id, source, source, text and len(text) or None, text)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    rows += [(None,) * 5] * 2
    manifest = build_manifest(table(spark, rows))
    audit = manifest.audit(table(spark, rows)).collect()
    assert normalize_proofs(audit) == normalize_proofs(
        build_reference_manifest(rows)[1]
    ) and all(row.verified for row in audit)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    (row,) = make_grouped_rows({"en": 1})
    assert build_manifest(table(spark, [row])).proofs().collect() == [
        (row[0], hash_leaf(row), hash_leaf(row), [])
    ]
    empty_manifest = build_manifest(table(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(table(spark, [row])).collect() == []
    )
