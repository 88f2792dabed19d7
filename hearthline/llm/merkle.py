"""Merkle tree manifests that provide an inclusion proof for any row of a table.

Each row is a leaf. The leaves of a group, such as a language, form a tree rooted at the group's *subroot*, and the
subroots form one more tree under the overall *root*. A node is the SHA-256 of its children's concatenated hex digests.

Only every few levels are stored. The nodes under a stored node, down to the next stored level, form an *aligned
subtree* of bounded size. To generate proofs, a task recomputes a subtree's internal nodes from its stored descendants,
emits their siblings and discards them. Proofs are assembled top-down: each subtree is joined with the single row that
holds the path above it, so a large group does not become a hot key and leaf proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)

from hearthline.errors import InputError
from hearthline.functions.columns import quote_identifier
from hearthline.operators.skew import salted_join
from hearthline.sources.folders import Scratch, new_temp_path, materialize
from hearthline.sources.schemas import require_columns
from hearthline.sources.store import read_metadata, write_metadata

_HEADER_FILE = "_MANIFEST"
_ROWS, _GROUPS = "rows", "groups"
_EMPTY_PROOF_SQL = (
    "CAST(array() AS array<struct<left: array<string>, right: array<string>>>)"
)


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The columns a manifest covers and the layout of its trees.

    Attributes:
        fields: The columns hashed into each leaf, in order.
        key: The column used to sort the leaves of a group and to look up proofs.
        group: The grouping column, with one tree per value. Values are sorted by their UTF-8 bytes, nulls first.
        arity: The number of children per parent. The last parent of a level may have as few as one.
        stride: The interval between stored levels. A task holds `arity ** stride` nodes at a time.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    arity: int = 8
    stride: int = 3

    @property
    def subtree_width(self) -> int:
        return self.arity**self.stride


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. `row_levels` and `group_levels` are the stored levels below and above the subroots."""

    root: str | None
    shape: MerkleTreeConfig
    row_levels: Sequence[DataFrame]
    group_levels: Sequence[DataFrame]

    def proofs(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the key, `leaf`, `subroot` and `proof` of every row, or only of the rows matching `keys`.

        A proof has one step per level from the leaf to the root, each listing the `left` and `right` siblings.
        Only the subtrees above the requested rows are recomputed. Unknown keys return no rows.
        """
        levels = self.row_levels
        if keys is None:
            return self._named(self._proved(levels))
        requested_keys = keys.select(
            F.col(quote_identifier(self.shape.key)).alias("key"),
            lit(True).alias("wanted"),
        ).distinct()
        requested_leaves = materialize(
            levels[0]
            .join(requested_keys, "key", "left_semi")
            .select("tree", "position"),
            "wanted-leaves",
        )
        pruned_levels = []
        for height, nodes in enumerate(levels, 1):
            ancestors = requested_leaves.selectExpr(
                "tree", f"position DIV {self.shape.subtree_width**height} AS parent"
            ).distinct()
            nodes_with_parent = nodes.withColumn("parent", _parent_position(self.shape))
            pruned_levels.append(
                nodes_with_parent.join(ancestors, ["tree", "parent"], "left_semi").drop(
                    "parent"
                )
            )
        pruned_levels[0] = pruned_levels[0].join(requested_keys, "key", "left")
        return self._named(self._proved(pruned_levels).filter("wanted"))

    def audit(self, replica_df: DataFrame) -> DataFrame:
        """Verify a replica of the table. Returns the `proofs` of all rows, with `folded_root` and a `verified` flag.

        The root is recomputed from the replica's leaf and the manifest's siblings, so a modified row fails without
        affecting its neighbors. A row missing from the replica fails with a null root. If the replica has several
        rows for a key and none matches the manifest, the smallest leaf digest is used.
        """
        replica_leaves = materialize(
            _build_leaves(replica_df, self.shape).drop("tree"), "copy-leaves"
        )
        replica_digests = replica_leaves.select(
            "digest", F.col("digest").alias("intact")
        ).distinct()
        digest_by_key = replica_leaves.groupBy("key").agg(
            F.min("digest").alias("by_key")
        )
        leaves = salted_join(
            salted_join(self.row_levels[0], replica_digests, ["digest"]),
            digest_by_key,
            ["key"],
        )
        leaves = leaves.withColumn("found", coalesce("intact", "by_key")).drop(
            "intact", "by_key"
        )
        proofs_df = self._proved([leaves, *self.row_levels[1:]])
        audit_df = self._named(
            proofs_df, folded_root(F.col("found"), F.col("proof")).alias("folded_root")
        )
        return audit_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(self.root)
        )

    def unlisted(self, replica_df: DataFrame) -> DataFrame:
        """Return the key and `leaf` of each distinct replica row that is not in the manifest (added or modified)."""
        manifest_digests = self.row_levels[0].select("digest").distinct()
        unmatched_df = (
            _build_leaves(replica_df, self.shape)
            .distinct()
            .join(manifest_digests, "digest", "left_anti")
        )
        return unmatched_df.select(
            F.col("key").alias(self.shape.key), F.col("digest").alias("leaf")
        )

    def _proved(self, row_levels: Sequence[DataFrame]) -> DataFrame:
        root_df = self.group_levels[-1].selectExpr(
            "tree", "position", f"{_EMPTY_PROOF_SQL} AS proof"
        )
        group_proofs = _propagate_proofs(root_df, self.group_levels[:-1], self.shape)
        subroots = group_proofs.selectExpr(
            "key AS tree", "0L AS position", "proof", "digest AS subroot"
        )
        return _propagate_proofs(subroots, row_levels[:-1], self.shape)

    def _named(self, proofs_df: DataFrame, *extra_cols: Column) -> DataFrame:
        key = F.col("key").alias(self.shape.key)
        leaf = F.col("digest").alias("leaf")
        return proofs_df.select(key, leaf, "subroot", "proof", *extra_cols)


def build_manifest(
    df: DataFrame,
    output: str | None = None,
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> Manifest:
    """Build a table's manifest and write it to a new directory. The header is written last, as the commit marker.

    Every row becomes a leaf, including duplicates and rows with nulls; text is hashed without truncation.
    Leaves are sorted by key, nulls first, with ties broken by digest. The root of a single-leaf tree is that leaf.
    An empty table has no root and no proofs. Columns not named in `shape` are ignored.
    """
    if shape.arity < 2 or shape.stride < 1:
        raise InputError(f"no tree has the shape {shape}")
    spark = df.sparkSession
    output = output or new_temp_path(spark, "manifest")
    row_levels = _write_trees(_build_leaves(df, shape), f"{output}/{_ROWS}", shape)
    subroots = row_levels[-1].selectExpr("'' AS tree", "tree AS key", "digest")
    group_levels = _write_trees(subroots, f"{output}/{_GROUPS}", shape)
    root = next((node.digest for node in group_levels[-1].collect()), None)
    header = {
        "root": root,
        "shape": asdict(shape),
        _ROWS: len(row_levels),
        _GROUPS: len(group_levels),
    }
    write_metadata(spark, f"{output}/{_HEADER_FILE}", header)
    return Manifest(root, shape, row_levels, group_levels)


def read_manifest(spark: SparkSession, base_dir: str) -> Manifest:
    """Read the manifest that `build_manifest` wrote to `base_dir`."""
    header = read_metadata(spark, f"{base_dir}/{_HEADER_FILE}")
    if not header:
        raise InputError(f"{base_dir} holds no complete manifest")
    shape = MerkleTreeConfig(**header["shape"])
    row_levels, group_levels = (
        [
            spark.read.parquet(_level_path(f"{base_dir}/{subdir}", index, shape))
            for index in range(header[subdir])
        ]
        for subdir in (_ROWS, _GROUPS)
    )
    return Manifest(header["root"], shape, row_levels, group_levels)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<UTF-8 byte length>:<string value>`, or `-` if null."""
    string_cols = (F.col(quote_identifier(field)).cast("string") for field in fields)
    encoded_cols = (
        coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
        for col in string_cols
    )
    return sha2(concat(*encoded_cols), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof. No other manifest data is required."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(
            concat(concat_ws("", step["left"]), node, concat_ws("", step["right"])), 256
        )

    return aggregate(proof, leaf, hash_parent)


def _build_leaves(df: DataFrame, shape: MerkleTreeConfig) -> DataFrame:
    """Return each row's `key`, `digest` and `tree`, a non-null group id that preserves the groups' sort order."""
    require_columns(df, [*shape.fields, shape.key, shape.group], "the table")
    tree_id = coalesce(
        concat(lit("+"), F.col(quote_identifier(shape.group)).cast("string")), lit("")
    )
    return df.select(
        tree_id, F.col(quote_identifier(shape.key)), leaf_digest(shape.fields)
    ).toDF("tree", "key", "digest")


def _write_trees(
    leaves: DataFrame, base_dir: str, shape: MerkleTreeConfig
) -> list[DataFrame]:
    """Write the leaves and every `stride`-th level above. The last level has one node per tree, whatever its height."""
    spark, levels = leaves.sparkSession, []

    def write_level(nodes: DataFrame) -> None:
        path = _level_path(base_dir, len(levels), shape)
        nodes.write.parquet(path, compression="zstd")
        levels.append(spark.read.schema(nodes.schema).parquet(path))

    with Scratch(spark, "leaves") as scratch:
        write_level(_with_leaf_positions(leaves, scratch))
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while len(levels) == 1 or shape.subtree_width ** (len(levels) - 1) < max_width:
        subtrees = _rebuild_subtrees(levels[-1].drop("key"), shape)
        width = f"(width - 1) DIV {shape.subtree_width} + 1 AS width"
        write_level(
            subtrees.selectExpr(
                "tree", "position", width, f"level_{shape.stride}[0] AS digest"
            )
        )
    return levels


def _with_leaf_positions(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each leaf's `position` in its tree and the tree's `width`, sorting balanced range partitions in parallel."""
    row_id = monotonically_increasing_id()
    sort_cols = ["tree", "key", "digest", "serial"]
    partitioned_df = scratch.table(
        leaves.withColumn("serial", row_id), "unsorted"
    ).repartitionByRange(*sort_cols)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).withColumns(
        {"block": spark_partition_id(), "serial": row_id}
    )
    staged_df = scratch.table(sorted_df, "sorted")
    tree_window = Window.partitionBy("tree")
    block_stats = staged_df.groupBy("tree", "block").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(tree_window.orderBy("block")) - 1 - F.col("last")
    offsets = block_stats.select(
        "tree",
        "block",
        offset.alias("shift"),
        F.sum("size").over(tree_window).alias("width"),
    )
    leaves_with_offsets = staged_df.join(offsets, ["tree", "block"])
    return leaves_with_offsets.selectExpr(
        "tree", "serial + shift AS position", "width", "digest", "key"
    )


def _rebuild_subtrees(nodes: DataFrame, shape: MerkleTreeConfig) -> DataFrame:
    """Return one row per aligned subtree, with its stored `nodes` in order and digests from `level_0` to its root."""
    node = struct("position", *nodes.drop("tree", "position", "width").columns)
    subtrees = (
        nodes.groupBy("tree", _parent_position(shape).alias("parent"))
        .agg(
            F.max("width").alias("width"), sort_array(collect_list(node)).alias("nodes")
        )
        .selectExpr(
            "tree", "parent AS position", "width", "nodes", "nodes.digest AS level_0"
        )
    )
    for level in range(shape.stride):
        children, arity = f"level_{level}", shape.arity
        digest = f"sha2(concat_ws('', slice({children}, first, {arity})), 256)"
        parents = (
            f"transform(sequence(1, size({children}), {arity}), first -> {digest})"
        )
        subtrees = subtrees.withColumn(
            f"level_{level + 1}",
            expr(f"if(width > {arity**level}, {parents}, {children})"),
        )
    return subtrees


def _propagate_proofs(
    roots: DataFrame, levels: Sequence[DataFrame], shape: MerkleTreeConfig
) -> DataFrame:
    """Return the nodes of the lowest level, each with its `proof` and the columns inherited from its tree's root."""
    steps = ", ".join(
        _build_proof_step_sql(level, shape.arity) for level in range(shape.stride)
    )
    height = " + ".join(
        f"int(width > {shape.arity**level})" for level in range(shape.stride)
    )
    paths = f"inline(transform(nodes, (node, at) -> struct(node, slice(array({steps}), 1, {height})))) AS (node, steps)"
    inherited_cols = roots.drop("position", "proof").columns
    proofs_df = roots
    for nodes in reversed(levels):
        subtrees = _rebuild_subtrees(nodes, shape).join(
            proofs_df.select(roots.columns), ["tree", "position"]
        )
        proofs_df = subtrees.selectExpr(*inherited_cols, "proof", paths)
        proofs_df = proofs_df.selectExpr(
            *inherited_cols, "node.*", "concat(steps, proof) AS proof"
        )
    return proofs_df


def _build_proof_step_sql(level: int, arity: int) -> str:
    """Build the SQL for the proof step of the ancestor `level` levels above the subtree node at index `at`."""
    index = f"int(at DIV {arity**level})"
    left = f"slice(level_{level}, {index} - {index} % {arity} + 1, {index} % {arity})"
    right = f"slice(level_{level}, {index} + 2, {arity - 1} - {index} % {arity})"
    return f"named_struct('left', {left}, 'right', {right})"


def _parent_position(shape: MerkleTreeConfig) -> Column:
    return expr(f"position DIV {shape.subtree_width}")


def _level_path(base_dir: str, index: int, shape: MerkleTreeConfig) -> str:
    return f"{base_dir}/level-{index * shape.stride:02d}"
