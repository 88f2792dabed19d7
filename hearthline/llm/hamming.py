"""Find all pairs of signatures within a Hamming distance using multi-index hashing.

The method is from Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
If two signatures of m chunks differ in fewer than m(e + 1) symbols, some chunk differs in at most e. Each chunk
is therefore indexed once per combination of e omitted symbols, so the two signatures share at least one bucket.

A bucket may hold a third of all documents, so pairs are generated in two stages. `find_hub_candidates` pairs each
member with the bucket's hub, the member with the minimum id. Once those pairs are merged into groups,
`find_remaining_candidates` compares only documents in different groups.

Both return `cell`, `doc_id` and `partners` columns. Every partner has a row in the same cell, and a cell is
small enough for one task to verify.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from hearthline.llm.batches import (
    to_list_array,
    find_run_boundaries,
    align_batches_to_groups,
)
from hearthline.sources.folders import Scratch

# Target weight for each block of a bucket. A minimum weight per member bounds the number of members in a block.
BLOCK_WEIGHT = 2**19
MAX_BLOCK_MEMBERS = 2**9

_PAIRS_PER_STEP = 2**14


@dataclass(frozen=True)
class MultiIndex:
    """Index layout: `chunks` chunks of `chunk_length` symbols, of which `chunk_errors` may differ within a bucket."""

    chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def probes(self) -> list[tuple[int, ...]]:
        """Return the positions that must match, for each chunk and each combination of omitted symbols."""
        chunks = (
            range(start, start + self.chunk_length)
            for start in range(0, self.length, self.chunk_length)
        )
        return [
            probe
            for chunk in chunks
            for probe in combinations(chunk, self.chunk_length - self.chunk_errors)
        ]


def find_shared_buckets(
    signatures: DataFrame, index: MultiIndex, scratch: Scratch
) -> DataFrame:
    """Return the members of multi-member buckets: `bucket`, `probe`, `doc_id`, and the bucket's `hub` and `size`.

    `signatures` has one row per `doc_id`, with a `signature` of small integers and its verification cost as `weight`.
    """
    probes = from_json(lit(json.dumps(index.probes())), "array<array<int>>")
    keys = transform(
        probes,
        lambda probe, i: xxhash64(
            i, transform(probe, lambda pos: get("signature", pos))
        ),
    )
    entries = signatures.select("doc_id", posexplode(keys).alias("probe", "bucket"))
    buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("hub"), count("*").alias("size"))
        .filter("size > 1")
    )
    # AQE splits a skewed bucket only if the other side of the join is a plain table scan.
    return scratch.table(
        entries.join(scratch.table(buckets, "buckets"), "bucket"), "members"
    )


def find_hub_candidates(
    signatures: DataFrame, members: DataFrame, index: MultiIndex
) -> DataFrame:
    """Pair each document with the hubs of its buckets, keeping pairs within `index.max_distance`."""
    hubs = signatures.selectExpr("doc_id AS hub", "signature AS hub_signature")
    distance = expr(
        "size(array_remove(zip_with(signature, hub_signature, (a, b) -> a = b), true))"
    )
    pairs = members.filter("doc_id > hub").select("doc_id", "hub").distinct()
    candidates = (
        pairs.join(signatures, "doc_id")
        .join(hubs, "hub")
        .filter(distance <= index.max_distance)
    )
    unpivot_expr = "stack(2, doc_id, array(hub), hub, CAST(array() AS array<long>)) AS (doc_id, partners)"
    return candidates.selectExpr("doc_id AS cell", unpivot_expr)


def find_remaining_candidates(
    signatures: DataFrame, members: DataFrame, index: MultiIndex, scratch: Scratch
) -> DataFrame:
    """Return each remaining cross-group pair within `index.max_distance` once. `signatures` must include `group`.

    Buckets are split into blocks, and a task compares two blocks. The blocks of a bucket's largest group come last
    and are not compared with one another, so a large near-duplicate cluster is only compared with documents outside it.
    """
    weight = greatest("weight", lit(BLOCK_WEIGHT // MAX_BLOCK_MEMBERS)).alias("weight")
    large_bucket_members = members.filter("size > 2").drop("size")
    groups = large_bucket_members.join(
        signatures.select("doc_id", "group", weight), "doc_id"
    ).groupBy("bucket", "group")
    multi_group_buckets = (
        groups.agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "group")).alias("largest"),
            F.sum("weight").alias("weight"),
        )
        .filter("weight > largest.weight")
        .selectExpr(
            "bucket",
            "largest.group AS main_group",
            f"ceil((weight - largest.weight) / {BLOCK_WEIGHT}) AS outer_blocks",
            f"ceil(largest.weight / {BLOCK_WEIGHT}) AS main_blocks",
        )
    )
    block_assignments = (
        large_bucket_members.join(
            scratch.table(multi_group_buckets, "mixed-buckets"), "bucket"
        )
        .join(signatures, "doc_id")
        .selectExpr(
            "*",
            "if(group = main_group, outer_blocks + pmod(hash(doc_id), main_blocks), pmod(hash(doc_id), outer_blocks))"
            " AS block",
            "explode(sequence(0L, outer_blocks + if(group = main_group, 0, main_blocks) - 1)) AS other",
        )
    )
    block_pair_expr = "least(block, other), greatest(block, other)"
    tiled = block_assignments.selectExpr(
        f"xxhash64(bucket, {block_pair_expr}) AS tile",
        # Buckets with the same hub have mostly the same members, so sharing a cell fetches their texts only once.
        f"xxhash64(hub, outer_blocks, main_blocks, {block_pair_expr}) AS cell",
        "int(sign(block - other)) AS side",
        "probe",
        "doc_id",
        "group",
        "signature",
    )
    return _compare_signatures(tiled, index)


def _compare_signatures(tiled: DataFrame, index: MultiIndex) -> DataFrame:
    probes = np.array(index.probes())

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            signatures = (
                batch["signature"].flatten().to_numpy().reshape(-1, index.length)
            )
            row_probes = batch["probe"].to_numpy()
            matched_pairs = [np.empty((2, 0), np.int64)]
            for pairs in _iter_cross_group_pairs(batch):
                is_equal = signatures[pairs[0]] == signatures[pairs[1]]
                within_distance = (
                    np.count_nonzero(is_equal, axis=1)
                    >= index.length - index.max_distance
                )
                # Deduplicate pairs by emitting each one only from the first bucket it shares.
                first_probes = (
                    np.ascontiguousarray(is_equal[within_distance].T)[probes]
                    .all(axis=1)
                    .argmax(axis=0)
                )
                matched_pairs.append(
                    pairs[:, within_distance][
                        :, first_probes == row_probes[pairs[0, within_distance]]
                    ]
                )
            rows, partners = np.concatenate(matched_pairs, axis=1)
            matched_rows = np.union1d(rows, partners)
            counts = np.bincount(rows, minlength=batch.num_rows)[matched_rows]
            partner_ids = to_list_array(batch["doc_id"].take(partners), counts)
            yield batch.select(["cell", "doc_id"]).take(matched_rows).append_column(
                "partners", partner_ids
            )

    sorted_tiles = tiled.repartition("tile").sortWithinPartitions(
        "tile", "side", "doc_id"
    )
    return sorted_tiles.mapInArrow(
        compare_tiles, "cell long, doc_id long, partners array<long>"
    )


def _iter_cross_group_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the row indices of each tile's cross-group pairs in ascending order, in slices of bounded size."""
    sides = batch["side"].to_numpy()
    groups = batch["group"].to_numpy()
    for start, stop in pairwise(find_run_boundaries(batch["tile"].to_numpy()).tolist()):
        right_start = start + np.count_nonzero(sides[start:stop] < 0)
        if sides[start]:
            is_cross_group = groups[start:right_start, None] != groups[right_start:stop]
        else:
            is_cross_group = groups[start:stop, None] < groups[start:stop]
        pairs = np.array(is_cross_group.nonzero()) + [[start], [right_start]]
        for offset in range(0, pairs.shape[1], _PAIRS_PER_STEP):
            yield pairs[:, offset : offset + _PAIRS_PER_STEP]
