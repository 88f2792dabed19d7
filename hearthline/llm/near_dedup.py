"""Near-duplicate clustering using a Hamming-distance join on b-bit MinHash signatures.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. A set with more unshared MinHash values than the maximum distance cannot match any other set and is pruned. This
   keeps documents that only share boilerplate out of the buckets.
3. The `hamming` multi-index generates candidate pairs from the remaining sets. Each pair is verified against the full
   shingle sets, unless it is already connected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
)

from hearthline.errors import InputError
from hearthline.llm import hamming
from hearthline.llm.batches import (
    to_list_array,
    generate_odd_multipliers,
    slice_batches,
    align_batches_to_groups,
)
from hearthline.llm.corpus import (
    select_id_and_text_bytes,
    deduplicate_by_id,
    filter_by_ids,
    exclude_by_ids,
)
from hearthline.llm.words import shingle_sets, meets_jaccard_threshold
from hearthline.operators.components import connected_components
from hearthline.sources.folders import Scratch, materialize

_SHINGLES_PER_STEP = 2**9
_EDGES_PER_TASK = 2**18


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        bits: Number of low-order bits of each MinHash value used as a signature symbol; at most 16.
        index: Signature length and the maximum Hamming distance at which pairs are guaranteed to be found. The default
            is 47 of 120, which a pair at exactly 75% exceeds once in 5,000 times and one at 80% once in 2 million.
    """

    shingle_words: int = 5
    percent: int = 75
    bits: int = 16
    index: hamming.MultiIndex = hamming.MultiIndex()


def find_near_duplicate_groups(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `n_shingles`, `component_id` and `kept` for each.

    Clusters are connected components, so matches are transitive. `component_id` is the smallest id in the cluster,
    and `kept` is true for that document only. Tokenization and shingling use the `words` module on the full,
    untruncated text. Null texts and texts without words never match. Null and duplicate ids are handled by
    `deduplicate_by_id`. Empty input returns no rows. Other columns are ignored.
    """
    return _cluster_texts(select_id_and_text_bytes(deduplicate_by_id(docs)), config)


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _cluster_texts(select_id_and_text_bytes(docs), config)
        .filter("NOT kept")
        .select("doc_id")
    )
    return exclude_by_ids(docs, materialize(duplicate_ids, "near-copy-ids"))


def _cluster_texts(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    if not (
        1 <= config.bits <= 16
        and 0 <= config.index.chunk_errors < config.index.chunk_length
    ):
        raise InputError(f"no signatures can be built for {config}")
    with Scratch(texts.sparkSession, "near-copies") as scratch:
        sketches = scratch.table(_compute_minhash_sketches(texts, config), "sketches")
        representatives = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first_id")
        )
        exact_groups = materialize(
            sketches.join(
                scratch.table(representatives, "firsts"), "digest"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "if(n_shingles = 0, doc_id, first_id) AS first_id",
            ),
            "equal-sets",
        )
        candidate_ids = scratch.table(
            _find_candidate_ids(sketches, exact_groups, config), "suspect-ids"
        )
        signatures = _build_signatures(
            filter_by_ids(sketches, candidate_ids), config.bits
        )
        candidate_docs = scratch.table(
            signatures.join(filter_by_ids(texts, candidate_ids), "doc_id"), "suspects"
        )
        components = _cluster_candidates(
            candidate_docs, config, scratch
        ).withColumnRenamed("doc_id", "first_id")
    return (
        exact_groups.join(components, "first_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, first_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def _compute_minhash_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash values of each text's shingle set."""

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = generate_odd_multipliers(config.index.length, "minhash")[:, None]
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            minhashes = np.full(
                (len(sets), config.index.length), np.iinfo(np.uint64).max
            )
            for doc_minhashes, shingles in zip(minhashes, sets):
                for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                    hashes = multipliers * shingles[start : start + _SHINGLES_PER_STEP]
                    np.minimum(doc_minhashes, hashes.min(axis=1), out=doc_minhashes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "minima": to_list_array(
                        minhashes.ravel().view(np.int64),
                        np.full(len(sets), config.index.length),
                    ),
                }
            )

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, n_shingles long, digest binary, minima array<long>",
    )


def _find_candidate_ids(
    sketches: DataFrame, exact_groups: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the representative ids of shingle sets that share enough MinHash values to be possible near duplicates."""
    representative_ids = exact_groups.filter(
        "doc_id = first_id AND n_shingles > 0"
    ).select("doc_id")
    distinct_sketches = exclude_by_ids(
        sketches.filter("n_shingles > 0"), exact_groups.filter("doc_id != first_id")
    )
    by_minhash = distinct_sketches.select(
        "doc_id", explode("minima").alias("minimum")
    ).groupBy("minimum")
    unshared = by_minhash.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter("holders = 1")
    pruned_docs = (
        unshared.groupBy("doc_id")
        .count()
        .filter(col("count") > config.index.max_distance)
    )
    return representative_ids.join(pruned_docs, "doc_id", "left_anti")


def _build_signatures(sketches: DataFrame, bits: int) -> DataFrame:
    signature_expr = (
        f"transform(minima, m -> smallint((m & {2**bits - 1}) - {2 ** (bits - 1)}))"
    )
    return sketches.selectExpr(
        "doc_id", "n_shingles AS weight", f"{signature_expr} AS signature"
    )


def _cluster_candidates(
    candidate_docs: DataFrame, config: NearDedupConfig, scratch: Scratch
) -> DataFrame:
    signatures = candidate_docs.drop("text")
    bucket_members = hamming.find_shared_buckets(signatures, config.index, scratch)
    hub_components = _find_connected_components(
        _build_similarity_edges(
            hamming.find_hub_candidates(signatures, bucket_members, config.index),
            candidate_docs,
            config,
        ),
        scratch,
    )
    grouped = signatures.join(hub_components, "doc_id", "left").withColumn(
        "group", coalesce("component", "doc_id")
    )
    remaining_edges = _build_similarity_edges(
        hamming.find_remaining_candidates(
            grouped, bucket_members, config.index, scratch
        ),
        candidate_docs,
        config,
    )
    return _find_connected_components(
        remaining_edges.unionByName(hub_components.toDF("high", "low")), scratch
    )


def _find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute connected components. Each task first contracts its edges into star graphs, saving most iterations."""

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        while chunk := list(islice(pairs, _EDGES_PER_TASK)):
            union_find = _UnionFind()
            for high, low in chunk:
                union_find.join(high, low)
            yield _edges_to_batch(
                (doc_id, union_find.root(doc_id)) for doc_id in union_find.parents
            )

    stored = scratch.table(edges, "links")
    star_edges = stored.coalesce(stored.count() // _EDGES_PER_TASK + 1).mapInArrow(
        contract_edges, stored.schema
    )
    return connected_components(star_edges, "doc_id")


def _build_similarity_edges(
    candidates: DataFrame, candidate_docs: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Verify candidate pairs by Jaccard similarity and return enough edges to connect all matching pairs."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(slice_batches(batches), "cell"):
            ids = batch["doc_id"].to_pylist()
            sets = (
                shingles
                for chunk in slice_batches([batch])
                for shingles in shingle_sets(chunk["text"], config.shingle_words)
            )
            partners = (
                partner_ids.tolist()
                for partner_ids in batch["partners"].to_numpy(zero_copy_only=False)
            )
            yield _edges_to_batch(
                _iter_spanning_edges(
                    zip(ids, partners), dict(zip(ids, sets)), config.percent
                )
            )

    cells = candidates.groupBy("cell", "doc_id").agg(
        flatten(collect_list("partners")).alias("partners")
    )
    with_texts = cells.join(candidate_docs.select("doc_id", "text"), "doc_id")
    # Sort deterministically so that a retried task selects the same edges.
    sorted_by_cell = with_texts.repartition("cell").sortWithinPartitions(
        "cell", "doc_id"
    )
    return sorted_by_cell.mapInArrow(verify_pairs, "high long, low long")


def _iter_spanning_edges(
    candidates: Iterable[tuple[int, list[int]]],
    shingles_by_id: dict[int, np.ndarray],
    threshold_percent: int,
) -> Iterator[tuple[int, int]]:
    union_find = _UnionFind()
    for doc_id, partners in candidates:
        for partner in partners:
            if union_find.root(doc_id) != union_find.root(
                partner
            ) and meets_jaccard_threshold(
                shingles_by_id[doc_id], shingles_by_id[partner], threshold_percent
            ):
                union_find.join(doc_id, partner)
                yield doc_id, partner


def _edges_to_batch(edges: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array([*edges], np.int64).reshape(-1, 2)
    return pa.record_batch(
        {"high": endpoints.max(axis=1), "low": endpoints.min(axis=1)}
    )


class _UnionFind:
    """Disjoint sets of ids. The smallest id in each set is its root and has no entry in `parents`."""

    def __init__(self) -> None:
        self.parents = {}

    def root(self, doc_id: int) -> int:
        while (parent := self.parents.get(doc_id)) is not None:
            self.parents[doc_id] = self.parents.get(parent, parent)
            doc_id = self.parents[doc_id]
        return doc_id

    def join(self, left_id: int, right_id: int) -> None:
        low, high = sorted((self.root(left_id), self.root(right_id)))
        if low < high:
            self.parents[high] = low
