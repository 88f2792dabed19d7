"""Approximate nearest neighbor search by Euclidean distance, using learned partitions.

A `routing.Router` is trained on a bounded sample and assigns every vector to its most probable partition. Each query
probes its top-ranked partitions, whose vectors are then ranked by exact distance. The number of probes is derived
from the target recall, measured against a brute-force search for a sample of the queries.

The work is split into *tiles*: one shard of a partition's vectors paired with one block of the queries that probe it.
A task holds the block in memory and streams the shard, so neither large nor heavily queried partitions overload it.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, xxhash64

from hearthline.errors import InputError
from hearthline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from hearthline.llm.corpus import deduplicate_by_id
from hearthline.llm.routing import Router, fit_router
from hearthline.operators.ranking import top_n_per_key
from hearthline.sources.folders import new_temp_path, materialize

log = logging.getLogger(__name__)

MAX_SHARD_ROWS = 2**17
MAX_BLOCK_QUERIES = 2**14

_MIN_SHARD_ROWS = 64
_MIN_SAMPLE_PER_PARTITION = 16
_VALUES_PER_STEP = 2**20
_NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double, partition int"

# `number` is -1 for the root router; for a child router, it is the root partition that the child subdivides.
_ROUTER_SCHEMA = (
    "number long, center array<double>, weights array<double>, biases array<double>"
)


@dataclass(frozen=True)
class IndexTrainingConfig:
    """Settings for learning the index partitions.

    Attributes:
        max_sample: Maximum number of training vectors per classifier. Graph construction time is quadratic in this.
        degree: Number of neighbors per sampled vector in the graph.
        partitions: Number of partitions, rounded down to a power of two; defaults to half the square root of the
            vector count. A classifier has at most one partition per 16 sampled vectors. If more are needed, each root
            partition gets a child classifier, and the children are trained in parallel on their own samples.
    """

    max_sample: int = 4_096
    degree: int = 10
    partitions: int | None = None


@dataclass(frozen=True)
class VectorIndex:
    """A trained router, the stored `entries` (`vec_id`, `embedding`, `partition`) and the partition `sizes`."""

    router: Router
    entries: DataFrame
    sizes: np.ndarray


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows whose vector is non-null, non-zero and contains only finite values.

    Null and duplicate ids are handled by `deduplicate_by_id`. Other columns are ignored.
    """
    deduped = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    # Spark orders NaN above infinity. `array_contains` returns null if the value is absent and the array has nulls.
    is_finite = "array_max(embedding) < double('inf') AND NOT array_contains(embedding, float('-inf'))"
    return deduped.filter(
        f"{is_finite} AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"
    )


def build_index(
    vectors: DataFrame,
    output: str | None = None,
    training: IndexTrainingConfig = IndexTrainingConfig(),
) -> VectorIndex:
    """Index all valid vectors of the most common dimension in a new folder. Empty input produces an empty index."""
    spark = vectors.sparkSession
    valid_vectors = get_valid_vectors(vectors)
    output = output or new_temp_path(spark, "vector-index")
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    length, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == length)
    routers = _train_routers(valid_vectors, length, count, training)
    router = _deserialize_router(routers)
    _assign_partitions(valid_vectors, router).write.parquet(f"{output}/entries")
    spark.createDataFrame(routers).coalesce(1).write.parquet(f"{output}/routers")
    return _opened(spark, output, router)


def read_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index from a folder written by `build_index`."""
    return _opened(
        spark,
        folder,
        _deserialize_router(spark.read.parquet(f"{folder}/routers").toArrow()),
    )


def find_nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 10,
    probes: int | None = None,
    recall: float = 0.95,
    max_trials: int = 256,
) -> DataFrame:
    """Return `count` approximate nearest neighbors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries need `vec_id` and `embedding` columns. Those rejected by `get_valid_vectors` or not matching the index
    dimension return no rows, and a query never matches the vector with its own id. The score is the double-precision
    Euclidean distance, with ties broken by smallest id. A query returns fewer than `count` rows only if the index
    has too few vectors.

    Each query searches `probes` partitions. The default is the smallest number that achieves `recall` on a sample of
    up to `max_trials` queries; see `estimate_recall_curve`.
    """
    if (
        not 0 < recall <= 1
        or min(count, max_trials, 1 if probes is None else probes) < 1
    ):
        raise InputError(
            "the recall must lie above 0 and up to 1, and the other settings must be positive"
        )
    queries = _get_valid_queries(index, queries)
    if probes is None:
        curve = _estimate_recall_curve(index, queries, count, max_trials)
        probes = int(np.searchsorted(curve, recall)) + 1
        log.info(
            "visiting %d of %d partitions, for a recall of %.3f",
            probes,
            len(curve),
            curve[probes - 1],
        )

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groupby(
            _pieces(batches), lambda batch: batch["side"][0].as_py() // 2
        ):
            yield from _search_tile(tile_batches, count)

    candidates = _build_tiles(
        index, _route_queries(index, queries, probes, count)
    ).mapInArrow(search_tiles, _NEIGHBOR_SCHEMA)
    return _rank_neighbors(candidates, count).select(
        "query_id", "rank", "vec_id", "score"
    )


def estimate_recall_curve(
    index: VectorIndex, queries: DataFrame, count: int = 10, max_trials: int = 256
) -> np.ndarray:
    """Estimate recall of the `count` nearest neighbors for 1, 2, ... probes, using a sample of the queries.

    Ground truth comes from one full scan of the index, in which each task compares its vectors with the sample.
    """
    return _estimate_recall_curve(
        index, _get_valid_queries(index, queries), count, max_trials
    )


class _NeighborResults(NamedTuple):
    """Neighbors for a block of queries, with each query identified by its row index."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray
    partition: np.ndarray


class _TopKAccumulator:
    """Running top-k nearest neighbors for each query in a block."""

    def __init__(self, queries: pa.Table, count: int) -> None:
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = _to_matrix(
            queries["embedding"].combine_chunks(), len(queries["embedding"][0])
        )
        self._count = count
        self._found = _NeighborResults(
            *(np.empty(0, dtype) for dtype in (np.int64, np.int64, float, np.int32))
        )

    def offer(self, entries: pa.RecordBatch) -> None:
        ids = entries["vec_id"].to_numpy()
        partitions = entries["partition"].to_numpy()
        vectors = _to_matrix(entries["embedding"], self._vectors.shape[1])
        # Among identical vectors, only the smallest ids can reach the top k. Keep one extra, as one may be the query.
        eligible_rows = _top_k_indices_per_group(
            np.unique(_vectors_to_keys(vectors), return_inverse=True)[1],
            [ids],
            self._count + 1,
        )
        query_rows, entry_rows = _shortlist_neighbors(
            self._vectors, vectors[eligible_rows], self._count + 1
        )
        entry_rows = eligible_rows[entry_rows]
        candidates = _NeighborResults(
            query_rows,
            ids[entry_rows],
            _euclidean_distances(self._vectors, query_rows, vectors, entry_rows),
            partitions[entry_rows],
        )
        not_self = self._ids[query_rows] != ids[entry_rows]
        merged = _NeighborResults(
            *(
                np.concatenate([old, new[not_self]])
                for old, new in zip(self._found, candidates)
            )
        )
        top_k_rows = _top_k_indices_per_group(
            merged.query, [merged.score, merged.vec_id], self._count
        )
        self._found = _NeighborResults(*(column[top_k_rows] for column in merged))

    def result(self) -> pa.RecordBatch:
        query_rows, *columns = self._found
        return pa.record_batch(
            [self._ids[query_rows], *columns],
            names=["query_id", *_NeighborResults._fields[1:]],
        )


def _train_routers(
    vectors: DataFrame, length: int, count: int, training: IndexTrainingConfig
) -> pa.Table:
    def fit(router_id: int, rows: pa.Table, max_partitions: int) -> pa.Table:
        sample = _to_matrix(
            rows.sort_by("vec_id")["embedding"].combine_chunks(), length
        )
        sample = sample[np.unique(_vectors_to_keys(sample), return_index=True)[1]]
        depth = (
            max(
                min(max_partitions, len(sample) // _MIN_SAMPLE_PER_PARTITION), 1
            ).bit_length()
            - 1
        )
        router = fit_router(sample, depth, training.degree)
        arrays = {
            "center": [router.center],
            "weights": [router.weights.ravel()],
            "biases": [router.biases],
        }
        return pa.table({"number": [router_id], **arrays})

    target_partitions = training.partitions or math.isqrt(count) // 2
    sample_size = training.max_sample
    root_table = fit(
        -1,
        _sample_by_hash(_downsample_vectors(vectors, count, sample_size), sample_size),
        target_partitions,
    )
    root = _deserialize_router(root_table)
    if (partitions_per_child := target_partitions // root.partitions) < 2:
        return root_table
    assigned = _assign_partitions(
        _downsample_vectors(vectors, count, sample_size * root.partitions), root
    )
    samples = top_n_per_key(
        assigned, ["partition"], [xxhash64("vec_id"), "vec_id"], sample_size, "turn"
    ).groupBy("partition")
    child_table = samples.applyInArrow(
        lambda key, rows: fit(key[0].as_py(), rows, partitions_per_child),
        _ROUTER_SCHEMA,
    ).toArrow()
    return pa.concat_tables([root_table, child_table.cast(root_table.schema)])


def _deserialize_router(routers: pa.Table) -> Router:
    """Rebuild the router hierarchy from a table. Root partitions with no sampled vectors are not subdivided."""
    by_id = {
        router_id: Router(center, weights.reshape(len(center), -1), biases)
        for router_id, center, weights, biases in zip(
            *(column.to_numpy() for column in routers.columns)
        )
    }
    root = by_id.pop(-1)
    fallback = fit_router(root.center[None], 0, 0)
    return replace(
        root,
        children=tuple(
            by_id.get(partition, fallback)
            for partition in range(root.partitions)
            if by_id
        ),
    )


def _assign_partitions(vectors: DataFrame, router: Router) -> DataFrame:
    def add_partition_column(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = router.homes(
                _to_matrix(batch["embedding"], len(router.center))
            )
            yield batch.append_column("partition", pa.array(partition_ids, pa.int32()))

    return vectors.mapInArrow(
        add_partition_column, _build_vector_schema(vectors, "partition int")
    )


def _opened(spark: SparkSession, folder: str, router: Router) -> VectorIndex:
    entries = spark.read.parquet(f"{folder}/entries")
    return VectorIndex(router, entries, _count_by_partition(entries, router))


def _get_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return get_valid_vectors(queries).filter(
        F.size("embedding") == len(index.router.center)
    )


def _estimate_recall_curve(
    index: VectorIndex, queries: DataFrame, count: int, max_trials: int
) -> np.ndarray:
    query_sample = _sample_by_hash(queries, max_trials)
    if not query_sample.num_rows:
        return np.ones(len(index.sizes))

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulator = _TopKAccumulator(query_sample, count)
        for batch in batches:
            accumulator.offer(batch)
        yield accumulator.result()

    ground_truth = _rank_neighbors(
        index.entries.mapInArrow(brute_force_search, _NEIGHBOR_SCHEMA), count
    ).toArrow()
    probe_ranks = index.router.ranking(
        _to_matrix(query_sample["embedding"].combine_chunks(), len(index.router.center))
    ).argsort()
    query_rows = np.searchsorted(
        query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    cumulative_hits = np.cumsum(
        np.bincount(
            probe_ranks[query_rows, ground_truth["partition"].to_numpy()],
            minlength=len(index.sizes),
        )
    )
    return (
        cumulative_hits / cumulative_hits[-1]
        if ground_truth.num_rows
        else np.ones(len(index.sizes))
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, probes: int, count: int
) -> DataFrame:
    """Return one row per query and `partition` to probe, exceeding `probes` if needed to get enough candidates."""
    router = index.router
    sizes = index.sizes
    chunk_size = 1 + _VALUES_PER_STEP // len(index.sizes)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            ranking = router.ranking(_to_matrix(chunk["embedding"], len(router.center)))
            ranked_sizes = sizes[ranking]
            probed = (
                (np.arange(len(sizes)) < probes)
                | (ranked_sizes.cumsum(axis=1) - ranked_sizes <= count)
            ) & (ranked_sizes > 0)
            yield chunk.append_column(
                "visits",
                to_list_array(ranking[probed].astype(np.int32), probed.sum(axis=1)),
            )

    routes = materialize(
        queries.mapInArrow(route, _build_vector_schema(queries, "visits array<int>")),
        "routes",
    )
    return routes.select("vec_id", "embedding", explode("visits").alias("partition"))


def _build_tiles(index: VectorIndex, visits: DataFrame) -> DataFrame:
    """Co-partition queries and index entries by tile, sorted by `side` (2 * tile id, plus 1 for index entries)."""
    spark = visits.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), len(index.sizes)
    )
    shards = -(
        -index.sizes
        // np.clip(2 * index.sizes.sum() // num_tasks, _MIN_SHARD_ROWS, MAX_SHARD_ROWS)
    )
    blocks = -(-_count_by_partition(visits, index.router) // MAX_BLOCK_QUERIES)
    grids = {
        "first": lengths_to_offsets(shards * blocks)[:-1],
        "shards": shards,
        "blocks": blocks,
    }
    probed_grids = spark.createDataFrame(
        pa.table({"partition": np.arange(len(shards)), **grids})
    ).filter("blocks > 0")

    def replicate_to_tiles(
        rows: DataFrame, hash_axis: str, explode_axis: str, is_entry: int
    ) -> DataFrame:
        tile_exprs = [
            f"pmod(xxhash64(vec_id, 1), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {explode_axis}s - 1)) AS {explode_axis}",
        ]
        replicated = rows.join(broadcast(probed_grids), "partition").selectExpr(
            "*", *tile_exprs
        )
        return replicated.selectExpr(
            f"2 * (first + block * shards + shard) + {is_entry} AS side", *rows.columns
        )

    tiles = replicate_to_tiles(visits, "block", "shard", 0).unionByName(
        replicate_to_tiles(index.entries, "shard", "block", 1)
    )
    return tiles.repartition(expr("side DIV 2")).sortWithinPartitions("side")


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(find_run_boundaries(batch["side"].to_numpy())):
            yield batch.slice(start, stop - start)


def _search_tile(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for is_entry, side_batches in groupby(
        batches, lambda batch: batch["side"][0].as_py() % 2
    ):
        if not is_entry:
            accumulator = _TopKAccumulator(pa.Table.from_batches(side_batches), count)
        elif accumulator:
            for entries in side_batches:
                accumulator.offer(entries)
            yield accumulator.result()


def _shortlist_neighbors(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return (query, vector) row indices for each query's `count` nearest vectors, plus any within rounding error."""
    center = vectors.mean(axis=0)
    queries = queries - center
    vectors = vectors - center
    half_sq_norms = (vectors**2).sum(axis=1) / 2
    tolerance = 1e-9 * (half_sq_norms.max() + (queries**2).sum(axis=1))
    kth = min(count, len(vectors)) - 1
    chunk_size = max(_VALUES_PER_STEP // len(vectors), 1)
    pairs = []
    for start in range(0, len(queries), chunk_size):
        distance_scores = (
            half_sq_norms - queries[start : start + chunk_size] @ vectors.T
        )
        cutoffs = (
            np.partition(distance_scores, kth, axis=1)[:, kth]
            + tolerance[start : start + chunk_size]
        )
        pairs.append(
            start * len(vectors) + np.flatnonzero(~(distance_scores > cutoffs[:, None]))
        )
    return np.stack(np.divmod(np.concatenate(pairs), len(vectors)))


def _euclidean_distances(
    vectors: np.ndarray,
    rows: np.ndarray,
    other_vectors: np.ndarray,
    other_rows: np.ndarray,
) -> np.ndarray:
    chunks = np.array_split(
        np.arange(len(rows)), 1 + len(rows) * vectors.shape[1] // _VALUES_PER_STEP
    )
    return np.concatenate(
        [
            np.sqrt(
                ((vectors[rows[chunk]] - other_vectors[other_rows[chunk]]) ** 2).sum(
                    axis=1
                )
            )
            for chunk in chunks
        ]
    )


def _top_k_indices_per_group(
    groups: np.ndarray, order: list[np.ndarray], count: int
) -> np.ndarray:
    """Return the indices of the first `count` rows in each group, sorted by `order`."""
    rows = np.lexsort([*reversed(order), groups])
    bounds = find_run_boundaries(groups[rows])
    return rows[np.arange(len(rows)) - np.repeat(bounds[:-1], np.diff(bounds)) < count]


def _rank_neighbors(candidates: DataFrame, count: int) -> DataFrame:
    return top_n_per_key(candidates, ["query_id"], ["score", "vec_id"], count, "rank")


def _downsample_vectors(vectors: DataFrame, count: int, size: int) -> DataFrame:
    """Filter `count` vectors by id hash to a few times `size`, so that sampling need not shuffle all of them."""
    return vectors.filter(f"pmod(xxhash64(vec_id), {max(count // (2 * size), 1)}) = 0")


def _sample_by_hash(vectors: DataFrame, size: int) -> pa.Table:
    return (
        vectors.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(size)
        .toArrow()
        .sort_by("vec_id")
    )


def _count_by_partition(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _build_vector_schema(vectors: DataFrame, column_ddl: str) -> str:
    return f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, {column_ddl}"


def _to_matrix(embeddings: pa.Array, length: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(float).reshape(-1, length)


def _vectors_to_keys(vectors: np.ndarray) -> np.ndarray:
    """View each vector as a single binary key, so that identical vectors have equal keys."""
    return vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
