"""Test approximate nearest neighbor search over learned partitions against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthline.llm import jobs, neighbors, routing
from hearthline.llm.neighbors import (
    build_index,
    find_nearest_neighbors,
    estimate_recall_curve,
)
from tests.llm.texts import with_clashing_columns
from tests.support.compare import assert_same_rows


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    vectors = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return with_clashing_columns(spark.createDataFrame(vectors)).selectExpr(
        "*", "1 AS partition", "2 AS side"
    )


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = 100 + 3 * rng.standard_normal((40, 16))
    return (
        centers[rng.integers(0, 40, count)] + rng.standard_normal((count, 16))
    ).astype(np.float32)


def find_neighbors_brute_force(
    vectors: np.ndarray, query_ids, k: int = 10
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vector), i)
            for i, vector in enumerate(vectors)
            if i != query_id
        )
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return results


def compute_recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = routing.build_knn_graph(np.random.default_rng(1).random((1_001, 2)), 8)
    partition_ids = routing.partition_graph(graph, 3)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.2


def test_few_probes_give_high_recall_on_clustered_vectors(spark):
    vectors = make_clustered_vectors(6_000, 2)
    df = table(spark, enumerate(vectors))
    index = build_index(df, training=neighbors.IndexTrainingConfig(max_sample=1_500))
    assert (
        len(index.sizes) == 32
        and index.sizes.sum() == 6_000
        and index.sizes.max() < 3 * index.sizes.mean()
    )
    queries_df = df.filter("vec_id % 100 = 0")
    recall = compute_recall(
        find_nearest_neighbors(index, queries_df, probes=3).collect(),
        find_neighbors_brute_force(vectors, range(0, 6_000, 100)),
    )
    assert recall >= 0.95 and recall == pytest.approx(
        estimate_recall_curve(index, queries_df)[2]
    )


def test_two_level_index_exceeds_single_sample_partition_limit_and_persists(
    spark, tmp_path
):
    vectors = make_clustered_vectors(6_000, 6)
    vectors[1::3] = vectors[1]
    df = table(spark, enumerate(vectors))
    built_index = build_index(
        df,
        str(tmp_path / "index"),
        neighbors.IndexTrainingConfig(max_sample=300, partitions=64),
    )
    index = neighbors.read_index(spark, str(tmp_path / "index"))
    assert (
        len(index.router.children) == 8
        and 48 < len(index.sizes) <= 64
        and index.sizes.sum() == 6_000
    )
    assert np.array_equal(
        index.router.ranking(vectors), built_index.router.ranking(vectors)
    )
    actual = find_nearest_neighbors(
        index, df.filter("vec_id % 100 = 0"), probes=8
    ).collect()
    assert (
        compute_recall(
            actual, find_neighbors_brute_force(vectors, range(0, 6_000, 100))
        )
        >= 0.95
    )


def test_recall_generalizes_beyond_calibration_queries(spark):
    vectors = np.random.default_rng(3).standard_normal((2_000, 12)).astype(np.float32)
    df = table(spark, enumerate(vectors))
    actual = find_nearest_neighbors(
        build_index(df), df.filter("vec_id % 10 = 0"), max_trials=50
    ).collect()
    assert (
        0.9
        <= compute_recall(
            actual, find_neighbors_brute_force(vectors, range(0, 2_000, 10))
        )
        < 1
    )


def test_sharded_search_is_exact_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "MAX_SHARD_ROWS", 64)
    monkeypatch.setattr(neighbors, "MAX_BLOCK_QUERIES", 7)
    vectors = make_clustered_vectors(900, 4)
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors))
    result_df = find_nearest_neighbors(
        build_index(df), df.filter("vec_id % 20 = 0"), recall=1
    )
    assert_same_rows(result_df, find_neighbors_brute_force(vectors, range(0, 900, 20)))


def test_probes_more_partitions_until_enough_candidates(spark):
    df = table(spark, enumerate(make_clustered_vectors(300, 5)))
    assert (
        find_nearest_neighbors(
            build_index(df), df.filter("vec_id = 0"), count=200, probes=1
        ).count()
        == 200
    )


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    valid_rows = [
        (20, [3.0, 0.0]),
        (20, [3.0, 0.0]),
        (21, [0.0, -4.0]),
        (22, [0.0, 4.0]),
        (23, [2.0**127, 0.0]),
    ]
    df = table(spark, [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows])
    result_df = find_nearest_neighbors(
        build_index(df), df.filter("vec_id <= 20 OR vec_id IS NULL")
    )
    assert_same_rows(
        result_df, [(20, 1, 21, 5.0), (20, 2, 22, 5.0), (20, 3, 23, 2.0**127)]
    )
    for small_df in (table(spark, []), table(spark, valid_rows[:1])):
        assert find_nearest_neighbors(build_index(small_df), small_df).collect() == []


def test_job_achieves_90_percent_recall(spark, large_dir):
    embeddings_table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    result_df = jobs.similar_embeddings(spark, large_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    rows = result_df.collect()
    expected = find_neighbors_brute_force(vectors, range(0, len(vectors), 100))
    assert len(rows) == len(expected) and compute_recall(rows, expected) >= 0.9
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in rows
    )
