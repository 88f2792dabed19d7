"""Tests for the distributed operators against simple reference implementations."""

import itertools
import random
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, spark_partition_id

from hearthline.operators import edit_join, skew
from hearthline.operators.components import connected_components_by_group
from hearthline.operators.ordered import BlockedOrder, with_range_blocks
from hearthline.operators.ranking import top_n_per_key
from hearthline.operators.skew import salted_join
from hearthline.sources.folders import Scratch
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_query_plan
from tests.support.reads import get_shuffle_write_bytes
from tests.support.spelling import edit_distance

NO_OPTIMIZATION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a few have a null key."""
    return spark.range(6_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 900 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 900, 3).selectExpr("id AS key", "id * 2 AS fact")
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_balances_hot_key_across_partitions(spark, configure, hot_key):
    configure(NO_OPTIMIZATION_SETTINGS)
    df = spark.range(200_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id DIV 4) AS key"
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    partition_stats = (
        joined_df.groupBy("task")
        .agg(count("*").alias("rows"), F.max("count"))
        .collect()
    )
    assert (
        len(partition_stats) == 8
        and max(stats.rows for stats in partition_stats) < 1.25 * 200_000 / 8
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_query_plan(
        top_n_per_key(skewed, ["key"], ["id"], 2, "position")
    )


def test_top_n_per_key_handles_large_n(skewed):
    top_df = top_n_per_key(
        skewed.filter("key = 0"), ["key"], ["id"], 1_500, "position"
    ).select("position", "id")
    assert collect_sorted_rows(top_df) == [
        (position + 1, 2 * position) for position in range(1_500)
    ]


@pytest.mark.parametrize("blocks", ["natural", "ranges"])
def test_blocked_order_matches_window_partitioned_by_key(skewed, configure, blocks):
    ordering = BlockedOrder("key", "block", ["id"])
    df = skewed.dropna()
    if blocks == "ranges":
        configure(NO_OPTIMIZATION_SETTINGS)
    blocked_df = (
        with_range_blocks(df, ordering)
        if blocks == "ranges"
        else df.selectExpr("*", "id DIV 1000 AS block")
    )
    assert blocked_df.filter("key = 0").select("block").distinct().count() >= 4

    window = Window.partitionBy("key").orderBy("id")
    value = col("id")
    lag_df = ordering.with_previous(blocked_df, "previous", value).select(
        "id", "previous"
    )
    assert_same_rows(lag_df, df.select("id", lag(value).over(window)))
    running_sum_df = ordering.with_running_sum(
        ordering.with_next(blocked_df, "next", value), "total", value
    )
    expected_df = df.select("id", lead(value).over(window), F.sum(value).over(window))
    assert_same_rows(running_sum_df.select("id", "next", "total"), expected_df)


@pytest.mark.parametrize("broadcast_edges", [0, 10**6], ids=["salted", "broadcast"])
def test_connected_components_handles_long_chains_and_large_groups(
    spark, broadcast_edges
):
    ascending_ids = list(range(100))
    shuffled_ids = random.Random(1).sample(range(100, 200), 100)
    memberships = [(member, -1) for member in range(200, 2_000)] + [(5_000, -2)]
    for chain in (ascending_ids, shuffled_ids):
        memberships += [
            (member, pair[0]) for pair in itertools.pairwise(chain) for member in pair
        ]
    memberships_df = spark.createDataFrame(
        pa.table(list(zip(*memberships)), names=["member", "club"])
    )
    expected = [
        (member, min(member // 100 * 100, 200))
        for member in range(2_000)
        if member not in (0, 100, 200)
    ]
    with mock.patch.object(skew, "MAX_BROADCAST_ROWS", broadcast_edges):
        assert (
            collect_sorted_rows(
                connected_components_by_group(memberships_df, "member", ["club"])
            )
            == expected
        )


@pytest.mark.parametrize(
    "crowd_size", [edit_join.CROWD_SIZE, 1], ids=["whole", "split"]
)
@pytest.mark.parametrize("segments", edit_join.SEGMENTS_BY_BLOCK_SIZE.values())
def test_edit_distance_join_matches_brute_force(
    spark, monkeypatch, segments, crowd_size
):
    monkeypatch.setattr(edit_join, "SEGMENTS_BY_BLOCK_SIZE", {2: segments})
    monkeypatch.setattr(edit_join, "CROWD_SIZE", crowd_size)
    rng = random.Random(segments)
    alphabet = "abé😀"
    texts = set()
    for length in (0, 1, 2, 3, 5, 7, 8, 9, 12, 17, 25):
        base_text = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            text = base_text
            for _ in range(rng.randint(0, 3)):
                position = rng.randint(0, len(text))
                text = (
                    text[:position]
                    + rng.choice(["", *alphabet])
                    + text[position + rng.randint(0, 1) :]
                )
            texts.add(text)
    pairs = itertools.combinations(sorted(texts, key=lambda text: (len(text), text)), 2)
    expected = [
        (1, left, right, distance)
        for left, right in pairs
        if (distance := edit_distance(left, right)) <= 2
    ]

    table = pa.table({"shelf": [1] * len(texts) + [2], "title": [*texts, "ab"]})
    with Scratch(spark, "test") as scratch:
        assert_same_rows(
            edit_join.edit_distance_self_join(
                spark.createDataFrame(table), "shelf", "title", scratch
            ),
            expected,
        )


def test_edit_distance_join_splits_candidates_with_long_common_prefix(spark):
    # Comparing all pairs of these synthetic placeholder names would take 800 million comparisons.
    name_expr = (
        "concat('walk-in, unnamed, night desk ', left(md5(string(id)), 14)) AS name"
    )
    names_df = spark.range(40_000).selectExpr("id", name_expr)
    typos_df = names_df.filter("id < 50").selectExpr(
        "id", "overlay(name, 'x', 33) AS name"
    )
    with Scratch(spark, "test") as scratch:
        pairs_df = edit_join.edit_distance_self_join(
            names_df.union(typos_df).withColumn("desk", lit(1)), "desk", "name", scratch
        )
        assert [pair.distance for pair in pairs_df.collect()] == [1] * 50


def test_edit_distance_join_shuffle_bytes_do_not_grow_with_block_size(spark):
    shuffle_bytes = []
    for num_blocks in (200, 20):
        texts_df = spark.range(20_000).selectExpr(
            f"id % {num_blocks} AS shelf", "left(md5(string(id)), 16) AS title"
        )
        bytes_before = get_shuffle_write_bytes(spark)
        with Scratch(spark, "test") as scratch:
            assert (
                edit_join.edit_distance_self_join(
                    texts_df, "shelf", "title", scratch
                ).count()
                == 0
            )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] < 1.1 * shuffle_bytes[0]
