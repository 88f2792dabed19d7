"""Tests for table storage and the scratch directory for intermediate results."""

from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PySparkException

from hearthline.errors import InputError
from hearthline.operators import lookup
from hearthline.sources.csv_files import publish_csv
from hearthline.sources.folders import materialized, get_shared_folder
from hearthline.sources.store import KeyedTable, VersionedTable, publish, read_published
from hearthline.sources.tables import InputTables
from tests.support.compare import collect_sorted_rows
from tests.support.folders import get_current_folder


def test_republishing_overwrites_table(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    publish(spark.range(5, 6), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(5,)]


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            str(tmp_path),
        )
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,), (1,)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_writing_same_version_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (-1, 0, 0):
        table.write(spark.range(version, version + 1), version)
    assert collect_sorted_rows(table.read()) == [(-1,), (0,)]


def test_reading_unpublished_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no complete version"):
        read_published(spark, str(tmp_path))


def test_direct_spark_read_never_mixes_versions(spark, tmp_path):
    for run in range(2):
        publish(spark.range(run, 3), f"{tmp_path}/parquet")
        publish_csv(spark.range(run, 3), f"{tmp_path}/csv")
    for file_format in ("parquet", "csv"):
        reader = (
            spark.read.format(file_format)
            .schema("id long")
            .options(header=True, recursiveFileLookup=True)
        )
        assert reader.load(f"{tmp_path}/{file_format}").isEmpty()
        assert collect_sorted_rows(
            reader.load(str(get_current_folder(tmp_path / file_format)))
        ) == [(1,), (2,)]


def test_keyed_lookup_file_count_stays_bounded_as_table_grows(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["id"],
        spark.range(0).selectExpr("id", "0 AS written").schema,
    )
    file_counts = []
    for version in range(21):
        # Each upsert inserts a new key and updates the oldest one.
        keys_df = spark.range(0, 2, 1, 1).selectExpr(f"id * {10 * version + 10} AS id")
        table.upsert(keys_df.selectExpr("id", f"{version} AS written"), version)
        file_counts.append(len(table.read(keys_df).inputFiles()))
    assert max(file_counts) == max(file_counts[:4]) == 4
    assert collect_sorted_rows(table.read()) == [
        (0, 20),
        *((10 * version + 10, version) for version in range(21)),
    ]
    assert collect_sorted_rows(table.read(spark.range(29, 32))) == [(30, 2)]


def test_covering_ranges_exclude_large_gaps():
    boundary_keys = np.array([-(2**63), 0, 1, 2**63 - 1])
    assert lookup.covering_ranges(boundary_keys, 3) == [
        (-(2**63), -(2**63)),
        (0, 1),
        (2**63 - 1, 2**63 - 1),
    ]
    assert lookup.covering_ranges(np.r_[0:9_000:3, 10**6], 100) == [
        (0, 8_997),
        (10**6, 10**6),
    ]


@pytest.mark.parametrize("most", [3, 10_000])
def test_filter_by_keys_is_exact_above_and_below_broadcast_limit(
    spark, monkeypatch, most
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", most)
    keys_df = spark.range(-700, 700).selectExpr("nullif(id * abs(id), 4) AS id")
    matched_df = lookup.filter_by_keys(
        spark.range(-(10**5), 10**5), keys_df.union(keys_df)
    )
    assert collect_sorted_rows(matched_df) == [
        (root * abs(root),) for root in range(-316, 317) if root != 2
    ]


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3), "test") as df:
        folder = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert (
            folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and df.count() == 3
        )
    assert not folder.exists() and Path(spark.conf.get("spark.checkpoint.dir")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_reads_code_tables_from_csv(spark, tmp_path):
    (tmp_path / "program_types.csv").write_text(
        'chronic_program,program_name,provider,pool_type,shelter_type\ntrue,"Lodge, East",,Youth,\n'
    )
    assert collect_sorted_rows(InputTables(spark, str(tmp_path)).programs) == [
        ("Lodge, East", None, "Youth", None, True)
    ]
