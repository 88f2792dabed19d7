"""Versioned result tables that let a job be safely rerun after failing at any point.

Every write goes to a new folder `version=<number>_<attempt>`, which is committed once its `_SUCCESS` marker
exists. Readers therefore never see a partial write, and a failed rerun leaves the previous result in place.

Versions that supersede one another are stored under `_versions`, which Spark and Hive ignore, so that no reader
unions them by accident. The `_CURRENT` manifest next to it points to the current data. No data is overwritten or
deleted: cleanup of old versions is left to the storage retention policy. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hearthline.errors import InputError
from hearthline.operators.lookup import filter_by_keys
from hearthline.operators.ranking import greatest_per_key
from hearthline.sources import folders

MANIFEST = "_CURRENT"

# A keyed table's newest folders are compacted when there are at least this many and their total size far exceeds
# that of the oldest among them.
MERGE_FACTOR = 4

# A lookup reads a whole page and the dictionary of each column, so both are kept small.
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.row.count.limit": 256,
    "parquet.dictionary.page.size": 2**13,
}

# Planning and evaluating one more key range predicate costs about as much as reading this many bytes.
_BYTES_PER_RANGE = 2**14

_VERSION_COLUMN = "version"
_WRITE_VERSION_COLUMN = "written_in"
_VERSIONS_FOLDER = "_versions"
_SUCCESS_MARKER = "_SUCCESS"


class VersionedTable:
    """An append-only table in which each version adds rows. `schema` is required only to read an empty table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def versions(self) -> dict[int, str]:
        """Return the folder of each committed version, oldest first."""
        return dict(self._complete("*"))

    def last_version(self) -> int | None:
        return max(self.versions(), default=None)

    def folder_of(self, version: int) -> str | None:
        """Return the folder of `version` if it is committed, without inspecting other versions."""
        return dict(self._complete(f"{version:06d}_*")).get(version)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write `df` as a version in Parquet format; see `fill`."""
        self._schema = df.schema
        return self.save(df.write.format("parquet").partitionBy(*partition_by), version)

    def save(self, writer: DataFrameWriter, version: int | None = None) -> str:
        """Save the output of `writer` as a version; see `fill`."""
        return self.fill(writer.save, version)

    def fill(self, write_fn: Callable[[str], None], version: int | None = None) -> str:
        """Call `write_fn` on a new folder, commit it as `version` (by default the next one) and return the folder.

        An already committed version is left unchanged, which makes batch replays idempotent.
        """
        if version is None:
            version = (self.last_version() or 0) + 1
        elif committed_folder := self.folder_of(version):
            return committed_folder
        folder = f"{self._path}/{_VERSION_COLUMN}={version:06d}_{uuid.uuid4().hex[:8]}"
        write_fn(folder)
        folders.create_marker(self._spark, f"{folder}/{_SUCCESS_MARKER}")
        return folder

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        paths = (
            self.versions().values()
            if versions is None
            else map(self.folder_of, versions)
        )
        return _read_folders(self._spark, self._path, list(paths), self._schema).drop(
            _VERSION_COLUMN
        )

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        latest_paths = list(self.versions().values())[-1:]
        if not latest_paths:
            return self.read([])
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        return reader.parquet(*latest_paths)

    def _complete(self, pattern: str) -> list[tuple[int, str]]:
        markers = folders.glob_paths(
            self._spark, f"{self._path}/{_VERSION_COLUMN}={pattern}/{_SUCCESS_MARKER}"
        )
        committed_folders = [
            marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers
        ]
        return sorted(
            (_parse_version_number(folder), folder) for folder in committed_folders
        )


class SnapshotTable(VersionedTable):
    """A table in which each version replaces the previous one. `_CURRENT` holds the relative path of the latest."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        super().__init__(spark, f"{path}/{_VERSIONS_FOLDER}", schema)
        self._manifest = f"{path}/{MANIFEST}"

    def fill(self, write_fn: Callable[[str], None], version: int | None = None) -> str:
        folder = super().fill(write_fn, version)
        folders.write_text(
            self._spark,
            self._manifest,
            f"{_VERSIONS_FOLDER}/{_get_folder_name(folder)}",
        )
        return folder


class KeyedTable:
    """A merge-on-read table with one row per `keys`, upserted by writing only the changed rows.

    By default the last write for a key wins. If given, `merge_fn` combines all rows written for a key instead. It
    must be insensitive to row order and duplicates, so that an upsert does not need to read the table.

    Every folder is sorted by the first key, a non-null integer, so a lookup reads one page per key and folder.
    Compaction is size-tiered, so write and read amplification grow logarithmically with the size of the table.
    `_CURRENT` lists the active folders, oldest first, with their sizes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = StructType([*schema]).add(_WRITE_VERSION_COLUMN, "long")
        self._fold = merge_fn or partial(
            greatest_per_key, keys=keys, order=[_WRITE_VERSION_COLUMN]
        )

    def last_version(self) -> int | None:
        return self._manifest()["version"]

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have one row per key. Versions must increase; replaying one is a no-op."""
        manifest = self._manifest()
        last_version, sizes = manifest["version"], manifest["folders"]
        if last_version is not None and version <= last_version:
            return
        if to_compact := _select_for_compaction(sizes):
            compacted = self._write("_merged", self._folded(to_compact), last_version)
            sizes = {
                folder: size
                for folder, size in sizes.items()
                if folder not in to_compact
            } | compacted
        sizes |= self._write("_updates", df, version)
        write_metadata(
            self._spark,
            f"{self._path}/{MANIFEST}",
            {"version": version, "folders": sizes},
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table, or only the rows whose first key is in `keys`. The filter is pushed down to the scan."""
        return self._folded(self._manifest()["folders"], keys)

    def last_update(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the latest upsert, and the rows that the table previously held for their first keys."""
        sizes = list(self._manifest()["folders"].items())
        upserted_df = self._folded(dict(sizes[-1:]))
        return upserted_df, self._folded(dict(sizes[:-1]), upserted_df)

    def _manifest(self) -> dict:
        return read_metadata(self._spark, f"{self._path}/{MANIFEST}") or {
            "version": None,
            "folders": {},
        }

    def _write(self, subfolder: str, df: DataFrame, version: int) -> dict[str, int]:
        sorted_df = df.withColumn(
            _WRITE_VERSION_COLUMN, lit(version).cast("long")
        ).orderBy(*self._keys)
        writer = sorted_df.write.format("parquet").options(**_LOOKUP_PARQUET_OPTIONS)
        folder = VersionedTable(self._spark, f"{self._path}/{subfolder}").save(
            writer, version
        )
        return {
            f"{subfolder}/{_get_folder_name(folder)}": folders.get_size_bytes(
                self._spark, folder
            )
        }

    def _folded(
        self, sizes: dict[str, int], keys: DataFrame | None = None
    ) -> DataFrame:
        if not sizes:
            return _create_empty_df(self._spark, self._schema).drop(
                _WRITE_VERSION_COLUMN
            )
        df = self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{folder}" for folder in sizes)
        )
        if keys is not None:
            df = filter_by_keys(
                df,
                keys.select(self._keys[0]),
                1 + sum(sizes.values()) // _BYTES_PER_RANGE,
            )
        return (self._fold(df) if len(sizes) > 1 else df).drop(_WRITE_VERSION_COLUMN)


class PartitionedTable:
    """A table partitioned by `column`, in which each partition is replaced independently.

    Partition values are given as they appear in folder names, such as `2023-06-01`. `_CURRENT` maps each to its folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        schema: StructType | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._column = column
        self._schema = schema

    def partitions(self) -> dict[str, str]:
        """Return the current folder of each partition value, relative to the table path."""
        return read_metadata(self._spark, f"{self._path}/{MANIFEST}")

    def replace(self, df: DataFrame, values: Iterable[str]) -> None:
        """Atomically replace the partitions in `values` with `df`. A partition with no rows in `df` becomes empty."""
        version_folder = VersionedTable(
            self._spark, f"{self._path}/{_VERSIONS_FOLDER}"
        ).write(df, partition_by=[self._column])
        new_partitions = {
            value: f"{_VERSIONS_FOLDER}/{_get_folder_name(version_folder)}/{self._column}={value}"
            for value in values
        }
        for folder in new_partitions.values():
            folders.create_marker(
                self._spark, f"{self._path}/{folder}/{_SUCCESS_MARKER}"
            )
        write_metadata(
            self._spark, f"{self._path}/{MANIFEST}", self.partitions() | new_partitions
        )

    def read(self, values: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        partitions = self.partitions()
        paths = [
            f"{self._path}/{partitions[value]}"
            for value in (partitions if values is None else values)
        ]
        return _read_folders(
            self._spark, f"{self._path}/{_VERSIONS_FOLDER}", paths, self._schema
        ).drop(_VERSION_COLUMN)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at `path` with `df` and return the stored snapshot."""
    table = SnapshotTable(df.sparkSession, path)
    table.write(df, partition_by=partition_by)
    return table.latest()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot published at `path`."""
    return SnapshotTable(spark, path).latest()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON metadata file, or return an empty dict if it does not exist."""
    return json.loads(folders.read_text(spark, path) or "{}")


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    folders.write_text(spark, path, json.dumps(metadata))


def _get_folder_name(folder: str) -> str:
    return folder.rpartition("/")[2]


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("_")[0])


def _select_for_compaction(sizes: dict[str, int]) -> dict[str, int]:
    entries = list(sizes.items())
    for start in range(len(entries) - MERGE_FACTOR + 1):
        if (
            sum(size for _, size in entries[start:])
            > (MERGE_FACTOR - 1) * entries[start][1]
        ):
            return dict(entries[start:])
    return {}


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _read_folders(
    spark: SparkSession, base_path: str, paths: list[str], schema: StructType | None
) -> DataFrame:
    if not paths:
        if schema is None:
            raise InputError(f"{base_path} holds no complete version")
        return _create_empty_df(
            spark, StructType([*schema, StructField(_VERSION_COLUMN, LongType())])
        )
    reader = spark.read.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(
            StructType([*schema, StructField(_VERSION_COLUMN, StringType())])
        )
    version_number = expr(f"CAST(substring_index({_VERSION_COLUMN}, '_', 1) AS BIGINT)")
    return reader.parquet(*paths).withColumn(_VERSION_COLUMN, version_number)
