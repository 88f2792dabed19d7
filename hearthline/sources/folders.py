"""File and folder utilities for the cluster's shared file system."""

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hearthline.errors import InputError
from hearthline.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which is accessible to all executors and outlives them.

    The folder must be configured except in local mode, where it defaults to a temporary folder.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise InputError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="hearthline-"))
    return spark_context.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/hearthline/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, new_temp_path(rows.sparkSession, purpose))


class Scratch:
    """Context manager that provides a temporary folder for intermediate results and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._root = new_temp_path(spark, purpose)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self._root)
        file_system.delete(path, True)

    def folder(self, purpose: str) -> str:
        """Return a unique path under the scratch folder."""
        return f"{self._root}/{purpose}-{next(self._numbers)}"

    def table(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Like `materialize`, but the result is only valid inside the `with` block."""
        return _write_and_read(rows, self.folder(purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a `Scratch` folder for the duration of a `with` block."""
    with Scratch(rows.sparkSession, purpose) as scratch:
        yield scratch.table(rows, purpose)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def get_stream_source_path(spark: SparkSession, location: str) -> str:
    """Return a table's file stream source path: its folder, which may be partitioned, or a glob for its single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        f"{path.getParent().toString() or '.'}/{{{path.getName()}}}"
        if file_system.isFile(path)
        else location
    )


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the paths that match a glob pattern, including nested files."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically, so readers see either the old or the new contents."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        file_system.makeQualified(temp_path),
        file_system.makeQualified(path),
        rename_options,
    )


def get_file_fingerprints(rows: DataFrame) -> dict[str, str]:
    """Return the size and modification time of each input file of `rows`, so later runs can detect changes."""
    spark = rows.sparkSession
    resolved_paths = (
        _resolve_hadoop_path(spark, unquote(uri)) for uri in rows.inputFiles()
    )
    statuses = (file_system.getFileStatus(path) for file_system, path in resolved_paths)
    return {
        status.getPath().toString(): f"{status.getLen()}@{status.getModificationTime()}"
        for status in statuses
    }


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    _, new_path = _resolve_hadoop_path(spark, new_location)
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise OSError(f"cannot rename {location} to {new_location}")


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
