"""Readers for the input tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.columns import quote_identifier
from hearthline.sources import folders
from hearthline.sources.csv_files import read_text_columns
from hearthline.sources.schemas import SCHEMAS, require_columns

MAX_BROADCAST_BYTES = 2**20


class InputTables:
    """Reads `<folder>/<name>.parquet`, which may be a file or a folder, and validates it against its schema.

    Tables are loaded lazily, so the folder only needs to contain the ones that a job reads. The manually
    maintained lookup tables may be `<name>.csv` instead.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str, files: Sequence[str] = ()) -> DataFrame:
        """Read the table, or only the given `files`, with its declared schema. Fails if a column is missing."""
        path = self.path(name)
        reader = self._spark.read
        if any(f"/{name}.parquet/" in file for file in files):
            reader = reader.option("basePath", path)
        return _conform_to_schema(reader.parquet(*files or [path]), name)

    def read_whole(self, name: str) -> DataFrame:
        """Like `read`, but append any extra site-specific columns. Also supports tables with no declared schema."""
        return _conform_to_schema(
            self._spark.read.parquet(self.path(name)), name, keep_further=True
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that picks up newly added files."""
        static_df = self._spark.read.parquet(self.path(name))
        reader = self._spark.readStream.schema(static_df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return _conform_to_schema(
            reader.parquet(
                folders.get_stream_source_path(self._spark, self.path(name))
            ),
            name,
        )

    @cached_property
    def shelter(self) -> DataFrame:
        return self.read("shelter_extract")

    @cached_property
    def pool(self) -> DataFrame:
        return self.read("pool_extract")

    @cached_property
    def assessments(self) -> DataFrame:
        return self.read("assessment_extract")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("chronic_extract")

    @cached_property
    def changes(self) -> DataFrame:
        return self.read("enrollment_changes")

    @cached_property
    def files(self) -> DataFrame:
        return self.read("extract_files")

    @cached_property
    def programs(self) -> DataFrame:
        return self._code_table("program_types")

    @cached_property
    def reasons(self) -> DataFrame:
        return self._code_table("exit_reasons")

    @cached_property
    def pending_reasons(self) -> DataFrame:
        return self._code_table("pending_reasons")

    def _code_table(self, name: str) -> DataFrame:
        """Read a lookup table, with a broadcast hint if its files total at most `MAX_BROADCAST_BYTES`."""
        path = f"{self._folder}/{name}.csv"
        if folders.glob_paths(self._spark, path):
            lookup_df = _conform_to_schema(read_text_columns(self._spark, path), name)
        else:
            path, lookup_df = self.path(name), self.read(name)
        return (
            lookup_df.hint("broadcast")
            if folders.get_size_bytes(self._spark, path) <= MAX_BROADCAST_BYTES
            else lookup_df
        )


def _conform_to_schema(
    df: DataFrame, name: str, keep_further: bool = False
) -> DataFrame:
    schema = SCHEMAS.get(name, {}) if keep_further else SCHEMAS[name]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, name)
    extra_columns = [
        quote_identifier(column)
        for column in df.columns
        if keep_further and column not in schema
    ]
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items()),
        *extra_columns,
    )
