"""Shared helpers for reading, normalizing, deduplicating and filtering corpus documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct, to_json

from hearthline.operators.skew import MAX_BROADCAST_ROWS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and treating nulls as empty strings."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the bytes of `text`, so other columns cannot interfere downstream."""
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes())


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one full row per id, for operators that reference documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest `content_col` value is
    kept, with the other columns breaking ties. Only the ids and the duplicate rows are shuffled, unless there are
    too many duplicate ids to broadcast.
    """
    valid_rows = rows.filter(col(key).isNotNull())
    duplicate_ids = valid_rows.groupBy(key).count().filter("count > 1").select(key)
    num_duplicate_ids = duplicate_ids.count()
    if not num_duplicate_ids:
        return valid_rows
    if num_duplicate_ids > MAX_BROADCAST_ROWS:
        return _select_max_row_per_key(valid_rows, key, content_col)
    broadcast_ids = broadcast(duplicate_ids)
    deduplicated = _select_max_row_per_key(
        valid_rows.join(broadcast_ids, key, "left_semi"), key, content_col
    )
    return (
        valid_rows.limit(0)
        .unionByName(valid_rows.join(broadcast_ids, key, "left_anti"))
        .unionByName(deduplicated)
    )


def filter_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `doc_ids`, with columns unchanged.

    `doc_ids` is counted first, so it should be materialized. If its ids can be broadcast, `docs` is not shuffled.
    """
    return _join_on_ids(docs, doc_ids, "left_semi")


def exclude_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `doc_ids`.

    When few rows are dropped, this is more likely to avoid a shuffle than passing the rest to `filter_by_ids`.
    """
    return _join_on_ids(docs, doc_ids, "left_anti")


def _join_on_ids(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    join_keys = doc_ids.select(col("doc_id").alias("chosen_id"))
    if join_keys.count() <= MAX_BROADCAST_ROWS:
        join_keys = broadcast(join_keys)
    return docs.join(join_keys, docs["doc_id"] == join_keys["chosen_id"], how)


def _select_max_row_per_key(rows: DataFrame, key: str, content_col: str) -> DataFrame:
    row_structs = rows.select(key, struct("*").alias("row"))
    sort_key = struct(col("row")[content_col], to_json("row"))
    return (
        row_structs.groupBy(key)
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
