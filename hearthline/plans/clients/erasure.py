"""Client data erasure across all tables and received files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_set,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from hearthline.errors import InputError
from hearthline.functions.columns import prevent_inlining
from hearthline.functions.csv_values import (
    split_fields,
    extract_header,
    split_records,
    parse_text_field,
    try_cast_text,
    remove_records,
)
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.plans.common import filter_not_null
from hearthline.sources.csv_files import read_columns
from hearthline.sources.folders import Scratch, new_temp_path, glob_paths
from hearthline.sources.schemas import EXPORT_HEADERS, EXTRACTS
from hearthline.sources.tables import InputTables

CONSENT_WITHDRAWN = "Consent withdrawn, file closed"

_CHANGES = "enrollment_changes"
_FILES = "extract_files"
_CLIENT_HEADER = EXPORT_HEADERS["case_number"]


def withdrawn_clients(tables: InputTables) -> DataFrame:
    """Return the case numbers of enrollments closed because the client withdrew consent."""
    pool, shelter, assessments = (
        tables.read(name)
        .filter(col("dismissal_reason") == CONSENT_WITHDRAWN)
        .select("case_number")
        for name in EXTRACTS
    )
    return pool.union(shelter).union(assessments)


def erase_clients(tables: InputTables, clients: DataFrame, output: str) -> DataFrame:
    """Copy the tables to a new folder, excluding the `case_number`s in `clients`, and return per-table counts.

    Every change feed row of an enrollment that ever belonged to these clients is removed, so that a replay cannot
    restore an older state. In received files, only the clients' records are removed and all other text is preserved.
    Files without a case number header cannot be searched and are listed in `<output>/unsearchable_files`. Each table
    is verified after writing, and the job fails if any matching rows remain. Erased rows are never written to
    intermediate tables.
    """
    spark = clients.sparkSession
    if glob_paths(spark, f"{output}/*"):
        raise InputError(
            f"{output} is not empty, and what lies there may hold the rows to erase"
        )
    output_tables = InputTables(spark, output)
    summary_rows = []
    with Scratch(spark, "erasure") as scratch:
        case_numbers = scratch.table(
            filter_not_null(clients, "case_number").select("case_number").distinct(),
            "clients",
        )
        client_count = case_numbers.count()

        def find_client_records(df: DataFrame, name: str) -> DataFrame:
            records = _client_records(df) if name == _FILES else df
            return broadcast_or_salted_join(
                records, case_numbers, ["case_number"], "inner", client_count
            )

        for name in (*EXTRACTS, "chronic_extract", _CHANGES, _FILES):
            df = spark.read.parquet(tables.path(name))
            matched = find_client_records(tables.read(name), name)
            if name == _FILES:
                retained = _remove_matched_records(df, matched)
            elif name == _CHANGES:
                enrollment_ids = scratch.table(
                    matched.select("enrollment_id").distinct(), "enrollments"
                )
                retained = _anti_join_keys(df, enrollment_ids, enrollment_ids.count())
            else:
                retained = _anti_join_keys(df, case_numbers, client_count)
            retained.write.parquet(output_tables.path(name))
            if not find_client_records(output_tables.read(name), name).isEmpty():
                raise RuntimeError(
                    f"{output_tables.path(name)} still holds rows of the clients to erase"
                )
            before, after = (
                _count(table_set.read(name), name)
                for table_set in (tables, output_tables)
            )
            summary_rows.append(
                f"('{name}', {before - after}L, {after}L, {matched[['case_number']].distinct().count()}L)"
            )
    unsearchable = _with_client_field(tables.files).filter("client_field IS NULL")
    unsearchable.select("file_id", "file_name", "layout").write.parquet(
        f"{output}/unsearchable_files"
    )
    return spark.sql(f"VALUES {', '.join(summary_rows)}").toDF(
        "table_name", "erased_rows", "kept_rows", "erased_clients"
    )


def client_erasure(
    spark: SparkSession,
    data_dir: str,
    clients: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Copy all tables and received files to a new folder without the given clients, and count the removed rows.

    `clients` is the path to a CSV file of any size with a Case Number header. If omitted, the clients who withdrew
    consent are erased.
    """
    tables = InputTables(spark, data_dir)
    case_numbers = (
        withdrawn_clients(tables)
        if clients is None
        else _read_client_list(spark, clients)
    )
    return erase_clients(tables, case_numbers, output or new_temp_path(spark, "erased"))


def _read_client_list(spark: SparkSession, path: str) -> DataFrame:
    raw_clients = read_columns(spark, path, [_CLIENT_HEADER])
    case_numbers = raw_clients.select(
        try_cast_text(col(_CLIENT_HEADER), "bigint").alias("case_number")
    )
    if not case_numbers.filter("case_number IS NULL").isEmpty():
        raise InputError(f"{path} has a case number that is not a whole number")
    return case_numbers


def _anti_join_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    packed_rows = df.select(*keys.columns, struct("*").alias("row"))
    return broadcast_or_salted_join(
        packed_rows, keys, keys.columns, "left_anti", key_count
    ).select("row.*")


def _with_client_field(files: DataFrame) -> DataFrame:
    position = array_position(
        split_fields(extract_header(col("csv_text"))), _CLIENT_HEADER
    )
    return files.withColumn(
        "client_field", prevent_inlining((nullif(position, lit(0)) - 1).cast("int"))
    )


def _client_records(files: DataFrame) -> DataFrame:
    """Return each record's position and case number from files with a case number header, even if malformed."""
    searchable = filter_not_null(_with_client_field(files), "client_field")
    records = searchable.select(
        "file_id", "client_field", posexplode(split_records(col("csv_text")))
    ).filter("pos > 0")
    case_number = try_cast_text(
        parse_text_field(get(split_fields(col("col")), col("client_field"))), "bigint"
    )
    return records.select(
        "file_id",
        col("pos").alias("record_number"),
        prevent_inlining(case_number).alias("case_number"),
    )


def _remove_matched_records(files: DataFrame, matched: DataFrame) -> DataFrame:
    matches_by_file = matched.groupBy("file_id").agg(
        sort_array(collect_set("record_number")).alias("_erased")
    )
    original_text = col("csv_text")
    record_numbers = col("_erased")
    cleaned_text = when(record_numbers.isNull(), original_text).otherwise(
        remove_records(original_text, record_numbers)
    )
    joined = files.join(
        matches_by_file.toDF("_file_id", "_erased"),
        col("file_id") == col("_file_id"),
        "left",
    )
    return joined.withColumn("csv_text", cleaned_text).drop("_file_id", "_erased")


def _count(df: DataFrame, table_name: str) -> int:
    if table_name != _FILES:
        return df.count()
    return (
        df.agg(
            F.sum(greatest(array_size(split_records(col("csv_text"))) - 1, lit(0)))
        ).first()[0]
        or 0
    )
