"""Streaming ingestion of CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from hearthline.functions.columns import sum_columns
from hearthline.plans.intake.headers import filter_by_layout
from hearthline.plans.intake.layouts import ENROLLMENT_LAYOUTS
from hearthline.plans.intake.loading import IntakeStore, with_digest
from hearthline.sources.folders import new_temp_path, materialized
from hearthline.sources.store import SnapshotTable
from hearthline.sources.tables import InputTables
from hearthline.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    RunningTotals,
    run_stream,
    deduplicate_before_join,
)

_TOTALS_KEY = ("layout", "program_name")


def compute_intake_totals(accepted_df: DataFrame) -> DataFrame:
    """Compute the accepted record count, source file count and latest start date per layout and program."""
    return accepted_df.groupBy(*_TOTALS_KEY).agg(
        count("*").alias("records"),
        count_distinct("file_id").alias("files"),
        F.max("start_date").alias("latest_start"),
    )


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Ingest incoming pool and shelter files, skipping duplicates, and maintain totals in `<output>/totals`.

    Accepted records, rejected records and rejected files go to the `IntakeStore` at `<output>/intake`. The
    digests of previously seen files are held in streaming state, so a batch does not read earlier loads.
    """
    output = output or new_temp_path(spark, "csv-intake")
    store = IntakeStore(spark, f"{output}/intake")
    agg_exprs = [
        *sum_columns("records", "files"),
        F.max("latest_start").alias("latest_start"),
    ]
    totals = RunningTotals(
        SnapshotTable(spark, f"{output}/totals"), _TOTALS_KEY, agg_exprs
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, "new-files") as materialized_df:
            store.load(materialized_df, batch_id)
        totals.add(compute_intake_totals(store.accepted_records([batch_id])), batch_id)

    incoming_files = filter_by_layout(
        InputTables(spark, data_dir).stream("extract_files", pace.files_per_batch),
        ENROLLMENT_LAYOUTS,
    )
    unique_files = deduplicate_before_join(with_digest(incoming_files), ["digest"])
    run_stream(spark, unique_files.writeStream.foreachBatch(ingest_batch), output, pace)
    return totals.current()
