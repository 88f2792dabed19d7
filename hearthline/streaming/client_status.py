"""Streaming by-name status for every shelter client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from hearthline.functions.columns import first_matching_label
from hearthline.functions.enrollment import is_open, ranked_exit
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.sources.folders import new_temp_path, materialized
from hearthline.sources.store import KeyedTable
from hearthline.sources.tables import InputTables
from hearthline.streaming.runner import CATCH_UP, TriggerConfig, run_stream


def compute_client_statuses(enrollments: DataFrame) -> DataFrame:
    """Compute each client's first and last start date, last exit date and status (active, housed, inactive or other).

    `enrollments` must have an `exit_outcome` column and may be a stream. Only minimums and maximums are
    tracked, so the state per client has a fixed size and duplicate rows have no effect.
    """
    last_exit = col("last_exit")
    status_conditions = {
        "active": col("any_open"),
        "housed": last_exit["housed"],
        "inactive": last_exit["inactive"],
    }
    return (
        filter_not_null(enrollments, "case_number", "start_date")
        .groupBy("case_number")
        .agg(
            F.min("start_date").alias("first_identified_date"),
            F.max("start_date").alias("last_start_date"),
            F.max(ranked_exit()).alias("last_exit"),
            bool_or(is_open()).alias("any_open"),
        )
        .withColumns(
            {
                "last_exit_date": last_exit["day"],
                "status": first_matching_label(status_conditions, "other"),
            }
        )
        .drop("last_exit", "any_open")
    )


def stream_client_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain every shelter client's status in `<output>/clients`, upserting only the clients in each batch."""
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "client-status")
    enrollments = with_outcome(
        tables.stream("shelter_extract", pace.files_per_batch),
        tables.reasons,
        "shelter",
    )
    statuses = compute_client_statuses(enrollments)
    clients_table = KeyedTable(
        spark, f"{output}/clients", ["case_number"], statuses.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: the sort in `upsert` evaluates its input twice, but state should be updated only once.
        with materialized(batch_df, "statuses") as materialized_df:
            clients_table.upsert(materialized_df, batch_id)

    run_stream(
        spark,
        statuses.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        pace,
    )
    return clients_table.read()
