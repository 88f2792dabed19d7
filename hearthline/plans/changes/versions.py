"""Enrollment version history (SCD Type 2), for auditing past reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from hearthline.operators.ordered import BlockedOrder, with_range_blocks
from hearthline.plans.changes.current import CHANGE_ORDER, fields_after_change
from hearthline.sources.folders import new_temp_path, materialize
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

_CHANGE_ORDERING = BlockedOrder("enrollment_id", "block", CHANGE_ORDER)


def versions(changes: DataFrame) -> DataFrame:
    """Return one row per enrollment version, valid from the change that created it until the next update or delete.

    No-op changes do not create a version. Changes with equal timestamps produce zero-length validity intervals.
    """
    states = changes.select(
        "enrollment_id", *CHANGE_ORDER, fields_after_change().alias("fields")
    ).distinct()
    lagged = _CHANGE_ORDERING.with_previous(
        with_range_blocks(states, _CHANGE_ORDERING), "fields_before", col("fields")
    )
    transitions = materialize(
        lagged.filter("fields IS DISTINCT FROM fields_before").drop("fields_before"),
        "turns",
    )
    starts_version = isnotnull("fields")
    numbered = _CHANGE_ORDERING.with_running_sum(
        transitions, "version_number", starts_version.cast("int")
    )
    intervals = _CHANGE_ORDERING.with_next(numbered, "valid_to", col("changed_at"))
    return intervals.filter(starts_version).selectExpr(
        "enrollment_id",
        "version_number",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "fields.*",
    )


def enrollment_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each enrollment with its validity interval. A rerun overwrites the table."""
    return publish(
        versions(InputTables(spark, data_dir).changes),
        f"{output or new_temp_path(spark, 'audit')}/versions",
    )
