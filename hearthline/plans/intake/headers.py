"""Validate each received file's CSV header against its layout."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from hearthline.functions.columns import prevent_inlining, first_matching_label
from hearthline.functions.csv_values import split_fields, extract_header, split_records
from hearthline.plans.intake.layouts import LAYOUTS, Layout
from hearthline.sources.tables import InputTables

OK = "ok"
EMPTY = "empty"
UNKNOWN_LAYOUT = "unknown_layout"
MISSING_HEADERS = "missing_headers"


def filter_by_layout(files: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return files.filter(col("layout").isin([layout.name for layout in layouts]))


def by_layout(
    layouts: Sequence[Layout], get_value: Callable[[Layout], object]
) -> Column:
    """Map each file's layout to the literal `get_value(layout)`, or null if it is not in `layouts`."""
    return coalesce(
        *(
            when(col("layout") == layout.name, lit(get_value(layout)))
            for layout in layouts
        )
    )


def with_header_check(files: DataFrame) -> DataFrame:
    """Add each file's parsed `header`, validation `status` and pipe-delimited `missing_headers`."""
    required = by_layout(LAYOUTS, lambda layout: sorted(layout.headers.values()))
    error_conditions = {
        UNKNOWN_LAYOUT: required.isNull(),
        EMPTY: isnull("header"),
        MISSING_HEADERS: isnotnull("missing_headers"),
    }
    return (
        files.withColumn(
            "header", prevent_inlining(split_fields(extract_header(col("csv_text"))))
        )
        .withColumn(
            "missing_headers",
            nullif(array_join(array_except(required, "header"), "|"), lit("")),
        )
        .withColumn("status", first_matching_label(error_conditions, OK))
    )


def refused_files(files: DataFrame) -> DataFrame:
    """Return the files that fail header validation, with their status and missing headers."""
    invalid_files = with_header_check(files).filter(col("status") != OK)
    return invalid_files.select(
        "file_id", "file_name", "layout", "status", "missing_headers"
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Return each file's status, missing headers and record count, including malformed records."""
    record_count = greatest(
        array_size(split_records(col("csv_text"))) - 1, lit(0)
    ).cast("bigint")
    return with_header_check(files).select(
        "file_id",
        "layout",
        "status",
        "missing_headers",
        when(col("status") != UNKNOWN_LAYOUT, record_count).alias("records"),
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every received file against its layout, so that a renamed header cannot leak client names."""
    return audit_headers(InputTables(spark, data_dir).files)
