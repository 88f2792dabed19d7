"""Monthly counts for public release, with small-cell suppression to protect against re-identification."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

from hearthline.defaults import REPORT_PERIOD
from hearthline.errors import InputError
from hearthline.functions.columns import first_matching_label, sum_columns
from hearthline.functions.enrollment import closing_date, is_coded_chronic, is_veteran
from hearthline.functions.months import Period
from hearthline.operators.suppression import with_suppression_flag
from hearthline.operators.timeline import (
    MONTH,
    Event,
    month_bucket,
    monthly_series,
    presence_delta,
    aggregate_events,
)
from hearthline.plans.common import filter_source_programs, single_row_table
from hearthline.plans.reports.enrollments import valid_enrollments, alias_extra_columns
from hearthline.plans.reports.profiles import SHELTER
from hearthline.sources.csv_files import publish_csv
from hearthline.sources.folders import new_temp_path, materialize
from hearthline.sources.tables import InputTables

log = logging.getLogger(__name__)

_DIMENSION_COLUMNS = ("program_name", "subpopulation")

# DuckDB reference query over views of the tables, for validating the job's output (except `withheld`) on small data.
ACTIVE_COUNTS_SQL = """
WITH months AS (
    SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS DATE) AS report_month
), active AS (
    SELECT report_month, program_name, case_number,
        CASE WHEN veteran_status = 'Yes' AND chronic_code = 'CH' THEN 'chronic_veteran'
            WHEN veteran_status = 'Yes' THEN 'veteran_only'
            WHEN chronic_code = 'CH' THEN 'chronic_only' ELSE 'neither' END AS subpopulation
    FROM (SELECT DISTINCT * EXCLUDE (client_name, gender, race_ethnicity, dob) FROM shelter_extract)
    JOIN program_types USING (program_name)
    JOIN months ON start_date <= last_day(report_month)
        AND (end_date IS NULL OR end_date < start_date OR end_date > last_day(report_month))
    WHERE case_number IS NOT NULL AND shelter_type IS NOT NULL
)
SELECT report_month, program_name, subpopulation, count(case_number) AS actively_homeless,
    count(DISTINCT case_number) BETWEEN 1 AND 10 AS is_small
FROM months LEFT JOIN active USING (report_month)
GROUP BY report_month, CUBE (program_name, subpopulation)
HAVING actively_homeless > 0 OR grouping(program_name, subpopulation) = 3
"""


def compute_active_counts(enrollments: DataFrame, period: Period) -> DataFrame:
    """Count the enrollments and distinct `clients` active at each month end, by program and subpopulation.

    Rolled-up dimensions are null. Zero counts are omitted, except for each month's grand total.
    """
    veteran_filter = is_veteran()
    chronic_filter = is_coded_chronic()
    segment_filters = {
        "chronic_veteran": veteran_filter & chronic_filter,
        "veteran_only": veteran_filter,
        "chronic_only": chronic_filter,
    }
    df = enrollments.withColumn(
        "subpopulation", first_matching_label(segment_filters, "neither")
    )
    for column in _DIMENSION_COLUMNS:
        df = df.withColumn(column, explode(array(column, lit(None))))
    boundary_deltas = ((col("start_date"), 1), (closing_date(), -1))
    client_keys = [*_DIMENSION_COLUMNS, "case_number"]
    count_columns = ["actively_homeless", "clients"]
    monthly_deltas = (
        aggregate_events(
            df,
            client_keys,
            MONTH,
            [
                Event(month_bucket(period, day), {"actively_homeless": delta})
                for day, delta in boundary_deltas
            ],
        )
        .withColumn("clients", presence_delta("actively_homeless", client_keys, MONTH))
        .groupBy(*_DIMENSION_COLUMNS, MONTH)
        .agg(*sum_columns(*count_columns))
    )
    grand_total_key = single_row_table(
        df.sparkSession, **dict.fromkeys(_DIMENSION_COLUMNS)
    )
    monthly_counts = monthly_series(
        monthly_deltas, period, count_columns, grand_total_key
    )
    return monthly_counts.filter(
        "actively_homeless > 0 OR program_name IS NULL AND subpopulation IS NULL"
    )


def public_counts_release(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    max_small: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Publish monthly active shelter enrollment counts by program and subpopulation, suppressing small cells.

    Cells with 1 to `max_small` clients are suppressed, along with just enough complementary cells that no sum or
    difference of the month's released counts reveals them. Suppressed counts are blank in `<output>/release_csv`.
    The returned DataFrame contains all counts and the `is_small` flag, and is for internal use.
    """
    if max_small < 0:
        raise InputError(
            f"the limit for small counts must be 0 or more, not {max_small}"
        )
    tables = InputTables(spark, data_dir)
    extract, _ = alias_extra_columns(tables.read_whole(SHELTER.table), SHELTER)
    enrollments = valid_enrollments(
        filter_source_programs(extract, tables.programs, "shelter"),
        tables.programs,
        SHELTER,
    )
    counts = compute_active_counts(enrollments, period).withColumn(
        "is_small", col("clients").between(1, max_small)
    )
    cells = materialize(
        with_suppression_flag(
            counts.drop("clients"),
            MONTH,
            *_DIMENSION_COLUMNS,
            "actively_homeless",
            "is_small",
        ),
        "cells",
    )
    release_df = cells.withColumn(
        "actively_homeless", expr("if(withheld, NULL, actively_homeless)")
    ).drop("is_small")
    csv_dir = publish_csv(
        release_df.orderBy(MONTH, *_DIMENSION_COLUMNS),
        f"{output or new_temp_path(spark, 'release')}/release_csv",
    )
    log.info("wrote the release to %s", csv_dir)
    return cells
