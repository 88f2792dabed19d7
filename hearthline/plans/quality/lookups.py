"""Dismissal reasons missing from the lookup table, and their impact on exit metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, trunc, when

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.columns import first_matching_label, alias_columns
from hearthline.functions.enrollment import (
    HOUSED,
    INACTIVE,
    INELIGIBLE,
    STAY_COLUMNS,
    ends_in,
    outcome_is,
)
from hearthline.functions.months import Period
from hearthline.operators.timeline import MONTH, monthly_series
from hearthline.plans.common import Source, filter_not_null, label_table, with_outcome
from hearthline.plans.reports.enrollments import valid_enrollments
from hearthline.plans.reports.profiles import POOL
from hearthline.sources.tables import InputTables


def find_unmapped_reasons(
    extract: DataFrame, reasons: DataFrame, source: Source
) -> DataFrame:
    """Return reasons missing from the source's lookup, with the enrollment count and latest exit date per program."""
    return (
        with_outcome(filter_not_null(extract, "dismissal_reason"), reasons, source)
        .filter("exit_outcome IS NULL")
        .select(*STAY_COLUMNS, "dismissal_reason")
        .distinct()
        .groupBy(lit(source).alias("extract_name"), "program_name", "dismissal_reason")
        .agg(count("*").alias("enrollments"), F.max("end_date").alias("last_end_date"))
    )


def unmapped_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped dismissal reasons, with the provider from the pending list where available."""
    tables = InputTables(spark, data_dir)
    unmapped = find_unmapped_reasons(tables.pool, tables.reasons, "pool").unionByName(
        find_unmapped_reasons(tables.shelter, tables.reasons, "shelter")
    )
    pending = tables.pending_reasons.withColumnRenamed("provider", "pending_provider")
    return unmapped.join(pending, "dismissal_reason", "left").select(
        *unmapped.columns, "pending_provider"
    )


def exits_by_scenario(
    enrollments: DataFrame, reasons: DataFrame, period: Period
) -> DataFrame:
    """Count monthly exits by outcome using the pool lookup, the larger shelter lookup, and null reasons as inactive.

    Exits are pre-aggregated per combination of outcomes, so only the counts are unpivoted by scenario.
    """
    scenarios = {
        "base": col("pool_outcome"),
        "extended": col("shelter_outcome"),
        "blank_inactive": when(isnull("dismissal_reason"), INACTIVE).otherwise(
            col("pool_outcome")
        ),
    }
    conditions = {
        "housed": outcome_is(HOUSED),
        "inactive": outcome_is(INACTIVE),
        "ineligible": outcome_is(INELIGIBLE),
    }
    conditions["uncounted"] = first_matching_label(conditions).isNull()
    monthly_counts = (
        enrollments.filter(ends_in(period))
        .join(reasons, "dismissal_reason", "left")
        .groupBy(trunc("end_date", "month").alias(MONTH), *alias_columns(scenarios))
        .agg(count("*").alias("exits"))
        .unpivot([MONTH, "exits"], list(scenarios), "scenario", "exit_outcome")
        .groupBy(MONTH, "scenario")
        .agg(
            *(
                F.sum(when(condition, col("exits"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return monthly_series(
        monthly_counts,
        period,
        groups=label_table(reasons.sparkSession, "scenario", list(scenarios)),
    )


def exit_lookup_impact(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Show how the pool's exit metrics would change under alternative dismissal reason mappings."""
    tables = InputTables(spark, data_dir)
    return exits_by_scenario(
        valid_enrollments(tables.pool, tables.programs, POOL), tables.reasons, period
    )
