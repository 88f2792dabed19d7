"""Housing outcomes compared by program, demographic group and assessed need."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    when,
)

from hearthline.defaults import REPORT_PERIOD, REPORT_YEAR
from hearthline.functions.columns import first_matching_label, sum_columns
from hearthline.functions.enrollment import (
    HOUSED,
    STAY_COLUMNS,
    closing_date,
    days_enrolled,
    ends_in,
    outcome_is,
    valid_score,
)
from hearthline.functions.months import Period
from hearthline.plans.common import (
    distinct_stays,
    filter_not_null,
    filter_source_programs,
    single_row_table,
    with_outcome,
)
from hearthline.sources.tables import InputTables

DEMOGRAPHICS = ("gender", "race", "ethnicity")
SCORE_BAND_WIDTH = 10

_EXIT_COUNTERS = ("exits", "placements", "timed_placements", "days_to_housing")
_RATE = "try_divide(placements, exits) AS placement_rate"
_MEAN_DAYS = "try_divide(days_to_housing, timed_placements) AS avg_days_to_housing"


def build_scorecard(stays: DataFrame, programs: DataFrame, period: Period) -> DataFrame:
    """Roll up clients served and housing outcomes by program, provider and system for stays open during the period.

    `stays` must have an `exit_outcome` column. Client counts are distinct counts, so they are not additive.
    """
    in_period = (col("start_date") <= period.last_day) & coalesce(
        closing_date() >= period.first_day, lit(True)
    )
    grain = first_matching_label(
        {
            "system": grouping("provider") == 1,
            "provider": grouping("program_name") == 1,
        },
        "program",
    )
    additive_columns = ("stays", *_EXIT_COUNTERS)
    rollup = (
        stays.filter(in_period)
        .join(programs.select("program_name", "provider"), "program_name")
        .rollup("provider", "program_name")
        .agg(
            grain.alias("grain"),
            count_distinct("case_number").alias("clients"),
            count("*").alias("stays"),
            *_exit_counters(ends_in(period)),
        )
    )
    empty_total = single_row_table(
        stays.sparkSession,
        grain="system",
        clients=0,
        **dict.fromkeys(additive_columns, 0),
    )
    return (
        rollup.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "provider", "program_name")
        .agg(*sum_columns("clients", *additive_columns))
        .selectExpr(
            "grain",
            "provider",
            "program_name",
            "clients",
            "stays",
            "exits",
            "placements",
            _RATE,
            _MEAN_DAYS,
        )
    )


def program_scorecard(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare annual clients served and housing outcomes by shelter program and provider, with a system total."""
    tables = InputTables(spark, data_dir)
    stays = distinct_stays(
        filter_source_programs(tables.shelter, tables.programs, "shelter"),
        "dismissal_reason",
    )
    return build_scorecard(
        with_outcome(stays, tables.reasons, "shelter"),
        tables.programs,
        Period.of_year(year),
    )


def results_by_group(
    pool: DataFrame,
    reasons: DataFrame,
    period: Period,
    attributes: Sequence[str] = DEMOGRAPHICS,
) -> DataFrame:
    """Aggregate the period's exits and placements over a cube of the attributes; null marks a subtotal.

    An attribute is `Multiple` if duplicate rows for an exit conflict on it, and `Missing` if it is null in all of them.
    """

    def resolve_attribute(name: str) -> Column:
        fallback_conditions = {
            "Missing": F.min(name).isNull(),
            "Multiple": F.min(name) != F.max(name),
        }
        return coalesce(first_matching_label(fallback_conditions), F.min(name)).alias(
            name
        )

    exits = (
        filter_not_null(pool, "case_number")
        .filter(ends_in(period))
        .groupBy(*STAY_COLUMNS, "dismissal_reason")
        .agg(*map(resolve_attribute, attributes))
    )
    cube = (
        with_outcome(exits, reasons, "pool")
        .groupBy(*attributes)
        .agg(*_exit_counters(lit(True)))
        .cube(*attributes)
        .agg(*sum_columns(*_EXIT_COUNTERS))
    )
    empty_total = single_row_table(
        pool.sparkSession, **dict.fromkeys(_EXIT_COUNTERS, 0)
    )
    return (
        cube.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(*attributes)
        .agg(*sum_columns(*_EXIT_COUNTERS))
        .selectExpr(*attributes, "exits", "placements", _RATE, _MEAN_DAYS)
    )


def housing_equity_breakdown(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare the pool's housing outcomes across gender, race and ethnicity, individually and in combination."""
    tables = InputTables(spark, data_dir)
    return results_by_group(tables.pool, tables.reasons, period)


def results_by_score(assessments: DataFrame, reasons: DataFrame) -> DataFrame:
    """Count stays, exits and placements per assessment instrument and ten-point score band.

    Each stay uses its highest valid score, with the family instrument taking precedence over the single one.
    Stays without a valid score get instrument `none` and band -1.
    """
    stays = (
        filter_not_null(assessments, "case_number", "start_date")
        .groupBy(*STAY_COLUMNS, "dismissal_reason")
        .agg(
            F.max(valid_score("family_score")).alias("family"),
            F.max(valid_score("single_score")).alias("single"),
        )
    )
    instrument = first_matching_label(
        {"family": isnotnull("family"), "single": isnotnull("single")}, "none"
    )
    score = coalesce("family", "single")
    band = coalesce(score - score % SCORE_BAND_WIDTH, lit(-1))
    return (
        with_outcome(stays, reasons, "pool")
        .groupBy(instrument.alias("instrument"), band.alias("score_band"))
        .agg(count("*").alias("stays"), *_exit_counters(isnotnull("end_date")))
        .selectExpr(
            "instrument", "score_band", "stays", "exits", "placements", _MEAN_DAYS
        )
    )


def score_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare housing placements and time to housing across levels of assessed need."""
    tables = InputTables(spark, data_dir)
    return results_by_score(tables.assessments, tables.reasons)


def _exit_counters(has_exited: Column) -> list[Column]:
    """Return the additive aggregates used to derive the placement rate and mean days to housing."""
    is_placement = has_exited & outcome_is(HOUSED)
    days_to_housing = when(is_placement, days_enrolled())
    aggregates = (
        count_if(has_exited),
        count_if(is_placement),
        count(days_to_housing),
        F.sum(days_to_housing),
    )
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, _EXIT_COUNTERS)
    ]
