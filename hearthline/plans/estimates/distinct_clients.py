"""Approximate distinct client counts using mergeable sketches, which avoid shuffling case numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
)

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.enrollment import starts_in
from hearthline.functions.months import Period
from hearthline.operators.timeline import MONTH
from hearthline.plans.common import (
    Source,
    collect_code_rows,
    filter_not_null,
    filter_source_programs,
    single_row_table,
    get_source_programs,
)
from hearthline.sources.folders import new_temp_path
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14


def monthly_client_sketches(extract: DataFrame, period: Period) -> DataFrame:
    """Build a HyperLogLog `sketch` of the clients who entered each program in each month."""
    return (
        filter_not_null(extract, "case_number", "program_name")
        .filter(starts_in(period))
        .groupBy("program_name", trunc("start_date", "month").alias(MONTH))
        .agg(hll_sketch_agg("case_number", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients over a cube of program and month. Nulls mark subtotals and the grand total."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_clients")
    return (
        sketches.cube("program_name", MONTH)
        .agg(estimate)
        .unionByName(
            single_row_table(sketches.sparkSession, approx_clients=0),
            allowMissingColumns=True,
        )
        .groupBy("program_name", MONTH)
        .agg(F.max("approx_clients").alias("approx_clients"))
    )


def approx_clients_served(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Estimate the distinct clients entering each shelter program by month, with subtotals and a grand total.

    The sketches are written to `<output>/client_sketches` and can be merged to compute other rollups.
    """
    sketches = monthly_client_sketches(InputTables(spark, data_dir).shelter, period)
    return estimate_distinct_clients(
        publish(sketches, f"{output or new_temp_path(spark, 'served')}/client_sketches")
    )


def estimate_shared_clients(
    pool: DataFrame, shelter: DataFrame, programs: DataFrame
) -> DataFrame:
    """Estimate the client overlap for each pair of pool and shelter programs by intersecting theta sketches."""

    def build_sketches(extract: DataFrame, source: Source) -> DataFrame:
        return (
            filter_source_programs(
                filter_not_null(extract, "case_number"), programs, source
            )
            .groupBy(col("program_name").alias(f"{source}_program"))
            .agg(
                theta_sketch_agg("case_number", SKETCH_BITS).alias(f"{source}_clients")
            )
        )

    shelter_programs = [
        row.program_name
        for row in collect_code_rows(
            get_source_programs(programs, "shelter"), "programs"
        )
    ]
    overlap_estimate = theta_sketch_estimate(
        theta_intersection("pool_clients", "shelter_clients")
    )
    return (
        build_sketches(pool, "pool")
        .withColumn(
            "shelter_program", explode(lit(shelter_programs).cast("array<string>"))
        )
        .join(build_sketches(shelter, "shelter"), "shelter_program")
        .select(
            "pool_program", "shelter_program", overlap_estimate.alias("approx_shared")
        )
    )


def approx_program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many clients each pool program shares with each shelter program."""
    tables = InputTables(spark, data_dir)
    return estimate_shared_clients(tables.pool, tables.shelter, tables.programs)
