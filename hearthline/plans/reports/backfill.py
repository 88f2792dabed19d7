"""Resumable backfill of the pool roster across multiple months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, last_day, lit, when

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.columns import quote_identifier
from hearthline.functions.enrollment import is_active_on
from hearthline.functions.months import Month, Period
from hearthline.operators.timeline import MONTH
from hearthline.plans.reports.monthly import Report
from hearthline.plans.reports.profiles import POOL
from hearthline.plans.reports.roster import ACTIVE, EXITED, enrich_enrollments
from hearthline.sources.folders import Scratch, get_file_fingerprints
from hearthline.sources.store import PartitionedTable, read_metadata, write_metadata
from hearthline.sources.tables import InputTables

# Months written per scan of the enrollments. An interrupted run loses at most this many months of progress.
MONTHS_PER_PASS = 12


def build_monthly_rosters(enriched: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Explode each enriched enrollment into one row per month and cohort it belongs to, without a shuffle."""
    exploded = enriched.select(
        explode(lit([month.first_day for month in months])).alias(MONTH), "*"
    )
    is_active = is_active_on(last_day(MONTH))
    has_exited = col("end_date").between(col(MONTH), last_day(MONTH))
    cohort = explode(array(when(is_active, ACTIVE), when(has_exited, EXITED))).alias(
        "cohort"
    )
    return (
        exploded.filter(is_active | has_exited)
        .select(MONTH, cohort, *enriched.columns)
        .filter("cohort IS NOT NULL")
    )


def roster_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    output: str | None = None,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write the pool roster for every month of a period to `rosters`, partitioned by month.

    Only the period's partitions are overwritten. After an interruption, `resume` writes only the months
    that the previous run did not complete. If the input has changed since then, the whole period is rewritten,
    because every month must reflect the same history. Returns the period's rows as stored.
    """
    report = Report.load(InputTables(spark, data_dir), POOL, output, strict)
    enriched = enrich_enrollments(report.enrollments(), POOL)
    schema = report.delivered(build_monthly_rosters(enriched, [period.first])).schema
    table = PartitionedTable(spark, f"{report.output}/rosters", MONTH, schema)

    state_path = f"{report.output}/_BACKFILL"
    fingerprints = get_file_fingerprints(enriched)
    partitions = table.partitions()
    run_state = read_metadata(spark, state_path) if resume else {}
    if run_state.get("inputs") != fingerprints:
        run_state = {"inputs": fingerprints, "before": partitions}
        write_metadata(spark, state_path, run_state)
    completed = {
        value
        for value, directory in partitions.items()
        if directory != run_state["before"].get(value)
    }
    pending = [
        month for month in period.months if _partition_value(month) not in completed
    ]
    with Scratch(spark, "backfill") as scratch:
        if len(pending) > MONTHS_PER_PASS:
            enriched = scratch.table(enriched, "enriched")
        for start in range(0, len(pending), MONTHS_PER_PASS):
            months = pending[start : start + MONTHS_PER_PASS]
            table.replace(
                report.delivered(build_monthly_rosters(enriched, months)),
                map(_partition_value, months),
            )
    return table.read(map(_partition_value, period.months)).select(
        *map(quote_identifier, schema.names)
    )


def _partition_value(month: Month) -> str:
    return month.first_day.isoformat()
