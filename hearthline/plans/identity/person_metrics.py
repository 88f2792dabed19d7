"""Shelter metrics after resolving duplicate case numbers to one per person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hearthline.defaults import REPORT_PERIOD
from hearthline.functions.months import Period
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.operators.timeline import MONTH
from hearthline.plans.flows.enrollment_flows import metrics_series
from hearthline.plans.flows.people_flows import client_flows
from hearthline.plans.identity.networks import person_links
from hearthline.plans.reports.monthly import Report
from hearthline.plans.reports.profiles import SHELTER
from hearthline.sources.tables import InputTables


def metrics_by_basis(
    enrollments: DataFrame, links: DataFrame, period: Period
) -> DataFrame:
    """Compute monthly metrics and `active_clients` both by case number and by person, as resolved by `links`.

    A person's enrollments that differ only in case number are deduplicated in the person-level metrics.
    """
    linked = broadcast_or_salted_join(
        enrollments, links, ["case_number"], "left", links.count()
    )
    by_person = (
        linked.withColumn("case_number", coalesce("component", "case_number"))
        .drop("component")
        .distinct()
    )

    def compute_metrics(df: DataFrame, basis: str) -> DataFrame:
        metrics = metrics_series(df, period, SHELTER)
        _, stock_column, *flow_columns = metrics.columns
        joined = metrics.join(client_flows(df, period), MONTH)
        return joined.select(
            MONTH,
            lit(basis).alias("basis"),
            stock_column,
            "active_clients",
            *flow_columns
        )

    return compute_metrics(enrollments, "case_number").unionByName(
        compute_metrics(by_person, "person")
    )


def resolved_person_metrics(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Report monthly shelter flows before and after merging each person's case numbers.

    Invalid rows are written to `<output>/quarantine`, but are still used to link case numbers.
    """
    tables = InputTables(spark, data_dir)
    return metrics_by_basis(
        Report.load(tables, SHELTER, output).enrollments(),
        person_links(tables.shelter),
        period,
    )
