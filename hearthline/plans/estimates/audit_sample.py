"""Reproducible random sampling of clients for case file audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, xxhash64

from hearthline.defaults import REPORT_DATE
from hearthline.functions.enrollment import is_active_on
from hearthline.operators.ranking import top_n_per_key
from hearthline.plans.common import filter_not_null, filter_source_programs
from hearthline.sources.tables import InputTables


def sample_clients(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` distinct clients per program, or all of its clients if there are fewer.

    Clients are ranked by a seeded hash, so each is equally likely to be selected regardless of their row
    count. The sample is deterministic across input orderings and task retries.
    """
    eligible = (
        filter_not_null(df, "case_number")
        .select("program_name", "case_number")
        .distinct()
    )
    sample_hash = xxhash64(lit(seed), "program_name", "case_number")
    eligible_counts = eligible.groupBy("program_name").agg(
        count("*").alias("eligible_clients")
    )
    return (
        top_n_per_key(
            eligible,
            ["program_name"],
            [sample_hash, "case_number"],
            size,
            "draw_number",
        )
        .join(eligible_counts, "program_name")
        .select("program_name", "draw_number", "case_number", "eligible_clients")
    )


def case_audit_sample(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DATE,
    size: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Draw a random sample of each shelter program's active clients. The same seed gives the same sample."""
    tables = InputTables(spark, data_dir)
    return sample_clients(
        filter_source_programs(tables.shelter, tables.programs, "shelter").filter(
            is_active_on(day)
        ),
        size,
        seed,
    )
