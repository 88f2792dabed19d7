"""Checks on the composition rule, which classifies households by the members who share a family name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from hearthline.functions.enrollment import YOUTH
from hearthline.plans.common import filter_not_null
from hearthline.plans.reports.enrollments import drop_identifiers
from hearthline.plans.reports.households import (
    build_household_table,
    aggregate_households,
    household_type_by_composition,
    with_household_type_by_composition,
    with_household_type_by_program,
)
from hearthline.plans.reports.profiles import COMPOSITION, SHELTER
from hearthline.sources.tables import InputTables


def sizes_of_youth_households(shelter: DataFrame) -> DataFrame:
    """Count the enrollments and households classified as youth by the composition rule, per household size.

    Size 0 contains the rows without a family name, which the rule classifies as youth regardless of age.
    """
    return (
        aggregate_households(_distinct_rows(shelter))
        .filter(household_type_by_composition(COMPOSITION) == YOUTH)
        .groupBy("household_size")
        .agg(
            F.sum("enrollments").alias("enrollments"),
            count("family_name").alias("households"),
        )
    )


def youth_household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the household size distribution of enrollments classified as youth by the composition rule."""
    return sizes_of_youth_households(InputTables(spark, data_dir).shelter)


def compare_household_rules(shelter: DataFrame, programs: DataFrame) -> DataFrame:
    """Count enrollments and clients for each pair of program-based and composition-based household types."""
    classified = with_household_type_by_program(
        _distinct_rows(shelter), programs, SHELTER
    ).withColumn("program_type", coalesce("household_type", lit("Unmapped")))
    return (
        with_household_type_by_composition(
            classified, COMPOSITION, build_household_table(shelter)
        )
        .groupBy("program_type", col("household_type").alias("composition_type"))
        .agg(
            count("*").alias("enrollments"),
            count_distinct("case_number").alias("clients"),
        )
    )


def household_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate household type by program against household type by family composition."""
    tables = InputTables(spark, data_dir)
    return compare_household_rules(tables.shelter, tables.programs)


def _distinct_rows(shelter: DataFrame) -> DataFrame:
    return filter_not_null(
        drop_identifiers(shelter, COMPOSITION), "case_number"
    ).distinct()
