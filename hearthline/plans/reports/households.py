"""Derive the household type from the program or from household composition (clients sharing a family name)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from hearthline.functions.enrollment import (
    MAX_YOUTH_AGE,
    SINGLE_ADULTS,
    YOUTH,
    is_young_head,
)
from hearthline.plans.common import filter_not_null
from hearthline.plans.reports.profiles import HouseholdRule, Profile
from hearthline.sources.folders import materialize


def with_household_type_by_program(
    df: DataFrame, programs: DataFrame, profile: Profile
) -> DataFrame:
    """Add `household_type` from the program lookup table, or null for an unmatched program.

    Shelters have no youth programs, so their profile classifies a young head of household as youth in any
    program. The other members of that household keep the program's type.
    """
    program_types = programs.selectExpr(
        "program_name", f"{profile.source}_type AS household_type"
    )
    classified_df = df.join(program_types, "program_name", "left")
    if profile.household_rule is not HouseholdRule.PROGRAM_OR_YOUNG_HEAD:
        return classified_df
    return classified_df.withColumn(
        "household_type", when(is_young_head(), YOUTH).otherwise(col("household_type"))
    )


def aggregate_households(df: DataFrame) -> DataFrame:
    """Compute `enrollments`, `household_size` (distinct clients) and `oldest_age` per family name.

    Rows with a null family name belong to no household. They are grouped into one row with size 0 and a null age.
    """
    has_family_name = isnotnull("family_name")
    return df.groupBy("family_name").agg(
        count("*").alias("enrollments"),
        count_distinct(when(has_family_name, col("case_number"))).alias(
            "household_size"
        ),
        F.max(when(has_family_name, col("age"))).alias("oldest_age"),
    )


def household_type_by_composition(profile: Profile) -> Column:
    """Classify a household as a family or a single adult if any member is over 24, and as youth otherwise."""
    adult_type = when(col("household_size") > 1, profile.family_type).otherwise(
        SINGLE_ADULTS
    )
    return when(col("oldest_age") > MAX_YOUTH_AGE, adult_type).otherwise(YOUTH)


def build_household_table(members: DataFrame) -> DataFrame:
    """Materialize the household aggregates for clients with a family name. Duplicates do not affect size or age."""
    return materialize(
        aggregate_households(filter_not_null(members, "case_number", "family_name")),
        "households",
    )


def with_household_type_by_composition(
    df: DataFrame, profile: Profile, households: DataFrame
) -> DataFrame:
    """Add `household_size`, `oldest_age` and `household_type` using the result of `build_household_table`.

    That table is materialized, so Spark broadcasts it if it is small, and otherwise splits skewed partitions.
    """
    return (
        df.join(households.drop("enrollments"), "family_name", "left")
        .withColumn("household_size", coalesce("household_size", lit(0)))
        .withColumn("household_type", household_type_by_composition(profile))
    )
