"""Cluster clients into connected components using exact matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim

from hearthline.functions.names import known_birth_date, lowercase_and_remove_spaces
from hearthline.operators.components import connected_components_by_group
from hearthline.operators.skew import salted_join
from hearthline.plans.common import filter_not_null
from hearthline.sources.folders import materialize
from hearthline.sources.tables import InputTables


def distinct_identities(shelter: DataFrame) -> DataFrame:
    """Return each client's distinct pairs of normalized `name` (lowercase, no spaces) and known `dob`."""
    named = shelter.filter(trim("client_name") != "")
    normalized = named.withColumns(
        {
            "name": lowercase_and_remove_spaces(col("client_name")),
            "dob": known_birth_date(),
        }
    )
    return (
        filter_not_null(normalized, "case_number", "dob")
        .select("case_number", "name", "dob")
        .distinct()
    )


def with_group_totals(
    clients: DataFrame, components: DataFrame, group_column: str, *totals: Column
) -> DataFrame:
    """Add a group ID (the component's lowest case number) and the group's `totals`. Expects one row per client."""
    members = clients.join(components, "case_number", "left").withColumn(
        group_column, coalesce("component", "case_number")
    )
    members = materialize(members.drop("component"), "members")
    return salted_join(
        members, members.groupBy(group_column).agg(*totals), [group_column]
    )


def build_household_networks(shelter: DataFrame) -> DataFrame:
    """Return each client's network of shared households, with its client and household counts."""
    memberships = filter_not_null(shelter, "case_number").select(
        "case_number", "family_id"
    )
    household_members = filter_not_null(memberships, "family_id")
    # A household belongs to exactly one network, so count it once under its lowest case number.
    representatives = household_members.groupBy("family_id").agg(
        F.min("case_number").alias("case_number")
    )
    clients = (
        representatives.unionByName(
            memberships.select("case_number"), allowMissingColumns=True
        )
        .groupBy("case_number")
        .agg(count("family_id").alias("families"))
    )
    components = connected_components_by_group(
        household_members.distinct(), "case_number", ["family_id"]
    )
    totals = (
        count("*").alias("network_clients"),
        F.sum("families").alias("network_families"),
    )
    return with_group_totals(clients, components, "network_id", *totals).select(
        "case_number", "network_id", "network_clients", "network_families"
    )


def household_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the shelter clients who are connected through shared households, since people move between them."""
    return build_household_networks(InputTables(spark, data_dir).shelter)


def person_links(shelter: DataFrame) -> DataFrame:
    """Map case numbers linked by name and birth date to their lowest one (`component`), omitting self-mappings."""
    return connected_components_by_group(
        distinct_identities(shelter), "case_number", ["name", "dob"]
    )


def resolve_persons(shelter: DataFrame) -> DataFrame:
    """Assign one `person_id` to all case numbers connected by a shared name and birth date."""
    clients = (
        filter_not_null(shelter, "case_number")
        .groupBy("case_number")
        .agg(F.min("start_date").alias("first_date"))
    )
    components = person_links(shelter)
    totals = (
        count("*").alias("case_numbers"),
        F.min("first_date").alias("person_first_date"),
    )
    return with_group_totals(clients, components, "person_id", *totals).select(
        "case_number", "person_id", "case_numbers", "person_first_date"
    )


def duplicate_client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve people entered under several case numbers, and correct their first date of identification."""
    return resolve_persons(InputTables(spark, data_dir).shelter)
