"""Find likely duplicate clients by fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from hearthline.operators.edit_join import edit_distance_self_join
from hearthline.operators.skew import salted_join
from hearthline.plans.identity.networks import distinct_identities
from hearthline.sources.folders import Scratch, materialize
from hearthline.sources.tables import InputTables


def near_duplicate_clients(shelter: DataFrame) -> DataFrame:
    """Return all client pairs with the same birth date and names within edit distance 2.

    Matching runs on distinct names, and only the matches are joined back to clients.
    No table containing names persists after the call.
    """
    with Scratch(shelter.sparkSession, "near-names") as scratch:
        identities = scratch.table(distinct_identities(shelter), "identities")
        exact_matches = (
            identities.groupBy("dob", "name")
            .count()
            .filter("count > 1")
            .selectExpr("dob", "name AS text_a", "name AS text_b", "0 AS distance")
        )
        matches = edit_distance_self_join(
            identities, "dob", "name", scratch
        ).unionByName(exact_matches)
        left = identities.selectExpr("dob", "name AS text_a", "case_number AS one")
        right = identities.selectExpr("dob", "name AS text_b", "case_number AS other")
        left_matches = scratch.table(
            salted_join(left, matches, ["dob", "text_a"], "inner"), "name-matches"
        )
        pairs = (
            salted_join(left_matches, right, ["dob", "text_b"], "inner")
            .filter("one < other OR one > other AND distance > 0")
            .groupBy(
                least("one", "other").alias("case_a"),
                greatest("one", "other").alias("case_b"),
            )
            .agg(F.min("distance").alias("name_distance"))
        )
        return materialize(pairs, "similar-pairs")


def similar_client_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of shelter case numbers that likely belong to the same person."""
    return near_duplicate_clients(InputTables(spark, data_dir).shelter)
