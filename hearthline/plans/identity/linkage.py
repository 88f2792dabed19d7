"""Probabilistic record linkage of case numbers, with match weights learned from the extracts.

Client pairs are never materialized. Fitting the weights only needs the number of pairs that agree on each set of
fields, which is derived from group sizes. For linking, each profile emits a match key for every combination of its
values that implies a probable match, and clients that share a key are linked.

Each profile has many keys, so profiles are shuffled instead of keys. Partitioning by household co-locates all clients
sharing a key that includes it, so those keys are generated and compared locally; likewise for the other `_ANCHORS`.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    broadcast,
    col,
    count,
    count_distinct,
    dense_rank,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
)

from hearthline.models.match_weights import MatchModel, informative_patterns
from hearthline.operators import skew
from hearthline.operators.components import connected_components_by_group
from hearthline.plans.common import filter_not_null
from hearthline.plans.identity.evidence import (
    DISTINCT_VALUES_THRESHOLD,
    build_client_profiles,
    hash_if_present,
    own_records,
)
from hearthline.plans.identity.networks import with_group_totals
from hearthline.sources.folders import Scratch, new_temp_path
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

# Comparison fields, with an initial estimate of the probability that two members of a household agree on each.
# None means the same probability as for unrelated clients.
FIELDS = {
    "surname": 0.8,
    "given_name": None,
    "dob": 0.01,
    "household": 0.9,
    "demographics": 0.4,
}

# Use two hashes: with billions of keys, 64-bit collisions would link unrelated clients.
_KEY = ("key_high", "key_low")

# Blocking keys used to partition profiles, in descending order of cardinality.
_ANCHORS = ("household", "dob", "surname")
_PROFILES_PER_TASK = 150_000

# Deduplicating a profile array is quadratic and duplicates only cost space, so longer arrays are left as they are.
_MAX_PRUNED_LIST_SIZE = 128


class ValueFrequencies(NamedTuple):
    """Client counts for the values of a field that more than one client has.

    `common` is small enough to broadcast. `rare` holds the remaining values, or is None if all fit in `common`.
    """

    common: DataFrame
    rare: DataFrame | None


def count_value_frequencies(
    profiles: DataFrame, field: str, scratch: Scratch
) -> ValueFrequencies:
    """Count distinct clients per value of `field` in the profile arrays."""
    values = profiles.select(
        "case_number",
        "whole",
        explode(array_distinct(f"profiles.{field}")).alias(field),
    )
    deduplicated = filter_not_null(
        values.filter("whole").union(values.filter("NOT whole").distinct()), field
    )
    count_column = f"{field}_bearers"
    counts = scratch.table(
        deduplicated.groupBy(field)
        .agg(count("*").alias(count_column))
        .filter(f"{count_column} > 1"),
        "bearers",
    )
    num_values, total = counts.agg(count("*"), F.sum(count_column)).first()
    if num_values <= skew.MAX_BROADCAST_ROWS:
        return ValueFrequencies(counts, None)
    is_common = col(count_column) * skew.MAX_BROADCAST_ROWS >= total
    return ValueFrequencies(counts.filter(is_common), counts.filter(~is_common))


def with_value_frequencies(
    profiles: DataFrame, frequencies: dict[str, ValueFrequencies]
) -> DataFrame:
    """Add `<field>_bearers`, the number of clients with each value, to hashed profiles.

    Values unique to one client cannot match, so their count is null.
    """
    for field, (common, rare) in frequencies.items():
        profiles = profiles.join(broadcast(common), field, "left")
        if rare is not None:
            is_rare = isnotnull(field) & isnull(f"{field}_bearers")
            with_rare_counts = (
                profiles.filter(is_rare)
                .drop(f"{field}_bearers")
                .join(rare, field, "left")
            )
            profiles = profiles.filter(~is_rare).unionByName(with_rare_counts)
    return profiles


def fit_match_model(profiles: DataFrame) -> MatchModel:
    """Fit the match model to pair counts per agreement pattern. Expects one profile per client."""
    single_field_patterns = [1 << bit for bit in range(len(FIELDS))]
    profiles = profiles.select(
        *(hash_if_present(col(field)).alias(field) for field in FIELDS)
    )
    groups = []
    for anchor, patterns in _group_patterns_by_anchor(
        [*single_field_patterns, *informative_patterns(len(FIELDS))]
    ):
        unpartitioned = profiles
        if anchor:
            partitioned, unpartitioned = skew.partition_and_split_hot_keys(
                filter_not_null(profiles, anchor), anchor, _PROFILES_PER_TASK
            )
            groups.append(
                _pattern_keys(partitioned, patterns).groupBy(
                    anchor, "pattern", "key_high"
                )
            )
        groups.append(
            _pattern_keys(unpartitioned, patterns).groupBy("pattern", "key_high")
        )
    group_sizes = (
        group.count().selectExpr("pattern", "CAST(count AS DECIMAL(18, 0)) AS clients")
        for group in groups
    )
    pair_counts = dict(
        reduce(DataFrame.union, group_sizes)
        .filter("clients > 1")
        .groupBy("pattern")
        .agg(expr("sum(clients * (clients - 1)) / 2"))
        .collect()
    )
    single_field_counts = [
        pair_counts.pop(pattern, 0) for pattern in single_field_patterns
    ]
    return MatchModel.fit(
        profiles.count(), single_field_counts, pair_counts, list(FIELDS.values())
    )


def find_probable_matches(
    profiles: DataFrame, model: MatchModel, threshold: float, scratch: Scratch
) -> DataFrame:
    """Match clients to the lowest case number (`first_holder`) per shared key, keeping the best `match_probability`."""
    frequencies = {
        field: count_value_frequencies(profiles, field, scratch)
        for field in FIELDS
        if field != "household"
    }
    matches, unpartitioned_keys = [], []
    for anchor, patterns in _group_patterns_by_anchor(
        model.patterns_reaching(threshold)
    ):
        fields = _fields_in_patterns(patterns)
        projected = arrays_zip(
            *(col(f"profiles.{name}").alias(name) for name in (*fields, "trust"))
        )
        deduplicated = when(
            array_size("profiles") <= _MAX_PRUNED_LIST_SIZE, array_distinct(projected)
        ).otherwise(projected)
        # Defer broadcast-only lookups until after the shuffle to reduce the amount of data shuffled.
        pre_shuffle = {
            field: counts
            for field, counts in frequencies.items()
            if field in fields and counts.rare is not None
        }
        post_shuffle = {
            field: counts
            for field, counts in frequencies.items()
            if field in fields and counts.rare is None
        }
        unpartitioned = with_value_frequencies(
            profiles.select("case_number", inline(deduplicated)), pre_shuffle
        )
        if anchor:
            partitioned, unpartitioned = skew.partition_and_split_hot_keys(
                filter_not_null(unpartitioned, anchor), anchor, _PROFILES_PER_TASK
            )
            if anchor == "household":
                partitioned, unpartitioned = _with_household_frequencies(
                    partitioned, unpartitioned
                )
            keys = _match_keys_reaching_threshold(
                with_value_frequencies(partitioned, post_shuffle),
                patterns,
                model,
                threshold,
                anchor,
            )
            key_window = Window.partitionBy(*_KEY, anchor)
            case_bounds = {
                "first_holder": F.min("case_number").over(key_window),
                "last": F.max("case_number").over(key_window),
            }
            matches.append(keys.withColumns(case_bounds).filter("first_holder < last"))
        unpartitioned_keys.append(
            _match_keys_reaching_threshold(
                with_value_frequencies(unpartitioned, post_shuffle),
                patterns,
                model,
                threshold,
            )
        )

    max_probability = F.max("match_probability").alias("match_probability")
    keys = scratch.table(
        reduce(DataFrame.union, unpartitioned_keys)
        .groupBy("case_number", *_KEY)
        .agg(max_probability),
        "keys",
    )
    case_bounds = keys.groupBy(*_KEY).agg(
        F.min("case_number").alias("first_holder"), F.max("case_number").alias("last")
    )
    matches.append(
        skew.salted_join(keys, case_bounds.filter("first_holder < last"), _KEY, "inner")
    )
    match_dfs = (
        df.select("case_number", "first_holder", "match_probability") for df in matches
    )
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("case_number", "first_holder")
        .agg(max_probability)
    )


def link_clients(case_numbers: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each client's `person_id` and highest match probability, which is null for unmatched clients."""
    clients = (
        matches.unionByName(case_numbers, allowMissingColumns=True)
        .groupBy("case_number")
        .agg(F.round(F.max("match_probability"), 6).alias("match_probability"))
    )
    components = connected_components_by_group(
        matches.select("case_number", "first_holder"), "case_number", ["first_holder"]
    )
    return with_group_totals(
        clients, components, "person_id", count("*").alias("case_numbers")
    ).select("case_number", "person_id", "case_numbers", "match_probability")


def probabilistic_client_linkage(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.9,
    output: str | None = None,
    many_values: int = DISTINCT_VALUES_THRESHOLD,
) -> DataFrame:
    """Link each person's case numbers across all extracts by name, birth date, demographics and household.

    Clients are linked when the match probability reaches `threshold` for any profile from `build_client_profiles`.
    The learned weights are written to `<output>/match_weights` for inspection. Case numbers with at least
    `many_values` distinct birth dates or names are treated as shared by several people and written to
    `<output>/shared_numbers` with their excluded record counts. No table containing names persists after the call.
    """
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "linkage")
    extracts = [tables.shelter, tables.pool, tables.assessments]
    shelter, pool, assessments = (
        filter_not_null(extract, "case_number").select("case_number")
        for extract in extracts
    )
    with Scratch(spark, "linkage") as scratch:
        evidence = own_records(*extracts, scratch, many_values)
        publish(evidence.shared, f"{output}/shared_numbers")
        model = fit_match_model(evidence.latest)
        weights = spark.createDataFrame(
            pa.table({"field": list(FIELDS), **model.field_weights()})
        )
        publish(weights.coalesce(1), f"{output}/match_weights")
        profiles = scratch.table(
            build_client_profiles(evidence.records, scratch), "profiles"
        )
        matches = scratch.table(
            find_probable_matches(profiles, model, threshold, scratch), "matches"
        )
        return link_clients(shelter.union(pool).union(assessments), matches)


def _pattern_has_bit(bit: int) -> Column:
    return expr(f"getbit(pattern, {bit}) = 1")


def _fields_in_patterns(patterns: list[int]) -> dict[str, int]:
    """Map each field used by any of the patterns to its bit position."""
    return {
        field: bit
        for bit, field in enumerate(FIELDS)
        if any(pattern >> bit & 1 for pattern in patterns)
    }


def _group_patterns_by_anchor(
    patterns: list[int],
) -> Iterator[tuple[str | None, list[int]]]:
    """Group patterns by their first blocking key in `_ANCHORS`. Patterns without one are yielded last, under None."""
    for anchor in _ANCHORS:
        if anchored := [
            pattern for pattern in patterns if anchor in _fields_in_patterns([pattern])
        ]:
            yield anchor, anchored
        patterns = [pattern for pattern in patterns if pattern not in anchored]
    yield None, patterns


def _with_household_frequencies(
    partitioned: DataFrame, hot_profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add household sizes and drop singletons, reusing the partitioning because household cardinality is high."""
    household_window = Window.partitionBy("household")
    ranked = partitioned.withColumn(
        "member", dense_rank().over(household_window.orderBy("case_number"))
    )
    hot_sizes = hot_profiles.groupBy("household").agg(
        count_distinct("case_number").alias("household_bearers")
    )
    return (
        ranked.withColumn(
            "household_bearers", F.max("member").over(household_window)
        ).filter("household_bearers > 1"),
        hot_profiles.join(
            broadcast(hot_sizes.filter("household_bearers > 1")), "household"
        ),
    )


def _match_keys_reaching_threshold(
    profiles: DataFrame,
    patterns: list[int],
    model: MatchModel,
    threshold: float,
    *extra_columns: str,
) -> DataFrame:
    """Return each client's match keys whose `match_probability` is at least `threshold`.

    Agreement on a rare value is stronger evidence than on a common one, so the probability of chance agreement
    is based on each value's frequency. `extra_columns` are passed through to the result.
    """
    match_weight, household_weight, unrelated_weight = (
        lit(weights)[col("pattern")] for weights in model.pattern_weights()
    )
    match_weight = match_weight * col("trust")
    for field, bit in _fields_in_patterns(patterns).items():
        frequency = (col(f"{field}_bearers") - 1) / max(model.clients - 1, 1)
        unrelated_weight = unrelated_weight * when(
            _pattern_has_bit(bit), frequency
        ).otherwise(1)
    probability = try_divide(
        match_weight, match_weight + household_weight + unrelated_weight
    ).alias("match_probability")
    keys = _pattern_keys(profiles, patterns).select(
        "case_number", *_KEY, probability, *extra_columns
    )
    return keys.filter(col("match_probability") >= threshold)


def _pattern_keys(profiles: DataFrame, patterns: list[int]) -> DataFrame:
    """Explode profiles to one row per pattern whose fields are all non-null, keyed by a hash of those fields."""
    fields = _fields_in_patterns(patterns)
    non_null_mask = (
        " + ".join(
            f"if({field} IS NULL, 0, {1 << bit})" for field, bit in fields.items()
        )
        or "0"
    )
    key_columns = [
        when(_pattern_has_bit(bit), col(field)) for field, bit in fields.items()
    ]
    return (
        profiles.withColumn("pattern", explode(lit(patterns).cast("array<int>")))
        .filter(f"pattern & ({non_null_mask}) = pattern")
        .withColumns(
            {
                "key_high": xxhash64("pattern", *key_columns),
                "key_low": xxhash64(*key_columns, "pattern"),
            }
        )
    )
