"""Build client profiles for record linkage from the source extracts.

Field values are compared only in the combinations in which they were recorded, so a case number with many names and
birth dates yields one profile per record rather than their Cartesian product.

A regular client's rows are shuffled once, evaluated within the partition, and stored as an array in a single row
flagged as `whole`. Hot keys (case numbers with very many rows) stay distributed and are stored as one row per record.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from hearthline.functions.columns import alias_columns
from hearthline.functions.names import (
    given_name,
    known_birth_date,
    extract_given_name_aliases,
    surname,
)
from hearthline.operators.edit_join import edit_distance_self_join
from hearthline.operators.skew import (
    partition_and_split_hot_keys,
    salted_join,
    with_bloom_filter_flag,
)
from hearthline.plans.common import filter_not_null
from hearthline.sources.folders import Scratch

# Odds multiplier for a fuzzy or alias name match, relative to an exact match.
INDIRECT_WEIGHT = 0.1

# This many distinct birth dates, full names or inconsistent demographics indicate a shared case number, not typos.
DISTINCT_VALUES_THRESHOLD = 5

# Approximate row limit for storing a case number's records in a single array.
MAX_LISTED_ROWS = 1_024
_ROWS_PER_TASK = 200_000

_IDENTIFYING_FIELDS = ("surname", "given_name", "dob")
_PERSONAL_FIELDS = (*_IDENTIFYING_FIELDS, "demographics")
_COMPARISON_FIELDS = (*_PERSONAL_FIELDS, "household")


class Evidence(NamedTuple):
    """Client data prepared for record linkage.

    Attributes:
        records: Arrays of `records` to link on, including the latest profile. `whole` flags a client's only array.
        latest: One profile per client, with the latest non-null value of each field.
        shared: Case numbers shared by several people, with the number of records excluded from each.
    """

    records: DataFrame
    latest: DataFrame
    shared: DataFrame


def own_records(
    shelter: DataFrame,
    pool: DataFrame,
    assessments: DataFrame,
    scratch: Scratch,
    many_values: int = DISTINCT_VALUES_THRESHOLD,
) -> Evidence:
    """Select the distinct records that describe the owner of each case number.

    A case number with at least `many_values` distinct values is treated as shared (e.g. the one used for walk-ins),
    and would otherwise link everyone who used it. Its records are kept only if they agree with the majority of its
    rows, either on birth date or, when demographics are consistent, on part of the name. Other case numbers also keep
    records similar to their reference record, so at least one always remains. Missing birth dates are imputed from
    the case number's majority value.
    """
    regular_rows, hot_rows = partition_and_split_hot_keys(
        _rows(shelter, pool, assessments),
        "case_number",
        _ROWS_PER_TASK,
        MAX_LISTED_ROWS,
    )
    clients = _summarize_regular_clients(
        _aggregate_records(regular_rows), many_values
    ).unionByName(
        _summarize_hot_clients(_aggregate_records(hot_rows), scratch, many_values),
        allowMissingColumns=True,
    )
    clients = scratch.table(clients, "own-records")
    latest = (
        col("latest").withField("family_id", lit(None)).withField("aliases", lit(None))
    )
    record_array = concat(coalesce("listed", array()), array_compact(array(latest)))
    shared = clients.filter(f"distinct_values >= {many_values}")
    return Evidence(
        clients.select("case_number", "whole", record_array.alias("records")),
        filter_not_null(clients, "latest").select("case_number", "latest.*"),
        shared.select("case_number", "distinct_values", "records", "records_set_aside"),
    )


def hash_if_present(value: Column) -> Column:
    """Hash a value, preserving nulls."""
    return when(value.isNotNull(), xxhash64(value))


def build_client_profiles(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Build arrays of hashed `profiles` to match each client on, with a `trust` weight per profile.

    Profiles come from the latest profile and each record, with the household identified both by name and by ID.
    Variants are added for aliases and for names within edit distance 2 that occur with the same birth date. `whole`
    is true when an array is the client's only one.
    """
    exploded = records.select("case_number", explode("records").alias("record"))
    exploded = exploded.selectExpr(
        "*", "record.dob", "concat(record.surname, ',', record.given_name) AS text_a"
    )
    similar_names = scratch.table(
        edit_distance_self_join(exploded, "dob", "text_a", scratch), "near-names"
    )
    candidates = with_bloom_filter_flag(
        filter_not_null(exploded, "dob", "text_a"),
        similar_names,
        ["dob", "text_a"],
        "likely",
    ).filter("likely")
    matched_name_parts = (substring_index("text_b", ",", part) for part in (1, -1))
    fuzzy_profiles = salted_join(
        scratch.table(candidates, "likely-respelled"),
        similar_names,
        ["dob", "text_a"],
        "inner",
    ).select(
        "case_number",
        lit(False).alias("whole"),
        _record_profiles(
            col("record"), *matched_name_parts, lit(INDIRECT_WEIGHT)
        ).alias("profiles"),
    )
    fuzzy_profiles = scratch.table(fuzzy_profiles, "respelled-profiles")

    def build_recorded_profiles(record: Column) -> Column:
        trust = try_divide(lit(INDIRECT_WEIGHT), array_size(record.aliases))
        aliased = flatten(
            transform(
                record.aliases,
                lambda alias: _record_profiles(record, record.surname, alias, trust),
            )
        )
        direct = _record_profiles(record, record.surname, record.given_name, lit(1.0))
        return concat(direct, coalesce(aliased, array()))

    recorded_profiles = with_bloom_filter_flag(
        records, fuzzy_profiles, ["case_number"], "respelled"
    ).select(
        "case_number",
        expr("whole AND NOT respelled AS whole"),
        flatten(transform("records", build_recorded_profiles)).alias("profiles"),
    )
    return recorded_profiles.unionByName(fuzzy_profiles)


def _record_profiles(
    record: Column, last: Column, first: Column, trust: Column
) -> Column:
    """Build a record's profiles for one name: one per household identifier, or one with a null household."""
    household_keys = array_compact(
        array(record.household, concat(lit("id "), record.family_id))
    )
    values = {
        "surname": last,
        "given_name": first,
        "dob": record.dob,
        "demographics": record.demographics,
    }
    hashed_fields = [
        hash_if_present(value).alias(field) for field, value in values.items()
    ]
    return transform(
        when(array_size(household_keys) > 0, household_keys).otherwise(
            array(record.household)
        ),
        lambda household: struct(
            *hashed_fields,
            hash_if_present(household).alias("household"),
            trust.alias("trust"),
        ),
    )


def _rows(shelter: DataFrame, pool: DataFrame, assessments: DataFrame) -> DataFrame:
    """Union the extracts into a common schema and drop rows without a case number."""
    no_dob_columns = {
        "race_ethnicity": concat_ws(" / ", "race", "ethnicity"),
        "dob_asked": lit(False),
    }
    extracts = [
        shelter.withColumns({"dob": known_birth_date(), "dob_asked": lit(True)}),
        pool.withColumns(no_dob_columns),
        assessments.withColumns(no_dob_columns),
    ]
    rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), extracts
    )
    return filter_not_null(rows, "case_number")


def _aggregate_records(rows: DataFrame) -> DataFrame:
    """Deduplicate client details per case number, keeping the row count (`rows`) and latest start date."""
    passthrough_columns = ["case_number", "dob_asked", "family_id"]
    name = col("client_name")
    return (
        rows.groupBy(
            *passthrough_columns,
            "dob",
            "client_name",
            "family_name",
            "gender",
            "race_ethnicity",
        )
        .agg(count("*").alias("rows"), F.max("start_date").alias("start_date"))
        .select(
            *passthrough_columns,
            "rows",
            "start_date",
            col("dob").cast("string").alias("dob"),
            surname(name).alias("surname"),
            given_name(name).alias("given_name"),
            when(name.rlike(r'["\r\n]'), extract_given_name_aliases(name)).alias(
                "aliases"
            ),
            concat(lit("name "), _null_if_blank("family_name")).alias("household"),
            concat(
                _null_if_blank("gender"), lit("|"), _null_if_blank("race_ethnicity")
            ).alias("demographics"),
        )
    )


def _summarize_regular_clients(records: DataFrame, many_values: int) -> DataFrame:
    """Return one row per client with its summary and accepted records. Expects input partitioned by client."""
    flagged = _with_agreement_flags(_with_modal_values(records), many_values)
    classified = flagged.withColumn(
        "leader", _reference_record().over(Window.partitionBy("case_number"))
    ).withColumn("own", _belongs_to_client())
    accepted_records = collect_set(when(col("own"), _record_struct())).alias("listed")
    return (
        classified.groupBy("case_number")
        .agg(*_summary_aggregates(), accepted_records)
        .withColumn("whole", lit(True))
    )


def _summarize_hot_clients(
    records: DataFrame, scratch: Scratch, many_values: int
) -> DataFrame:
    """Return a summary row per hot client and a row per accepted record. Assumes few enough clients to broadcast."""
    records = scratch.table(records, "records")
    flagged = _with_agreement_flags(
        records.join(broadcast(_compute_modal_values(records)), "case_number"),
        many_values,
    )
    flagged = scratch.table(flagged, "judged-records")
    reference_records = flagged.groupBy("case_number").agg(
        _reference_record().alias("leader")
    )
    classified = flagged.join(broadcast(reference_records), "case_number").withColumn(
        "own", _belongs_to_client()
    )
    accepted_records = classified.filter("own").select(
        "case_number", array(_record_struct()).alias("listed")
    )
    summaries = classified.groupBy("case_number").agg(*_summary_aggregates())
    return summaries.unionByName(accepted_records, allowMissingColumns=True).withColumn(
        "whole", lit(False)
    )


def _record_struct() -> Column:
    return struct(*_COMPARISON_FIELDS, "family_id", "aliases")


def _summary_aggregates() -> list[Column]:
    """Return aggregates for the `latest` profile (null if no record is accepted) and shared case number detection."""
    latest = {
        field: F.max(when(col("own") & isnotnull(field), struct("start_date", field)))[
            field
        ]
        for field in _COMPARISON_FIELDS
    }
    return [
        when(bool_or("own"), struct(*alias_columns(latest))).alias("latest"),
        F.max("distinct_values").alias("distinct_values"),
        count("*").alias("records"),
        count_if(~col("agrees")).alias("records_set_aside"),
    ]


def _with_agreement_flags(records: DataFrame, many_values: int) -> DataFrame:
    """Flag whether each record matches its case number's modal values (`agrees`) and is eligible (`admitted`)."""
    has_majority_dob = "2 * usual_dob.rows > dob_rows OR 2 * usual_dob.rows = dob_rows AND dob_values = 1"
    matches_majority_name = (
        "given_name = usual_given_name.value AND 2 * usual_given_name.rows > given_name_rows"
        " OR surname = usual_surname.value AND 2 * usual_surname.rows > surname_rows AND nvl(dob_values, 0) <= 1"
    )
    consistent_demographics = (
        "nvl(2 * usual_demographics.rows >= demographics_rows, true)"
    )
    distinct_count = f"greatest(dob_values, least(surname_values, given_name_values), if({consistent_demographics}, 0, demographics_values))"
    return (
        records.withColumn(
            "own_dob", expr(f"if({has_majority_dob}, usual_dob.value, NULL)")
        )
        .withColumn("dob", coalesce("dob", "own_dob"))
        .withColumn(
            "agrees",
            expr(
                f"nvl(dob = own_dob OR ({matches_majority_name}) AND {consistent_demographics}, false)"
            ),
        )
        .withColumn("distinct_values", expr(distinct_count))
        .select(
            "case_number",
            *_COMPARISON_FIELDS,
            "family_id",
            "aliases",
            "rows",
            "start_date",
            "agrees",
            "distinct_values",
        )
        .withColumn("admitted", expr(f"agrees OR distinct_values < {many_values}"))
    )


def _reference_record() -> Column:
    """Return an aggregate that picks the reference record by agreement, completeness, row count and recency."""
    non_null_count = sum(isnotnull(field).cast("int") for field in _IDENTIFYING_FIELDS)
    return F.max(
        when(
            col("admitted"),
            struct(
                "agrees", non_null_count, "rows", "start_date", *_IDENTIFYING_FIELDS
            ),
        )
    )


def _belongs_to_client() -> Column:
    """Check whether a record agrees with the majority, or is eligible and similar to the reference record (`leader`).

    Similar means within edit distance 2 on at least half of the identifying fields that are non-null in both. Other
    records are assumed to be someone else's under a mistyped case number, and would falsely link two people.
    """
    similarity_score = " + ".join(
        f"nvl(2 * int(levenshtein({field}, leader.{field}, 2) >= 0) - 1, 0)"
        for field in _IDENTIFYING_FIELDS
    )
    return expr(f"agrees OR admitted AND {similarity_score} >= 0")


def _with_modal_values(records: DataFrame) -> DataFrame:
    """Add the `_compute_modal_values` columns using windows, avoiding a shuffle if already partitioned by client."""
    client_window = Window.partitionBy("case_number")
    per_value, per_client = {}, {}
    for field in _PERSONAL_FIELDS:
        value_window = client_window.orderBy(asc_nulls_last(field))
        per_value[f"{field}_alike"] = F.sum("rows").over(
            value_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        per_value[f"{field}_rank"] = dense_rank().over(value_window).cast("long")
        is_present = isnotnull(field)
        is_counted = is_present | col("dob_asked") if field == "dob" else is_present
        value = struct(col(f"{field}_alike").alias("rows"), col(field).alias("value"))
        per_client[f"usual_{field}"] = F.max(when(is_present, value)).over(
            client_window
        )
        per_client[f"{field}_rows"] = F.sum(when(is_counted, col("rows"))).over(
            client_window
        )
        per_client[f"{field}_values"] = F.max(
            when(is_present, col(f"{field}_rank")).otherwise(0)
        ).over(client_window)
    with_modes = records.withColumns(per_value).withColumns(per_client)
    return with_modes.filter(
        " OR ".join(f"{field}_rows IS NOT NULL" for field in _PERSONAL_FIELDS)
    )


def _compute_modal_values(records: DataFrame) -> DataFrame:
    """Compute the mode, its frequency, the total row count and the distinct count per client and personal field."""
    values = records.unpivot(
        ["case_number", "rows", "dob_asked"], list(_PERSONAL_FIELDS), "field", "value"
    )
    grouped = values.filter("value IS NOT NULL OR field = 'dob' AND dob_asked").groupBy(
        "case_number", "field", "value"
    )
    columns = {}
    for field in _PERSONAL_FIELDS:
        field_filter = f"field = '{field}'"
        columns[f"usual_{field}"] = expr(
            f"max(struct(rows, value)) FILTER (WHERE {field_filter} AND value IS NOT NULL)"
        )
        columns[f"{field}_rows"] = expr(f"sum(rows) FILTER (WHERE {field_filter})")
        columns[f"{field}_values"] = expr(f"count(value) FILTER (WHERE {field_filter})")
    return (
        grouped.agg(F.sum("rows").alias("rows"))
        .groupBy("case_number")
        .agg(*alias_columns(columns))
    )


def _null_if_blank(column: str) -> Column:
    return when(trim(column) != "", col(column))
