"""Compute client history over the full extract, including rows after the reporting month.

History is pre-aggregated by client and household type before any window function runs, so each window
partition holds a few summary rows rather than all of a client's enrollments.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from hearthline.functions.enrollment import ENROLLMENT_FIELDS, is_inflow, starts_in
from hearthline.functions.months import Month, Period
from hearthline.operators.skew import salted_join
from hearthline.plans.reports.enrollments import valid_enrollments
from hearthline.plans.reports.profiles import POOL, Profile
from hearthline.sources.tables import InputTables

CLIENT_AND_TYPE = ("case_number", "household_type")
HISTORY_COLUMNS = (
    "client_enrollments",
    "client_type_enrollments",
    "first_identified_date",
    "return_date",
    "last_move_in_date",
    "last_inactive_date",
)


def history_date_aggregates() -> list[Column]:
    """Return aggregate expressions for the first identification date and the latest move-in and inactive dates."""
    return [
        F.min("start_date").alias("first_identified_date"),
        F.max("move_in_date").alias("last_move_in_date"),
        F.max("inactive_date").alias("last_inactive_date"),
    ]


def with_history(
    enrollments: DataFrame, profile: Profile, wanted: Column | None = None
) -> DataFrame:
    """Add history columns computed over all classified `enrollments`, optionally filtering the result by `wanted`."""
    wanted = lit(True) if wanted is None else wanted
    history = _client_history(enrollments, profile, wanted)
    return _with_return_date(
        salted_join(enrollments.filter(wanted), history, CLIENT_AND_TYPE)
    )


def with_history_for_selected_rows(
    selected_df: DataFrame, enrollments: DataFrame, profile: Profile, wanted: Column
) -> DataFrame:
    """Like `with_history`, for one selected row per client. The join has no key skew and needs no extra shuffle."""
    history = _client_history(enrollments, profile, wanted)
    map_entry = struct(
        "household_type", struct(*history.drop(*CLIENT_AND_TYPE).columns)
    )
    history_by_client = history.groupBy("case_number").agg(
        map_from_entries(collect_list(map_entry)).alias("_by_type")
    )
    joined_df = selected_df.join(history_by_client, "case_number").withColumn(
        "_own", expr("_by_type[household_type]")
    )
    return _with_return_date(joined_df.select("*", "_own.*").drop("_by_type", "_own"))


def _with_return_date(df: DataFrame) -> DataFrame:
    return df.withColumn("return_date", _return_date("first_identified_date"))


def _client_history(
    enrollments: DataFrame, profile: Profile, wanted: Column
) -> DataFrame:
    """Return one history row per client and household type that has an enrollment matching `wanted`."""
    client_window = Window.partitionBy("case_number")
    return (
        enrollments.groupBy(*CLIENT_AND_TYPE)
        .agg(
            count("*").alias("client_type_enrollments"),
            *history_date_aggregates(),
            bool_or(wanted).alias("wanted"),
        )
        .withColumns(
            {
                "client_enrollments": F.sum("client_type_enrollments").over(
                    client_window
                ),
                "first_identified_date": _first_identified_date(profile),
                "last_move_in_date": F.max("last_move_in_date").over(client_window),
                "last_inactive_date": F.max("last_inactive_date").over(client_window),
            }
        )
        .filter("wanted")
        .drop("wanted")
    )


def count_returns_by_day(
    enrollments: DataFrame, period: Month | Period, profile: Profile
) -> DataFrame:
    """Count the returning inflow in `period`, as rows with a `return_date` and a `returns` count.

    This needs no join: each client's window partition holds one row per household type and inflow day.
    """
    inflow_day = when(starts_in(period) & is_inflow(), col("start_date"))
    return (
        enrollments.groupBy(*CLIENT_AND_TYPE, inflow_day.alias("inflow_day"))
        .agg(
            count("*").alias("returns"),
            F.min("start_date").alias("first_identified_date"),
        )
        .withColumn("first_identified_date", _first_identified_date(profile))
        .withColumn(
            "client_type_enrollments",
            F.sum("returns").over(Window.partitionBy(*CLIENT_AND_TYPE)),
        )
        .select(
            _return_date("first_identified_date", "inflow_day").alias("return_date"),
            "returns",
        )
        .filter("return_date IS NOT NULL")
    )


def compare_return_rules(enrollments: DataFrame) -> DataFrame:
    """Compare return dates based on the client's first start overall and their first start per household type.

    A return requires multiple enrollments for the same client and household type, so only those are included.
    """
    history = (
        enrollments.groupBy(*CLIENT_AND_TYPE)
        .agg(
            count("*").alias("client_type_enrollments"),
            F.min("start_date").alias("type_first_date"),
        )
        .withColumn(
            "first_identified_date",
            F.min("type_first_date").over(Window.partitionBy("case_number")),
        )
        .filter("client_type_enrollments > 1")
    )
    return salted_join(enrollments, history, CLIENT_AND_TYPE, "inner").select(
        *ENROLLMENT_FIELDS,
        "household_type",
        "first_identified_date",
        "type_first_date",
        _return_date("first_identified_date").alias("return_date"),
        _return_date("type_first_date").alias("type_return_date"),
    )


def returns_by_household_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pool return dates under the per-household-type rule and the client-wide rule."""
    tables = InputTables(spark, data_dir)
    return compare_return_rules(valid_enrollments(tables.pool, tables.programs, POOL))


def _first_identified_date(profile: Profile) -> Column:
    partition_keys = (
        CLIENT_AND_TYPE if profile.first_date_per_type else ("case_number",)
    )
    return F.min("first_identified_date").over(Window.partitionBy(*partition_keys))


def _return_date(first_date_column: str, start_column: str = "start_date") -> Column:
    """Treat any start after the first as a return, even without an exit, if the client has multiple rows of that type."""
    return expr(
        f"CASE WHEN client_type_enrollments > 1 AND {start_column} > {first_date_column} THEN {start_column} END"
    )
