"""A persisted table of client history summaries, maintained incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from hearthline.operators.ranking import greatest_per_key
from hearthline.plans.changes.current import EnrollmentTable
from hearthline.plans.common import filter_not_null, with_outcome
from hearthline.plans.reports.enrollments import with_outcome_dates
from hearthline.plans.reports.history import history_date_aggregates
from hearthline.sources.folders import Scratch, new_temp_path
from hearthline.sources.loads import DEFAULT_LOAD_COUNT, iter_pending_loads
from hearthline.sources.store import KeyedTable
from hearthline.sources.tables import InputTables

_CLIENT_ENROLLMENT_KEY = ("case_number", "enrollment_id")
_SUMMARY_INPUT_FIELDS = ("start_date", "end_date", "dismissal_reason")

# Maps each summary date column to its aggregate function and source enrollment column.
_DATE_AGGREGATES = {
    "first_identified_date": ("min", "start_date"),
    "last_move_in_date": ("max", "move_in_date"),
    "last_inactive_date": ("max", "inactive_date"),
}


def summarize_clients(enrollments: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return each client's enrollment count, first identification date, and last move-in and inactive dates."""
    return (
        _with_shelter_outcome_dates(enrollments, reasons)
        .groupBy("case_number")
        .agg(count("*").alias("enrollments"), *history_date_aggregates())
    )


def apply_summary_deltas(
    summaries: DataFrame, deltas: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Update `summaries` with enrollment `deltas`, where `sign` is 1 for an addition and -1 for a retraction.

    Each date is derived from its stored value and the added rows, unless a retracted row supplied that value and no
    added row matches or supersedes it. Such clients are flagged `unsure` and must be recomputed from their enrollments.
    """
    summary_deltas = _with_shelter_outcome_dates(deltas, reasons).selectExpr(
        "case_number",
        "sign",
        "sign AS enrollments",
        *(
            f"{source_col} AS {name}"
            for name, (_, source_col) in _DATE_AGGREGATES.items()
        ),
    )
    combined = summary_deltas.unionByName(summaries.withColumn("sign", lit(0)))
    date_aggs, recompute_conditions = [], []
    for name, (agg_func, _) in _DATE_AGGREGATES.items():
        retracted, added, updated = (
            f"{agg_func}({name}) FILTER (WHERE sign {op} 0)" for op in ("<", ">", ">=")
        )
        date_aggs.append(expr(f"{updated} AS {name}"))
        recompute_conditions.append(
            f"{retracted} = {updated} AND NOT {added} <=> {updated}"
        )
    needs_recompute = expr(
        f"nvl({' OR '.join(recompute_conditions)}, false) AND sum(enrollments) > 0 AS unsure"
    )
    return combined.groupBy("case_number").agg(
        F.sum("enrollments").alias("enrollments"), *date_aggs, needs_recompute
    )


class ClientTable:
    """A materialized view of `summarize_clients` over an enrollment table, updated from each load's deltas.

    Most updates need only the client's stored summary, regardless of their enrollment count. To support the
    remaining cases, the enrollment fields needed to recompute a summary are also stored, keyed by client.
    """

    def __init__(
        self, path: str, enrollments: EnrollmentTable, reasons: DataFrame
    ) -> None:
        spark = reasons.sparkSession
        current = enrollments.current()
        summary_inputs = current.select(
            *_CLIENT_ENROLLMENT_KEY, lit(1).alias("sign"), *_SUMMARY_INPUT_FIELDS
        )
        self._holdings = KeyedTable(
            spark, f"{path}/_enrollments", _CLIENT_ENROLLMENT_KEY, summary_inputs.schema
        )
        self._table = KeyedTable(
            spark, path, ["case_number"], summarize_clients(current, reasons).schema
        )
        self._enrollments = enrollments
        self._reasons = reasons

    def catch_up(self) -> None:
        """Apply the enrollment table's latest load if it is not yet applied. Must be called after every load."""
        load_number = self._enrollments.last_load()
        if load_number == self._table.last_version():
            return
        deltas = filter_not_null(self._enrollments.last_effect(), "case_number").select(
            *_CLIENT_ENROLLMENT_KEY, "sign", *_SUMMARY_INPUT_FIELDS
        )
        with Scratch(deltas.sparkSession, "client-corrections") as scratch:
            deltas = scratch.table(deltas, "effect")
            self._holdings.upsert(
                greatest_per_key(deltas, _CLIENT_ENROLLMENT_KEY, ["sign"]), load_number
            )
            updated = scratch.table(
                apply_summary_deltas(self.current(deltas), deltas, self._reasons),
                "summaries",
            )
            recompute_inputs = self._holdings.read(updated.filter("unsure")).filter(
                "sign = 1"
            )
            resolved = updated.filter("NOT unsure").drop("unsure")
            self._table.upsert(
                resolved.unionByName(
                    summarize_clients(recompute_inputs, self._reasons)
                ),
                load_number,
            )

    def current(self, clients: DataFrame | None = None) -> DataFrame:
        """Return the current summaries, optionally only for `clients`. Clients with no enrollments are excluded."""
        return self._table.read(clients).filter("enrollments > 0")


def client_history_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Incrementally refresh the client history table from pending loads, and return it.

    A correction that reassigns an enrollment updates both clients. A rerun with the same `output` first
    completes any load that was interrupted.
    """
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "client-history")
    enrollments = EnrollmentTable(f"{output}/enrollments", tables.changes)
    clients = ClientTable(f"{output}/clients", enrollments, tables.reasons)
    clients.catch_up()
    for load in iter_pending_loads(
        tables, "enrollment_changes", output, enrollments.last_load(), loads
    ):
        enrollments.merge(load)
        clients.catch_up()
    return clients.current()


def _with_shelter_outcome_dates(
    enrollments: DataFrame, reasons: DataFrame
) -> DataFrame:
    return with_outcome_dates(
        with_outcome(filter_not_null(enrollments, "case_number"), reasons, "shelter")
    )
