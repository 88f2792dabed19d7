"""The current state of each enrollment, persisted by upserting the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, stack, struct, when

from hearthline.functions.enrollment import ENROLLMENT_FIELDS
from hearthline.operators.ranking import greatest_per_key
from hearthline.sources.folders import new_temp_path
from hearthline.sources.loads import DEFAULT_LOAD_COUNT, Load, iter_pending_loads
from hearthline.sources.store import KeyedTable
from hearthline.sources.tables import InputTables

CHANGE_ORDER = ("changed_at", "change_id")

_STATE_COLUMNS = (
    "enrollment_id",
    "change_id",
    "changed_at",
    "change_kind",
    *ENROLLMENT_FIELDS,
)


def is_delete() -> Column:
    return expr("change_kind = 'delete'")


def fields_after_change() -> Column:
    """Return a struct of the enrollment's fields after the change, or null for a delete."""
    return when(~is_delete(), struct(*ENROLLMENT_FIELDS))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per enrollment by `changed_at`, breaking ties by the highest `change_id`."""
    return greatest_per_key(
        changes.select(*_STATE_COLUMNS), ["enrollment_id"], CHANGE_ORDER
    )


class EnrollmentTable:
    """A table of the latest change per enrollment, updated incrementally with each load.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore a deleted enrollment.
    """

    def __init__(self, path: str, changes: DataFrame) -> None:
        schema = changes.select(*_STATE_COLUMNS).schema
        self._table = KeyedTable(
            changes.sparkSession, path, ["enrollment_id"], schema, get_latest_changes
        )

    def last_load(self) -> int | None:
        """Return the number of the last fully merged load."""
        return self._table.last_version()

    def merge(self, load: Load) -> None:
        """Upsert a load. The latest change wins regardless of write order, so existing rows need not be read."""
        self._table.upsert(get_latest_changes(load.rows), load.number)

    def current(self) -> DataFrame:
        """Return the current enrollments, excluding deleted ones."""
        return self._table.read().filter(~is_delete()).drop("change_kind")

    def last_effect(self) -> DataFrame:
        """Return the last load's deltas: added rows with `sign` 1 and retracted rows with `sign` -1."""
        incoming, previous = self._table.last_update()
        change_order = struct(*CHANGE_ORDER)
        stored = previous.select(
            "enrollment_id",
            change_order.alias("stored_order"),
            fields_after_change().alias("replaced"),
        )
        is_newer = isnull("stored_order") | (change_order > col("stored_order"))
        signed_fields = stack(
            lit(2), lit(1), fields_after_change(), lit(-1), col("replaced")
        ).alias("sign", "fields")
        deltas = (
            incoming.join(stored, "enrollment_id", "left")
            .filter(is_newer)
            .select("enrollment_id", signed_fields)
        )
        return deltas.filter("fields IS NOT NULL").select(
            "enrollment_id", "sign", "fields.*"
        )


def enrollment_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: int = DEFAULT_LOAD_COUNT,
) -> DataFrame:
    """Upsert the change feed into the enrollment table, and return the non-deleted enrollments.

    An enrollment's state is its latest change by timestamp, then change ID. A rerun with the same `output`
    resumes after the last completed load, then ingests every new or modified file in the feed.
    """
    tables = InputTables(spark, data_dir)
    output = output or new_temp_path(spark, "upsert")
    table = EnrollmentTable(f"{output}/enrollments", tables.changes)
    for load in iter_pending_loads(
        tables, "enrollment_changes", output, table.last_load(), loads
    ):
        table.merge(load)
    return table.current()
