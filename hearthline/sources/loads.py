"""Load a growing table incrementally without missing rows that arrive out of order."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.errors import InputError
from hearthline.sources.folders import get_file_fingerprints
from hearthline.sources.store import read_metadata, write_metadata
from hearthline.sources.tables import InputTables

DEFAULT_LOAD_COUNT = 3


class Load(NamedTuple):
    """A batch of rows from a feed. Loads are numbered in the order they are applied."""

    number: int
    rows: DataFrame


def iter_pending_loads(
    tables: InputTables,
    table_name: str,
    output_path: str,
    last_completed: int | None,
    load_count: int,
) -> Iterator[Load]:
    """Yield the loads numbered after `last_completed`. The caller must finish each load before requesting the next.

    New data is detected from file fingerprints, never from row timestamps. New or modified files are split into up to
    `load_count` loads covering equal `received_at` intervals. The plan is saved under `output_path` before its first
    load, so an interrupted run resumes with the same loads.
    """
    if load_count < 1:
        raise InputError(f"the number of loads must be positive, not {load_count}")
    feed_df = tables.read(table_name)
    spark = feed_df.sparkSession
    plan_path = f"{output_path}/_LOADS"
    fingerprints = get_file_fingerprints(feed_df)
    plan = read_metadata(spark, plan_path) or {
        "seen": {},
        "files": [],
        "first": 1,
        "ends": [],
    }
    has_pending_loads = (last_completed or 0) + 1 < plan["first"] + len(plan["ends"])
    if has_pending_loads and (
        remaining_files := [file for file in plan["files"] if file in fingerprints]
    ):
        yield from (
            load
            for load in _loads(tables.read(table_name, remaining_files), plan)
            if load.number > (last_completed or 0)
        )

    changed_files = [
        file
        for file, fingerprint in fingerprints.items()
        if plan["seen"].get(file) != fingerprint
    ]
    if changed_files:
        incremental_df = (
            feed_df
            if len(changed_files) == len(fingerprints)
            else tables.read(table_name, changed_files)
        )
        first_load_number = max(
            plan["first"] + len(plan["ends"]), (last_completed or 0) + 1
        )
        plan = {
            "seen": fingerprints,
            "files": changed_files,
            "first": first_load_number,
            "ends": _compute_load_cutoffs(incremental_df, load_count),
        }
        write_metadata(spark, plan_path, plan)
        yield from _loads(incremental_df, plan)


def _compute_load_cutoffs(df: DataFrame, load_count: int) -> list[str | None]:
    """Return each load's inclusive upper bound. The last load is unbounded and also includes null timestamps."""
    time_range = (
        df.agg(F.min("received_at"), F.max("received_at"))
        .toArrow()
        .to_pylist()[0]
        .values()
    )
    earliest, latest = (timestamp or datetime.min for timestamp in time_range)
    cutoffs = {
        earliest + (latest - earliest) * step / load_count
        for step in range(1, load_count)
    } - {latest}
    return [*map(str, sorted(cutoffs)), None]


def _loads(df: DataFrame, plan: dict) -> Iterator[Load]:
    for load_number, (lower_bound, upper_bound) in enumerate(
        zip([None, *plan["ends"]], plan["ends"]), plan["first"]
    ):
        lower_bound_filter = (
            f"received_at > TIMESTAMP_NTZ '{lower_bound}' OR received_at IS NULL"
            if lower_bound
            else "true"
        )
        yield Load(
            load_number,
            df.filter(lower_bound_filter).filter(
                f"received_at <= TIMESTAMP_NTZ '{upper_bound}'"
                if upper_bound
                else "true"
            ),
        )
