"""Tests for extract code repair and the public counts release. All records are synthetic."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from hearthline import jobs
from hearthline.errors import InputError
from hearthline.functions.months import Period
from hearthline.operators.suppression import find_derivable_cells
from hearthline.plans.quality.repair import Vocabulary, suggest_corrections
from hearthline.plans.reports.public_counts import ACTIVE_COUNTS_SQL
from hearthline.sources.store import read_published
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.folders import (
    read_csv_records,
    get_current_folder,
    run_on_all_datasets,
)
from tests.support.tables import write_tables

JUNE = Period.parse("2023-06")


def make_stay(case_number: int, program: str, **fields) -> dict:
    return {
        "case_number": case_number,
        "program_name": program,
        "start_date": date(2023, 6, 5),
        **fields,
    }


def test_suggests_correction_only_for_unique_nearest_match(spark):
    expected = {
        "e\u0301 CLUSE": "Écluse",
        "🙂🙂luse": "Écluse",
        "Eclipse": None,
        "lodge a": "Lodge A",
        "Lodge C": None,
        "Ldoge A": "Lodge A",
        "": None,
    }
    df = spark.createDataFrame(zip([*expected, "Lodge A", None]), "place string")
    suggestions_df = suggest_corrections(
        df, {"place": Vocabulary(["Écluse", "Lodge A", "Lodge B"], 2)}
    )
    assert dict(suggestions_df.select("old_value", "new_value").collect()) == expected


def test_repair_logs_corrections_updates_metrics_and_is_idempotent(spark, tmp_path):
    rows = [
        make_stay(1, "Day Room"),
        make_stay(1, "day rom"),
        make_stay(2, "day rom", veteran_status="YES "),
    ]
    rows.append(make_stay(3, "Elsewhere", veteran_status="Yea"))
    data_dir = write_tables(tmp_path / "in", shelter_extract=rows)
    output = str(tmp_path / "out")
    changes_df = jobs.extract_code_repair(spark, data_dir, output=output).select(
        "case_number", "repaired_columns"
    )
    assert collect_sorted_rows(changes_df) == [
        (1, "program_name"),
        (1, None),
        (2, "program_name,veteran_status"),
        (3, None),
    ]
    expected_corrections = [
        ("program_name", "day rom", "Day Room", 2),
        ("veteran_status", "YES ", "Yes", 1),
    ]
    assert (
        collect_sorted_rows(read_published(spark, f"{output}/corrections"))
        == expected_corrections
    )
    expected_unknown_values = [
        ("program_name", "Elsewhere", 1),
        ("veteran_status", "Yea", 1),
    ]
    assert (
        collect_sorted_rows(read_published(spark, f"{output}/unknown_values"))
        == expected_unknown_values
    )
    metrics_df = read_published(spark, f"{output}/2023-06/metrics").select(
        "stage", "actively_homeless"
    )
    assert dict(metrics_df.collect()) == {"before": 1, "after": 2}
    assert (
        jobs.extract_code_repair(spark, output)
        .filter("repaired_columns IS NOT NULL")
        .isEmpty()
    )
    with pytest.raises(InputError, match="already holds tables"):
        jobs.extract_code_repair(spark, data_dir, output=data_dir)


def can_recover_suppressed_count(cells: list, suppressed: list) -> bool:
    """Return whether a month's row and column totals determine a small suppressed count, using a null-space check."""
    margins = [
        (axis, label) for axis in (1, 2) for label in {cell[axis] for cell in cells}
    ]
    coeffs = [
        [(cell[axis] == label) * (1 if cell[3 - axis] else -1) for cell in suppressed]
        for axis, label in margins
    ]
    _, singular_values, vh = np.linalg.svd(np.array(coeffs))
    null_space_weights = np.abs(vh[np.count_nonzero(singular_values > 1e-9) :]).sum(
        axis=0
    )
    return any(
        cell.is_small and weight < 1e-9
        for cell, weight in zip(suppressed, null_space_weights)
    )


@run_on_all_datasets
def test_suppression_protects_small_counts_and_is_minimal(spark, data_dir):
    result_df = jobs.public_counts_release(spark, data_dir)
    cells_by_month = defaultdict(list)
    assert_matches_sql(result_df.drop("withheld"), ACTIVE_COUNTS_SQL, data_dir)
    for cell in result_df.collect():
        assert cell.withheld >= cell.is_small
        cells_by_month[cell.report_month].append(cell)
    for cells in cells_by_month.values():
        suppressed = [cell for cell in cells if cell.withheld]
        assert not can_recover_suppressed_count(cells, suppressed)
        assert all(
            cell.is_small
            or can_recover_suppressed_count(
                cells, [other for other in suppressed if other != cell]
            )
            for cell in suppressed
        )


def test_release_suppresses_cycle_of_interior_cells_regardless_of_row_order(
    spark, tmp_path
):
    counts = {
        ("Day Room", "Yes"): 2,
        ("Day Room", "No"): 5,
        ("Night Lodge", "Yes"): 3,
        ("Night Lodge", "No"): 3,
    }
    counts |= {("Family Court", "Yes"): 3, ("Family Court", "No"): 3}
    cells = [cell for cell, count in counts.items() for _ in range(count)]
    rows = [
        make_stay(client, program, veteran_status=veteran)
        for client, (program, veteran) in enumerate(cells)
    ]
    forward_df, backward_df = (
        jobs.public_counts_release(
            spark,
            write_tables(tmp_path / name, shelter_extract=input_rows),
            JUNE,
            2,
            str(tmp_path),
        )
        for name, input_rows in (("forward", rows), ("backward", rows[::-1]))
    )
    assert_same_rows(forward_df, backward_df)
    release = read_csv_records(get_current_folder(tmp_path / "release_csv"))
    assert (
        len(release) == 12
        and "is_small" not in release[0]
        and release[0]["actively_homeless"] == "19"
    )
    suppressed = {
        (row["program_name"], row["subpopulation"])
        for row in release
        if not row["actively_homeless"]
    }
    assert suppressed == {
        (name, group)
        for name in ("Day Room", "Night Lodge")
        for group in ("veteran_only", "neither")
    }


def test_cell_outside_all_cycles_is_derivable():
    assert find_derivable_cells(
        [(0, 2), (0, 3), (1, 2), (1, 3), (1, 4)], [0, 1, 2, 3, 4]
    ) == {4}
