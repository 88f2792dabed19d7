"""Tests for the command-line interface."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from hearthline import cli
from hearthline.functions.months import Month, Period
from hearthline.plans.reports.profiles import SHELTER
from hearthline.sources.store import read_published


@pytest.fixture
def run(spark):
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_parsed_to_expected_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "metrics_by_month",
            "tables",
            "--period",
            "2022-11..2023-02",
            "--profile",
            "shelter",
        ]
    )
    assert (args.period, args.profile) == (
        Period(Month(2022, 11), Month(2023, 2)),
        SHELTER,
    )
    assert parse_args(
        ["combined_active_list", "tables", "--day", "2023-01-31"]
    ).day == date(2023, 1, 31)
    assert (
        parse_args(
            ["client_history_lookup", "tables", "--case-number", "17"]
        ).case_number
        == 17
    )
    assert parse_args(["pool_monthly_roster", "tables", "--no-write"]).write is False


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["metrics_by_month", "tables", "--period", "2023-06..2022-01"], "lies after"),
        (["metrics_by_month", "tables", "--profile", "hostel"], "must be one of"),
        (["pseudonymized_roster_export", "tables", "--secret", "x"], "unrecognized"),
    ],
)
def test_invalid_options_print_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)
    assert complaint in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, run, messy_dir, tmp_path, capsys):
    assert run("stream_active_caseload", messy_dir, "--files-per-batch", 5) == 0
    assert "open_veterans" in capsys.readouterr().out
    assert (
        run(
            "flow_reconciliation",
            messy_dir,
            "--period",
            "2023-01..2023-03",
            "--save",
            tmp_path,
        )
        == 0
    )
    assert read_published(spark, str(tmp_path)).count() == 3


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    run, messy_dir, capsys
):
    assert run("pool_monthly_metrics", messy_dir, "--month", 13) == 2
    assert "from 1 to 12" in capsys.readouterr().err


def test_package_runs_as_module():
    env = {**os.environ, "PYTHONPATH": str(Path(cli.__file__).parents[1])}
    result = subprocess.run(
        [sys.executable, "-m", "hearthline", "--help"], env=env, capture_output=True
    )
    assert result.returncode == 0 and b"pool_monthly_roster" in result.stdout
