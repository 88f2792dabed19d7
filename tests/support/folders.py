"""Helpers for running a test on multiple datasets and reading output independently of the library."""

import csv
import inspect
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path


def run_on_datasets(*fixtures: str) -> Callable:
    """Run a test once per named fixture, passed as `data_dir`, with a separate `tmp_path` if the test takes one.

    The runs execute concurrently because queries this small are dominated by single-threaded planning.
    """

    def decorator(test_func: Callable) -> Callable:
        def run_all(request, **kwargs) -> None:
            runs = [
                {**kwargs, "data_dir": request.getfixturevalue(fixture)}
                for fixture in fixtures
            ]
            if "tmp_path" in kwargs:
                runs = [
                    {**run, "tmp_path": run["tmp_path"] / fixture}
                    for run, fixture in zip(runs, fixtures)
                ]
            with ThreadPoolExecutor() as pool:
                for future in [pool.submit(test_func, **run) for run in runs]:
                    future.result()

        signature = inspect.signature(test_func)
        parameters = {
            **signature.parameters,
            "data_dir": signature.parameters["data_dir"].replace(name="request"),
        }
        run_all.__signature__ = signature.replace(parameters=parameters.values())
        return run_all

    return decorator


run_on_all_datasets = run_on_datasets("messy_dir", "sample_dir", "empty_dir")


def get_current_folder(path: Path) -> Path:
    return path / (path / "_CURRENT").read_text()


def read_csv_records(report_dir: Path) -> list[dict]:
    """Read the records from a CSV report's part files in file name order."""
    part_files = sorted(report_dir.glob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.open(newline="", encoding="utf-8"))
    ]
