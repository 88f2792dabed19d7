"""Builders for test input tables. All names, numbers and dates are synthetic."""

import csv
import io
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearthline.plans.intake.layouts import LAYOUTS
from hearthline.sources.schemas import SCHEMAS

INELIGIBLE = "No longer meets population criteria"
HEAD = "Self/Head of Household"
WALK_IN = 7

PROGRAMS = [
    ("List: Long-Term", "North Trust", "Single Adults", None, True),
    ("List: Adults", "North Trust", "Single Adults", None, False),
    ("List: Families", "South Aid", "Families", None, False),
    ("List: Youth", "South Aid", "Youth", None, False),
    ("Night Lodge", "North Trust", None, "Single Adults", False),
    ("Day Room", "North Trust", None, "Single Adults", False),
    ("Family Court", "South Aid", None, "Family", False),
    ("Écluse Cottage, East", None, None, "Family", False),
    ("Unused Refuge", "South Aid", None, "Single Adults", False),
    ("Untyped Desk", None, None, None, True),
]
REASONS = [
    ("Signed a lease", "Housed", "Housed"),
    ("Moved in with family", "Housed", "Housed"),
    ("Weekly room", None, "Housed"),
    ("Lost contact", "Inactive", "Inactive"),
    ("Dropped out", None, "Inactive"),
    ("Passed away", INELIGIBLE, INELIGIBLE),
    ('Closed, cause "other"', None, INELIGIBLE),
    ("Wrong referral", None, "North,South"),
]
CODE_TABLES = {
    "program_types": [dict(zip(SCHEMAS["program_types"], row)) for row in PROGRAMS],
    "exit_reasons": [dict(zip(SCHEMAS["exit_reasons"], row)) for row in REASONS],
    "pending_reasons": [{"dismissal_reason": "Weekly room", "provider": "South Aid"}],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table atomically, so that a streaming reader never sees a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables and the code lookup tables to a directory and return its path."""
    for table_name, rows in {**CODE_TABLES, **tables}.items():
        add_file(data_dir, table_name, rows)
    return str(data_dir)


class MessyTableGenerator:
    """Generate random low-cardinality tables with frequent ties, nulls, duplicates and boundary dates.

    The data is skewed: one client, one family name and one enrollment each account for about a third of the rows.
    """

    _ANCHORS = (
        date(2021, 12, 31),
        date(2022, 2, 28),
        date(2022, 12, 31),
        date(2023, 5, 31),
        date(2023, 6, 15),
        date(2023, 6, 30),
        date(2023, 12, 31),
    )

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def all(self) -> dict[str, list[dict]]:
        return {
            "shelter_extract": self._extract(700),
            "pool_extract": self._extract(700),
            "assessment_extract": self._extract(300),
            "chronic_extract": [
                {**self._enrollment(), "reviewed_on": self._day()} for _ in range(300)
            ],
            "enrollment_changes": self.changes(600),
            "extract_files": self._files(40),
        }

    def _pick(self, *values):
        return self._random.choice(values)

    def _day(self) -> date | None:
        if self._random.random() < 0.07:
            return self._pick(None, None, None, date(1900, 1, 1), date(2099, 12, 31))
        return self._pick(*self._ANCHORS) + timedelta(days=self._random.randint(-2, 2))

    def _person(self) -> dict:
        return {
            "client_name": self._pick(
                None,
                " ",
                "Ames, Jo",
                "AMES,  JO",
                "Amès, Jo",
                "Ames, Joan",
                "Bry, Kit",
                "B",
            ),
            "family_name": self._pick(
                None,
                "Walk-In",
                "Walk-In",
                "",
                *(f"F{self._random.randrange(150)}",) * 2,
            ),
            "family_id": self._pick(None, None, self._random.randrange(250)),
            "relationship": self._pick(None, HEAD, HEAD, "Child", "child"),
            "gender": self._pick(None, "Man", "Woman", "Missing"),
            "race": self._pick(None, "Group A", "Group B"),
            "ethnicity": self._pick(None, "Origin X", ""),
            "race_ethnicity": self._pick(None, "Group A / Origin X"),
            "dob": self._pick(
                None,
                date(1900, 1, 1),
                date(1980, 1, 1) + timedelta(self._random.randrange(60)),
            ),
            "age": self._pick(None, -1, 0, 17, 18, 24, 25, 123),
            "family_score": self._pick(None, None, -1, 0, 39, 80, 81, 999),
            "single_score": self._pick(None, None, 0, 10, 60, 61),
        }

    def _enrollment(self) -> dict:
        start_date = self._day()
        nearby_date = start_date and start_date + timedelta(
            days=self._pick(-1, 0, 1, 1, 2, 90, 180)
        )
        return {
            **self._person(),
            "case_number": self._pick(
                None, *(WALK_IN,) * 5, *(self._random.randrange(-3, 130),) * 10
            ),
            "veteran_status": self._pick(None, "Yes", "No", "yes"),
            "chronic_code": self._pick(None, "CH", "Not CH", "Not CH", "ch"),
            "program_name": self._pick(
                None,
                "",
                "day room ",
                *(row[0] for row in PROGRAMS[:8] * 2),
                "Untyped Desk",
            ),
            "start_date": start_date,
            "end_date": self._pick(
                None, nearby_date, nearby_date, nearby_date, self._day()
            ),
            "dismissal_reason": self._pick(
                None, None, "", "signed a lease", *(row[0] for row in REASONS)
            ),
        }

    def _extract(self, num_rows: int) -> list[dict]:
        rows = [self._enrollment() for _ in range(num_rows)]
        rows += [
            {**row, **self._pick({}, self._person())}
            for row in self._random.choices(rows, k=num_rows // 5)
        ]
        return self._random.sample(rows, len(rows))

    def changes(self, num_rows: int) -> list[dict]:
        states = [self._enrollment() for _ in range(200)]
        changes = []
        for change_id in self._random.sample(range(num_rows), num_rows):
            enrollment_id = self._pick(0, *(self._random.randrange(150),) * 2)
            kind = self._pick("insert", "insert", "update", "update", "delete", "merge")
            changed_at = datetime.combine(
                self._pick(*self._ANCHORS), datetime.min.time()
            )
            changed_at += timedelta(hours=self._pick(0, 0, 12, 24))
            delay = timedelta(
                seconds=self._pick(
                    -0.5, 0, 86_400, 86_400.5, 86_401, 31 * 86_400, 400 * 86_400
                )
            )
            fields = (
                {}
                if kind == "delete" and change_id % 2
                else states[enrollment_id + self._pick(0, 0, 1, 2)]
            )
            metadata = {
                "change_id": change_id,
                "enrollment_id": enrollment_id,
                "change_kind": kind,
                "changed_at": changed_at,
            }
            changes.append({**fields, **metadata, "received_at": changed_at + delay})
        return changes + self._random.choices(changes, k=num_rows // 10)

    def _files(self, num_files: int) -> list[dict]:
        files = []
        for file_id in range(num_files):
            layout = self._pick(*LAYOUTS)
            content = {
                "layout": layout.name,
                "csv_text": self._csv_text(layout.headers),
            }
            if files and self._random.random() < 0.3:
                empty_content = {"csv_text": self._pick(None, "", "\ufeff\r\n\n")}
                content.update(
                    self._pick(
                        self._pick(*files),
                        self._pick(*files),
                        empty_content,
                        {"layout": "Pool"},
                    )
                )
            files.append(
                {
                    **content,
                    "file_id": file_id,
                    "file_name": "desk.csv",
                    "received_at": datetime(2023, 7, 1),
                }
            )
        return files

    def _csv_text(self, headers: Mapping[str, str]) -> str:
        columns = [
            *headers.items(),
            ("client_name", "Note"),
            self._pick(("age", "Age"), ("dob", "Program End Date")),
        ]
        columns = self._random.sample(
            columns, len(columns) - self._pick(0, 0, 0, 0, 0, 2)
        )
        line_ending = self._pick("\n", "\r\n")
        buffer = io.StringIO()
        buffer.write(self._pick("", "\ufeff", "\ufeff" + line_ending))
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self._pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        writer.writerow(header for _, header in columns)
        for _ in range(self._pick(0, 30, 60)):
            row = self._enrollment()
            fields = [self._csv_field(row[column]) for column, _ in columns]
            writer.writerow(self._pick(*(fields,) * 12, fields[:-3], [*fields, ""], []))
        return buffer.getvalue().removesuffix(self._pick("", line_ending))

    def _csv_field(self, value: object) -> str:
        if self._random.random() < 0.03:
            edge_cases = (
                " 7",
                "7.5",
                "+7",
                "7\n",
                "9" * 10,
                "9" * 20,
                "2023-02-29",
                "6/5/23",
                'a "b",\r\nc\\',
                "na",
            )
            return self._pick(*edge_cases)
        if value is None:
            return self._pick("", "NA", "N/A", "NULL")
        if isinstance(value, date):
            us_date = f"{value.month}/{value.day}/{value.year}"
            return self._pick(
                str(value),
                f"{value} 23:59:59",
                f"{value:%m/%d/%Y}",
                us_date,
                f"{us_date} 08:00:00",
            )
        return self._pick(str(value), f"{value}.0") if isinstance(value, int) else value
