"""Reference implementation of the CSV ingestion rules, using Python's csv module."""

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, datetime
from functools import partial

from tests.support.compare import run_sql

_COMMON_HEADERS = [
    "Case Number",
    "Name",
    "Relationship",
    "Gender (HUD)",
    "Veteran Status (HUD)",
    "Program Name",
]
_COMMON_HEADERS += ["Program Start Date", "Program End Date", "Dismissal Reason"]
REQUIRED_HEADERS = {
    "pool": [*_COMMON_HEADERS, "Family Name", "Race (HUD)", "Ethnicity (HUD)"],
    "shelter": [*_COMMON_HEADERS, "Race and Ethnicity (HUD)", "DOB", "Age", "CH"],
    "chronic": ["Case Number", "CH/Not CH"],
}

DATE_HEADERS = ("Program Start Date", "Program End Date")
_DATE_PATTERNS = {
    "iso": r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    "month_first": r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    "short_year": r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d\d)",
    "day_first": r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})",
}

ReceivedFile = tuple[int, str, str | None]


def read_received_files(data_dir: str) -> list[ReceivedFile]:
    return run_sql(
        "SELECT file_id, layout, csv_text FROM extract_files ORDER BY file_id", data_dir
    ).fetchall()


def audit(files: Iterable[ReceivedFile]) -> Iterator[tuple]:
    for file_id, layout, text in files:
        rows = parse_csv_rows(text)
        if layout not in REQUIRED_HEADERS:
            yield file_id, layout, "unknown_layout", None, None
        elif not rows:
            yield file_id, layout, "empty", None, 0
        else:
            missing = "|".join(sorted(set(REQUIRED_HEADERS[layout]) - set(rows[0])))
            yield file_id, layout, (
                "missing_headers" if missing else "ok"
            ), missing or None, len(rows) - 1


def split_records(
    files: Iterable[ReceivedFile], date_parsers: Sequence[Callable] = ()
) -> tuple[list[tuple], list[tuple]]:
    """Validate the records in the pool and shelter files and return (accepted, rejected)."""
    accepted, rejected = [], []
    parse_start, parse_end = date_parsers or (parse_exported_date, parse_exported_date)
    for file_id, layout, row_number, has_extra_fields, record in _iter_records(
        files, ("pool", "shelter")
    ):
        shelter_record = record if layout == "shelter" else {}
        field_checks = {
            "bad_case_number": (
                record["Case Number"],
                _parse_integer(record["Case Number"], 64),
            ),
            "bad_start_date": (
                record["Program Start Date"],
                parse_start(record["Program Start Date"]),
            ),
            "bad_end_date": (
                record["Program End Date"],
                parse_end(record["Program End Date"]),
            ),
            "bad_age": (
                shelter_record.get("Age"),
                _parse_integer(shelter_record.get("Age"), 32),
            ),
        }
        errors = [("surplus_fields", None)] * has_extra_fields + [
            ("missing_case_number", None)
        ] * (not record["Case Number"])
        errors += [
            (reason, text)
            for reason, (text, value) in field_checks.items()
            if text and value is None
        ]
        if errors:
            rejected.append((file_id, row_number, *errors[0]))
            continue
        client_id, start_date, end_date, age = (
            value for _, value in field_checks.values()
        )
        veteran_status = record["Veteran Status (HUD)"]
        program = record["Program Name"]
        fields = (
            client_id,
            veteran_status,
            program,
            start_date,
            end_date,
            record["Dismissal Reason"],
        )
        accepted.append(
            (
                file_id,
                layout,
                *fields,
                shelter_record.get("Relationship"),
                age,
                shelter_record.get("CH"),
            )
        )
    return accepted, rejected


def split_resaved_records(
    files: Iterable[ReceivedFile],
) -> tuple[list[tuple], list[tuple]]:
    """Like `split_records`, but for each file and date column, use the format that parses the most values."""
    accepted, rejected = [], []
    for file in files:
        records = [record for *_, record in _iter_records([file], ("pool", "shelter"))]
        start_format, end_format = formats = [
            max(
                _DATE_PATTERNS,
                key=lambda name: sum(
                    bool(_parse_resaved_date(name, record[header]))
                    for record in records
                ),
            )
            for header in DATE_HEADERS
        ]
        file_accepted, file_rejected = split_records(
            [file], [partial(_parse_resaved_date, name) for name in formats]
        )
        accepted += [
            (*row, row[5] and start_format, row[6] and end_format)
            for row in file_accepted
        ]
        rejected += file_rejected
    return accepted, rejected


def get_chronic_case_numbers(files: Iterable[ReceivedFile]) -> set[int]:
    chronic_records = [
        record
        for *_, record in _iter_records(files, ("chronic",))
        if record["CH/Not CH"] == "CH"
    ]
    return {_parse_integer(record["Case Number"], 64) for record in chronic_records} - {
        None
    }


def parse_csv_rows(text: str | None) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if row
    ]


def _iter_records(
    files: Iterable[ReceivedFile], layouts: tuple[str, ...]
) -> Iterator[tuple]:
    for file_id, layout, text in files:
        header, *rows = parse_csv_rows(text) or [[]]
        if layout in layouts and set(REQUIRED_HEADERS[layout]) <= set(header):
            for row_number, row in enumerate(rows, 1):
                fields = [
                    None if field in ("", "NA", "N/A", "NULL") else field
                    for field in row + [""] * len(header)
                ]
                record = {name: fields[header.index(name)] for name in header}
                yield file_id, layout, row_number, len(row) > len(header), record


def _parse_integer(text: str | None, bits: int) -> int | None:
    if text and re.fullmatch(r"-?[0-9]+(\.0)?", text):
        number = int(text.partition(".")[0])
        return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None
    return None


def _parse_resaved_date(name: str, text: str | None) -> date | None:
    match = re.fullmatch(
        _DATE_PATTERNS[name]
        + r"( (?P<hour>\d\d?):(?P<minute>\d\d)(:(?P<second>\d\d))?)?",
        text or "",
    )
    if not match:
        return None
    parts = {part: int(digits) for part, digits in match.groupdict("0").items()}
    if name == "short_year":
        parts["year"] += 1900 if parts["year"] >= 73 else 2000
    try:
        return datetime(**parts).date()
    except ValueError:
        return None


def parse_exported_date(text: str | None) -> date | None:
    for pattern in ("%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S"):
        try:
            return datetime.strptime(text or "", pattern).date()
        except ValueError:
            continue
    return None
