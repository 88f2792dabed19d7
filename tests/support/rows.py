"""Builders for change records and received files in handwritten test cases. All names are fictional."""

from datetime import datetime

from tests.support import csv_reading


def make_change_row(
    change_id: int, kind: str, changed_day: int, received: int, **fields
) -> dict:
    timestamps = {
        "changed_at": datetime(2023, 1, changed_day),
        "received_at": datetime(2023, 1, received),
    }
    return {
        "change_id": change_id,
        "enrollment_id": 1,
        "change_kind": kind,
        **timestamps,
        **fields,
    }


def make_received_file_row(
    file_id: int, layout: str, csv_text: str | None, day: int = 1
) -> dict:
    received_at = datetime(2023, 7, day)
    return {
        "file_id": file_id,
        "file_name": "desk.csv",
        "layout": layout,
        "received_at": received_at,
        "csv_text": csv_text,
    }


def make_export_csv(layout: str, *records: dict, further: tuple[str, ...] = ()) -> str:
    headers = [*csv_reading.REQUIRED_HEADERS[layout], *further]
    defaults = {
        "Name": "Ames",
        "Program Name": "List: Adults",
        "Program Start Date": "2023-01-05",
    }
    lines = (
        ",".join(str({**defaults, **record}.get(header, "")) for header in headers)
        for record in records
    )
    return "\n".join([",".join(headers), *lines])
