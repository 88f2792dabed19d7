"""Layout definitions for the CSV files submitted by intake desks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from hearthline.errors import InputError
from hearthline.functions.enrollment import ENROLLMENT_FIELDS
from hearthline.plans.reports.profiles import POOL, SHELTER, Profile
from hearthline.sources.schemas import (
    EXPORT_HEADERS,
    OPTIONAL_REVIEW_HEADERS,
    REVIEW_HEADERS,
)


@dataclass(frozen=True)
class Layout:
    """A CSV layout: required and `optional` headers keyed by column name, and the columns to read.

    PII columns are required but never read. A file missing one has been edited manually, so its remaining
    headers cannot be trusted to identify which columns contain client names.
    """

    name: str
    headers: Mapping[str, str]
    read: tuple[str, ...]
    optional: Mapping[str, str] = field(default_factory=dict)

    def header_to_read(self, column: str) -> str | None:
        return (
            {**self.headers, **self.optional}[column] if column in self.read else None
        )


def _enrollment_layout(profile: Profile, *extra_columns: str) -> Layout:
    headers = {column: EXPORT_HEADERS[column] for column in profile.required_columns}
    return Layout(profile.source, headers, (*ENROLLMENT_FIELDS, *extra_columns))


POOL_LAYOUT = _enrollment_layout(POOL)
SHELTER_LAYOUT = _enrollment_layout(SHELTER, "relationship", "age", "chronic_code")
CHRONIC_LAYOUT = Layout(
    "chronic",
    REVIEW_HEADERS,
    (*REVIEW_HEADERS, *OPTIONAL_REVIEW_HEADERS),
    OPTIONAL_REVIEW_HEADERS,
)

ENROLLMENT_LAYOUTS = (POOL_LAYOUT, SHELTER_LAYOUT)
LAYOUTS = (*ENROLLMENT_LAYOUTS, CHRONIC_LAYOUT)


def get_layout(name: str, layouts: Sequence[Layout] = LAYOUTS) -> Layout:
    layouts_by_name = {layout.name: layout for layout in layouts}
    if name not in layouts_by_name:
        raise InputError(
            f"the layout must be one of {', '.join(layouts_by_name)}, not {name!r}"
        )
    return layouts_by_name[name]
