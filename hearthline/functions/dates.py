"""Parsing for the date formats found in exports and spreadsheets."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    lower,
    pmod,
    regexp_extract,
    when,
)

from hearthline.errors import InputError

_MONTH_NAMES = "january february march april may june july august september october november december".split()
_SHORT_MONTH_NAMES = [name[:3] for name in _MONTH_NAMES]

# Regex for each date format token.
_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": f"(?i:{'|'.join([*_MONTH_NAMES, *_SHORT_MONTH_NAMES])})",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_TIME_SUFFIX_PATTERN = f"(?: {_TIME_PATTERN})?"
_TIMEZONE_PATTERN = "(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)"
_LENIENT_TIME_SUFFIX_PATTERN = rf"(?:(?:,? +|T){_TIME_PATTERN}(?:\.[0-9]+)?(?:\h?[AaPp][Mm])?(?: ?{_TIMEZONE_PATTERN})?)?"
_FORMAT_TOKEN_PATTERN = re.compile("y+|M+|d+|[A-Za-z]")


@dataclass(frozen=True)
class DateFormat:
    """A named date pattern such as `d.M.yyyy`. Values may be followed by a space and a time component.

    Supported tokens are `yyyy` or `yy` (year), `M` or `MM` (month), and `d` or `dd` (day). Single-letter tokens match
    one or two digits. `MMM` matches abbreviated English month names, and `MMMM` also matches full names. Two-digit
    years resolve to the 100-year window starting at `first_year`. With `any_time`, the time may also have a `T`
    separator, fractional seconds, AM/PM and a time zone. No time zone conversion is applied.

    Spark's built-in parser is avoided because it throws on input that only the legacy parser accepts, and maps every
    two-digit year to 2000 or later.
    """

    name: str
    pattern: str
    first_year: int = 1973
    any_time: bool = False

    def __post_init__(self) -> None:
        tokens = _FORMAT_TOKEN_PATTERN.findall(self.pattern)
        if sorted(token[0] for token in tokens) != ["M", "d", "y"] or not set(
            tokens
        ) <= set(_TOKEN_PATTERNS):
            raise InputError(
                f"a date format needs a year, a month and a day, like d.M.yyyy, not {self.pattern!r}"
            )

    def __str__(self) -> str:
        return self.name

    @classmethod
    def parse(cls, text: str) -> DateFormat:
        """Look up `text` by name in `SPREADSHEET_FORMATS`, or else treat it as a custom pattern."""
        return next(
            (fmt for fmt in SPREADSHEET_FORMATS if fmt.name == text), None
        ) or cls(text, text)

    def read(self, text: Column) -> Column:
        """Parse `text` as a date, returning null if it is not a valid date in this format."""
        date_regex = _FORMAT_TOKEN_PATTERN.sub(
            lambda match: f"({_TOKEN_PATTERNS[match[0]]})", re.escape(self.pattern)
        )
        full_regex = rf"\A{date_regex}{_LENIENT_TIME_SUFFIX_PATTERN if self.any_time else _TIME_SUFFIX_PATTERN}\z"
        tokens = _FORMAT_TOKEN_PATTERN.findall(self.pattern)
        parts = {
            token[0]: regexp_extract(text, full_regex, group)
            for group, token in enumerate(tokens, 1)
        }
        if "yy" in tokens:
            parts["y"] = (
                pmod(parts["y"].try_cast("int") - self.first_year, lit(100))
                + self.first_year
            )
        if "MMM" in self.pattern:
            parts["M"] = array_position(
                lit(_SHORT_MONTH_NAMES), lower(parts["M"].substr(1, 3))
            )
        return when(
            text.rlike(full_regex),
            concat_ws("-", parts["y"], parts["M"], parts["d"]).try_cast("date"),
        )


# Date formats produced by re-saving an export in a spreadsheet application, most likely first.
SPREADSHEET_FORMATS = (
    DateFormat("iso", "yyyy-MM-dd"),
    DateFormat("month_first", "M/d/yyyy"),
    DateFormat("short_year", "M/d/yy"),
    DateFormat("day_first", "d/M/yyyy"),
)

# Spreadsheet formats plus those used by other applications and locales.
COMMON_FORMATS = (
    *SPREADSHEET_FORMATS,
    DateFormat("day_first_short_year", "d/M/yy"),
    DateFormat("year_first", "yyyy/M/d"),
    DateFormat("iso_unpadded", "yyyy-M-d"),
    DateFormat("compact", "yyyyMMdd"),
    DateFormat("month_first_dashed", "M-d-yyyy"),
    DateFormat("day_first_dashed", "d-M-yyyy"),
    DateFormat("dotted", "d.M.yyyy"),
    DateFormat("month_first_dotted", "M.d.yyyy"),
    DateFormat("named_month", "d-MMMM-yyyy"),
    DateFormat("named_month_short_year", "d-MMMM-yy"),
    DateFormat("spelled_out", "MMMM d, yyyy"),
    DateFormat("day_first_spelled_out", "d MMMM yyyy"),
)
