"""Value types for reporting months and month ranges."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date

from hearthline.errors import InputError


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, validated on construction so that invalid values fail before any data is read."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if type(self.year) is not int or not 1000 <= self.year <= 9999:
            raise InputError(
                f"year must be a whole number of four digits, not {self.year!r}"
            )
        if type(self.month) is not int or not 1 <= self.month <= 12:
            raise InputError(
                f"month must be a whole number from 1 to 12, not {self.month!r}"
            )

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month string such as 2023-06."""
        match = re.fullmatch(r"(\d{4})-(\d{1,2})", text)
        if not match:
            raise InputError(f"a month is written like 2023-06, not {text!r}")
        return cls(int(match[1]), int(match[2]))

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return date(
            self.year, self.month, calendar.monthrange(self.year, self.month)[1]
        )

    def plus(self, months: int) -> Month:
        """Return this month offset by `months`, which may be negative."""
        year, month_index = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month_index + 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of months from `first` to `last`."""

    first: Month
    last: Month

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise InputError(
                f"the first month {self.first} lies after the last month {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as 2022-01..2023-12, or a single month."""
        first, _, last = text.partition("..")
        return cls(Month.parse(first), Month.parse(last or first))

    @classmethod
    def of_year(cls, year: int) -> Period:
        return cls(Month(year, 1), Month(year, 12))

    @property
    def first_day(self) -> date:
        return self.first.first_day

    @property
    def last_day(self) -> date:
        return self.last.last_day

    @property
    def months(self) -> list[Month]:
        count = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [self.first.plus(offset) for offset in range(count)]
