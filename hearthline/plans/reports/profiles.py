"""Profiles that configure the business rules for each type of monthly report.

All reports share one pipeline. To customize the rules for a site, derive a profile with `dataclasses.replace`.
Program names and dismissal reasons are reference data, so they belong in the lookup tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from hearthline.errors import InputError
from hearthline.functions.enrollment import ENROLLMENT_FIELDS, FAMILIES, FAMILY
from hearthline.plans.common import Source
from hearthline.sources.notation import AS_EXPORTED, ParseOptions


class HouseholdRule(Enum):
    PROGRAM = "the program's type"
    PROGRAM_OR_YOUNG_HEAD = (
        "youth for a head of household aged 18 to 24, else the program's type"
    )
    COMPOSITION = "by the number and ages of the clients who share a family name"


class ChronicRule(Enum):
    PROGRAM_UNLESS_VETERAN = "in a chronic program and not known to be a veteran"
    PROGRAM_IF_NOT_VETERAN = "in a chronic program and known not to be a veteran"
    CODE = "coded as chronic on the enrollment"


@dataclass(frozen=True)
class Profile:
    """Configuration for one type of monthly report.

    Attributes:
        name: The report's name on the command line.
        source: The extract to read, which also selects the lookup table columns.
        dropped: Identifying columns, removed before deduplication.
        household_rule: How to derive an enrollment's household type.
        chronic_rule: How to derive an enrollment's chronic status.
        family_type: The household type label used for families.
        one_row_per_client: Deduplicate the roster by client instead of listing every enrollment.
        inflow_includes_exits: Count the month's starts over the whole roster, not just its active rows.
        counts_families: Add counts of active children and families to the metrics.
        first_date_per_type: Derive return dates from the first identification within each household type.
        notation: Parse options for dates and null values in the site's CSV exports.
    """

    name: str
    source: Source
    dropped: tuple[str, ...]
    household_rule: HouseholdRule
    chronic_rule: ChronicRule
    family_type: str
    one_row_per_client: bool = False
    inflow_includes_exits: bool = False
    counts_families: bool = False
    first_date_per_type: bool = False
    notation: ParseOptions = AS_EXPORTED

    def __str__(self) -> str:
        return self.name

    @property
    def table(self) -> str:
        return f"{self.source}_extract"

    @property
    def uses_programs(self) -> bool:
        """Whether any rule needs the program lookup table."""
        return (
            self.household_rule is not HouseholdRule.COMPOSITION
            or self.chronic_rule is not ChronicRule.CODE
        )

    @property
    def required_columns(self) -> list[str]:
        """The columns the rules read, plus the identifying columns to drop, which would leak if renamed upstream."""
        columns = [*ENROLLMENT_FIELDS, *self.dropped]
        if self.household_rule is HouseholdRule.PROGRAM_OR_YOUNG_HEAD:
            columns += ["age", "relationship"]
        if self.household_rule is HouseholdRule.COMPOSITION:
            columns += ["age", "family_name"]
        if self.chronic_rule is ChronicRule.CODE:
            columns += ["chronic_code"]
        if self.counts_families:
            columns += ["relationship", "family_name"]
        return list(dict.fromkeys(columns))

    def after_dropping(self) -> Profile:
        """Return a copy of this profile for data whose identifying columns were already validated and dropped."""
        return replace(self, dropped=())


POOL = Profile(
    name="pool",
    source="pool",
    dropped=(
        "client_name",
        "family_name",
        "relationship",
        "gender",
        "race",
        "ethnicity",
    ),
    household_rule=HouseholdRule.PROGRAM,
    chronic_rule=ChronicRule.PROGRAM_UNLESS_VETERAN,
    family_type=FAMILIES,
)
STRICT_POOL = replace(
    POOL,
    name="strict_pool",
    dropped=("client_name",),
    chronic_rule=ChronicRule.PROGRAM_IF_NOT_VETERAN,
    inflow_includes_exits=True,
    counts_families=True,
)
SHELTER = Profile(
    name="shelter",
    source="shelter",
    dropped=("client_name", "gender", "race_ethnicity", "dob"),
    household_rule=HouseholdRule.PROGRAM_OR_YOUNG_HEAD,
    chronic_rule=ChronicRule.CODE,
    family_type=FAMILY,
    one_row_per_client=True,
)
COMPOSITION = replace(
    SHELTER,
    name="composition",
    dropped=(*SHELTER.dropped, "family_id"),
    household_rule=HouseholdRule.COMPOSITION,
)

PROFILES = {
    profile.name: profile for profile in (POOL, STRICT_POOL, SHELTER, COMPOSITION)
}


def get_profile(name: str) -> Profile:
    if name not in PROFILES:
        raise InputError(
            f"the profile must be one of {', '.join(PROFILES)}, not {name!r}"
        )
    return PROFILES[name]
