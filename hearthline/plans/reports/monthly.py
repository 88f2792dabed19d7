"""Monthly report jobs.

Each job quarantines rejected rows before reporting on the valid ones; with `strict`, it then fails if any
were rejected. Results are written under `output`, which defaults to a new subfolder of the shared folder.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from hearthline.defaults import REPORT_MONTH, REPORT_YEAR
from hearthline.functions.enrollment import is_on_roster
from hearthline.functions.months import Month
from hearthline.functions.nested import from_comparable
from hearthline.plans.reports.enrollments import (
    classified_enrollments,
    earliest_start_candidates,
    raise_on_rejects,
    rejected_enrollments,
    alias_extra_columns,
)
from hearthline.plans.reports.households import build_household_table
from hearthline.plans.reports.metrics import compute_monthly_metrics
from hearthline.plans.reports.profiles import (
    COMPOSITION,
    POOL,
    SHELTER,
    STRICT_POOL,
    HouseholdRule,
    Profile,
)
from hearthline.plans.reports.roster import (
    ROSTER_HEADERS,
    enrich_enrollments,
    build_monthly_roster,
    write_roster_csv,
)
from hearthline.sources.folders import new_temp_path
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """An extract with the lookup tables and rules needed to write any month's report to `output`.

    Extra columns that the rules do not use take part in deduplication and pass through to the output. They are
    aliased and normalized until `delivered` restores their original names and types, which `further` stores.
    """

    extract: DataFrame
    programs: DataFrame | None
    reasons: DataFrame
    profile: Profile
    output: str
    further: Mapping[str, StructField]

    @classmethod
    def prepare(
        cls,
        extract: DataFrame,
        programs: DataFrame | None,
        reasons: DataFrame,
        profile: Profile,
        output: str | None = None,
        strict: bool = False,
    ) -> Report:
        """Create a report and write the extract's rejected rows to `<output>/quarantine`."""
        output = output or new_temp_path(extract.sparkSession, f"{profile}-report")
        extract, extra_fields = alias_extra_columns(extract, profile)
        report = cls(extract, programs, reasons, profile, output, extra_fields)
        quarantined_df = publish(report.rejected(), f"{output}/quarantine")
        if strict:
            raise_on_rejects(quarantined_df)
        return report

    @classmethod
    def load(
        cls,
        tables: InputTables,
        profile: Profile,
        output: str | None = None,
        strict: bool = False,
    ) -> Report:
        """Read the profile's extract and prepare a report from it."""
        programs = tables.programs if profile.uses_programs else None
        return cls.prepare(
            tables.read_whole(profile.table),
            programs,
            tables.reasons,
            profile,
            output,
            strict,
        )

    def delivered(self, df: DataFrame) -> DataFrame:
        """Restore the extra columns' original names and types, appending `_site` to resolve name collisions."""
        report_columns = [column for column in df.columns if column not in self.further]
        used_names = {
            name.lower()
            for column in report_columns
            for name in (column, ROSTER_HEADERS.get(column, column))
        }
        output_names = {}
        for alias, field in self.further.items():
            name = field.name
            while name.lower() in used_names:
                name += "_site"
            output_names[alias] = name
            used_names.add(name.lower())
        restored_columns = {
            alias: from_comparable(df[alias], field.dataType)
            for alias, field in self.further.items()
        }
        return df.withColumns(restored_columns).toDF(
            *(output_names.get(column, column) for column in df.columns)
        )

    def rejected(self) -> DataFrame:
        return self.delivered(
            rejected_enrollments(self.extract, self.programs, self.profile)
        )

    def enrollments(self) -> DataFrame:
        return classified_enrollments(
            self.extract, self.programs, self.reasons, self.profile, self._families
        )

    def metrics(self, month: Month) -> DataFrame:
        off_roster_df = earliest_start_candidates(
            self.extract,
            self.programs,
            self.profile,
            ~is_on_roster(month),
            self._families,
        )
        return compute_monthly_metrics(
            self.enrollments(), month, self.profile, off_roster_df
        )

    def roster(self, month: Month, write: bool = True) -> DataFrame:
        """Build the month's roster. If `write` is set, save it under `<output>/<month>` as a table and as CSV."""
        roster = self.delivered(
            build_monthly_roster(self.enrollments(), month, self.profile)
        )
        if write:
            roster = publish(roster, f"{self.output}/{month}/roster")
            csv_dir = write_roster_csv(
                roster, f"{self.output}/{month}/roster_csv", self.profile
            )
            log.info("wrote the %s roster of %s to %s", self.profile, month, csv_dir)
        return roster

    @cached_property
    def _families(self) -> DataFrame | None:
        return (
            build_household_table(self.extract)
            if self.profile.household_rule is HouseholdRule.COMPOSITION
            else None
        )


def pool_classified_enrollments(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write all valid pool enrollments, classified and enriched with client history, to `enrollments`."""
    report = Report.load(InputTables(spark, data_dir), POOL, output, strict)
    return publish(
        report.delivered(enrich_enrollments(report.enrollments(), POOL)),
        f"{report.output}/enrollments",
    )


def pool_monthly_roster(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    write: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Build the monthly roster of active and exited pool enrollments for the aggregator, without names."""
    report_month = Month(year, month)
    return Report.load(InputTables(spark, data_dir), POOL, output, strict).roster(
        report_month, write
    )


def shelter_monthly_roster(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    write: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Build the monthly shelter roster for the aggregator, one row per client, with the CSV sorted by start date."""
    report_month = Month(year, month)
    return Report.load(InputTables(spark, data_dir), SHELTER, output, strict).roster(
        report_month, write
    )


def composition_monthly_roster(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    write: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build the monthly shelter roster, one row per client, classifying households by family composition."""
    report_month = Month(year, month)
    return Report.load(
        InputTables(spark, data_dir), COMPOSITION, output, strict
    ).roster(report_month, write)


def strict_pool_monthly_roster(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    write: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Build the roster behind the strict pool metrics. It retains demographics, so it is for internal use."""
    report_month = Month(year, month)
    return Report.load(
        InputTables(spark, data_dir), STRICT_POOL, output, strict
    ).roster(report_month, write)


def pool_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the pool's active, new, returning, housed, inactive and ineligible enrollments for a month."""
    report_month = Month(year, month)
    return Report.load(InputTables(spark, data_dir), POOL, output, strict).metrics(
        report_month
    )


def strict_pool_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute monthly pool metrics plus child and family counts, with only confirmed non-veterans as chronic."""
    report_month = Month(year, month)
    return Report.load(
        InputTables(spark, data_dir), STRICT_POOL, output, strict
    ).metrics(report_month)


def shelter_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute monthly shelter flow metrics, classifying heads of household aged 18 to 24 as youth."""
    report_month = Month(year, month)
    return Report.load(InputTables(spark, data_dir), SHELTER, output, strict).metrics(
        report_month
    )


def composition_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute monthly shelter flow metrics, classifying households by family composition."""
    report_month = Month(year, month)
    return Report.load(
        InputTables(spark, data_dir), COMPOSITION, output, strict
    ).metrics(report_month)
