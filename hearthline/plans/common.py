"""Shared transformations for deduplicating extracts into stays and joining code tables.

No join here forces a broadcast. `InputTables` adds broadcast hints to the code tables after checking their size.
"""

from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode, lit

from hearthline.errors import InputError
from hearthline.functions.enrollment import STAY_COLUMNS

Source = Literal["pool", "shelter"]

MAX_CODE_ROWS_SETTING = "spark.hearthline.maxCodeRows"
DEFAULT_MAX_CODE_ROWS = 5_000


def distinct_stays(extract: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate stays by client, program, start and end date, dropping rows with a null in the first three.

    `extra_columns` are included in both the output and the deduplication key.
    """
    return (
        filter_complete_stays(extract).select(*STAY_COLUMNS, *extra_columns).distinct()
    )


def filter_complete_stays(extract: DataFrame) -> DataFrame:
    """Keep rows with a non-null case number, program name and start date."""
    return filter_not_null(extract, "case_number", "program_name", "start_date")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def with_outcome(df: DataFrame, reasons: DataFrame, source: Source) -> DataFrame:
    """Add `exit_outcome` by looking up the dismissal reason for the source; null if there is no match."""
    outcomes = reasons.selectExpr(
        "dismissal_reason", f"{source}_outcome AS exit_outcome"
    )
    return df.join(outcomes, "dismissal_reason", "left")


def get_source_programs(programs: DataFrame, source: Source) -> DataFrame:
    """Return the names of the source's programs."""
    return filter_not_null(programs, f"{source}_type").select("program_name")


def filter_source_programs(
    df: DataFrame, programs: DataFrame, source: Source
) -> DataFrame:
    """Keep rows whose program belongs to the source."""
    return df.join(get_source_programs(programs, source), "program_name", "left_semi")


def collect_code_rows(codes: DataFrame, description: str) -> list[Row]:
    """Collect a code table to the driver as sorted rows. Raise `InputError` if it exceeds the row limit."""
    max_rows = int(
        codes.sparkSession.conf.get(MAX_CODE_ROWS_SETTING, str(DEFAULT_MAX_CODE_ROWS))
    )
    rows = codes.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InputError(
            f"expected at most {max_rows} {description}; raise {MAX_CODE_ROWS_SETTING} if there are more"
        )
    return sorted(rows)


def label_table(spark: SparkSession, column: str, labels: list[str]) -> DataFrame:
    """Create a DataFrame with one row per label, so reports can include labels with zero counts."""
    return single_row_table(spark, labels=labels).select(
        explode("labels").alias(column)
    )


def single_row_table(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals, such as a default total for a report with empty input."""
    return spark.range(0, 1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
