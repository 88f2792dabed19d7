"""Site-specific CSV parsing options for dates and nulls, and per-file date format inference.

A single value such as 05/06/2023 is ambiguous, but an exporter uses one format for a whole column, so the format that
parses the most values is chosen for that column. A column has far fewer distinct values than rows, so the values are
counted first and each distinct value is parsed only once per format.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_xor,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from hearthline.errors import InputError
from hearthline.functions.columns import prevent_inlining, alias_columns
from hearthline.functions.csv_values import NULL_VALUES, try_cast_text
from hearthline.functions.dates import COMMON_FORMATS, SPREADSHEET_FORMATS, DateFormat
from hearthline.operators.skew import broadcast_or_salted_join


@dataclass(frozen=True)
class ParseOptions:
    """Options for parsing CSV values.

    Attributes:
        date_formats: Candidate formats. One is inferred per date column per file, with ties going to the earlier
            format. If there are none, inference is skipped and each value may be yyyy-MM-dd or month/day/yyyy.
        null_words: Strings to treat as null. An empty field is always null.
        refuse_ambiguous: Reject a file if the tied formats for a column produce different dates.
        any_date_format: For files of unknown origin: try `COMMON_FORMATS` after `date_formats`, allowing any time part.
    """

    date_formats: Sequence[DateFormat] = ()
    null_words: Sequence[str] = NULL_VALUES
    refuse_ambiguous: bool = True
    any_date_format: bool = False

    def __post_init__(self) -> None:
        if len({fmt.name for fmt in self.date_formats}) < len(self.date_formats):
            raise InputError("the date formats must have different names")

    @property
    def formats(self) -> list[DateFormat]:
        """All candidate date formats, in priority order."""
        if not self.any_date_format:
            return list(self.date_formats)
        configured_names = {fmt.name for fmt in self.date_formats}
        fallback_formats = (
            fmt for fmt in COMMON_FORMATS if fmt.name not in configured_names
        )
        return [
            replace(fmt, any_time=True)
            for fmt in (*self.date_formats, *fallback_formats)
        ]

    def elected(self, inferred_formats_df: DataFrame) -> ParseOptions:
        """Return a copy with only the formats selected in the materialized `inferred_formats_df`, to avoid testing the rest."""
        selected_names = {
            name
            for (name,) in inferred_formats_df.select("date_format")
            .distinct()
            .collect()
        }
        formats = [fmt for fmt in self.formats if fmt.name in selected_names]
        return replace(self, date_formats=formats, any_date_format=False)

    def typed(self, column: str, sql_type: str) -> Column:
        """Cast a string column to `sql_type`, or null on failure. For inferred dates, apply `with_date_formats` first."""
        text = col(column)
        selected_format = col(format_column_name(column))
        if sql_type != "date" or not self.formats:
            return try_cast_text(text, sql_type)
        return coalesce(
            *(when(selected_format == fmt.name, fmt.read(text)) for fmt in self.formats)
        )


AS_EXPORTED = ParseOptions()
RESAVED = ParseOptions(SPREADSHEET_FORMATS, refuse_ambiguous=False)


def format_column_name(column: str) -> str:
    return f"_{column}_format"


def infer_date_formats(
    text_df: DataFrame,
    file_column: str,
    date_columns: Sequence[str],
    formats: Sequence[DateFormat],
) -> DataFrame:
    """Infer date formats, returning one row per file and date column with at least one non-null value.

    Each row has the `column` name, its count of `values`, the `date_format` that parses the most, how many that format
    parses (`readable`), and the tied formats that produce different dates (`rivals`). Counts include duplicates.
    """
    if not formats:
        raise InputError("name at least one date format")
    unpivoted_cells = explode(
        create_map(
            *(part for column in date_columns for part in (lit(column), col(column)))
        )
    )
    non_null_df = text_df.select(
        file_column, unpivoted_cells.alias("column", "text")
    ).filter("text IS NOT NULL")
    dates = prevent_inlining(array(*(fmt.read(col("text")) for fmt in formats)))
    value_counts_df = (
        non_null_df.groupBy(file_column, "column", "text")
        .count()
        .withColumn("dates", dates)
    )
    parsed_dates = [col("dates")[index] for index in range(len(formats))]
    match_counts = array(
        *(
            F.sum(when(parsed_date.isNull(), 0).otherwise(col("count")))
            for parsed_date in parsed_dates
        )
    )
    # Two formats have the same digest if they parse every value to the same date.
    digests = array(
        *(bit_xor(xxhash64("text", parsed_date)) for parsed_date in parsed_dates)
    )
    aggregations = {
        "values": F.sum("count"),
        "votes": match_counts,
        "readable": array_max(match_counts),
        "digests": digests,
    }
    stats_df = value_counts_df.groupBy(file_column, "column").agg(
        *alias_columns(aggregations)
    )

    format_names = lit([fmt.name for fmt in formats])
    best_index = expr("int(array_position(votes, readable)) - 1")

    def is_conflicting_format(_: Column, index: Column) -> Column:
        return (get("votes", index) == col("readable")) & (
            get("digests", index) != get("digests", best_index)
        )

    selected_format = get(format_names, best_index).alias("date_format")
    conflicting_formats = F.filter(format_names, is_conflicting_format).alias("rivals")
    return stats_df.select(
        file_column,
        "column",
        "values",
        selected_format,
        "readable",
        conflicting_formats,
    )


def filter_ambiguous_formats(inferred_formats_df: DataFrame) -> DataFrame:
    """Return the inference results for columns whose parsed dates depend on the order of the candidate formats."""
    return inferred_formats_df.filter("size(rivals) > 0")


def with_date_formats(
    text_df: DataFrame,
    inferred_formats_df: DataFrame,
    file_column: str,
    date_columns: Sequence[str],
) -> DataFrame:
    """Add a format column (see `format_column_name`) for each date column from the materialized `inferred_formats_df`."""
    format_columns = {
        format_column_name(name): F.max(when(col("column") == name, col("date_format")))
        for name in date_columns
    }
    return broadcast_or_salted_join(
        text_df,
        inferred_formats_df.groupBy(file_column).agg(*alias_columns(format_columns)),
        [file_column],
        "left",
        inferred_formats_df.count(),
    )
