"""Column expressions for parsing CSV text and casting its fields.

Malformed input never raises an error: unparseable values become null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    substr,
    transform,
    when,
    zip_with,
)

BYTE_ORDER_MARK = "\ufeff"

# Placeholders that data-entry staff use for missing values.
NULL_VALUES = ("", "NA", "N/A", "NULL")

# Possessive quantifiers avoid backtracking and stack overflows on long input.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"|"|\r(?!\n))++'
_LINE_ENDINGS_PATTERN = r"(?:\r?\n)*+"
_UNCLOSED_QUOTE_PATTERN = rf'(?:[^"]++|(?<![^,])"{_QUOTED_TEXT_PATTERN}"|(?<=[^,])")*+"'
FIELD_AND_COMMA_PATTERN = rf'"?((?<="){_QUOTED_TEXT_PATTERN}(?=")|[^,]*+)"?,'

_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0)?\z"
_TIME_PATTERN = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = rf"\A({_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]?/[0-9][0-9]?/{_YEAR_PATTERN}){_TIME_PATTERN}\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first. Quoted line breaks are preserved and empty lines are skipped."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD_PATTERN), 0)


def remove_records(text: Column, indices: Column) -> Column:
    """Remove the records at the given ascending `split_records` indices, preserving all other characters.

    Records between the indices are copied as whole slices, so the cost is linear in the text length.
    """

    def get_remaining_records(records: Column) -> Column:
        lower_bounds = array_prepend(indices, -1)
        upper_bounds = array_append(indices, array_size(records))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda lo, hi: F.slice(records, lo + 2, hi - lo - 1),
            )
        )

    prefix = regexp_extract(text, rf"\A{BYTE_ORDER_MARK}?{_LINE_ENDINGS_PATTERN}", 0)
    records = regexp_extract_all(
        _strip_bom(text), lit(_RECORD_PATTERN + _LINE_ENDINGS_PATTERN), 0
    )
    return concat(
        prefix, array_join(transform(array(records), get_remaining_records)[0], "")
    )


def ends_in_quotes(line: Column, begins_in_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted field. An opening quote only counts at the start of a field."""
    pattern = (
        rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"{_UNCLOSED_QUOTE_PATTERN})'
        if begins_in_quotes
        else rf"\A{_UNCLOSED_QUOTE_PATTERN}"
    )
    return when(line.contains('"'), line.rlike(pattern)).otherwise(begins_in_quotes)


def extract_header(text: Column) -> Column:
    """Return the header record, or null if the file is empty."""
    return regexp_substr(_strip_bom(text), lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Apply `parse_text_field` to a field before using it."""
    return regexp_extract_all(concat(record, lit(",")), lit(FIELD_AND_COMMA_PATTERN), 1)


def parse_text_field(field: Column, null_values: Sequence[str] = NULL_VALUES) -> Column:
    """Unescape doubled quotes and normalize nulls in a field returned by `split_fields`."""
    return normalize_nulls(replace(field, lit('""'), lit('"')), null_values)


def normalize_nulls(text: Column, null_values: Sequence[str] = NULL_VALUES) -> Column:
    return when(~text.isin("", *null_values), text)


def try_cast_text(text: Column, sql_type: str) -> Column:
    """Cast `text` to `sql_type`, returning null for invalid values.

    Integers may end in `.0`, as in spreadsheet exports. Dates must be yyyy-MM-dd or M/d/yyyy, and
    a trailing time component is dropped.
    """
    if sql_type in ("int", "bigint"):
        text = regexp_extract(text, _INTEGER_PATTERN, 1)
    elif sql_type == "date":
        text = regexp_replace(
            regexp_extract(text, _DATE_PATTERN, 1), r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2"
        )
    return text.try_cast(sql_type)


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
