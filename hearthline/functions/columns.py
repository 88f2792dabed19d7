"""General helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    concat_ws,
    explode,
    lit,
    nullif,
    when,
)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    return coalesce(*_build_label_columns(conditions), lit(default))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in input order."""
    return array_compact(array(*_build_label_columns(conditions)))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a comma-separated string, or null if none match."""
    return nullif(concat_ws(",", *_build_label_columns(conditions)), lit(""))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregation for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(quote_identifier(name)) for name in names]


def quote_identifier(name: str) -> str:
    """Quote and escape a column name, since names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` in a generator so the optimizer does not inline it into every filter that references it."""
    return explode(array(value))


def _build_label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in conditions.items()]
