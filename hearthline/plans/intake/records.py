"""Parse CSV files stored as one table row per file into typed records.

Column order varies by file, which rules out Spark's CSV reader because it applies a single schema by
position. Files that fail header validation produce no records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    array_sort,
    coalesce,
    col,
    expr,
    get,
    isnull,
    posexplode,
    struct,
    transform,
)

from hearthline.functions.columns import (
    prevent_inlining,
    first_matching_label,
    alias_columns,
)
from hearthline.functions.csv_values import (
    NULL_VALUES,
    split_fields,
    split_records,
    parse_text_field,
)
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.plans.intake.headers import (
    OK,
    by_layout,
    filter_by_layout,
    with_header_check,
)
from hearthline.plans.intake.layouts import ENROLLMENT_LAYOUTS, Layout
from hearthline.sources.notation import AS_EXPORTED, ParseOptions
from hearthline.sources.schemas import EXPORT_TYPES


def record_types(layouts: Sequence[Layout]) -> dict[str, str]:
    """Map each column read by any of the layouts to its SQL type."""
    return {
        column: EXPORT_TYPES[column] for layout in layouts for column in layout.read
    }


def parse_text_records(
    files: DataFrame,
    layouts: Sequence[Layout],
    further: bool = False,
    null_words: Sequence[str] = NULL_VALUES,
    records: DataFrame | None = None,
) -> DataFrame:
    """Return one row per record, with the layouts' columns as strings and a `surplus` flag for too many fields.

    Records are numbered from 1, excluding the header. They are repartitioned before their fields are split
    so that one very large file does not cause a straggler task. If `further` is set, a column of that name
    lists the `name` and `value` of each non-null field that the layout does not require, sorted by name.

    For files too large to store in a single column value, pass only the header in `files` and supply the data
    as `records`, with columns `file_id`, `record_number` and `record`.
    """
    columns = record_types(layouts)

    def get_field_index(column: str) -> Column:
        header = by_layout(layouts, lambda layout: layout.header_to_read(column))
        return (array_position("header", header) - 1).cast("int").alias(column)

    valid_files = (
        with_header_check(filter_by_layout(files, layouts))
        .filter(col("status") == OK)
        .withColumn("width", array_size("header"))
        .select(
            "file_id",
            "layout",
            "csv_text",
            "width",
            *map(get_field_index, columns),
            _extra_fields(layouts),
        )
    )
    if records is None:
        exploded = valid_files.select(
            "*",
            posexplode(split_records(col("csv_text"))).alias("record_number", "record"),
        )
        records = (
            exploded.drop("csv_text")
            .filter("record_number > 0")
            .repartition("file_id", "record_number")
        )
    else:
        records = broadcast_or_salted_join(
            records, valid_files.drop("csv_text"), ["file_id"], "inner", files.count()
        )
    return records.withColumn(
        "fields", prevent_inlining(split_fields(col("record")))
    ).select(
        "file_id",
        "layout",
        col("record_number").cast("bigint"),
        expr("array_size(fields) > width AS surplus"),
        *(
            parse_text_field(get("fields", col(column)), null_words).alias(column)
            for column in columns
        ),
        *[_extra_values(null_words)] * further,
    )


def parse_enrollment_records(
    files: DataFrame,
    layouts: Sequence[Layout] = ENROLLMENT_LAYOUTS,
    further: bool = False,
) -> DataFrame:
    """Parse the files and cast their records with `cast_records`. For `further`, see `parse_text_records`."""
    return cast_records(parse_text_records(files, layouts, further), layouts)


def cast_records(
    raw_records: DataFrame,
    layouts: Sequence[Layout],
    parse_options: ParseOptions = AS_EXPORTED,
) -> DataFrame:
    """Cast the output of `parse_text_records`, setting `reason` to each rejected record's first validation error.

    `bad_value` holds the raw string if that error was a failed cast. An end date before the start date is allowed.
    """
    column_types = record_types(layouts)
    cast_columns = [
        column for column, sql_type in column_types.items() if sql_type != "string"
    ]
    passthrough_columns = raw_records.drop("surplus", *column_types).columns
    typed_records = raw_records.select(
        *passthrough_columns,
        "surplus",
        struct(*cast_columns).alias("text"),
        *alias_columns(
            {
                column: parse_options.typed(column, sql_type)
                for column, sql_type in column_types.items()
            }
        ),
    )
    reject_conditions = {
        "surplus_fields": col("surplus"),
        "missing_case_number": isnull("text.case_number"),
        **{
            f"bad_{column}": expr(f"text.{column} IS NOT NULL AND {column} IS NULL")
            for column in cast_columns
        },
    }
    bad_value = coalesce(
        *(
            expr(f"if(reason = 'bad_{column}', text.{column}, NULL)")
            for column in cast_columns
        )
    )
    return typed_records.withColumn(
        "reason", prevent_inlining(first_matching_label(reject_conditions))
    ).select(
        *passthrough_columns, *column_types, "reason", bad_value.alias("bad_value")
    )


def _extra_fields(layouts: Sequence[Layout]) -> Column:
    extra_headers = array_sort(
        array_except(
            "header", by_layout(layouts, lambda layout: [*layout.headers.values()])
        )
    )

    def locate_field(name: Column) -> Column:
        return struct(
            name.alias("name"),
            (array_position("header", name) - 1).cast("int").alias("at"),
        )

    return transform(extra_headers, locate_field).alias("unrequired")


def _extra_values(null_words: Sequence[str]) -> Column:
    def extract_field(field: Column) -> Column:
        value = parse_text_field(get("fields", field["at"]), null_words)
        return struct(field["name"].alias("name"), value.alias("value"))

    return F.filter(
        transform("unrequired", extract_field), lambda field: field["value"].isNotNull()
    ).alias("further")
