"""Read CSV exports from the case system and write CSV reports."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    from_csv,
    isnotnull,
    lit,
    make_valid_utf8,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from hearthline.errors import AmbiguousDatesError, InputError
from hearthline.functions.columns import (
    prevent_inlining,
    first_matching_label,
    alias_columns,
    quote_identifier,
)
from hearthline.functions.csv_values import (
    BYTE_ORDER_MARK,
    split_fields,
    extract_header,
    try_cast_text,
    normalize_nulls,
)
from hearthline.functions.nested import (
    TIME_FORMATS,
    to_csv_field,
    get_csv_field_type,
    from_csv_field,
)
from hearthline.sources.csv_records import (
    has_quoted_line_breaks,
    have_same_first_line,
    read_records,
)
from hearthline.sources.folders import Scratch, materialize
from hearthline.sources.notation import (
    AS_EXPORTED,
    ParseOptions,
    filter_ambiguous_formats,
    infer_date_formats,
    with_date_formats,
)
from hearthline.sources.schemas import (
    EXPORT_HEADERS,
    EXPORT_TYPES,
    EXTRACTS,
    REVIEW_HEADERS,
    SCHEMAS,
    require_columns,
)
from hearthline.sources.store import SnapshotTable

# Reader options for finding the CSV files in a folder recursively.
CSV_FILE_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fields may contain line breaks, and each file's header is validated rather than skipped.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}

# Holds the raw text of a record whose field count does not match the header.
_CORRUPT_RECORD_COLUMN = "_misfit_record"
_HAS_EXTRA_FIELDS_COLUMN = "_has_surplus"
_FILE_COLUMN = "_export_file"


class Export(NamedTuple):
    """A parsed CSV export: the typed rows, and the rejected rows as strings with a `reject_reason`."""

    rows: DataFrame
    unreadable: DataFrame


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a small CSV file, or a folder of small files with the same header, with all columns as strings."""
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    return df.toDF(*(header.removeprefix(BYTE_ORDER_MARK) for header in df.columns))


def read_export(
    spark: SparkSession,
    path: str,
    table: str,
    required_columns: Collection[str],
    drop_columns: Collection[str] = (),
    notation: ParseOptions = AS_EXPORTED,
) -> Export:
    """Read a file of any size, or a folder of files with the same header, as an export of `table`.

    Raises an error naming the header of any missing `required_columns`. Required columns are renamed and cast, as
    are the other columns of an extract whose full schema is present. Extra columns pass through as strings.
    `drop_columns` are excluded before casting, so they can neither leak nor cause a row to be rejected.

    Missing trailing fields are null. A record with extra fields is rejected with all its values nulled out, because
    an unquoted comma shifts the values and a name could end up in any column.

    A column without a header is named by position, e.g. `Column 13`, and a duplicate `Note` becomes `Note (2)`. For
    known extract headers only the first occurrence is read, so a duplicate `Name` cannot pass through as an extra column.
    """
    header_map = _read_header(
        spark, path, [EXPORT_HEADERS.get(column, column) for column in required_columns]
    )
    selected_headers = [
        name
        for name, raw_header in header_map.items()
        if name == raw_header or raw_header not in EXPORT_HEADERS.values()
    ]
    column_types = _get_known_types(selected_headers, table, required_columns)
    columns = _map_columns_to_headers(
        selected_headers,
        column_types,
        [
            *drop_columns,
            *(name for name in selected_headers if header_map[name] in drop_columns),
        ],
    )

    def project(raw_df: DataFrame) -> DataFrame:
        exceeds_header_count = array_size(
            split_fields(extract_header(col(_CORRUPT_RECORD_COLUMN)))
        ) > len(header_map)
        has_extra_fields = isnotnull(_CORRUPT_RECORD_COLUMN) & (
            exceeds_header_count | isnotnull(quote_identifier(list(header_map)[-1]))
        )
        string_columns = {
            name: normalize_nulls(col(quote_identifier(header)), notation.null_words)
            for name, header in columns.items()
        }
        return raw_df.select(
            *alias_columns(string_columns),
            has_extra_fields.alias(_HAS_EXTRA_FIELDS_COLUMN),
            _FILE_COLUMN,
        )

    text_df = _read_in_parallel(spark, path, header_map, project)
    date_columns = [column for column in columns if column_types.get(column) == "date"]
    if date_columns and notation.formats:
        inferred_formats_df = _infer_and_validate_date_formats(
            text_df, date_columns, notation
        )
        text_df, notation = with_date_formats(
            text_df, inferred_formats_df, _FILE_COLUMN, date_columns
        ), notation.elected(inferred_formats_df)
    typed_columns = {
        name: notation.typed(name, column_types[name])
        for name in columns
        if column_types.get(name, "string") != "string"
    }
    cast_failures = {
        f"bad_{column}": isnotnull(column) & value.isNull()
        for column, value in typed_columns.items()
    }
    reject_reason = first_matching_label(
        {"surplus_fields": col(_HAS_EXTRA_FIELDS_COLUMN), **cast_failures}
    )
    masked_columns = (
        when(~col(_HAS_EXTRA_FIELDS_COLUMN), col(quote_identifier(column))).alias(
            column
        )
        for column in columns
    )
    return Export(
        rows=text_df.filter(reject_reason.isNull())
        .withColumns(typed_columns)
        .select(*map(quote_identifier, columns)),
        unreadable=text_df.filter(reject_reason.isNotNull()).select(
            *masked_columns,
            col(_FILE_COLUMN).alias("reject_file"),
            reject_reason.alias("reject_reason"),
        ),
    )


def read_columns(spark: SparkSession, path: str, headers: Collection[str]) -> DataFrame:
    """Read the given columns as strings from CSV files of any size. Raises if a column is missing."""
    header_map = _read_header(spark, path, headers)
    return _read_in_parallel(
        spark,
        path,
        header_map,
        lambda raw_df: raw_df.select(*map(quote_identifier, headers)),
    )


def read_reviews(
    spark: SparkSession, path: str, notation: ParseOptions = AS_EXPORTED
) -> DataFrame:
    """Read only the case number and chronic code from a chronic review export."""
    return read_columns(spark, path, REVIEW_HEADERS.values()).select(
        *(
            try_cast_text(
                normalize_nulls(col(header), notation.null_words), EXPORT_TYPES[column]
            ).alias(column)
            for column, header in REVIEW_HEADERS.items()
        )
    )


def read_inbox(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """Read a folder's CSV files as `extract_files` rows. Each file ID is a hash of the file's path and content."""
    return spark.read.load(folder, "binaryFile", **CSV_FILE_OPTIONS).select(
        xxhash64("path", "content").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        lit(layout).alias("layout"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )


def publish_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> str:
    """Replace the CSV report at `path` and return the folder containing its files. See `build_csv_writer`."""
    return SnapshotTable(df.sparkSession, path).save(build_csv_writer(df, headers))


def build_csv_writer(
    df: DataFrame, headers: Mapping[str, str] | None = None
) -> DataFrameWriter:
    """Build a CSV writer that renames columns using `headers` and serializes nested values with `to_csv_field`.

    Sort order is preserved when the output files are read in filename order.
    """
    fields = (
        to_csv_field(col(quote_identifier(field.name)), field.dataType)
        for field in df.schema
    )
    serialized_df = df.select(
        *(
            field.alias((headers or {}).get(name, name))
            for field, name in zip(fields, df.columns)
        )
    )
    return serialized_df.write.format("csv").options(
        **_DIALECT, **TIME_FORMATS, lineSep="\n"
    )


def read_published_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a report written by `publish_csv`, using the column names and types in `schema`."""
    names = [(headers or {}).get(name, name) for name in schema.names]
    file_schema = StructType(
        [
            StructField(name, get_csv_field_type(field.dataType))
            for name, field in zip(names, schema)
        ]
    )
    # Unquoted empty fields are null regardless of nullValue. A sentinel keeps quoted empty strings from becoming null too.
    reader = spark.read.schema(file_schema).options(
        **_READ_OPTIONS, lineSep="\n", nullValue="\0", mode="FAILFAST"
    )
    parsed_columns = (
        from_csv_field(col(quote_identifier(name)), field.dataType).alias(field.name)
        for name, field in zip(names, schema)
    )
    return reader.options(**TIME_FORMATS).csv(folder).select(*parsed_columns)


def _read_header(
    spark: SparkSession, path: str, required_headers: Collection[str]
) -> dict[str, str]:
    """Return the first file's raw headers, keyed by case-insensitively unique column names."""
    lines_df = spark.read.options(**_READ_OPTIONS | {"header": False}).csv(path)
    raw_headers = [
        (header or "").removeprefix(BYTE_ORDER_MARK)
        for header in lines_df.first() or ()
    ]
    names = list(raw_headers)
    used_names = set()
    known_headers = {*required_headers, *EXPORT_HEADERS.values()}
    for index in sorted(
        range(len(raw_headers)),
        key=lambda index: raw_headers[index] not in known_headers,
    ):
        base_name = names[index] = raw_headers[index] or f"Column {index + 1}"
        suffix = 1
        while names[index].lower() in used_names:
            suffix += 1
            names[index] = f"{base_name} ({suffix})"
        used_names.add(names[index].lower())
    require_columns(lines_df.toDF(*names), required_headers, path)
    return dict(zip(names, raw_headers))


def _get_known_types(
    headers: Collection[str], table: str, required_columns: Collection[str]
) -> dict[str, str]:
    """Return the types of the columns to rename and cast. For a partial extract, only required and string columns qualify."""
    present_columns = {
        column for column, header in EXPORT_HEADERS.items() if header in headers
    }
    matching_schemas = (
        SCHEMAS[name]
        for name in (table, *EXTRACTS)
        if name in EXTRACTS and present_columns >= SCHEMAS[name].keys()
    )
    known_columns = next(
        matching_schemas,
        [column for column in present_columns if EXPORT_TYPES[column] == "string"],
    )
    return {
        column: EXPORT_TYPES[column]
        for column in present_columns.intersection([*known_columns, *required_columns])
    }


def _map_columns_to_headers(
    headers: Sequence[str],
    known_columns: Collection[str],
    drop_columns: Collection[str],
) -> dict[str, str]:
    """Map column names to the headers to read. An extra column that collides with a known one gets a `_site` suffix."""
    names = {
        header: f"{header}_site" if header.lower() in known_columns else header
        for header in headers
    }
    names |= {EXPORT_HEADERS[column]: column for column in known_columns}
    return {
        name: header
        for header, name in names.items()
        if header not in drop_columns and name not in drop_columns
    }


def _read_in_parallel(
    spark: SparkSession,
    path: str,
    header_map: Mapping[str, str],
    project: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read CSV in parallel splits and apply `project` to the string columns, `_CORRUPT_RECORD_COLUMN` and `_FILE_COLUMN`."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*header_map, _CORRUPT_RECORD_COLUMN)
        ]
    )
    options = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    if not has_quoted_line_breaks(spark, path):
        # Spark can only validate file headers against the schema's column names.
        has_renamed_headers = list(header_map) != list(header_map.values())
        if has_renamed_headers and not have_same_first_line(spark, path):
            raise InputError(f"the files in {path} have different headers")
        raw_df = (
            spark.read.schema(schema)
            .options(**_DIALECT, **options, enforceSchema=has_renamed_headers)
            .csv(path)
        )
        return project(
            raw_df.withColumn(
                _FILE_COLUMN, raw_df.metadataColumn("_metadata")["file_path"]
            )
        )
    with Scratch(spark, "export-lines") as scratch:
        headers_df, records_df = read_records(spark, path, scratch)
        distinct_headers_df = headers_df.select(
            split_fields(col("header")).alias("fields")
        ).distinct()
        if distinct_headers_df.select(array_size("fields")).take(2) != [
            (len(header_map),)
        ]:
            raise InputError(
                f"the files in {path} have different headers, or lines that end in neither LF nor CRLF"
            )
        schema_ddl = ", ".join(
            f"{quote_identifier(name)} string" for name in schema.names
        )
        parsed_record = from_csv(
            "record",
            schema_ddl,
            {key: str(value) for key, value in (_DIALECT | options).items()},
        )
        raw_df = records_df.select(
            prevent_inlining(parsed_record).alias("row"),
            col("file").alias(_FILE_COLUMN),
        ).select("row.*", _FILE_COLUMN)
        return materialize(project(raw_df), "export-text")


def _infer_and_validate_date_formats(
    text_df: DataFrame, date_columns: Sequence[str], notation: ParseOptions
) -> DataFrame:
    inferred_formats_df = materialize(
        infer_date_formats(text_df, _FILE_COLUMN, date_columns, notation.formats),
        "date-formats",
    )
    if notation.refuse_ambiguous and (
        ambiguous_row := filter_ambiguous_formats(inferred_formats_df)
        .orderBy(_FILE_COLUMN, "column")
        .first()
    ):
        candidate_formats = " or ".join(
            [ambiguous_row.date_format, *ambiguous_row.rivals]
        )
        raise AmbiguousDatesError(
            f"{EXPORT_HEADERS[ambiguous_row.column]} in {ambiguous_row[_FILE_COLUMN]} may be {candidate_formats}"
        )
    return inferred_formats_df
