"""Correct typos in programs, reasons and codes that a report would otherwise reject or miscount.

Only distinct out-of-vocabulary values are fuzzy matched, and the corrections are joined back to the extract.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    get,
    levenshtein,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hearthline.defaults import REPORT_MONTH, REPORT_YEAR
from hearthline.errors import InputError
from hearthline.functions.columns import (
    prevent_inlining,
    concat_matching_labels,
    quote_identifier,
)
from hearthline.functions.enrollment import (
    CHILD,
    CHRONIC,
    HEAD_OF_HOUSEHOLD,
    NO,
    NOT_CHRONIC,
    YES,
)
from hearthline.functions.months import Month
from hearthline.functions.names import lowercase_and_remove_spaces
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.plans.common import collect_code_rows
from hearthline.plans.reports.monthly import Report
from hearthline.plans.reports.profiles import SHELTER
from hearthline.sources.folders import new_temp_path, glob_paths, materialized
from hearthline.sources.schemas import require_columns
from hearthline.sources.store import publish
from hearthline.sources.tables import InputTables


class Vocabulary(NamedTuple):
    """A column's valid values and the maximum edit distance for a match, ignoring case and spaces."""

    entries: Sequence[str]
    max_edits: int = 0


def site_vocabularies(
    programs: DataFrame, reasons: DataFrame, max_edits: int = 2
) -> dict[str, Vocabulary]:
    """Build the vocabularies for a shelter extract. Codes are too short for fuzzy matching, so they allow no edits."""

    def build_vocabulary(lookup: DataFrame, column: str) -> Vocabulary:
        return Vocabulary(
            [
                entry
                for (entry,) in collect_code_rows(
                    lookup.select(column).dropna(), column
                )
            ],
            max_edits,
        )

    return {
        "program_name": build_vocabulary(programs, "program_name"),
        "dismissal_reason": build_vocabulary(reasons, "dismissal_reason"),
        "veteran_status": Vocabulary([YES, NO]),
        "chronic_code": Vocabulary([CHRONIC, NOT_CHRONIC]),
        "relationship": Vocabulary([HEAD_OF_HOUSEHOLD, CHILD]),
    }


def suggest_corrections(
    extract: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Return each out-of-vocabulary `old_value` per `column`, with its `rows` count and suggested `new_value`, if any.

    Strings are NFC-normalized, lowercased and stripped of spaces, then compared by Levenshtein distance over code
    points. The suggestion is the closest vocabulary entry, provided that it is within `max_edits` and there is no tie.
    """
    require_columns(extract, vocabularies, "the extract")

    @arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
            pa.string(),
        )

    unknown_values = {
        name: when(~col(name).isin(*vocab.entries), col(name))
        for name, vocab in vocabularies.items()
    }
    unpivoted = explode(
        map_from_arrays(lit(list(unknown_values)), array(*unknown_values.values()))
    ).alias("column", "old_value")
    value_counts = (
        extract.select(unpivoted)
        .dropna()
        .groupBy("column", "old_value")
        .agg(count("*").alias("rows"))
    )
    matches = (
        when(col("column") == name, _closest_vocabulary_entry(col("plain"), vocab))
        for name, vocab in vocabularies.items()
    )
    normalized = value_counts.withColumn(
        "plain",
        prevent_inlining(lowercase_and_remove_spaces(normalize_nfc("old_value"))),
    )
    return normalized.select(
        "column", "old_value", coalesce(*matches).alias("new_value"), "rows"
    )


def apply_corrections(
    extract: DataFrame, corrections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply the stored `corrections` and list each row's changed columns in `repaired_columns` (null if none)."""
    joined = extract
    correction_count = corrections.count()
    new_values = {name: col(f"_new_{name}") for name in sorted(columns)}
    for name in columns:
        lookup = (
            corrections.filter(col("column") == name)
            .select("old_value", "new_value")
            .toDF(name, f"_new_{name}")
        )
        joined = broadcast_or_salted_join(
            joined, lookup, [name], "left", correction_count
        )
    output_columns = (
        (
            coalesce(new_values[name], name).alias(name)
            if name in new_values
            else quote_identifier(name)
        )
        for name in extract.columns
    )
    repaired_columns = concat_matching_labels(
        {name: new_value.isNotNull() for name, new_value in new_values.items()}
    )
    return joined.select(*output_columns, repaired_columns.alias("repaired_columns"))


def repair_extract(
    extract: DataFrame,
    vocabularies: Mapping[str, Vocabulary],
    input_tables: InputTables,
    month: Month,
    output: str,
) -> DataFrame:
    """Return the corrected shelter extract, and write it to `output` as input for the shelter jobs.

    Besides the corrected `shelter_extract` and the code tables, this writes the `corrections` log, the
    unresolved `unknown_values`, and the month's `metrics` before and after. The input is not modified.
    """
    spark = extract.sparkSession
    output_tables = InputTables(spark, output)
    if glob_paths(spark, f"{output}/*.parquet"):
        raise InputError(f"{output} already holds tables")
    with materialized(
        suggest_corrections(extract, vocabularies), "stray-values"
    ) as suggestions:
        corrections = publish(
            suggestions.filter("new_value IS NOT NULL"), f"{output}/corrections"
        )
        publish(
            suggestions.filter("new_value IS NULL").drop("new_value"),
            f"{output}/unknown_values",
        )
    corrected = apply_corrections(extract, corrections, list(vocabularies))
    # Drop `repaired_columns` before writing so that a corrected row deduplicates against its already correct copy.
    code_tables = {
        "program_types": input_tables.programs,
        "exit_reasons": input_tables.reasons,
    }
    for name, table in (
        code_tables | {SHELTER.table: corrected.drop("repaired_columns")}
    ).items():
        table.write.parquet(output_tables.path(name))
    metrics_before, metrics_after = (
        Report.prepare(
            stage_extract,
            input_tables.programs,
            input_tables.reasons,
            SHELTER,
            f"{output}/{stage}",
        )
        .metrics(month)
        .select(lit(stage).alias("stage"), "*")
        for stage, stage_extract in (
            ("before", extract),
            ("after", output_tables.read_whole(SHELTER.table)),
        )
    )
    publish(metrics_before.union(metrics_after), f"{output}/{month}/metrics")
    return corrected


def extract_code_repair(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
    max_edits: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Correct typos in the shelter extract's programs, reasons and codes, and show the impact on a month's metrics.

    Returns each row's client, dates and corrected values. Writes the full corrected table, the corrections
    log, the unresolved values, and the metrics before and after to `output`.
    """
    report_month = Month(year, month)
    tables = InputTables(spark, data_dir)
    vocabularies = site_vocabularies(tables.programs, tables.reasons, max_edits)
    output = output or new_temp_path(spark, "repair")
    corrected = repair_extract(
        tables.read_whole(SHELTER.table), vocabularies, tables, report_month, output
    )
    return corrected.select(
        "case_number", "start_date", "end_date", *vocabularies, "repaired_columns"
    )


def _closest_vocabulary_entry(
    normalized_value: Column, vocabulary: Vocabulary
) -> Column:
    entries = sorted(set(vocabulary.entries))
    original_entries = lit(entries).cast("array<string>")
    nfc_entries = lit([unicodedata.normalize("NFC", entry) for entry in entries]).cast(
        "array<string>"
    )

    def score_entry(nfc_entry: Column, entry: Column) -> Column:
        return struct(
            levenshtein(
                normalized_value,
                lowercase_and_remove_spaces(nfc_entry),
                vocabulary.max_edits,
            ).alias("edits"),
            entry.alias("entry"),
        )

    def get_unique_best_match(candidates: Column) -> Column:
        best = get(candidates, 0)
        second_best = get(candidates, 1)
        return when(~best["edits"].eqNullSafe(second_best["edits"]), best["entry"])

    candidates = sort_array(
        F.filter(
            zip_with(nfc_entries, original_entries, score_entry),
            lambda candidate: candidate["edits"] >= 0,
        )
    )
    return transform(array(candidates), get_unique_best_match)[0]
