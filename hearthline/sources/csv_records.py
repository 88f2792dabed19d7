"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in one task, because a task starting mid-file cannot tell whether it is inside quotes.
This module instead reads the files as lines, in blocks. Each line's ending quote state is computed independently for
both possible starting states. Composing these transitions within each block, and then across a file's blocks, gives
the actual state at every line. Text is shuffled only for the lines of multiline records.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from hearthline.functions.csv_values import BYTE_ORDER_MARK, ends_in_quotes
from hearthline.operators.ordered import BlockedOrder
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.sources.folders import Scratch

# A quote not closed within this many lines is treated as unmatched, and its lines become separate records.
MAX_RECORD_LINES = 500_000

_BLOCK_KEYS = ["file", "block"]


class CsvFiles(NamedTuple):
    """The `header` of each non-empty `file`, and each data `record` with its starting `line` number."""

    headers: DataFrame
    records: DataFrame


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes. If none does, each line is a record and Spark can split the files."""
    return (
        not spark.read.text(path)
        .filter(ends_in_quotes(col("value"), begins_in_quotes=False))
        .isEmpty()
    )


def have_same_first_line(spark: SparkSession, path: str) -> bool:
    """Return whether all non-empty files start with the same line. Only one hash per file is shuffled."""
    text = replace("value", lit(BYTE_ORDER_MARK))
    lines_df = (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0")
        .filter(text != "")
    )
    hashed_df = lines_df.select(
        "_metadata.file_path", xxhash64(text), monotonically_increasing_id()
    )
    first_lines_df = (
        hashed_df.toDF("file", "line", "serial")
        .groupBy("file")
        .agg(min_by("line", "serial"))
    )
    return first_lines_df.drop("file").distinct().count() <= 1


def read_records(
    spark: SparkSession, path: str, scratch: Scratch, **options: object
) -> CsvFiles:
    """Read the records of a file or folder, split as in `split_records`. The result is valid until `scratch` exits.

    Lines are numbered from 1 and end in LF or CRLF. `options` are Spark's file discovery options.
    """
    text = make_valid_utf8("value")
    raw_df = spark.read.options(**options, lineSep="\n").text(path)
    lines_df = scratch.table(
        raw_df.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            text.alias("text"),
            ends_in_quotes(text, begins_in_quotes=False).alias("from_outside"),
            ends_in_quotes(text, begins_in_quotes=True).alias("from_inside"),
        ),
        "lines",
    )
    offsets_df = scratch.table(_compute_block_offsets(lines_df), "blocks")
    numbered_df = broadcast_or_salted_join(
        lines_df, offsets_df, _BLOCK_KEYS, "inner", offsets_df.count()
    ).withColumn("line", expr("serial + shift"))
    raw_records_df = numbered_df.select("file", "line", "text")
    if not lines_df.filter("from_outside").isEmpty():
        raw_records_df = _merge_fragments(
            numbered_df,
            scratch.table(
                _find_multiline_fragments(numbered_df.drop("text"), scratch),
                "fragments",
            ),
        )
    stripped_record = regexp_replace("text", rf"\A{BYTE_ORDER_MARK}|\r\z", "").alias(
        "record"
    )
    records_df = raw_records_df.select("file", "line", stripped_record).filter(
        "record != ''"
    )
    header_lines_df = scratch.table(
        records_df.groupBy("file").agg(F.min("line").alias("line")), "header-lines"
    )
    header_count = header_lines_df.count()
    headers_df = broadcast_or_salted_join(
        records_df, header_lines_df, ["file", "line"], "left_semi", header_count
    ).selectExpr("file", "record AS header")
    return CsvFiles(
        scratch.table(headers_df, "headers"),
        broadcast_or_salted_join(
            records_df, header_lines_df, ["file", "line"], "left_anti", header_count
        ),
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-block offset (`shift`) that converts serial IDs to line numbers within the file."""
    block_sizes_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    return block_sizes_df.select(
        *_BLOCK_KEYS, (cumulative_size - col("last")).alias("shift")
    )


def _accumulate_transitions(
    transitions_df: DataFrame, scope: list[str], order: str
) -> DataFrame:
    """Replace `from_outside` and `from_inside` with the cumulative transition within each `scope` partition.

    A transition either resets the state to a fixed value, making earlier transitions irrelevant, preserves it, or
    toggles it. The result therefore depends only on the last reset and the parity of the toggles since then.
    """
    running_window = (
        Window.partitionBy(*scope)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    has_odd_toggles = (
        count_if(expr("from_outside AND NOT from_inside")).over(running_window) % 2 == 1
    )
    last_reset = last(
        expr("if(from_outside = from_inside, from_outside != odd, NULL)"),
        ignorenulls=True,
    ).over(running_window)
    states = {
        "from_outside": expr("nvl(reset, false) != odd"),
        "from_inside": expr("nvl(reset, true) != odd"),
    }
    return (
        transitions_df.withColumn("odd", has_odd_toggles)
        .withColumn("reset", last_reset)
        .withColumns(states)
        .drop("odd", "reset")
    )


def _find_multiline_fragments(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `file` and `line` of each line in a multiline record, with the record's `first` line number."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    transitions_df = lines_df.filter("from_outside OR NOT from_inside").select(
        *_BLOCK_KEYS, "line", "from_outside", "from_inside"
    )
    previous_states = {
        "was_outside": lag("from_outside", default=False).over(block_window),
        "was_inside": lag("from_inside", default=True).over(block_window),
    }
    state_changes_df = _accumulate_transitions(
        transitions_df, _BLOCK_KEYS, "line"
    ).withColumns(previous_states)
    state_changes_df = scratch.table(
        state_changes_df.filter(
            "from_outside != was_outside OR from_inside != was_inside"
        ),
        "turns",
    )

    block_transitions_df = state_changes_df.groupBy(*_BLOCK_KEYS).agg(
        *(max_by(name, "line").alias(name) for name in transitions_df.columns[-2:])
    )
    block_starts_in_quotes = (
        lag("from_outside", default=False).over(file_window).alias("entered_inside")
    )
    boundaries_df = (
        state_changes_df.join(
            _accumulate_transitions(block_transitions_df, ["file"], "block").select(
                *_BLOCK_KEYS, block_starts_in_quotes
            ),
            _BLOCK_KEYS,
        )
        .filter(
            "if(entered_inside, from_inside != was_inside, from_outside != was_outside)"
        )
        .selectExpr(
            *_BLOCK_KEYS,
            "line",
            "if(entered_inside, from_inside, from_outside) AS opens",
        )
    )
    spans_df = BlockedOrder("file", "block", ["line"]).with_previous(
        boundaries_df, "first", col("line")
    )
    spans_df = spans_df.filter(f"NOT opens AND line - first < {MAX_RECORD_LINES}")
    return spans_df.select(
        "file", explode(sequence("first", "line")).alias("line"), "first"
    )


def _merge_fragments(lines_df: DataFrame, fragments_df: DataFrame) -> DataFrame:
    """Merge each multiline record's fragments into one row keyed by its first line. Other lines pass through."""
    lines_df = lines_df.select("file", "line", "text")
    fragment_count = fragments_df.count()
    merged_text = array_join(
        sort_array(collect_list(struct("line", "text")))["text"], "\n"
    )
    multiline_df = (
        broadcast_or_salted_join(
            lines_df, fragments_df, ["file", "line"], "inner", fragment_count
        )
        .groupBy("file", "first")
        .agg(merged_text)
    )
    return broadcast_or_salted_join(
        lines_df, fragments_df, ["file", "line"], "left_anti", fragment_count
    ).union(multiline_df)
