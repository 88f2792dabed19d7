"""Remove byte ranges from texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from hearthline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    slice_batches,
)

SPAN_SCHEMA = "doc_id long, start long, stop long"
_OUTPUT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the `[start, stop)` byte ranges in `spans` from each text. Spans may overlap or be adjacent.

    Returns one row per text with `doc_id`, `n_bytes`, `n_removed`, the merged `spans`, and the `kept` bytes.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, _OUTPUT_SCHEMA
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row_indices, starts, stops = _merge_spans(batch["spans"], offsets)
        removed_counts = np.bincount(
            row_indices, stops - starts, batch.num_rows
        ).astype(np.int64)
        boundaries = np.column_stack([starts, stops]) + offsets[row_indices, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        merged_spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removed_counts,
                "spans": to_list_array(
                    merged_spans, np.bincount(row_indices, minlength=batch.num_rows)
                ),
                "kept": to_binary_array(kept_bytes, np.diff(offsets) - removed_counts),
            }
        )


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their row indices, starts and stops."""
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Shift to batch-wide offsets with a one-position gap between texts, so spans from different rows never merge.
    shifts = offsets[row_indices] + row_indices
    starts, stops = (
        np.sort(spans.flatten().field(name).to_numpy() + shifts)
        for name in ("start", "stop")
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return (
        row_indices[is_boundary[:-1]],
        (starts - shifts)[is_boundary[:-1]],
        (stops - shifts)[is_boundary[1:]],
    )
