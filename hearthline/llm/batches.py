"""NumPy helpers for processing Arrow record batches within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 2**21

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    By default a batch can reach 64 MB, and both the executor and its Python worker keep off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `size` bytes of `column`, not counting each slice's last row."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        for start, stop in pairwise(find_run_boundaries(offsets[:-1] // size)):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that no group spans multiple batches. The caller must bound the group size."""
    pending = []
    for batch in batches:
        complete_groups, last_group = split_last_group(
            pa.concat_batches([*pending, batch]), key
        )
        pending = [last_group]
        if complete_groups.num_rows:
            yield complete_groups
    yield from pending


def split_last_group(
    batch: pa.RecordBatch, key: str
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch sorted by `key` into the rows before the last group and the last group itself."""
    keys = batch[key].to_numpy()
    split_index = int(np.searchsorted(keys, keys[-1]))
    return batch.slice(0, split_index), batch.slice(split_index)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null byte strings as one flat array, along with their start offsets and the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into byte strings of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def map_bytes(function: Callable[[bytes], object], values: pa.Array) -> list:
    return [function(value) for value in values.to_numpy(zero_copy_only=False)]


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    return np.array(map_bytes(xxhash.xxh3_64_intdigest, encoded.dictionary), np.uint64)[
        encoded.indices.to_numpy()
    ]


def generate_odd_multipliers(count: int, salt: str) -> np.ndarray:
    """Generate deterministic pseudorandom odd multipliers, each of which permutes the 64-bit integers."""
    return np.array(
        [xxhash.xxh3_64_intdigest(salt.encode(), seed) | 1 for seed in range(count)],
        np.uint64,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
