"""Byte-level BPE: encode with a priority queue of merge ranks, and decode by concatenating token bytes."""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hearthline.errors import InputError
from hearthline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_bytes,
    slice_batches,
)
from hearthline.llm.corpus import select_id_and_text_bytes

MAX_CACHED_PIECES = 500_000
MAX_CACHED_LENGTH = 64

# Encoding uses about 20 times as much memory as the input text.
_BYTES_PER_STEP = 2**18

# Byte-level pre-tokenization pattern. Merges never cross the resulting piece boundaries.
_PRETOKENIZER_TEMPLATE = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"

# Letters and digits added after Unicode 16. The `tokenizers` library treats them as symbols when splitting.
_RECENT_UNICODE_CHARS = (
    r"[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f]"
)
# The leading range check rejects most characters much faster than the full character class.
_RECENT_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<={_RECENT_UNICODE_CHARS})")
_PRETOKENIZER = regex.compile(
    _PRETOKENIZER_TEMPLATE.format(letter=r"\p{L}", digit=r"\p{N}")
)
_RECENT_UNICODE_PRETOKENIZER = regex.compile(
    _PRETOKENIZER_TEMPLATE.format(
        letter=rf"[\p{{L}}--{_RECENT_UNICODE_CHARS}]",
        digit=rf"[\p{{N}}--{_RECENT_UNICODE_CHARS}]",
    ),
    regex.VERSION1,
)

# Sentinel for a missing symbol: past either end of a piece, or already merged into its left neighbor.
_NONE = -1
_POSITION_BITS = 32


@dataclass(frozen=True)
class ByteBpe:
    """A trained BPE vocabulary and its merge rules.

    Attributes:
        tokens: Token bytes, indexed by token id.
        byte_ids: Token ids, indexed by byte value.
        merges: (left id, right id, merged id) tuples, indexed by rank.
        ranks: Merge ranks, indexed by left id and then right id. The last entry belongs to `_NONE`.
        added: Added tokens, such as the end-of-text marker, that always encode to a single id.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    ranks: list[dict[int, int]]
    added: dict[str, int]

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to one piece in O(n log n) time and return its token ids.

        Symbols form a doubly linked list, and a heap orders candidate merges by rank, then position. The heap uses
        lazy deletion: an entry whose symbols have changed is skipped when popped.
        """
        ranks = self.ranks
        merges = self.merges
        size = len(piece)
        symbols = [*map(self.byte_ids.__getitem__, piece), _NONE]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 1))
        heap = [
            rank << _POSITION_BITS | pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        position_mask = (1 << _POSITION_BITS) - 1
        while heap:
            entry = heappop(heap)
            pos = entry & position_mask
            left, right, merged = merges[entry >> _POSITION_BITS]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NONE
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank << _POSITION_BITS | prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank << _POSITION_BITS | pos)
        return [symbol for symbol in symbols if symbol != _NONE]


def read_tokenizer(path: str | Path) -> ByteBpe:
    """Load a byte-level BPE tokenizer from a JSON file, ignoring its truncation and padding settings."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = spec["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = {
        token_id: bytes(alphabet[character] for character in token)
        for token, token_id in ids.items()
    }
    tokens |= {token_id: token.encode() for token, token_id in added_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    ranks = [{} for _ in range(max(tokens) + 2)]
    for rank, (left, right, _) in enumerate(merges):
        ranks[left][right] = rank
    tokens_by_id = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
    return ByteBpe(
        tokens_by_id,
        [ids[character] for character in alphabet],
        merges,
        ranks,
        added_tokens,
    )


def encode(docs: DataFrame, bpe: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Tokenize each row and return `doc_id` and `token_ids`, plus the `decoded` text if `round_trip` is set.

    Texts are never truncated, and no special tokens are inserted. Null or empty text produces no tokens. There is
    one output row per input row, including duplicates and rows with a null id, so empty input returns no rows.
    Other columns are ignored.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(bpe)
        vocabulary = pa.array(bpe.tokens)
        for batch in slice_batches(batches, size=_BYTES_PER_STEP):
            ids = encoder.encode(batch["text"])
            decoded = (
                {"decoded": _decode_token_ids(ids, vocabulary)} if round_trip else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}
            )
        encoder.close()

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return select_id_and_text_bytes(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and `text`.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(bpe.tokens)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_token_ids(batch["token_ids"], vocabulary),
                }
            )

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(bpe.tokens) - 1)
    )
    ids = coalesce(valid_ids, F.array()).cast("array<int>").alias("token_ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class _TokenCache(dict):
    """Size-bounded cache of packed token ids for short strings, computed on first access."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, string: bytes) -> bytes:
        packed_ids = self._compute(string)
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(string) <= MAX_CACHED_LENGTH:
            self[string] = packed_ids
        return packed_ids


class _Encoder:
    """Batch text encoder. Only distinct chunks, mostly single words, are pre-tokenized and merged in Python."""

    def __init__(self, bpe: ByteBpe) -> None:
        self._bpe = bpe
        self._chunks, self._pieces = _TokenCache(self._encode_chunk), _TokenCache(
            self._encode_piece
        )
        longest_first = sorted(bpe.added, key=len, reverse=True)
        self._added = re.compile(
            ("|".join(map(re.escape, longest_first)) or r"\A(?!)").encode()
        )
        self._added_ids = {
            token.encode(): array("i", [token_id]).tobytes()
            for token, token_id in bpe.added.items()
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_safe_split_points(data)
        is_boundary[offsets] = True
        for start, stop in pairwise(offsets.tolist()):
            for match in self._added.finditer(data, start, stop):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        packed_ids = pa.array(
            map_bytes(self._chunks.__getitem__, chunks.dictionary), pa.large_binary()
        )
        ids, chunk_offsets = flatten_bytes(packed_ids.take(chunks.indices))
        return to_list_array(
            ids.view(np.int32),
            np.diff(chunk_offsets[boundaries.searchsorted(offsets)]) // 4,
        )

    def close(self) -> None:
        """Release memory. The caches reference the encoder, and that cycle outlives the task in a reused worker."""
        del self._chunks, self._pieces
        pa.default_memory_pool().release_unused()

    def _encode_piece(self, piece: bytes) -> bytes:
        return array("i", self._bpe.merge(piece)).tobytes()

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if chunk in self._added_ids:
            return self._added_ids[chunk]
        if chunk.removeprefix(b" ").isalpha():
            return self._encode_piece(chunk)
        text = chunk.decode(errors="replace")
        pretokenizer = (
            _PRETOKENIZER
            if text.isascii() or not _RECENT_UNICODE_PATTERN.search(text)
            else _RECENT_UNICODE_PRETOKENIZER
        )
        return b"".join(
            [
                self._pieces[piece.encode()]
                for piece in pretokenizer.findall(text, concurrent=False)
            ]
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed piece boundaries between ASCII bytes: letter then non-letter, or visible character then space."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    ends_word = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    precedes_space = (data[:-1] > 0x20) & (data[:-1] < 0x7F) & (data[1:] == 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_word | precedes_space
    return is_boundary


def _decode_token_ids(ids: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    tokens = to_list_array(
        vocabulary.take(ids.flatten()), ids.value_lengths().to_numpy()
    )
    return pa.array(
        map_bytes(
            lambda text: text.decode(errors="replace"), pc.binary_join(tokens, b"")
        ),
        pa.string(),
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
