"""Small test corpora and helpers for building them. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = [
    "score",
    "kept",
    "size",
    "count",
    "row",
    "copies",
    "chosen_id",
    "digest",
    "_salt",
    "a.b",
    "label",
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        edited_words[i] = generate_words(rng, 1)[0]
    return edited_words


def tokenize(text: str | bytes | None) -> list[bytes]:
    raw = text if isinstance(text, bytes) else (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", raw.lower())


def make_shingles(text: str | bytes | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from a {doc_id: text} mapping or (doc_id, text[, source]) tuples."""
    rows = [
        (*row, "web")[:3]
        for row in (rows.items() if isinstance(rows, Mapping) else rows)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


_rng = random.Random(0)
_PLAIN = " ".join(generate_words(_rng, 80))
_LONG = " ".join(generate_words(_rng, 60_000))

# Covers nulls in every column, empty and very long texts, duplicate texts, a duplicate row, and an ID with conflicting texts.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \n\t", "web"),
    (4, _PLAIN, "web"),
    (4, _PLAIN, "web"),
    (5, _PLAIN, "books"),
    (6, _LONG, None),
    (7, "one version", "books"),
    (7, "the version that sorts last", "books"),
    (None, "a text without an id", "web"),
    (-(2**62), "a\0b 🙂", "web"),
]

# The edge-case texts after dropping null IDs and deduplicating by doc_id.
EDGE_CASE_DOCUMENTS = {
    doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}
