"""Jobs that run the corpus operators with their default settings.

The input directory contains the `documents`, `labels`, `pages` and `embeddings` tables. Each job reports on every
document. Where an operator's output is large, the report contains its digest instead.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lower, sha2, size

from hearthline.errors import InputError
from hearthline.llm import (
    bpe,
    exact_dedup,
    imatch,
    mixing,
    near_dedup,
    passages,
    quality,
    suffix_dedup,
    toxicity,
    warc,
)
from hearthline.llm.batches import limit_batch_size
from hearthline.llm.corpus import read_table, table_path
from hearthline.llm.labels import HoldOut
from hearthline.llm.neighbors import build_index, find_nearest_neighbors
from hearthline.sources.folders import new_temp_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_HOLD_OUT = HoldOut(folds=5, remainder=0)
QUALITY_HOLD_OUT = HoldOut(folds=4, remainder=2)

# DuckDB reference queries for two of the jobs, run over views of the tables to validate results on small datasets.
EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text) AS kept,
       sha256(text) AS text_sha256
FROM normalized
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) ELSE page_id END AS original
    FROM payloads
)
SELECT page_id,
       strlen(html) AS payload_bytes,
       sha1(html) AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning the token count and digests of the token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(tokenizer),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 100 bytes and report how much was removed from each document."""
    deduped_df = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that are near-duplicates of text in an earlier document."""
    deduped_df = passages.remove_passages(read_table(spark, data_dir, "documents"))
    return deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a new directory as deduplicated WARC files, then read back and return the records."""
    output = output or new_temp_path(spark, "archives")
    warc.write_archives(
        warc.deduplicate(
            warc.build_response_records(read_table(spark, data_dir, "pages"))
        ),
        output,
    )
    return warc.resolve_revisits(warc.read_archives(spark, output)).drop(
        "url", "record_id"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus in which no document occurs more than twice."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def exact_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group documents that are identical after whitespace normalization.

    If `output` contains a previous run, only new files are read.
    """
    groups = exact_dedup.find_exact_duplicate_groups(
        spark, table_path(data_dir, "documents"), output
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity(spark, data_dir)
    )
    return _with_prediction(scores, TOXICITY_HOLD_OUT, toxicity.TOXICITY_THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    limit_batch_size(spark)
    labels = QUALITY_HOLD_OUT.training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )
    scores = quality.compute_quality_scores(
        read_table(spark, data_dir, "documents"), labels
    )
    return _with_prediction(scores, QUALITY_HOLD_OUT, quality.QUALITY_THRESHOLD)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the I-Match fingerprint of every document."""
    return imatch.compute_fingerprints(read_table(spark, data_dir, "documents"))


def similar_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbors of each one whose id is divisible by `query_stride`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        build_index(vectors), vectors.filter(col("vec_id") % query_stride == 0)
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the training split of the labels in `data_dir`."""
    labels = TOXICITY_HOLD_OUT.training_labels(
        read_table(spark, data_dir, "labels"), "toxic"
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def load_tokenizer(path: str | None = None) -> bpe.ByteBpe:
    """Load the tokenizer from `path`, defaulting to `TOKENIZER_FILE` in the `$TOKENIZER_DIR` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a tokenizer file, or set TOKENIZER_DIR")
    return bpe.read_tokenizer(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _with_prediction(
    scores: DataFrame, hold_out: HoldOut, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        hold_out.applies().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
