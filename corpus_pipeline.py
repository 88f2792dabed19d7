"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the output of the previous stage, and the table directory. All stages except the
last preserve the input schema, regardless of column names. Empty input produces empty output, null text is treated as
an empty string, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from hearthline.llm import bpe, exact_dedup, jobs, mixing, near_dedup, toxicity
from hearthline.llm.batches import limit_batch_size
from hearthline.llm.corpus import read_table
from hearthline.sources.folders import Scratch, materialize


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Rows are scored on text only."""
    limit_batch_size(spark)
    return toxicity.drop_toxic(docs, jobs.train_toxicity(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest ID. Output IDs are unique and non-null."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster and all texts with no words. Output IDs are unique and non-null."""
    limit_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. IDs are preserved, and null counts as a source."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, token count and SHA-256 of the decoded text for every row, including duplicates."""
    limit_batch_size(spark)
    return bpe.encode(docs, jobs.load_tokenizer(), round_trip=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
