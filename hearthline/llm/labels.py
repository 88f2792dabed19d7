"""Split labelled documents into training and holdout sets."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64


@dataclass(frozen=True)
class HoldOut:
    """A deterministic split that holds out documents where `crc32(string(doc_id)) % folds == remainder`."""

    folds: int
    remainder: int

    def applies(self) -> Column:
        """Return a boolean column that is true for held-out rows. Rows with a null id are never held out."""
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.remainder)

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return the `doc_id` and `label` of the rows that are not held out."""
        return labels.filter(~self.applies()).select(
            "doc_id", col(label_col).alias("label")
        )


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` of 0 or 1 per `doc_id`, dropping nulls, other values and documents with conflicting labels."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    consistent_df = labels_by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    ).filter("label = most")
    return consistent_df.select("doc_id", col("label").cast("int"))


def sample_labels(labels: DataFrame, docs: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` valid labels for the documents in `docs`."""
    matched_labels = get_valid_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
