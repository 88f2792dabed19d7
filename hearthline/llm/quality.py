"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

Document A is preferred to document B with probability sigmoid(strength(A) - strength(B)). A strength is a sum of
piecewise linear functions of text features, such as the fraction of repeated words or the `ngrams` likelihood, so
the model is a logistic regression on the difference between two documents' features.

Labelled data rarely includes gibberish, so training also uses *corrupted* texts as synthetic negatives: copies of
good texts with randomized letters or shuffled words.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    crc32,
    exp,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from hearthline.errors import InputError
from hearthline.llm.batches import to_list_array, map_bytes, slice_batches
from hearthline.llm.corpus import select_id_and_text_bytes
from hearthline.llm.labels import sample_labels, sigmoid, get_valid_labels
from hearthline.llm.ngrams import (
    NUM_LIKELIHOOD_FEATURES,
    NgramModel,
    fit_ngram_model,
    randomize_letters,
    shuffle_words,
)
from hearthline.sources.folders import Scratch, materialize

QUALITY_THRESHOLD = 0.7

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".?",
    b",;:",
    b"!",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 9 + NUM_LIKELIHOOD_FEATURES

# Shuffling may not degrade texts shorter than this.
_MIN_WORDS_TO_CORRUPT = 30

_NEWTON_STEPS = 15
_PAIRS_PER_STEP = 2**13
_BINS_PER_UNIT = 100


@dataclass(frozen=True)
class RankerTrainingConfig:
    """Hyperparameters for training the ranker.

    Attributes:
        max_pairs: The maximum number of preference pairs, and of labelled documents sampled to build them.
        pairings: The number of pairs generated per majority-class document.
        segments: The number of linear segments per feature, with knots at its quantiles.
        ridge: The L2 regularization strength, relative to the total log loss over all pairs.
    """

    max_pairs: int = 40_000
    pairings: int = 4
    segments: int = 8
    ridge: float = 1.0


@dataclass(frozen=True)
class Ranker:
    """An additive piecewise linear model. Each weight is the change in strength between a feature's adjacent `knots`."""

    knots: np.ndarray
    weights: np.ndarray

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        widths = np.maximum(np.diff(self.knots, axis=0), 1e-9)
        return np.clip(
            (raw_features[:, None, :] - self.knots[:-1]) / widths, 0, 1
        ).reshape(len(raw_features), widths.size)

    def strengths(self, raw_features: np.ndarray) -> np.ndarray:
        return (self.features(raw_features) * self.weights).sum(axis=1)


def compute_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    config: RankerTrainingConfig = RankerTrainingConfig(),
) -> DataFrame:
    """Train on `labels` (`doc_id` and `label`, where 1 means good) and score the full text of every row.

    Returns `doc_id`, the Bradley-Terry `strength`, and a `score` from 0 to 1 that increases with strength and equals
    `QUALITY_THRESHOLD` at the strength threshold. That threshold is the `drop_share` quantile of all rows' strengths,
    or by default the quantile that best separates the labelled documents. Identical texts tie, and ties fall on the
    same side of the threshold.

    Null text is treated as empty. Each input row produces one output row, including duplicates and rows with a null
    id. Labels are filtered by `get_valid_labels`. If either class is missing, all documents tie; with no labels, all
    are scored as good. Empty input returns no rows. Other columns are ignored.
    """
    with Scratch(docs.sparkSession, "measures") as scratch:
        sample = scratch.table(sample_labels(labels, docs, config.max_pairs), "labels")
        positives = sample.filter("label = 1")
        # Fit the n-gram model on only half of the positives, so that the ranker also trains on held-out positives.
        split_positives = (
            select_id_and_text_bytes(docs)
            .join(broadcast(positives), "doc_id")
            .withColumn("half", crc32("text") % 2)
        )
        ngram_model = fit_ngram_model(split_positives.filter("half = 0"))
        features = scratch.table(extract_features(docs, ngram_model), "measures")
        corrupted = scratch.table(
            extract_features(
                generate_corrupted_copies(split_positives.filter("half = 1")),
                ngram_model,
            ),
            "spoiled",
        )
        synthetic_labels = positives.union(
            corrupted.select("doc_id", lit(0)).distinct()
        )
        preferences = [
            build_preference_pairs(label_set, config.pairings)
            for label_set in (sample, synthetic_labels)
        ]
        examples = features.join(broadcast(sample), "doc_id", "left_semi").union(
            corrupted
        )
        ranker = fit_ranker(examples, preferences[0].union(preferences[1]), config)
        ranked = materialize(rank(features, ranker), "strengths")
        threshold = compute_strength_threshold(
            ranked, labels, drop_share, rank(corrupted, ranker)
        )
    return ranked.withColumn(
        "score",
        1
        / (
            1
            + exp(
                threshold
                - col("strength")
                - math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
            )
        ),
    )


def extract_features(
    docs: DataFrame, ngram_model: NgramModel | None = None
) -> DataFrame:
    """Return each row's `doc_id` and feature vector (`measures`), suitable for any whitespace-delimited language."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            likelihoods = (
                ngram_model.likelihoods(batch["text"])
                if ngram_model
                else np.zeros((batch.num_rows, NUM_LIKELIHOOD_FEATURES))
            )
            values = np.column_stack(
                [map_bytes(_compute_text_features, batch["text"]), likelihoods]
            ).astype(np.float32)
            features = to_list_array(values.ravel(), [_NUM_FEATURES] * batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "measures": features})

    return select_id_and_text_bytes(docs).mapInArrow(
        featurize_batches, "doc_id long, measures array<float>"
    )


def generate_corrupted_copies(docs: DataFrame) -> DataFrame:
    """Return a letter-randomized and a word-shuffled copy of each sufficiently long text, keyed by content hash."""

    def corrupt_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = [
                text
                for text in batch["text"].to_pylist()
                if len(text.split()) >= _MIN_WORDS_TO_CORRUPT
            ]
            copies = [
                corrupt(text)
                for text in texts
                for corrupt in (randomize_letters, shuffle_words)
            ]
            yield pa.record_batch({"text": pa.array(copies, pa.binary())})

    return (
        select_id_and_text_bytes(docs)
        .mapInArrow(corrupt_batches, "text binary")
        .select(xxhash64("text").alias("doc_id"), "text")
    )


def build_preference_pairs(sample: DataFrame, pairs_per_doc: int) -> DataFrame:
    """Build (`better_id`, `worse_id`) pairs from a bounded label sample. Every document is in at least one pair."""
    label_counts = {
        row.label: row["count"] for row in sample.groupBy("label").count().collect()
    }
    minority_label = min((0, 1), key=lambda label: label_counts.get(label, 0))
    row_index = (
        row_number().over(
            Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
        )
        - 1
    )
    indexed = sample.withColumn("seat", row_index)
    assignments = (
        indexed.filter(col("label") != minority_label)
        .withColumn("turn", explode(sequence(lit(1), lit(pairs_per_doc))))
        .select(
            "doc_id",
            (
                (col("seat") * pairs_per_doc + col("turn"))
                % label_counts.get(minority_label, 1)
            ).alias("seat"),
        )
    )
    pairs = assignments.join(
        indexed.filter(col("label") == minority_label).selectExpr(
            "seat", "doc_id AS host_id"
        ),
        "seat",
    )
    return pairs.select(
        *(("host_id", "doc_id") if minority_label else ("doc_id", "host_id"))
    ).toDF("better_id", "worse_id")


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    config: RankerTrainingConfig = RankerTrainingConfig(),
) -> Ranker:
    """Fit the model with Newton's method on (`better_id`, `worse_id`) preference pairs from any source."""
    features_by_id = features.groupBy("doc_id").agg(F.max("measures"))
    pairs = preferences.select("better_id", "worse_id")
    pairs = pairs.join(features_by_id.toDF("better_id", "better"), "better_id").join(
        features_by_id.toDF("worse_id", "worse"), "worse_id"
    )
    sample = (
        pairs.orderBy(xxhash64("better_id", "worse_id"))
        .limit(config.max_pairs)
        .toArrow()
    )
    better, worse = (
        _to_feature_matrix(sample[side].combine_chunks())
        for side in ("better", "worse")
    )

    pooled = (
        np.concatenate([better, worse]) if len(better) else np.zeros((1, _NUM_FEATURES))
    )
    knots = np.quantile(pooled, np.linspace(0, 1, config.segments + 1), axis=0)
    ranker = Ranker(knots, np.zeros(config.segments * _NUM_FEATURES))
    chunks = (
        slice(start, start + _PAIRS_PER_STEP)
        for start in range(0, len(better), _PAIRS_PER_STEP)
    )
    differences = [
        (ranker.features(better[chunk]) - ranker.features(worse[chunk])).astype(
            np.float32
        )
        for chunk in chunks
    ]
    for _ in range(_NEWTON_STEPS):
        gradient = config.ridge * ranker.weights
        hessian = config.ridge * np.eye(len(ranker.weights))
        for difference in differences:
            misrank_prob = sigmoid(-(difference @ ranker.weights))
            gradient -= misrank_prob @ difference
            hessian += (difference.T * (misrank_prob * (1 - misrank_prob))) @ difference
        ranker = Ranker(knots, ranker.weights - np.linalg.solve(hessian, gradient))
    return ranker


def rank(features: DataFrame, ranker: Ranker) -> DataFrame:
    """Return each row's `doc_id` and predicted `strength`."""

    @arrow_udf("double")
    def predict_strength(raw_features: pa.Array) -> pa.Array:
        return pa.array(ranker.strengths(_to_feature_matrix(raw_features)))

    return features.select("doc_id", predict_strength("measures").alias("strength"))


def compute_strength_threshold(
    ranked: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    corrupted: DataFrame | None = None,
) -> float:
    """Return the `drop_share` quantile of all strengths or, if unset, the threshold that best separates the labels.

    Texts in `corrupted` count as negative examples but are excluded from the quantile. Strengths are bounded by the
    weights, so the histogram over the whole corpus is small enough to collect.
    """
    if drop_share is not None and not 0 <= drop_share <= 1:
        raise InputError(
            f"the share to drop must lie between 0 and 1, not {drop_share}"
        )
    strength_bin = floor(col("strength") * _BINS_PER_UNIT).alias("step")
    labelled = ranked.join(get_valid_labels(labels), "doc_id", "left").withColumn(
        "is_row", lit(True)
    )
    if corrupted is not None:
        labelled = labelled.unionByName(
            corrupted.withColumn("label", lit(0)), allowMissingColumns=True
        )
    count_exprs = (
        count_if(expr(condition)) for condition in ("is_row", "label = 1", "label = 0")
    )
    histogram = labelled.groupBy(strength_bin).agg(*count_exprs).collect()
    bins, *counts = np.array(sorted(histogram) or [(0, 1, 0, 0)]).T
    rows_below, positives_below, negatives_below = (
        np.concatenate([[0], np.cumsum(count)]) for count in counts
    )
    thresholds = (
        (np.append(bins[0] - 1, bins + 1) + np.append(bins, bins[-1] + 2))
        / 2
        / _BINS_PER_UNIT
    )
    if drop_share is not None:
        return float(
            thresholds[np.abs(rows_below - drop_share * rows_below[-1]).argmin()]
        )
    if not negatives_below[-1]:
        return float(thresholds[0])
    error_counts = positives_below + negatives_below[-1] - negatives_below
    best_thresholds = thresholds[error_counts == error_counts.min()]
    return float(
        best_thresholds[
            np.abs(
                best_thresholds - (best_thresholds[0] + best_thresholds[-1]) / 2
            ).argmin()
        ]
    )


def _compute_text_features(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(len(text), 1),
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / num_words),
        np.count_nonzero(word_lengths <= 3) / num_words,
        np.count_nonzero(word_lengths >= 20) / num_words,
        len(word_counts) / num_words,
        max(word_counts.values(), default=0) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (max(len(words) - 2, 0) - len({*zip(words, words[1:], words[2:])})) / num_words,
        (len(lines) - len({*lines})) / max(len(lines), 1),
    ]


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _NUM_FEATURES).astype(float)
