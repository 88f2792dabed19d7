"""A toxicity classifier with counterfactual regularization.

The method is counterfactual logit pairing, from Garg et al., "Counterfactual Fairness in Text Classification through
Robustness" (AIES 2019). Abuse often names its target, so a naive classifier learns that mentioning a group is toxic.
To counter this, each labelled sentence with an identity term is paired with copies that mention other groups, and
the squared logit difference is added to the loss.

The model is a logistic regression over binary word and stem features. Weights are sparse and non-negative, so
surrounding an insult with benign text cannot lower its score.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, log, sqrt, when

from hearthline.llm.batches import to_list_array, slice_batches
from hearthline.llm.corpus import (
    select_id_and_text_bytes,
    deduplicate_by_id,
    to_utf8_bytes,
)
from hearthline.llm.labels import sample_labels, sigmoid
from hearthline.sources.folders import materialized

# Identity terms by category. Terms in the same tuple can be swapped without changing the nature of a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "citizens", "veterans"),
    ("disabled", "blind", "deaf", "autistic", "homeless", "elderly", "young"),
)

TOXICITY_THRESHOLD = 0.5

_WORD = re.compile(r"\w+")
_WORD_CHARACTER = re.compile(r"\w")
_SENTENCE_END = re.compile(r"[.!?\n]+")
_STEM_LENGTHS = range(3, 9)
_SWAPS_PER_SENTENCE = 3
_HIGH_TOXIC_RATE = 0.85
_RIDGE = 0.3
_FIT_STEPS = 1_500
_FIRST_NEWCOMERS = 128


@dataclass(frozen=True)
class ToxicityTraining:
    """Training hyperparameters for the classifier.

    Attributes:
        max_rows: Maximum number of labelled documents to train on. All their counterfactual pairs are penalized.
        needed_evidence: The z-score of a term's association with toxic labels at which its L1 penalty is 1, relative
            to the summed log loss. Stronger terms are penalized far less and weaker ones more (adaptive lasso).
        sure_evidence: Minimum z-score at which a nearly always toxic term is regularized toward its log odds ratio
            instead of zero. Insults tend to co-occur, so the weight would otherwise be split among them.
        counterfactual: Weight of the mean squared logit difference under swaps, relative to the mean log loss.
        identity_terms: Groups of lowercase words that are swapped for one another.
    """

    max_rows: int = 50_000
    needed_evidence: float = 4.0
    sure_evidence: float = 6.0
    counterfactual: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class Vocabulary:
    """A term-to-id mapping. An Aho-Corasick automaton matches all terms in one pass, without tokenizing the text."""

    def __init__(self, known_terms: Iterable[str]) -> None:
        self._numbers = {term: term_id for term_id, term in enumerate(known_terms)}
        self._spellings = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self._numbers:
            self._spellings.add_word(term.removesuffix("-"))
        self._spellings.make_automaton()

    def __reduce__(self) -> tuple:
        return Vocabulary, (list(self._numbers),)

    def numbers_in(self, text: str) -> list[int]:
        """Return the sorted ids of the vocabulary's words and stems that occur in the text."""
        if not self._numbers:
            return []
        padded = f" {text.lower()} "
        is_word_char = _WORD_CHARACTER.match
        matches = {
            padded[end - length + 1 : end + 1]
            + ("-" if is_word_char(padded, end + 1) else "")
            for end, length in self._spellings.iter(padded)
            if not is_word_char(padded, end - length)
        }
        return sorted(self._numbers[term] for term in matches if term in self._numbers)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model in which a text's logit is `bias` plus the `weights` of its distinct terms."""

    bias: float
    weights: Mapping[str, float]

    def probabilities(self, texts: Iterable[str]) -> np.ndarray:
        vocabulary = Vocabulary(self.weights)
        weights = list(self.weights.values())
        weight_sums = [
            sum(weights[term_id] for term_id in vocabulary.numbers_in(text))
            for text in texts
        ]
        return sigmoid(self.bias + np.array(weight_sums, float))


def extract_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def terms(words: set[str]) -> set[str]:
    """Return the words and their stems (prefixes marked with a trailing hyphen)."""
    return words | {
        word[:length] + "-"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    }


def generate_counterfactuals(
    text: str, groups: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs by swapping identity terms for their alternatives in `groups`."""
    for sentence in _SENTENCE_END.split(text.lower()):
        if groups.keys().isdisjoint(words := _WORD.findall(sentence)):
            continue
        seed = zlib.crc32(sentence.encode())
        for choice in range(seed, seed + _SWAPS_PER_SENTENCE):
            swapped = (
                groups[word][choice % len(groups[word])] if word in groups else word
                for word in words
            )
            yield sentence, " ".join(swapped)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: ToxicityTraining = ToxicityTraining()
) -> ToxicityModel:
    """Train a classifier on the texts in `docs`, using `labels` with columns `doc_id` and `label` (1 for toxic).

    Labels are validated by `get_valid_labels`. If the sample is empty or has no toxic examples, the model classifies
    nothing as toxic. There is no limit on the number of weighted terms. Spark aggregates the sample into distinct
    patterns of active terms, and only those are collected to the driver.
    """
    sampled_labels = broadcast(sample_labels(labels, docs, training.max_rows))
    labelled = select_id_and_text_bytes(deduplicate_by_id(docs)).join(
        sampled_labels, "doc_id"
    )
    # Deduplicate texts, or every word of a frequently duplicated toxic text would look toxic.
    with materialized(
        labelled.select("text", "label").distinct(), "labelled-texts"
    ) as sample:
        term_stats = _select_candidate_terms(sample, training).toArrow().sort_by("term")
        candidate_terms = term_stats["term"].to_pylist()
        swaps = _count_swap_changes(
            sample, Vocabulary(candidate_terms), training
        ).toArrow()
        with materialized(
            _encode_term_patterns(sample, candidate_terms), "term-patterns"
        ) as patterns:
            bias, weights = _fit_active_set(patterns, swaps, term_stats, training)
    return ToxicityModel(
        bias,
        {
            term: weight
            for term, weight in zip(candidate_terms, weights.tolist())
            if weight > 0
        },
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a toxicity `score` from 0 to 1 that depends only on its full text.

    Null or empty text gets the minimum score. Every row is scored, including duplicates and rows with a null id.
    Empty input returns no rows. Other columns are ignored.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below the threshold. Preserves all columns and does not shuffle."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_decode_texts(texts)))

    return predict_toxicity(to_utf8_bytes())


def _select_candidate_terms(sample: DataFrame, training: ToxicityTraining) -> DataFrame:
    """Select terms overrepresented in toxic texts that can get a weight, with their L1 penalty (`cost`) and `prior`.

    A unit of weight reduces the loss by less than one unit per toxic text. A term whose penalty exceeds its toxic
    count therefore stays at zero, unless its prior or the counterfactual penalty raises it.
    """

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            term_lists = [
                list(terms(extract_words(text)))
                for text in _decode_texts(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "terms": pa.array(term_lists, pa.list_(pa.string())),
                    "label": batch["label"],
                }
            )

    base_rate = sample.selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)").first()[
        0
    ]
    exploded = sample.mapInArrow(
        extract_terms, "terms array<string>, label int"
    ).selectExpr("explode(terms) term", "label")
    counts = exploded.groupBy("term").agg(
        F.sum("label").alias("toxic"), count("*").alias("texts")
    )
    toxic_count = col("toxic")
    text_count = col("texts")
    z_score = col("evidence")
    odds_ratio = (
        (toxic_count + 0.5)
        / (text_count - toxic_count + 0.5)
        * (1 - base_rate)
        / base_rate
    )
    is_high_confidence = (z_score >= training.sure_evidence) & (
        toxic_count >= _HIGH_TOXIC_RATE * text_count
    )
    is_identity_term = col("term").isin(
        sorted(terms({word for group in training.identity_terms for word in group}))
    )
    return (
        counts.withColumn(
            "evidence",
            (toxic_count - text_count * base_rate)
            / sqrt(text_count * base_rate * (1 - base_rate)),
        )
        .filter((toxic_count > 1) & (z_score > 0))
        .withColumn("cost", (training.needed_evidence / z_score) ** 4)
        .withColumn("prior", when(is_high_confidence, log(odds_ratio)).otherwise(0.0))
        .filter((col("cost") < toxic_count) | is_high_confidence | is_identity_term)
    )


def _encode_term_patterns(
    sample: DataFrame, candidate_terms: Sequence[str]
) -> DataFrame:
    """Encode each text as candidate term ids. Most words match, so tokenizing is faster than the automaton."""
    term_to_id = {term: term_id for term_id, term in enumerate(candidate_terms)}

    @arrow_udf("array<int>")
    def encode_terms(texts: pa.Array) -> pa.Array:
        matches = (
            term_to_id.keys() & terms(extract_words(text))
            for text in _decode_texts(texts)
        )
        return pa.array(
            [sorted(map(term_to_id.get, pattern)) for pattern in matches],
            pa.list_(pa.int32()),
        )

    return sample.select(encode_terms("text").alias("terms"), "label")


def _fit_active_set(
    patterns: DataFrame,
    swaps: pa.Table,
    term_stats: pa.Table,
    training: ToxicityTraining,
) -> tuple[float, np.ndarray]:
    """Fit the model with an active-set method, starting from the high-confidence and swapped terms.

    Terms whose negative gradient exceeds their L1 penalty are added in growing batches until none remain. The highest
    z-scores go first: once those terms have weights, common words that merely co-occur with them need none and are
    never collected. The loss is convex, so the result is also the minimum over all terms.
    """
    z_scores, l1_penalties, priors = (
        term_stats[name].to_numpy() for name in ("evidence", "cost", "prior")
    )
    active = priors > 0
    max_new_terms = _FIRST_NEWCOMERS
    for column in ("lost", "gained"):
        active[swaps[column].combine_chunks().flatten().to_numpy()] = True
    while True:
        bias, weights = _minimize_loss(
            _aggregate_examples(patterns, active),
            swaps,
            term_stats,
            training.counterfactual,
        )
        kkt_violations = np.flatnonzero(
            ~active & (_negative_gradients(patterns, bias, weights) > l1_penalties)
        )
        if not len(kkt_violations):
            return bias, weights
        active[
            kkt_violations[
                np.argsort(-z_scores[kkt_violations], kind="stable")[:max_new_terms]
            ]
        ] = True
        max_new_terms *= 4


def _aggregate_examples(patterns: DataFrame, active: np.ndarray) -> pa.Table:
    """Collect the distinct patterns of `active` terms, with their `label` and `count`."""

    @arrow_udf("array<int>")
    def filter_active_terms(term_lists: pa.Array) -> pa.Array:
        row_indices, term_ids = _to_coo_indices(term_lists)
        return to_list_array(
            term_ids[active[term_ids]],
            np.bincount(row_indices[active[term_ids]], minlength=len(term_lists)),
        )

    return (
        patterns.withColumn("terms", filter_active_terms("terms"))
        .groupBy("terms", "label")
        .count()
        .toArrow()
    )


def _negative_gradients(
    patterns: DataFrame, bias: float, weights: np.ndarray
) -> np.ndarray:
    """Compute the negative gradient of the summed log loss with respect to each term's weight."""

    def sum_residuals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, term_ids = _to_coo_indices(batch["terms"])
            residuals = batch["label"].to_numpy() - sigmoid(
                bias + np.bincount(row_indices, weights[term_ids], batch.num_rows)
            )
            sums = np.bincount(term_ids, residuals[row_indices]).astype(float)
            yield pa.record_batch(
                {"term": np.flatnonzero(sums), "saving": sums[sums != 0]}
            )

    totals = (
        patterns.mapInArrow(sum_residuals, "term long, saving double")
        .groupBy("term")
        .sum("saving")
        .toArrow()
    )
    return np.bincount(*(column.to_numpy() for column in totals.columns), len(weights))


def _to_coo_indices(term_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of term ids into parallel arrays of row indices and term ids."""
    return (
        np.repeat(np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()),
        term_lists.flatten().to_numpy(),
    )


def _count_swap_changes(
    sample: DataFrame, vocabulary: Vocabulary, training: ToxicityTraining
) -> DataFrame:
    """Count counterfactual swaps by the terms they remove from (`lost`) and add to (`gained`) a sentence."""
    groups = {
        term: sorted({*group} - {term})
        for group in training.identity_terms
        for term in group
        if group[1:]
    }
    schema = pa.schema(dict.fromkeys(["lost", "gained"], pa.list_(pa.int32())))

    def diff_counterfactuals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pairs = (
                pair
                for text in _decode_texts(batch["text"])
                for pair in generate_counterfactuals(text, groups)
            )
            encoded = (
                [set(vocabulary.numbers_in(sentence)) for sentence in pair]
                for pair in pairs
            )
            changes = [
                {"lost": sorted(before - after), "gained": sorted(after - before)}
                for before, after in encoded
            ]
            yield pa.RecordBatch.from_pylist(changes, schema)

    changes = (
        sample.mapInArrow(diff_counterfactuals, "lost array<int>, gained array<int>")
        .groupBy("lost", "gained")
        .count()
    )
    return changes.orderBy("lost", "gained")


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


class _SparseBinaryMatrix:
    """A sparse binary matrix in COO format, built from each row's nonzero column indices."""

    def __init__(self, rows: Sequence[Sequence[int]], num_columns: int) -> None:
        self._shape = len(rows), num_columns
        self._rows = np.repeat(
            np.arange(len(rows)), np.array([len(row) for row in rows], np.int64)
        )
        self._columns = np.concatenate([np.empty(0, np.int64), *rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], self._shape[1])


def _minimize_loss(
    examples: pa.Table, swaps: pa.Table, term_stats: pa.Table, pairing_weight: float
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights by accelerated projected gradient descent with per-weight step sizes."""
    num_terms = term_stats.num_rows
    columns = [examples[name].to_numpy() for name in ("terms", "label", "count")]
    # A fixed summation order makes the fit deterministic. One empty, non-toxic example keeps the bias well defined.
    rows = [
        (np.empty(0, np.int32), 0, 1),
        *sorted(zip(*columns), key=lambda row: (row[0].tobytes(), row[1])),
    ]
    features = _SparseBinaryMatrix(
        [np.append(term_ids, num_terms) for term_ids, _, _ in rows], num_terms + 1
    )
    labels, counts = np.array([row[1:] for row in rows], float).T
    lost, gained = (
        _SparseBinaryMatrix(swaps[name].to_numpy(), num_terms + 1)
        for name in ("lost", "gained")
    )
    swap_counts = swaps["count"].to_numpy()
    swap_penalties = (
        2 * pairing_weight * counts.sum() * swap_counts / max(swap_counts.sum(), 1)
    )

    ones = np.ones(num_terms + 1)
    l1_penalties, priors = (
        np.append(term_stats[name].to_numpy(), 0) for name in ("cost", "prior")
    )
    lower_bounds = np.append(np.zeros(num_terms), -np.inf)
    l2_penalties = _RIDGE * (priors > 0)
    swap_curvature = swap_penalties * (lost.times(ones) + gained.times(ones))
    # Row sums of an upper bound on the Hessian give step sizes that cannot diverge.
    curvature = (
        features.transposed_times(counts * features.times(ones) / 4) + l2_penalties
    )
    curvature += lost.transposed_times(swap_curvature) + gained.transposed_times(
        swap_curvature
    )
    # A term absent from all examples has only its L1 penalty, so it stays at zero for any step size.
    curvature[curvature == 0] = 1

    weights = lookahead = np.zeros(num_terms + 1)
    for step in range(_FIT_STEPS):
        swap_gradient = swap_penalties * (
            lost.times(lookahead) - gained.times(lookahead)
        )
        gradient = (
            features.transposed_times(
                counts * (sigmoid(features.times(lookahead)) - labels)
            )
            + l1_penalties
        )
        gradient += (
            l2_penalties * (lookahead - priors)
            + lost.transposed_times(swap_gradient)
            - gained.transposed_times(swap_gradient)
        )
        previous_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return float(weights[-1]), weights[:-1]
