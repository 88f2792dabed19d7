"""Test the held-out accuracy and training guarantees of the toxicity and quality models."""

import random
import zlib
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hearthline.llm import jobs, quality, toxicity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_words,
)

CLASSIFIERS = {
    "toxic": (jobs.toxic_documents, jobs.TOXICITY_HOLD_OUT),
    "quality": (jobs.document_quality, jobs.QUALITY_HOLD_OUT),
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(spark, large_dir, label):
    job, hold_out = CLASSIFIERS[label]
    rows = (
        job(spark, large_dir)
        .join(spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id")
        .collect()
    )
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % hold_out.folds == hold_out.remainder
        )
    for value in (0, 1):
        held_out = [row for row in rows if row.held_out and row[label] == value]
        # Half of the sample's toxic, low-quality texts lost their words, including insults, so no model can detect them.
        detectable = [
            row
            for row in held_out
            if (label, row.toxic, row.quality) != ("toxic", 1, 0)
        ]
        assert np.mean([row.predicted == value for row in detectable]) >= 0.97
        assert np.mean([row.predicted == value for row in held_out]) >= 0.85


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, label
):
    job, hold_out = CLASSIFIERS[label]
    flipped_label = when(hold_out.applies(), 1 - col(label)).otherwise(col(label))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(job(spark, str(tmp_path))) == collect_by_id(
        job(spark, sample_dir)
    )


def test_swapping_identity_terms_removes_false_positives(spark):
    # Synthetic sentences that mimic real-world bias: two identity terms appear almost only in toxic examples.
    rng = random.Random(1)
    examples = []
    for _ in range(600):
        is_toxic = rng.random() < 0.3
        group = rng.choice(
            ["gay", "muslim"] if is_toxic else ["straight", "christian", "local"]
        )
        word = rng.choice(
            ["idiots", "scum", "morons", "vermin"]
            if is_toxic
            else ["neighbors", "friends"]
        )
        examples.append(
            (
                " ".join(
                    [
                        *generate_words(rng, 4),
                        "those",
                        group,
                        word,
                        *generate_words(rng, 4),
                    ]
                ),
                int(is_toxic),
            )
        )
    docs_df = make_documents_df(
        spark, {doc_id: text for doc_id, (text, _) in enumerate(examples)}
    )
    labels_df = make_labels_df(
        spark, ((doc_id, label) for doc_id, (_, label) in enumerate(examples))
    )

    baseline_model = toxicity.fit_toxicity(
        docs_df, labels_df, toxicity.ToxicityTraining(counterfactual=0)
    )
    debiased_model = toxicity.fit_toxicity(docs_df, labels_df)
    texts = ["My gay friend met a Muslim doctor.", "My friend met a doctor."]
    texts.append("Christian scum! " + "Nice day. " * 10_000)
    identity_score, no_identity_score, padded_toxic_score = (
        debiased_model.probabilities(texts)
    )
    assert baseline_model.probabilities(texts)[0] > 0.5 > 0.1 > identity_score
    assert identity_score == pytest.approx(no_identity_score, abs=0.01)
    assert padded_toxic_score > 0.9


def test_learns_every_insult_in_large_vocabulary(spark):
    # Synthetic insults with varying frequencies, each producing seven terms.
    rng = random.Random(4)
    insults = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(600)
    ]
    examples = [
        (insult, 1) for i, insult in enumerate(insults) for _ in range(8 + i % 5)
    ]
    examples += [("neighbor", 0)] * 24_000
    rng.shuffle(examples)
    docs_df = make_documents_df(
        spark,
        {doc_id: f"you {word} {doc_id}" for doc_id, (word, _) in enumerate(examples)},
    )
    model = toxicity.fit_toxicity(
        docs_df, make_labels_df(spark, enumerate(label for _, label in examples))
    )
    assert model.probabilities(f"you {insult}" for insult in insults).min() > 0.5
    assert model.probabilities(["you neighbor"])[0] < 0.1


def test_low_evidence_term_weight_balances_loss_and_penalty(spark):
    # Too few synthetic examples for the insult to reach the evidence threshold.
    docs_df = make_documents_df(
        spark, {n: f"you {'oaf' if n < 6 else 'pal'} {n}" for n in range(15)}
    )
    model = toxicity.fit_toxicity(
        docs_df, make_labels_df(spark, ((n, int(n < 6)) for n in range(15)))
    )
    toxic_score, neutral_score = model.probabilities(["oaf", "pal"])
    # The squared evidence (z-score) is 60 / 7. At the optimum, the six toxic residuals sum to the term's L1 penalty.
    assert (
        6 * (1 - toxic_score) == pytest.approx((4**2 / (60 / 7)) ** 2)
        and toxic_score > neutral_score
    )


def test_model_is_independent_of_active_set_batch_size(spark, monkeypatch):
    # Each synthetic word is toxic in only two thirds of its texts, so none is in the initial active set.
    toxic_words = [f"r{letter}" for letter in "abcdef"]
    examples = [
        (word, int(n % 3 > 0))
        for i, word in enumerate(toxic_words)
        for n in range(24 + 3 * i)
    ]
    examples += [("pal", 0)] * 1_000
    docs_df = make_documents_df(
        spark, {doc_id: f"{word} {doc_id}" for doc_id, (word, _) in enumerate(examples)}
    )
    labels_df = make_labels_df(spark, enumerate(label for _, label in examples))
    default_model = toxicity.fit_toxicity(docs_df, labels_df)
    monkeypatch.setattr(toxicity, "_FIRST_NEWCOMERS", 1)
    incremental_model = toxicity.fit_toxicity(docs_df, labels_df)
    assert set(default_model.weights) == set(
        toxic_words
    ) and incremental_model.weights == pytest.approx(default_model.weights)


def test_fit_minimizes_loss_with_counterfactual_penalty(spark):
    # Synthetic sentences with words too short to have stems. "aa" and "bb" are identity terms; "xx" is an insult.
    example_counts = {
        ("aa xx", 1): 14,
        ("bb xx", 1): 3,
        ("aa", 1): 9,
        ("aa", 0): 6,
        ("bb", 0): 60,
        ("xx", 0): 4,
    }
    examples = [
        example for example, count in example_counts.items() for _ in range(count)
    ]
    docs_df = make_documents_df(
        spark,
        {doc_id: f"{text}. {doc_id}" for doc_id, (text, _) in enumerate(examples)},
    )
    config = toxicity.ToxicityTraining(
        counterfactual=0.05, identity_terms=[("aa", "bb")]
    )
    model = toxicity.fit_toxicity(
        docs_df,
        make_labels_df(spark, enumerate(label for _, label in examples)),
        config,
    )

    features = np.array(
        [[1, "aa" in text, "xx" in text] for text, _ in examples], float
    )
    labels = np.array([label for _, label in examples])
    prior = (labels.sum() + 1) / (len(labels) + 2)
    doc_freqs = features.sum(axis=0)
    l1_penalties = (
        4
        * np.sqrt(doc_freqs * prior * (1 - prior))
        / (labels @ features - doc_freqs * prior)
    ) ** 4 * [0, 1, 1]
    weights = np.zeros(3)
    for _ in range(20_000):
        # Every identity term swap changes the logit by the weight of "aa".
        swap_grad = 2 * 0.05 * (len(labels) + 1) * weights * [0, 1, 0]
        empty_text_grad = np.array([1, 0, 0]) / (1 + np.exp(-weights[0]))
        weights -= 0.01 * (
            (1 / (1 + np.exp(-features @ weights)) - labels) @ features
            + empty_text_grad
            + l1_penalties
            + swap_grad
        )
    assert [model.bias, model.weights["aa"], model.weights["xx"]] == pytest.approx(
        weights, abs=1e-4
    )


def test_automaton_matches_word_based_term_extraction():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aAbb_1éΣİ語🙂 -\n\0", k=rng.randrange(60)))
        for _ in range(2_000)
    ]
    term_sets = [toxicity.terms(toxicity.extract_words(text)) for text in texts]
    known_terms = sorted(set().union(*term_sets[:100]))[::2]
    vocabulary = toxicity.Vocabulary(known_terms)
    for text, expected in zip(texts, term_sets):
        assert [known_terms[i] for i in vocabulary.numbers_in(text)] == sorted(
            expected.intersection(known_terms)
        )


def test_gibberish_and_shuffled_text_score_as_low_quality(
    spark, large_dir, record_property
):
    docs_df, labels_df = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = (
        docs_df.join(labels_df, "doc_id")
        .filter(jobs.QUALITY_HOLD_OUT.applies())
        .orderBy("doc_id")
        .collect()
    )
    # Create corrupted copies of high-quality texts that were excluded from training.
    rng = random.Random(5)
    clean_texts = [row.text for row in held_out if row.quality][:200]
    gibberish = [
        "".join(
            rng.choice(ascii_lowercase) if char.islower() else char for char in text
        )
        for text in clean_texts
    ]
    shuffled = [
        " ".join(rng.sample(text.split(" "), text.count(" ") + 1))
        for text in clean_texts
    ]
    corpus_df = docs_df.select("doc_id", "text", "source").union(
        make_documents_df(spark, enumerate(gibberish + shuffled, -400))
    )
    scores_df = quality.compute_quality_scores(
        corpus_df, jobs.QUALITY_HOLD_OUT.training_labels(labels_df, "quality")
    )
    predictions = {
        row.doc_id: row.score >= quality.QUALITY_THRESHOLD
        for row in scores_df.collect()
    }
    false_positives = [
        sum(predictions[doc_id] for doc_id in range(start, start + 200))
        for start in (-400, -200)
    ]
    error_count = sum(predictions[row.doc_id] != row.quality for row in held_out)
    record_property(
        "passed as good, and held-out mistakes",
        (false_positives, error_count, len(held_out)),
    )
    assert max(false_positives) <= 20 and error_count <= 0.005 * len(held_out)


def test_ranker_minimizes_pairwise_loss(spark):
    rng = random.Random(6)
    features_df = quality.extract_features(
        make_documents_df(
            spark,
            {
                n: " ".join(generate_words(rng, 20 + n)) + "!" * (n % 7)
                for n in range(40)
            },
        )
    )
    pairs = [tuple(rng.sample(range(40), 2)) for _ in range(150)]
    ranker = quality.fit_ranker(
        features_df, spark.createDataFrame(pairs, ["better_id", "worse_id"])
    )
    features = {
        doc_id: ranker.features(np.array([raw_features]))[0]
        for doc_id, raw_features in features_df.collect()
    }
    differences = np.array(
        [features[better_id] - features[worse_id] for better_id, worse_id in pairs]
    )
    weights = np.zeros(differences.shape[1])
    step_size = 1 / (1 + np.linalg.norm(differences, 2) ** 2 / 4)
    for _ in range(5_000):
        weights -= step_size * (
            weights - differences.T @ (1 / (1 + np.exp(differences @ weights)))
        )
    assert ranker.weights == pytest.approx(weights, abs=1e-4)


def test_ranks_from_pairwise_preferences_and_thresholds_by_quantile(spark):
    rng = random.Random(2)
    # Synthetic texts where the document ID is the number of words corrupted with symbols.
    texts = {
        noise: " ".join(
            word + "##" * (i < noise) for i, word in enumerate(generate_words(rng, 200))
        )
        for noise in range(200)
    }
    features_df = quality.extract_features(make_documents_df(spark, texts))
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(600)]
    ranker = quality.fit_ranker(
        features_df, spark.createDataFrame(pairs, ["better_id", "worse_id"])
    )
    ranked_df = quality.rank(features_df, ranker)
    strengths = dict(ranked_df.collect())
    held_out_ids = range(1, 200, 2)
    assert (
        np.corrcoef(held_out_ids, [strengths[noise] for noise in held_out_ids])[0, 1]
        < -0.98
    )
    threshold = quality.compute_strength_threshold(
        ranked_df, make_labels_df(spark, []), drop_share=0.25
    )
    assert sum(strength < threshold for strength in strengths.values()) == 50


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(4, 1), (5, 1)],
        [(1, 0), (2, None), (None, 1), (4, 1), (4, 1), (5, 0), (5, 1)],
    ],
)
def test_scores_all_rows_with_edge_case_documents_and_labels(spark, odd_docs, labels):
    labels = make_labels_df(spark, labels)
    toxicity_df = toxicity.score_toxicity(
        odd_docs, toxicity.fit_toxicity(odd_docs, labels)
    )
    for scores_df in (toxicity_df, quality.compute_quality_scores(odd_docs, labels)):
        rows = scores_df.select("doc_id", "score").collect()
        assert len(rows) == len(EDGE_CASE_ROWS) and all(
            0 <= row.score <= 1 for row in rows
        )
        assert dict(rows)[1] == dict(rows)[2] and dict(rows)[4] == dict(rows)[5]


def test_handles_empty_input(spark, no_docs):
    labels_df = make_labels_df(spark, [(1, 1)])
    model = toxicity.fit_toxicity(no_docs, labels_df)
    assert model.probabilities(["anything"])[0] < 0.5
    assert (
        toxicity.score_toxicity(no_docs, model).collect()
        == quality.compute_quality_scores(no_docs, labels_df).collect()
        == []
    )
