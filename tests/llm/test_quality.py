"""Test that the label model recovers known accuracies and the scorer separates clean from corrupted held-out text."""

import random

import numpy as np
import pytest

from cohortlab.errors import InvalidArgument
from cohortlab.llm.quality import (
    ABSTAIN,
    LABELING_FUNCTIONS,
    LabelModel,
    QualityModel,
    WordBatch,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

# Synthetic corruptions used to generate low-quality test examples.
CORRUPTIONS = (
    lambda words: [f"{word}###" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words],
    lambda words: [word for word in words[:3] for _ in range(25)],
)


def make_labeled_texts(seed, n_texts):
    rng = random.Random(seed)
    texts = (
        generate_text(rng, rng.randint(40, 150), rng.choice(list(SYLLABLES)))
        for _ in range(n_texts)
    )
    return [
        (
            (1, text)
            if rng.random() < 0.8
            else (0, " ".join(rng.choice(CORRUPTIONS)(text.split())))
        )
        for text in texts
    ]


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.random((40_000, 1)) < 0.7
    votes = np.where(
        rng.random((40_000, 5)) < 0.3,
        ABSTAIN,
        true_labels == (rng.random((40_000, 5)) < accuracies),
    )
    model = LabelModel.estimate(
        LABELING_FUNCTIONS[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(model.accuracies, [accuracies] * 2, atol=0.02)


def test_metrics_and_features_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [
            *EDGE_CASE_TEXTS,
            "two two",
            "two x two x",
            generate_text(random.Random(0), 40),
        ]
    ]
    batch = WordBatch(texts)
    for labeling_fn in LABELING_FUNCTIONS:
        assert labeling_fn.measure(batch).tolist() == [
            labeling_fn.measure(WordBatch([text]))[0] for text in texts
        ]
    assert np.array_equal(
        batch.features(16),
        np.hstack([WordBatch([text]).features(16) for text in texts]),
    )


def test_scorer_classifies_held_out_texts(spark):
    train_texts = [text for _, text in make_labeled_texts(0, 700)]
    train_texts += [*EDGE_CASE_TEXTS, *train_texts[:1] * 300]
    model = QualityModel.train(
        documents(spark, enumerate(train_texts)), max_examples=800
    )
    held_out = [
        *make_labeled_texts(1, 300),
        (1, generate_text(random.Random(2), 200_000)),
        (0, None),
        (0, ""),
        (0, " \n"),
    ]
    scores = (
        documents(spark, held_out, 1)
        .select("doc_id", "text", model.score("text"))
        .collect()
    )
    assert np.mean([(score >= 0.5) == is_good for is_good, _, score in scores]) > 0.98
    assert all(
        0 <= score <= 1 and (score == 0 or text.strip()) for _, text, score in scores
    )


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs_df = documents(spark, make_labeled_texts(3, 40), 1)
    path = str(tmp_path / "model")
    model = QualityModel.train(docs_df, n_bits=10)
    model.save(spark, path)
    loaded_model = QualityModel.load(spark, path)
    assert all(
        before == after
        for before, after in docs_df.select(
            model.score("text"), loaded_model.score("text")
        ).collect()
    )
    assert np.array_equal(loaded_model.labels.accuracies, model.labels.accuracies)
    with pytest.raises(InvalidArgument, match="labellers"):
        QualityModel.load(spark, path, LABELING_FUNCTIONS[:3])


def test_empty_training_set_scores_one_half(spark):
    model = QualityModel.train(documents(spark, []))
    assert (
        documents(spark, [(1, "a few words")]).select(model.score("text")).first()[0]
        == 0.5
    )
