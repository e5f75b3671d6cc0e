"""Test the label model on simulated votes and the quality scorer on synthetic junk text."""

from random import Random

import numpy as np
import pytest

from loanlens.llm.label_model import fit_label_model
from loanlens.llm.quality import train_quality
from tests.llm.support import documents, generate_prose, words
from tests.support import assert_same_rows, collect_rows


def generate_junk_text(rng: Random) -> str:
    sampled_words = words(rng, rng.randint(40, 150))
    return rng.choice(
        [
            " ".join(f"{word.upper()}!!" for word in sampled_words),
            " ".join(word + rng.choice("#$%*") * 3 for word in sampled_words),
            " | ".join(sampled_words),
            " ".join(word for word in sampled_words[:5] for _ in range(30)),
        ]
    )


def generate_corpus(seed: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth document is junk."""
    rng = Random(seed)
    texts = (
        generate_prose(rng, rng.randint(2, 30)) if n % 5 else generate_junk_text(rng)
        for n in range(400)
    )
    return list(enumerate(texts))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.85, 0.75, 0.6, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 6)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.85
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] > 0
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_good).mean() > (majority_preds == is_good).mean() + 0.02


@pytest.fixture(scope="module")
def model(spark):
    return train_quality(
        documents(spark, [*generate_corpus(1), (None, None), (0, "")]), max_examples=300
    )


def test_distinguishes_junk_from_prose_in_unseen_documents(spark, model):
    predictions = collect_rows(
        model.score(documents(spark, generate_corpus(2))).select("doc_id", "keep")
    )
    assert sum(keep == (doc_id % 5 > 0) for doc_id, keep in predictions) >= 396
    assert model.accuracies()["symbols"] > 0.95


def test_scores_edge_case_rows(spark, model):
    long_text = generate_prose(Random(3), 20_000)
    scored_df = model.score(
        documents(spark, [(1, None), (2, " "), (2, " "), (None, long_text)])
    )
    assert_same_rows(
        scored_df.selectExpr("doc_id", "keep", "score = 0"),
        [(1, False, True), (2, False, True), (2, False, True), (None, True, False)],
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    rows = [*generate_corpus(1), (None, None), (0, "")]
    retrained_model = train_quality(
        documents(spark, rows[::-1]).repartition(7), max_examples=300
    )
    assert (retrained_model.weights == model.weights).all()


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [row for row in generate_corpus(4) if row[0] % 5])
    assert train_quality(docs_df).score(docs_df).where("NOT keep").count() == 0


def test_model_trained_on_empty_input_returns_neutral_score(spark):
    model = train_quality(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert collect_rows(
        model.score(documents(spark, [(1, "Some text.")])).select("score")
    ) == [(0.5,)]
