import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    make_prose,
)
from tokensieve.llm import queries
from tokensieve.llm.quality_classifier import (
    fit_label_model,
    score_quality,
    train_quality,
)

# Transformations that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(15)),
]


def make_corpus(doc_ids: range) -> list[tuple[int, str]]:
    return [
        (
            doc_id,
            (
                make_prose(doc_id)
                if doc_id % 5
                else TEXT_CORRUPTIONS[doc_id % 3](make_prose(doc_id))
            ),
        )
        for doc_id in doc_ids
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.35])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.6)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)


def test_scores_unseen_and_edge_case_documents(spark):
    model = train_quality(
        make_documents(
            spark, make_corpus(range(100, 400)) + EDGE_CASE_ROWS, clashing=True
        )
    )
    rows = score_quality(
        make_documents(
            spark, make_corpus(range(400, 500)) + EDGE_CASE_ROWS, clashing=True
        ),
        model,
    ).collect()
    assert len(rows) == 100 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.score >= 0.5) == bool(row.doc_id % 5)
        for row in rows
        if (row.doc_id or 0) >= 400
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert_passed_through(rows)


def test_empty_training_set_yields_neutral_score(spark):
    model = train_quality(make_documents(spark, []))
    assert (
        score_quality(make_documents(spark, [(1, make_prose(1))]), model).first().score
        == 0.5
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_report_agrees_with_held_out_labels(spark, medium):
    labeled_df = queries.quality_scores(spark, medium).join(
        queries.read_corpus_table(spark, medium, "labels"), "doc_id"
    )
    assert np.mean([row.kept == row.quality for row in labeled_df.collect()]) > 0.98
