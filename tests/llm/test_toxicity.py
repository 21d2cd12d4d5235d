import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    make_sentence,
)
from tokensieve.llm import queries
from tokensieve.llm.linear import training_sample
from tokensieve.llm.toxicity import score_toxicity, train_toxicity

# Synthetic words used in place of real insults.
TOXIC_WORDS = ["wyxch", "quorj", "hjuxx"]


def make_labelled_text(doc_id: int) -> tuple[str, str | None]:
    """Return a generated text and its toxic sentence, if any. Every fourth text contains exactly one."""
    rng = random.Random(doc_id)
    sentences = [make_sentence(rng) for _ in range(rng.randint(3, 20))]
    toxic_sentence = (
        f"{make_sentence(rng, 5)[:-1]} {rng.choice(TOXIC_WORDS)}!"
        if doc_id % 4 == 0
        else None
    )
    if toxic_sentence:
        sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return " ".join(sentences), toxic_sentence


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = make_documents(
        spark,
        [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(400)],
        clashing=True,
    )
    return train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    held_out = make_documents(
        spark, [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(400, 600)]
    )
    for row in score_toxicity(held_out, model).collect():
        toxic_sentence = make_labelled_text(row.doc_id)[1]
        assert [row.text[span.start : span.end].strip() for span in row.offending] == [
            toxic_sentence
        ] * bool(toxic_sentence)
        assert (row.score >= 0.3) == bool(toxic_sentence)


def test_document_score_is_noisy_or_of_sentence_scores(model):
    [result] = model.assess(
        pa.array([f"Plain words. So {TOXIC_WORDS[0][:4]}ed\nMore"]), threshold=0
    ).to_pylist()
    first, second, third = (1 - span["score"] for span in result["offending"])
    assert result["score"] == pytest.approx(1 - first * second * third)


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    rows = score_toxicity(
        make_documents(spark, EDGE_CASE_ROWS, clashing=True), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 and not row.offending for row in rows
    )
    assert {row.score for row in rows if not row.text} == {0}
    assert_passed_through(rows)


@pytest.mark.parametrize(
    "labels",
    [[], [(2, 1), (3, 1)], [(1, 0)]],
    ids=["none", "only empty texts", "only clean"],
)
def test_model_trained_on_uninformative_labels_flags_no_documents(spark, labels):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    degenerate_model = train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert all(
        0 <= row.score < 0.3 for row in score_toxicity(docs, degenerate_model).collect()
    )
    assert score_toxicity(docs.limit(0), degenerate_model).collect() == []


def test_training_sample_respects_document_and_byte_limits(spark):
    docs = make_documents(
        spark, [(0, "x" * 5000), *((doc_id, "x" * 84) for doc_id in range(1, 300))]
    )
    targets = docs.selectExpr("doc_id AS key", "1 AS target")
    assert (
        len(
            training_sample(docs, docs.doc_id, targets, max_docs=20, max_bytes=10**6)[0]
        )
        == 20
    )
    texts, _ = training_sample(
        docs, docs.doc_id, targets, max_docs=300, max_bytes=10_000
    )
    assert texts.to_pylist() == ["x" * 84] * 100


def test_predicts_held_out_labels_without_leakage(spark, large, tmp_path):
    labels = pq.read_table(f"{large}/labels.parquet").to_pandas().set_index("doc_id")
    held_out = labels.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    ).to_numpy(bool)
    labels.assign(toxic=labels.toxic ^ held_out).reset_index().astype(
        "int64"
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large}/documents.parquet")
    scores = (
        queries.toxicity_scores(spark, str(tmp_path))
        .drop("offending")
        .toPandas()
        .set_index("doc_id")
    )
    assert (scores.held_out[labels.index] == held_out).all()
    y_true = labels.toxic[held_out]
    y_pred = scores.predicted[labels.index[held_out]]
    true_positives = (y_true & y_pred).sum()
    assert true_positives / y_pred.sum() > 0.9 and true_positives / y_true.sum() > 0.85
