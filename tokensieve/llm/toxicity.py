"""Toxicity classification with multiple-instance learning.

Labels are document-level: a document is toxic if any of its sentences is. A logistic model predicts a probability per
sentence, and noisy-OR pooling combines these into the document probability. Training on the pooled probability lets
the model identify toxic sentences without sentence-level labels.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tokensieve.llm import arrays, linear
from tokensieve.llm.linear import Features, sigmoid
from tokensieve.llm.rows import text_or_empty, with_struct_fields
from tokensieve.llm.workers import prepare_workers

SAMPLE_DOCS = 15_000
SAMPLE_BYTES = 32 << 20
SENTENCE_THRESHOLD = 0.3
# Byte prefixes approximate word stems, so learned weights generalize across inflected forms.
STEM_BYTES = (4, 6)
MIN_LOG_LIKELIHOOD_RATIO = 7.0
MAX_TERM_COUNT_PER_DOC = 3
TRAINING_STEPS = 150
REGULARIZATION_STRENGTH = 0.02

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_IS_SENTENCE_END_BYTE = bytes(chr(byte) in ".!?" for byte in range(256))
_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: int, end: int, score: double>>>"


class ToxicityModel(NamedTuple):
    """Sentence-level logistic model over hashed word and stem features."""

    weights: np.ndarray
    bias: float

    def assess(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        sentences, doc_offsets = split_sentences(texts)
        logits = (
            Features.stack(
                map(sentence_features, linear.iter_text_chunks(sentences))
            ).sums(self.weights)
            + self.bias
        )
        probs = sigmoid(logits)
        char_offsets = arrays.lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        flagged = np.flatnonzero(probs >= threshold)
        doc_starts = char_offsets[
            doc_offsets[arrays.parent_indices(doc_offsets)[flagged]]
        ]
        start, end = (
            (char_offsets[flagged + step] - doc_starts).astype(np.int32)
            for step in (0, 1)
        )
        spans = arrays.pack_records(start=start, end=end, score=probs[flagged])
        return arrays.pack_records(
            score=-np.expm1(-_document_hazards(logits, doc_offsets)),
            offending=arrays.pack_lists(spans, flagged.searchsorted(doc_offsets)),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id, toxic``), using at most ``sample_docs`` documents and ``sample_bytes`` of text.

    Null labels are ignored, and duplicate labels for an id resolve to the maximum. With no labels, all scores stay
    near 0.
    """
    targets = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        col("doc_id").alias("key")
    )
    targets = targets.agg(F.max("toxic").alias("target"))
    return fit_noisy_or(
        *linear.training_sample(docs, col("doc_id"), targets, sample_docs, sample_bytes)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = SENTENCE_THRESHOLD
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``offending`` (the sentences scoring at least ``threshold``).

    Each flagged sentence has ``start`` and ``end`` offsets in code points and its own ``score``. Only the text column
    is read; null or empty text has no sentences and scores 0.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_RESULT_SCHEMA)
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.assess(chunk, threshold)
                for chunk in linear.iter_text_chunks(texts)
            ]
        )

    return with_struct_fields(docs, toxicity(text_or_empty()))


def fit_noisy_or(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit the noisy-OR model by maximizing the likelihood of the document labels."""
    sentences, doc_offsets = split_sentences(texts)
    feature_mask = _informative_feature_mask(texts, labels)
    features = Features.stack(
        sentence_features(chunk).only(feature_mask)
        for chunk in linear.iter_text_chunks(sentences)
    )

    def loss_gradient(logits: np.ndarray) -> np.ndarray:
        hazards = np.clip(_document_hazards(logits, doc_offsets), 1e-12, 50)
        return np.repeat(
            1 - labels - labels / np.expm1(hazards), np.diff(doc_offsets)
        ) * sigmoid(logits)

    # Initialize the bias assuming one toxic sentence per toxic document.
    initial_bias = np.log(
        (labels[np.diff(doc_offsets) > 0].sum() + 1e-9) / (len(sentences) + 1)
    )
    return ToxicityModel(
        *linear.fit_weights(
            features,
            loss_gradient,
            initial_bias,
            TRAINING_STEPS,
            REGULARIZATION_STRENGTH,
        )
    )


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences and each text's offsets into them, splitting at newlines and at spaces after ``.!?``."""
    content, offsets = arrays.unpack_strings(texts)
    is_boundary = np.append(False, content == ord("\n"))
    is_boundary[2:] |= arrays.byte_mask(content, _IS_SENTENCE_END_BYTE)[:-1] & (
        content[1:] == ord(" ")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.pack_strings(content, boundaries).view(
        pa.large_string()
    ), boundaries.searchsorted(offsets)


def sentence_features(sentences: pa.Array) -> Features:
    content, offsets = arrays.unpack_strings(pc.utf8_lower(sentences))
    starts, ends = linear.find_byte_runs(
        arrays.byte_mask(content, _IS_WORD_BYTE), offsets
    )
    rolling_hash = arrays.RollingHash(content)
    stem_hashes = (
        ~rolling_hash.between(starts, np.minimum(starts + width, ends))
        for width in STEM_BYTES
    )
    hashes = np.column_stack([rolling_hash.between(starts, ends), *stem_hashes])
    return Features.hashed(
        hashes.ravel(), hashes.shape[1] * starts.searchsorted(offsets)
    )


def _document_hazards(logits: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    """Return each document's negative log probability of containing no toxic sentence."""
    return np.bincount(
        arrays.parent_indices(doc_offsets),
        np.logaddexp(0, logits),
        len(doc_offsets) - 1,
    ).astype(float)


def _informative_feature_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Select the hash buckets overrepresented in toxic documents, using a binomial log-likelihood ratio test.

    Without feature selection, the model would overfit to the rarest words in each toxic document.
    """
    pos_counts, neg_counts = (
        _count_hashed_features(texts.filter(mask)) + 1e-9
        for mask in (labels > 0, labels <= 0)
    )
    pos_rate = pos_counts / (pos_counts + neg_counts)
    base_rate = pos_counts.sum() / (pos_counts + neg_counts).sum()
    llr = pos_counts * np.log(pos_rate / base_rate) + neg_counts * np.log(
        (1 - pos_rate) / (1 - base_rate)
    )
    return (pos_rate > base_rate) & (llr >= MIN_LOG_LIKELIHOOD_RATIO)


def _count_hashed_features(texts: pa.Array) -> np.ndarray:
    """Count occurrences per hash bucket, capped per document so one document cannot make a feature significant."""
    counts = np.zeros(1 << linear.HASH_BITS)
    for chunk in linear.iter_text_chunks(texts):
        features = sentence_features(chunk)
        keys, term_counts = np.unique(
            arrays.parent_indices(features.offsets) * len(counts) + features.slots,
            return_counts=True,
        )
        np.add.at(
            counts,
            keys % len(counts),
            np.minimum(term_counts, MAX_TERM_COUNT_PER_DOC, dtype=float),
        )
    return counts
