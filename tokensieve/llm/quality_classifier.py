"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristic labelling functions vote on every document. Expectation-maximization uses their agreement to
estimate each one's accuracy and the probability that a document is good. These soft labels train a linear model on
hashed features, which needs only one cheap pass over a text and also scores documents on which every labeller abstains.
"""

import string
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    exp,
    get,
    length,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tokensieve.llm import arrays, linear
from tokensieve.llm.linear import Features, sigmoid
from tokensieve.llm.measures import (
    SYMBOLS,
    let,
    nonblank_lines,
    count_matches,
    repeats,
    stutters,
    word_chars,
    split_words,
)
from tokensieve.llm.rows import document_key, text_or_empty
from tokensieve.llm.workers import prepare_workers
from tokensieve.sources.scratch import materialize, scratch_scope

GOOD, BAD, ABSTAIN = 1, -1, 0
# Vote patterns are counted in Spark and collected to the driver for fitting; there can be up to 3 ** labellers of them.
MAX_LABELLERS = 12
# Assume labellers are better than chance, which makes the good and bad classes identifiable. This prior is weighted as
# PRIOR_VOTES pseudo-counts.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
SAMPLE_DOCS = 5000
SAMPLE_BYTES = 8 << 20
STEPS = 80
L2_PENALTY = 0.001
FEATURES_PER_WORD = 3

_IN_WORD = bytes(not bytes([byte]).isspace() for byte in range(256))
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# A labelling function: maps the struct returned by ``text_profile`` to a vote.
Labeller = Callable[[Column], Column]


def text_profile(text: Column) -> Column:
    """Compute the statistics used by the labellers: the ``words`` count, and other counts per word or per line."""

    def compute_stats(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, index: concat_ws(" ", get(words, index - 1), word)
        )
        counts = {
            "chars": word_chars(words),
            "short_words": size(
                F.filter(words, lambda word: length(word).between(2, 3))
            ),
            "symbols": count_matches(text, SYMBOLS),
            "capitals": count_matches(text, r"\p{Lu}"),
            "sentences": count_matches(text, r"[.!?]\s\p{Lu}"),
            "stutters": stutters(words),
            "repeated_pairs": repeats(bigrams),
        }
        ratios = (
            try_divide(count, size(words)).alias(name) for name, count in counts.items()
        )
        duplicate_line_ratio = let(
            nonblank_lines(text), lambda lines: try_divide(repeats(lines), size(lines))
        )
        return struct(
            size(words).alias("words"),
            duplicate_line_ratio.alias("repeated_lines"),
            *ratios,
        )

    return let(split_words(text), compute_stats)


def vote(bad: Column | bool = False, good: Column | bool = False) -> Column:
    return when(lit(bad), BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


def _reads_like_prose(stats: Column) -> Column:
    return (
        stats.sentences.between(0.02, 0.2)
        & stats.short_words.between(0.15, 0.6)
        & (stats.repeated_pairs < 0.3)
    )


def _is_plain_text(stats: Column) -> Column:
    return (stats.symbols < 0.02) & (stats.capitals < 0.5) & (stats.stutters < 0.05)


LABELLERS: dict[str, Labeller] = {
    "symbols": lambda stats: vote(bad=stats.symbols > 0.1),
    "capitals": lambda stats: vote(bad=stats.capitals > 0.4 * stats.chars),
    "stutter": lambda stats: vote(bad=stats.stutters > 0.2),
    "repeated_lines": lambda stats: vote(bad=stats.repeated_lines > 0.5),
    "variety": lambda stats: vote(
        bad=stats.repeated_pairs > 0.4,
        good=(stats.repeated_pairs < 0.1) & _is_plain_text(stats),
    ),
    "word_length": lambda stats: vote(
        bad=(stats.words >= 20) & ~stats.chars.between(3.5, 7.5),
        good=stats.chars.between(4.5, 6.5) & _is_plain_text(stats),
    ),
    "function_words": lambda stats: vote(
        bad=(stats.words >= 20) & (stats.short_words < 0.08)
    ),
    "prose": lambda stats: vote(
        bad=(stats.words >= 50) & (stats.sentences < 0.01),
        good=_reads_like_prose(stats),
    ),
}


class LabelModel(NamedTuple):
    """The prior probability that a document is good, and each labeller's accuracy when it does not abstain."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        evidence = (
            votes[index] * float(weight)
            for index, weight in enumerate(_log_odds(self.accuracies))
        )
        return 1 / (1 + exp(-sum(evidence, lit(float(_log_odds(self.prior))))))


class QualityModel(NamedTuple):
    """A linear scorer over the mean of a text's hashed features, and the label model used to train it."""

    weights: np.ndarray
    bias: float
    labels: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = text_features(texts)
        logits = (
            features.sums(self.weights) * _length_normalization(features) + self.bias
        )
        return np.where(np.diff(features.offsets) > 0, sigmoid(logits), 0.0)


def train_quality(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit the label model on the votes for all documents, then train the scorer on a sample of its posteriors.

    The sample has at most ``sample_docs`` distinct documents and ``sample_bytes`` of text. Texts with no words are
    excluded. Empty input yields the prior accuracies and a scorer that predicts 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be 1 to {MAX_LABELLERS} labellers")

    def apply_labellers(stats: Column) -> Column:
        return when(
            stats.words > 0,
            array(*(labeller(stats) for labeller in labellers.values())),
        )

    votes = let(text_profile(text_or_empty()), apply_labellers)
    with scratch_scope():
        doc_votes = materialize(
            docs.select(document_key().alias("key"), votes.alias("votes"))
        ).dropna(subset="votes")
        patterns = doc_votes.groupBy("votes").count().orderBy("votes").collect()
        counts = np.array([row["count"] for row in patterns])
        label_model = fit_label_model(
            np.array([row.votes for row in patterns]).reshape(-1, len(labellers)),
            counts,
        )
        targets = doc_votes.select(
            "key", label_model.posterior(col("votes")).alias("target")
        ).distinct()
        sample = linear.training_sample(
            docs, document_key(), targets, sample_docs, sample_bytes
        )
    return QualityModel(*fit_scorer(*sample), label_model)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is good. Null texts and texts with no words score 0."""
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.scores(chunk)
                    for chunk in linear.iter_text_chunks(texts)
                ]
            )
        )

    return docs.withColumn("score", score_udf(text_or_empty()))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit the label model to vote pattern counts by expectation-maximization, assuming independent labeller errors."""
    prior = 0.5
    accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
    for _ in range(iterations):
        p_good = sigmoid(_log_odds(prior) + patterns @ _log_odds(accuracies))
        expected_correct = (counts * p_good) @ (patterns == GOOD) + (
            counts * (1 - p_good)
        ) @ (patterns == BAD)
        accuracies = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (patterns != ABSTAIN) + PRIOR_VOTES
        )
        prior = float((counts @ p_good + 1) / (counts.sum() + 2))
    return LabelModel(prior, accuracies)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_scorer(texts: pa.Array, posteriors: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and bias."""
    features = Features.stack(map(text_features, linear.iter_text_chunks(texts)))
    return linear.fit_weights(
        features,
        lambda logits: sigmoid(logits) - posteriors,
        0.0,
        STEPS,
        L2_PENALTY,
        _length_normalization(features),
    )


def _length_normalization(features: Features) -> np.ndarray:
    return FEATURES_PER_WORD / np.maximum(np.diff(features.offsets), 1)


def text_features(texts: pa.Array) -> Features:
    """Extract three hashed features per word: the word, its shape (such as ``Aaaa.``), and a repeated-bigram flag."""
    content, offsets = arrays.unpack_strings(texts)
    starts, ends = linear.find_byte_runs(arrays.byte_mask(content, _IN_WORD), offsets)
    word_hashes = arrays.RollingHash(content).between(starts, ends)
    word_offsets = starts.searchsorted(offsets)
    shapes = arrays.RollingHash(
        np.frombuffer(content.tobytes().translate(_SHAPES), np.uint8)
    ).between(starts, ends)

    doc_idx = arrays.parent_indices(word_offsets)
    bigrams = arrays.mix_hash_bits(
        word_hashes + 3 * np.roll(word_hashes, 1) * ~arrays.changes(doc_idx)
    )
    keys, order = arrays.sort_with_order(doc_idx << 32 | (bigrams >> 32).view(np.int64))
    repeat_flags = np.empty(len(word_hashes), np.uint64)
    repeat_flags[order] = arrays.mix_hash_bits(arrays.changes(keys) + np.uint64(1))
    return Features.hashed(
        np.column_stack([word_hashes, ~shapes, repeat_flags]).ravel(),
        FEATURES_PER_WORD * word_offsets,
    )
