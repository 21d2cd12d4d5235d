"""Filter out low-quality documents with a short-circuiting cascade of rules, using only built-in Spark expressions.

Evaluation stops at the first rule that rejects a document. Rules are profiled on a sample, and those with the most
rejections per second run first. The order affects only the cost, never the result.
"""

import time
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    count_if,
    length,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tokensieve.llm.measures import (
    SYMBOLS,
    let,
    nonblank_lines,
    count_matches,
    count_repeated_words,
    repeats,
    stutters,
    word_chars,
    split_words,
)
from tokensieve.llm.rows import text_or_empty, with_struct_fields
from tokensieve.sources.scratch import materialize, scratch_scope

SAMPLE_ROWS = 1000
# Spark job timings below this are noise.
MIN_SECONDS = 0.01

MIN_WORDS = 20
MAX_REPEATED_WORDS_PERCENT = 30
MAX_SYMBOL_SHARE = 0.02
MAX_STUTTER_SHARE = 0.3
MAX_CAPITAL_SHARE = 0.5
MIN_LETTER_SHARE = 0.4
MAX_REPEATED_LINE_SHARE = 0.3
MEAN_WORD_CHARS = (2, 15)

# A predicate over a non-null text and its words (split once for all rules) that is true if the text is rejected.
Rule = Callable[[Column, Column], Column]


def too_few_words(text: Column, words: Column) -> Column:
    return size(words) < MIN_WORDS


def repeated_passages(text: Column, words: Column) -> Column:
    return _is_too_repetitive(count_repeated_words(words), size(words).cast("long"))


def symbol_noise(text: Column, words: Column) -> Column:
    return count_matches(text, SYMBOLS) > MAX_SYMBOL_SHARE * length(text)


def shouting(text: Column, words: Column) -> Column:
    return count_matches(text, r"\p{Lu}") > MAX_CAPITAL_SHARE * length(text)


def few_letters(text: Column, words: Column) -> Column:
    return count_matches(text, r"[^\p{L}\p{M}]") > (1 - MIN_LETTER_SHARE) * length(text)


def repeated_lines(text: Column, words: Column) -> Column:
    """Check for excessive duplicate lines, weighted by length so that a few repeated headings have little effect."""
    min_unique = 1 - MAX_REPEATED_LINE_SHARE
    return let(
        nonblank_lines(text),
        lambda lines: word_chars(array_distinct(lines))
        < min_unique * word_chars(lines),
    )


def stuttering(text: Column, words: Column) -> Column:
    return stutters(words) > MAX_STUTTER_SHARE * size(words)


def odd_word_length(text: Column, words: Column) -> Column:
    return let(
        try_divide(word_chars(words), size(words)),
        lambda mean: ~mean.between(*MEAN_WORD_CHARS),
    )


BASE_RULES = {rule.__name__: rule for rule in (too_few_words, repeated_passages)}
STYLE_RULES = {
    rule.__name__: rule
    for rule in (
        symbol_noise,
        shouting,
        few_letters,
        repeated_lines,
        stuttering,
        odd_word_length,
    )
}


class Estimate(NamedTuple):
    """A rule's rejection rate and runtime in seconds, measured on the sample."""

    rule: str
    rejection: float
    seconds: float


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = BASE_RULES | STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Keep the rows that no rule rejects. Null and empty texts are rejected by ``too_few_words``."""
    return docs.where(
        ~_apply_to_text(_chain_rules(rules, plan_cascade(docs, rules, sample_rows)))
    )


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add quality counts, ``base_failed``, and ``kept``, which is true if ``drop_low_quality`` would keep the row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, all zero for null
    or empty text. They are computed for every row, so the base rules add no cost and run before the other ``rules``.
    """
    is_rejected = _chain_rules(rules, plan_cascade(docs, rules, sample_rows))

    def add_flags(text: Column, words: Column, counts: Column) -> Column:
        base_failed = (counts.n_words < MIN_WORDS) | _is_too_repetitive(
            counts.n_repeat_words, counts.n_words
        )
        passes_all = when(base_failed, False).otherwise(~is_rejected(text, words))
        return counts.withField("base_failed", base_failed).withField(
            "kept", passes_all
        )

    def compute_metrics(text: Column, words: Column) -> Column:
        counts = struct(
            size(words).cast("long").alias("n_words"),
            word_chars(words).alias("word_chars"),
            count_matches(text, SYMBOLS).alias("n_symbols"),
            repeats(nonblank_lines(text)).alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
        )
        return let(counts, partial(add_flags, text, words))

    return with_struct_fields(docs, _apply_to_text(compute_metrics))


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = SAMPLE_ROWS
) -> list[Estimate]:
    """Profile each rule on about ``sample_rows`` random rows and sort by descending rejection rate per second."""
    texts = docs.select(text_or_empty().alias("text"))
    with scratch_scope():
        sample = materialize(
            texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
        )
        baseline = min(
            _profile_rule(sample, "", lambda text, words: size(words) == 0).seconds
            for _ in range(2)
        )
        trials = [_profile_rule(sample, name, rule) for name, rule in rules.items()]
    estimates = [
        trial._replace(seconds=max(trial.seconds - baseline, MIN_SECONDS))
        for trial in trials
    ]
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection / estimate.seconds
    )


def _profile_rule(sample: DataFrame, name: str, rule: Rule) -> Estimate:
    counts = sample.coalesce(1).agg(count_if(_apply_to_text(rule)), count("*"))
    start_time = time.perf_counter()
    [(n_rejected, n_rows)] = counts.collect()
    # Smooth with a pseudo-count of 0.5 so that rules which reject nothing in the sample are still ordered by cost.
    return Estimate(
        name, (n_rejected + 0.5) / (n_rows + 1), time.perf_counter() - start_time
    )


def _chain_rules(rules: Mapping[str, Rule], plan: list[Estimate]) -> Rule:
    """Combine the rules into one CASE expression, which Spark evaluates in order until a branch matches."""

    def is_rejected(text: Column, words: Column) -> Column:
        cascade = when(lit(False), False)
        for estimate in plan:
            cascade = cascade.when(rules[estimate.rule](text, words), True)
        return cascade.otherwise(False)

    return is_rejected


def _apply_to_text(function: Callable[[Column, Column], Column]) -> Column:
    return let(split_words(text_or_empty()), partial(function, text_or_empty()))


def _is_too_repetitive(repeated_words: Column, words: Column) -> Column:
    return 100 * repeated_words > MAX_REPEATED_WORDS_PERCENT * words
