"""Counts that describe a text, as built-in expressions on a string column without nulls.

A word is a run of characters other than ASCII white space.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

_LOW_BITS = 2**31 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once. Named inside a lambda, it would be computed for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def nonblank_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def word_chars(words: Column) -> Column:
    return length(concat_ws("", words)).cast("long")


def count_matches(text: Column, pattern: str) -> Column:
    return size(regexp_extract_all(text, lit(pattern), 0)).cast("long")


def repeats(values: Column) -> Column:
    """How many elements of an array equal an earlier one."""
    return let(values, lambda bound: size(bound) - size(array_distinct(bound))).cast(
        "long"
    )


def stutters(words: Column) -> Column:
    """How many words equal the word just before them."""
    return let(
        words,
        lambda bound: size(
            F.filter(bound, lambda word, index: word == get(bound, index - 1))
        ),
    )


def ngram_hashes(words: Column, width: int) -> Column:
    """A hash of every run of ``width`` words, built by doubling."""

    def widened(hashes: Column, step: int) -> Column:
        heads, tails = (
            F.slice(hashes, start, greatest(size(hashes) - step, lit(0)))
            for start in (1, step + 1)
        )
        return zip_with(
            heads, tails, lambda head, tail: shiftleft(head, step).bitwiseXOR(tail)
        )

    hashes, covered = transform(words, lambda word: xxhash64(word)), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes, covered = let(hashes, partial(widened, step=step)), covered + step
    return hashes


def count_repeated_words(words: Column, width: int = REPEAT_WINDOW_WORDS) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once, its first time included.

    Hashes clear most texts at once and most windows of the others. Those that are left are compared as text.
    """

    def count(bound: Column, hashes: Column) -> Column:
        def spelt_out(packed: Column) -> Column:
            start = packed.bitwiseAND(_LOW_BITS).cast("int")
            return struct(
                concat_ws(" ", F.slice(bound, start + 1, width)).alias("words"),
                start.alias("start"),
            )

        packed = transform(
            hashes, lambda each, start: each.bitwiseAND(~_LOW_BITS).bitwiseOR(start)
        )
        suspects = _find_duplicates(packed, lambda each: each.bitwiseAND(~_LOW_BITS))
        starts = sort_array(
            _find_duplicates(
                transform(suspects, spelt_out), lambda window: window["words"]
            )["start"]
        )
        return when(repeats(hashes) > 0, let(starts, covered)).otherwise(0)

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(width)),
        )
        return aggregate(added, lit(0), lambda total, each: total + each)

    return let(
        words, lambda bound: let(ngram_hashes(bound, width), partial(count, bound))
    ).cast("long")


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The elements that share their ``key`` with another. The key must lead their sort order."""

    def with_twin(ordered: Column) -> Column:
        def has_twin(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(ordered, index - 1)), key(get(ordered, index + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(values), with_twin)
