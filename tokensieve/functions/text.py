"""Tokenization, normalization and trigram extraction for token names and links."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collate,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    split,
    substring,
    transform,
    trim,
    when,
)

from tokensieve.rules import TrendRules


def lowercase(text: str | Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` uses the JVM locale, and Turkish maps "I" to a dotless i."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def leading_name_words(rules: TrendRules) -> Column:
    """Return the leading words of ``name``, lowercased and split on single spaces. Empty strings count as words."""
    return F.slice(split(lowercase("name"), " "), 1, rules.leading_words)


def distinct_words(text: str) -> Column:
    """Return the distinct lowercased words and pictographs in a text, or an empty array for null."""
    words = regexp_extract_all(
        lowercase(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+|\p{So}"), 0
    )
    return array_distinct(words)


def is_trend_candidate(word: Column, rules: TrendRules) -> Column:
    return (octet_length(word) >= rules.min_word_bytes) & ~word.isin(*rules.stop_words)


def canonical_name(text: str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return regexp_replace(trim(lowercase(text)), " {2,}", " ")


def canonical_link(link: str) -> Column:
    """Lowercase and trim a link, then strip the scheme, ``www.`` and trailing slashes. Return null if empty."""
    stripped = regexp_replace(lowercase(trim(link)), r"\A(https?://)?(www\.)?", "")
    return blank_to_null(rtrim(stripped, lit("/")))


def blank_to_null(text: str | Column) -> Column:
    return nullif(text, lit(""))


def trigrams(text: str) -> Column:
    """Return the distinct character trigrams of a text, or null if it has fewer than three code points."""
    ngrams = transform(
        sequence(lit(1), length(text) - 2), lambda start: substring(text, start, 3)
    )
    return when(length(text) >= 3, array_distinct(ngrams))


def dex_label() -> Column:
    return coalesce(col("dex_i").cast("string"), lit("unknown"))
