"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator filters out false positives, and context words raise or lower
each span's confidence score. Spans that score at or above the threshold are reported.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tokensieve.llm import validators
from tokensieve.llm.rows import text_or_empty
from tokensieve.llm.workers import prepare_workers

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

# Context words suggesting that a number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part serial sku tracking version".split()
)

_WORD = regex.compile(r"\p{L}+")
# Prefilter: every span lies within one line and contains one of these characters, so other lines can be skipped.
_CANDIDATE_PATTERN = regex.compile(r"[0-9@:][^\n]*")


class Span(NamedTuple):
    """A PII match covering code points ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII. Spans must lie within one line and contain a digit, an at sign or a colon.

    Matches are leftmost and non-overlapping, and any that fail ``validate`` are dropped without a retry.
    ``score`` is the base confidence of a validated span, and ``cues`` lists the context words that raise it.
    """

    kind: str
    pattern: regex.Pattern
    score: float
    cues: str
    validate: Callable[[str], bool] = bool

    def spans(self, text: str, start: int, end: int) -> Iterator[Span]:
        for match in self.pattern.finditer(text, start, end):
            if self.validate(match[0]):
                yield Span(
                    self.kind,
                    *match.span(),
                    self._score_in_context(text, *match.span()),
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD.findall(context.lower()))
        bonus = 0 if words.isdisjoint(self.cues.split()) else CONTEXT_BONUS
        penalty = 0 if words.isdisjoint(NON_PII_CONTEXT_WORDS) else CONTEXT_PENALTY
        return round(min(self.score + bonus - penalty, 1.0), 6)


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip ipv login server"

# These recognizers meet the default threshold even with the context penalty. Their lookbehinds do not affect the
# matches; they stop the regex engine from retrying at every character of a long run.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        0.85,
        "contact correo courriel email mail mailto",
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        0.7,
        _IP_CONTEXT_WORDS,
        validators.is_ipv4,
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        0.8,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        validators.is_card_number,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        0.7,
        _PHONE_CONTEXT_WORDS,
        validators.is_phone_number,
    ),
)

# Recognizers with a base score below the threshold only report spans near one of their context words.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b"
        ),
        0.8,
        "account bank compte cuenta iban konto transfer",
        validators.is_iban,
    ),
    Recognizer(
        "ipv6",
        regex.compile(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
        ),
        0.6,
        _IP_CONTEXT_WORDS,
        validators.is_ipv6,
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        0.4,
        "security social ssn taxpayer",
        validators.is_social_security_number,
    ),
    Recognizer(
        "bank_routing",
        regex.compile(r"\b[0-9]{9}\b"),
        0.25,
        "aba routing rtn",
        validators.is_routing_number,
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` sorted by start offset, then by recognizer order.

    Spans of different kinds may overlap. Null or empty text produces an empty array.
    """

    @arrow_udf(from_arrow_type(_SPANS))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text, recognizers, threshold) for text in texts.to_pylist()],
            _SPANS,
        )

    prepare_workers(docs.sparkSession)
    return docs.withColumn("spans", find_spans_udf(text_or_empty()))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Null text stays null.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        redacted = [
            text and redact(text, find_spans(text, recognizers, threshold))
            for text in texts.to_pylist()
        ]
        return pa.array(redacted, pa.string())

    prepare_workers(docs.sparkSession)
    return docs.withColumn("text", redact_udf("text"))


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> list[Span]:
    lines = [
        (text.rfind("\n", 0, match.start()) + 1, match.end())
        for match in _CANDIDATE_PATTERN.finditer(text)
    ]
    spans = (
        span
        for recognizer in recognizers
        for line in lines
        for span in recognizer.spans(text, *line)
    )
    return sorted(
        (span for span in spans if span.score >= threshold), key=lambda span: span.start
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
