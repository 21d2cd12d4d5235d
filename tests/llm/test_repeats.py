import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    make_prose,
    read_texts,
)
from tokensieve.llm import queries
from tokensieve.llm.arrays import unpack_strings
from tokensieve.llm.prefix_free import PrefixFreeParse
from tokensieve.llm.repeats import find_stretches, remove_repeats

repetitive_texts = st.lists(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"\x00", b"\xff", b"abab" * 5, b"the same old phrase "]
        ),
        max_size=25,
    ).map(b"".join),
    min_size=1,
    max_size=5,
)


def sliding_windows(text: bytes, width: int) -> list[bytes]:
    return [text[start : start + width] for start in range(len(text) - width + 1)]


def brute_force_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        window for text in texts for window in sliding_windows(text, width)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, width)):
            if window_counts[window] > 1:
                mask[start : start + width] = b"x" * width
        remaining = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        results.append(
            (doc_id, [match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    repetitive_texts,
    st.sampled_from([1, 3, 12, 40, 1000]),
    st.integers(1, 4),
    st.sampled_from([2, 5, 50]),
)
def test_prefix_free_parse_sorts_suffixes_and_detects_repeats(
    texts, depth, trigger_bytes, mean_phrase_bytes
):
    parse = PrefixFreeParse(
        *unpack_strings(pa.array(texts)), depth, trigger_bytes, mean_phrase_bytes
    )
    suffixes = [
        text[start : start + depth] for text in texts for start in range(len(text))
    ]
    assert [
        suffixes[index] for index in parse.order(np.arange(len(suffixes)))
    ] == sorted(suffixes)
    window_starts = np.flatnonzero([len(suffix) == depth for suffix in suffixes])
    counts = Counter(suffixes)
    assert parse.repeated(window_starts).tolist() == [
        counts[suffixes[position]] > 1 for position in window_starts
    ]


@settings(deadline=None, max_examples=200, derandomize=True)
@given(repetitive_texts, st.sampled_from([(1, 1), (8, 1), (8, 6), (30, 22), (30, 30)]))
def test_find_stretches_covers_all_windows_with_consistent_anchors(texts, sizes):
    anchors = {}
    for text, stretches in zip(
        texts, find_stretches(pa.array(texts), *sizes, True).to_pylist(), strict=True
    ):
        stretch_windows = [
            sliding_windows(stretch["content"], sizes[0]) for stretch in stretches
        ]
        assert [
            window for windows in stretch_windows for window in windows
        ] == sliding_windows(text, sizes[0])
        for stretch, windows in zip(stretches, stretch_windows, strict=True):
            assert stretch["periodic"] or len(set(windows)) == len(windows)
            assert {
                anchors.setdefault(window, stretch["anchor"]) for window in windows
            } == {stretch["anchor"]}


@pytest.mark.parametrize(
    ("min_bytes", "group_bytes"), [(400, 1 << 20), (40, 600)], ids=["roomy", "crowded"]
)
def test_remove_repeats_handles_shared_passages_and_edge_cases(
    spark, monkeypatch, min_bytes, group_bytes
):
    monkeypatch.setattr("tokensieve.llm.repeats.MAX_PASSAGE_WINDOWS", 500)
    passage = make_prose(99, 8)
    rows = [
        (100 + i, make_prose(100 + i, 3) + passage + make_prose(200 + i, 3))
        for i in range(40)
    ]
    rows += [
        (200, f"{make_prose(30)}|{make_prose(30)}"),
        (201, "é" * 300),
        (202, "ab" * 199 + "a"),
        *EDGE_CASE_ROWS,
    ]
    for size in (min_bytes - 1, min_bytes):
        rows += [
            (300, f"{delimiter}{make_prose(size).replace('é', 'e')[:size]}{delimiter}")
            for delimiter in "<>"
        ]
    result_rows = remove_repeats(
        make_documents(spark, rows, clashing=True), min_bytes, group_bytes
    ).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, min_bytes))
    assert_passed_through(result_rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_repeated_passages_matches_brute_force(spark, small):
    expected = []
    for doc_id, spans, remaining in brute_force_remove_repeats(read_texts(small), 400):
        num_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(remaining) + num_removed,
                num_removed,
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, small).collect(), expected)
