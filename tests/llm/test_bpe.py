from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    make_prose,
    read_texts,
)
from tokensieve.llm import queries
from tokensieve.llm.bpe import Codec, Piece, concatenate
from tokensieve.llm.word_cache import CachedTokenizer

NAMES = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　.,!#'-<=_1aAİΣß中\U0001f600̸̖́가",
    *[
        "'s",
        "'ll",
        "the",
        " the",
        "ing",
        "é",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "text|>",
    ],
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)
long_texts = st.lists(
    st.tuples(texts.map(lambda text: text[:15]), st.integers(1, 90)),
    min_size=1,
    max_size=8,
).map(lambda runs: "".join(text * count for text, count in runs))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_path(name))


@cache
def forgetful(name: str) -> CachedTokenizer:
    return CachedTokenizer(
        Path(queries.tokenizer_path(name)).read_text(), cache_bytes=2000
    )


def expected_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(name: str, text: str, size: int, encode=None) -> list[int]:
    chunks = [text[start : start + size] for start in range(0, len(text), size)] or [""]
    encoded_chunks = [
        Piece(chunk, np.array(expected_ids(name, chunk), np.int32)) for chunk in chunks
    ]
    return concatenate(
        encoded_chunks, encode or forgetful(name).encode_one
    ).ids.tolist()


@pytest.mark.parametrize("name", NAMES)
@settings(deadline=None, max_examples=200, derandomize=True)
@given(batch=st.lists(texts | st.none(), max_size=6))
def test_cached_tokenizer_matches_reference(name, batch):
    ids = forgetful(name).encode(pa.array(batch, pa.string()))
    assert ids.to_pylist() == [expected_ids(name, text) for text in batch]
    assert forgetful(name).decode(ids).to_pylist() == library(name).decode_batch(
        ids.to_pylist(), False
    )


@pytest.mark.parametrize("name", NAMES)
@settings(deadline=None, max_examples=60, derandomize=True)
@given(text=long_texts, size=st.integers(40, 900))
def test_chunked_encoding_matches_full_text_encoding(name, text, size):
    assert encode_in_chunks(name, text, size) == expected_ids(name, text)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize(
    "text",
    [
        "a" * 4001,
        "x" + " " * 3000 + "y",
        "word " * 60 + "a" + "̖" * 1500 + "́ end",
        "'s" * 1500,
    ],
    ids=["one letter", "white space", "distant accent", "contractions"],
)
def test_reencoding_window_expands_over_runs_spanning_chunks(name, text):
    assert encode_in_chunks(name, text, 1001) == expected_ids(name, text)


def test_concatenate_reencodes_small_fraction_of_text_without_spaces():
    name = NAMES[0]
    text = "".join(filter(str.isalpha, make_prose(3, 400)))
    reencoded = []
    ids = encode_in_chunks(
        name,
        text,
        8000,
        lambda window: reencoded.append(window) or expected_ids(name, window),
    )
    assert ids == expected_ids(name, text)
    assert len("".join(reencoded)) < len(text) / 5


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "t": 2, "e ": 3}, [("e", " ")]))
    assert CachedTokenizer(tokenizer.to_str()).encode(
        pa.array(["te te"])
    ).to_pylist() == [[2, 3, 2, 0]]


@pytest.mark.parametrize("name", NAMES)
def test_codec_matches_reference_on_edge_cases(spark, name):
    codec = Codec(spark, queries.tokenizer_path(name))
    rows = codec.decode(
        codec.encode(
            make_documents(spark, EDGE_CASE_ROWS, clashing=True), leaf_chars=300
        )
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS)
    assert_passed_through(rows)
    for row in rows:
        assert row.ids == expected_ids(name, row.text)
        assert row.decoded == library(name).decode(row.ids, skip_special_tokens=False)


def test_decode_skips_null_and_unknown_ids(spark):
    codec = Codec(spark, queries.tokenizer_path(NAMES[0]))
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([320, 10**6, None, -1, 320],)], "ids array<int>"
    )
    assert [row.decoded for row in codec.decode(ids_df).collect()] == [
        "",
        "",
        "a</w> a</w>",
    ]
    assert codec.decode(codec.encode(make_documents(spark, []))).collect() == []


def test_round_trip_report_matches_reference_digests(spark, small):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected_ids(NAMES[0], text)
        decoded = library(NAMES[0]).decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, small).collect(),
        [build_expected_row(*row) for row in read_texts(small)],
    )
