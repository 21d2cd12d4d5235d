import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, read_texts
from tokensieve.llm import queries
from tokensieve.llm.repair import compress
from tokensieve.llm.token_shards import read_documents, read_range, write_token_shards

phrases = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=6), st.integers(1, 30)
)
sequences = st.lists(phrases, max_size=8).map(
    lambda runs: [token for ids, count in runs for token in ids * count]
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))


@settings(deadline=None, max_examples=200, derandomize=True)
@given(sequences, st.integers(2, 4), st.data())
def test_grammar_round_trips_any_range(ids, min_uses, data):
    grammar = compress(np.array(ids, np.int32), min_uses)
    assert grammar.extract(0, len(grammar)).tolist() == ids
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_more_frequent_overlapping_pair():
    grammar = compress(np.array([1, 2, 3, 4, 1, 2, 3, 5, 2, 3]), min_uses=2)
    assert grammar.rules.tolist() == [[2, 3], [1, 6]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [7, 4, 7, 5, 6]


def test_compress_shrinks_repetitive_input_and_leaves_no_frequent_pairs():
    rng = np.random.default_rng(0)
    grammar = compress(np.tile(rng.integers(0, 50_000, 500), 64))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 1100
    assert len(compress(np.zeros(2**16, int)).rules) == 14
    assert (
        max(Counter(pairwise(compress(rng.zipf(1.5, 50_000) % 1000).sequence)).values())
        <= 6
    )


def test_edge_case_rows_are_written_in_order_and_support_random_access(
    spark, tokenizer, output
):
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    docs = make_documents(spark, EDGE_CASE_ROWS, clashing=True)
    write_token_shards(docs, output, path, end_id=2, shard_tokens=300)
    rows = read_documents(spark, output).orderBy("start").collect()
    doc_tokens = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert [row.doc_id for row in rows] == [
        -4,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        9,
        9,
        12,
        None,
        None,
    ]
    offsets = accumulate(map(len, doc_tokens), initial=0)
    assert [(row.start, row.start + row.n_tokens) for row in rows] == list(
        pairwise(offsets)
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        zip((row.doc_id for row in rows), doc_tokens, strict=True), expected
    )

    all_tokens = [token for ids in doc_tokens for token in ids]
    for start, stop in [
        (5, 6),
        (100, 4000),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (7, 7),
    ]:
        chunks = read_range(spark, output, start, stop).collect()
        assert [token for chunk in sorted(chunks) for token in chunk.ids] == all_tokens[
            start:stop
        ]
    with pytest.raises(AnalysisException):
        write_token_shards(docs, output, path, end_id=2)


def test_empty_input_round_trips(spark, output):
    write_token_shards(
        make_documents(spark, []),
        output,
        queries.tokenizer_path(queries.BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_documents(spark, output).collect() == []


def test_token_file_index_matches_reference_tokenizer(spark, tokenizer, medium):
    expected, start = [], 0
    for doc_id, text in read_texts(medium):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, medium).collect(), expected)


def test_directory_name_is_not_treated_as_glob(spark, tmp_path):
    shard_dir = str(tmp_path / "tokens[1]")
    write_token_shards(
        make_documents(spark, [(1, None)]),
        shard_dir,
        queries.tokenizer_path(queries.BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_documents(spark, shard_dir).select(
        "doc_id", "start", "n_tokens"
    ).collect() == [(1, 0, 1)]
    assert read_range(spark, shard_dir, 0, 1).collect() == [(0, [2])]
