import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    make_prose,
    read_texts,
)
from tokensieve.llm import queries
from tokensieve.llm.bit_slices import find_close_pairs
from tokensieve.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tokensieve.session import setting


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple], radius: int = 2) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius and labels[
            i
        ] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    id_labels = sorted(
        (
            (doc_id, label)
            for (doc_id, _), label in zip(rows, labels)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_ids = {label: doc_id for doc_id, label in id_labels}
    return [
        (doc_id, value, min_ids.get(label))
        for (doc_id, _), value, label in zip(rows, fingerprints, labels, strict=True)
    ]


def to_unsigned_fingerprints(rows: list) -> list[tuple]:
    return [(doc_id, value % 2**64, component) for doc_id, value, component in rows]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_find_close_pairs_matches_brute_force(radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(400)
    ]
    values = [rng.choice(centres) ^ mask for mask in flip_masks]
    offsets = [0, 1, 1, 64, 128, 131, 400]
    expected = {
        (j, i)
        for bucket in pairwise(offsets)
        for i, j in combinations(range(*bucket), 2)
        if (values[i] ^ values[j]).bit_count() <= radius
    }
    result = find_close_pairs(np.array(values, np.uint64), np.array(offsets), radius)
    assert sorted(zip(*result, strict=True)) == sorted(expected)


def test_splitting_oversized_buckets_preserves_groups(spark):
    rng = random.Random(0)
    words = make_prose(0, 25).split()

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(words)), num_edits)
        return " ".join(
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        )

    rows = [(100 + i, make_variant(i % 5)) for i in range(200)] + EDGE_CASE_ROWS
    expected = reference_groups(rows)
    assert 20 < sum(component == 100 for _, _, component in expected) < 200
    assert_same_rows(
        to_unsigned_fingerprints(
            near_duplicate_groups(
                make_documents(spark, rows), bucket_limit=24
            ).collect()
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, make_prose(1).upper().replace("É", "é")),
        (0, make_prose(9)),
        (None, make_prose(8)),
    ]
    deduped = drop_near_duplicates(make_documents(spark, rows, clashing=True)).collect()
    assert_same_rows(
        [(row.doc_id,) for row in deduped],
        [(doc_id,) for doc_id in (-4, 0, 1, 2, 5, 6, 7, 8, 9, 12, None)],
    )
    assert next(row.text for row in deduped if row.doc_id == 9) == make_prose(10)
    assert_passed_through(deduped)


def test_drop_near_duplicates_shuffles_documents_once(spark, small, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        drop_near_duplicates(
            queries.read_corpus_table(spark, small, "documents")
        ).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_matches_brute_force(spark, small):
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in reference_groups(read_texts(small))
    ]
    assert_same_rows(queries.simhash_groups(spark, small).collect(), expected)
