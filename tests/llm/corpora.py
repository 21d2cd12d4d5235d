"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_rows
from tokensieve.definitions import definition

COLUMNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = "row key id number leaf draw rate record unique content pieces repeat origin target a.b".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]
_SHORT_WORDS = "the of and to in it".split()


def make_sentence(rng: random.Random, num_words: int = 12) -> str:
    def make_word() -> str:
        return (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return " ".join(make_word() for _ in range(num_words)).capitalize() + "."


def make_prose(seed: int, num_sentences: int = 10) -> str:
    rng = random.Random(seed)
    return "".join(
        make_sentence(rng) + rng.choice("   \n") for _ in range(num_sentences)
    ).strip()


# Null, empty, blank, very long and unusual texts, plus null IDs, duplicate IDs and duplicate rows.
EDGE_CASE_ROWS = [
    (1, make_prose(1)),
    (2, None),
    (3, ""),
    (4, " \n\t\r\x0b\x0c"),
    (5, "one"),
    (6, "Two WORDS"),
    (7, make_prose(7, 1500)),
    (8, make_prose(8)),
    (8, make_prose(8)),
    (9, make_prose(9)),
    (9, make_prose(10)),
    (None, make_prose(11)),
    (None, None),
    (-4, "İstanbul ΣΊΣΥΦΟΣ é 中文 \U0001f600 no break \x00 <|endoftext|> it's " * 12),
    (12, "a" * 3000),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else None,
            "n_chars": len(text or ""),
        }
        for doc_id, text, *source in rows
    ]
    table = pa.Table.from_pylist(records, COLUMNS)
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def assert_passed_through(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_matches_sql(
    df: DataFrame, query_name: str, directory: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{directory}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(definition(query_name))
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def read_texts(directory: str) -> list[tuple[int, str]]:
    return (
        duckdb.read_parquet(f"{directory}/documents.parquet")
        .select("doc_id, text")
        .order("doc_id")
        .fetchall()
    )
