import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    assert_true,
    col,
    length,
    lit,
    sequence,
    when,
)

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_passed_through,
    make_documents,
    make_prose,
)
from tokensieve.llm import quality_rules, queries
from tokensieve.llm.measures import split_words
from tokensieve.llm.quality_rules import (
    Estimate,
    assess_quality,
    drop_low_quality,
    plan_cascade,
)

# Each text is built to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(make_prose(1).split()[:19]),
    "repeated_passages": " ".join([make_prose(2, 1)] * 3),
    "symbol_noise": make_prose(3).replace(" ", " | "),
    "shouting": make_prose(4).upper(),
    "few_letters": " ".join(str(number**3) for number in range(40)),
    "repeated_lines": "\n".join(
        f"{make_prose(seed, 1)[:20]}\nClick here to subscribe" for seed in range(9)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in make_prose(5).split()),
    "odd_word_length": " ".join(word * 5 for word in make_prose(6).split()),
}


def test_each_rule_rejects_only_its_target_defect(spark):
    rules = quality_rules.BASE_RULES | quality_rules.STYLE_RULES
    text = col("text")
    failed_rules = array_compact(
        array(
            *(when(rule(text, split_words(text)), name) for name, rule in rules.items())
        )
    )
    docs = make_documents(
        spark,
        [
            (0, text, name)
            for name, text in (LOW_QUALITY_TEXTS | {"clean": make_prose(7)}).items()
        ],
    )
    assert dict(docs.select("source", failed_rules).collect()) == {
        name: [name] for name in rules
    } | {"clean": []}


def test_counts_match_hand_computed_values(spark):
    eight_gram = "a b c d e f g h"
    filler = [f"word{first}{second}" for first in "abcdefghij" for second in "klmnop"]
    rows = [
        (1, "é\U0001f600 #x\n \n \né\U0001f600 #x\r\né\U0001f600 #x"),
        (2, f"{eight_gram} x {eight_gram}"),
        (3, "z " * 9),
        (4, "z " * 8),
        (5, " ".join(["zz"] * 9 + filler[:21])),
        (6, " ".join(["zz"] * 9 + filler[:20])),
        (7, None),
    ]
    actual_df = assess_quality(make_documents(spark, rows), rules={}).drop(
        "text", "lang", "source", "n_chars", "kept"
    )
    expected = [
        (1, 6, 12, 3, 1, 0, True),
        (2, 17, 17, 0, 0, 16, True),
        (3, 9, 9, 0, 0, 9, True),
        (4, 8, 8, 0, 0, 0, True),
        (5, 30, 144, 0, 0, 9, False),
        (6, 29, 138, 0, 0, 9, True),
        (7, 0, 0, 0, 0, 0, True),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_report_matches_reference_sql(spark, small, tmp_path):
    rng = random.Random(0)
    repetitive_rows = [
        (doc_id, "".join(rng.choices(["a ", "b ", "a\n"], [8, 2, 1], k=60)))
        for doc_id in range(50)
    ]
    docs = make_documents(
        spark,
        [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values()), *repetitive_rows],
    )
    pq.write_table(
        docs.union(queries.read_documents(spark, small)).toArrow(),
        tmp_path / "documents.parquet",
    )
    report_df = queries.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        report_df, "text_counts_and_verdicts", str(tmp_path), "documents"
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def slow_rule(text, words):
        expensive_hash = aggregate(
            sequence(lit(1), length(text) + 60_000),
            lit(0),
            lambda acc, x: F.hash(acc, x),
        )
        return (expensive_hash != 0) & (length(text) < 70)

    rules = {
        "slow": slow_rule,
        "idle": lambda text, _: length(text) > 100,
        "sharp": lambda text, _: length(text) < 60,
    }
    plan = plan_cascade(
        make_documents(spark, [(size, "x" * size) for size in range(100)]), rules
    )
    assert plan[0].rule == "sharp"
    assert {step.rule: round(step.rejection, 1) for step in plan} == {
        "slow": 0.7,
        "idle": 0.0,
        "sharp": 0.6,
    }


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    rules = {
        "later": lambda text, _: assert_true(text != "junk").isNotNull(),
        "first": lambda text, _: text == "junk",
    }
    monkeypatch.setattr(
        quality_rules,
        "plan_cascade",
        lambda *_: [Estimate("first", 1, 1), Estimate("later", 0, 1)],
    )
    filtered_df = drop_low_quality(
        make_documents(spark, [(1, "junk"), (2, "fine")]), rules
    )
    assert [row.text for row in filtered_df.collect()] == ["fine"]


def test_edge_case_rows_are_evaluated_independently(spark):
    filtered_rows = drop_low_quality(
        make_documents(
            spark,
            [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values())],
            clashing=True,
        )
    ).collect()
    assert_same_rows(
        [(row.doc_id,) for row in filtered_rows],
        [(doc_id,) for doc_id in (1, 7, 8, 8, 9, 9, None)],
    )
    assert_passed_through(filtered_rows)
    assert_passed_through(
        assess_quality(
            make_documents(spark, EDGE_CASE_ROWS, clashing=True), rules={}
        ).collect()
    )
    assert assess_quality(make_documents(spark, [])).collect() == []
