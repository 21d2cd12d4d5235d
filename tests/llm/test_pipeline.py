from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents,
    make_prose,
)
from tokensieve.llm import queries
from tokensieve.sources.scratch import materialize


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The email addresses are synthetic.
    clean_texts = {
        doc_id: f"{make_prose(doc_id)} Write to ann{doc_id}@example.org"
        for doc_id in range(100, 200)
    }
    rows = [
        (doc_id, text, "small" if doc_id < 110 else "large")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (1000 + doc_id, text + "\n", "large") for doc_id, text in clean_texts.items()
    ]
    rows += [(doc_id, make_prose(doc_id).upper(), "large") for doc_id in range(20)] + [
        (20, None),
        (21, ""),
    ]
    make_documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    assert 70 < len(result) < 130 and sum(row.source == "small" for row in result) > 14
    for row in result:
        text = clean_texts[row.doc_id].replace(
            f"ann{row.doc_id}@example.org", "[EMAIL]"
        )
        assert (row.n_chars, row.ids, row.n_tokens) == (
            len(text),
            tokenizer.encode(text).ids,
            len(row.ids),
        )
        assert row.decoded == tokenizer.decode(row.ids)
    assert_passed_through(result)


def test_each_stage_handles_edge_cases_and_empty_input(spark):
    docs = materialize(make_documents(spark, EDGE_CASE_ROWS, clashing=True))
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, start=1):
        result_df = stage(spark, docs, "unused")
        assert_passed_through(result_df.collect())
        assert result_df.dtypes == docs.dtypes or stage_number == len(
            corpus_pipeline.STAGES
        )
        assert stage(spark, docs.where("false"), "unused").collect() == []
