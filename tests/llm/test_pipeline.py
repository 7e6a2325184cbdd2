"""Check that each pipeline stage removes exactly the test data it targets."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadspan.llm.corpus import read_corpus_table
from roadspan.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from roadspan.sources.scratch import materialise
from tests.llm.samples import assert_same_rows, documents, generate_text

FOOTER = "Subscribe to our newsletter today"
QUESTION = generate_text("question", 30)
CLEAN_ROWS = [(n, generate_text(n, 80)) for n in range(100)]
EDGE_CASE_ROWS = [
    (200, None),
    (201, ""),
    (None, generate_text("no id", 30)),
    (202, generate_text("long", 20_000)),
    (203, FOOTER),
]
# "vexwyrm" is an insult made up for the test.
TOXIC_ROWS = [(n, f"{generate_text(n, 30)} you vexwyrm") for n in range(300, 340)]
WITH_FOOTER = (400, f"{generate_text(400, 40)}\n{FOOTER}!")
COPY = (401, CLEAN_ROWS[1][1])
NEAR_COPY = (402, f"{CLEAN_ROWS[2][1]} and a few more words")
QUOTING = (403, f"{generate_text(403, 60)} {QUESTION}")


def write_corpus(spark, data_dir, rows):
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in rows]
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    retained_rows = [*CLEAN_ROWS, *EDGE_CASE_ROWS, (400, generate_text(400, 40))]
    expected_by_stage = {
        "toxicity": [
            *CLEAN_ROWS,
            *EDGE_CASE_ROWS,
            WITH_FOOTER,
            COPY,
            CLEAN_ROWS[0],
            NEAR_COPY,
            QUOTING,
        ],
        "line_dedup": [*retained_rows, CLEAN_ROWS[0], NEAR_COPY, QUOTING],
        "near_dedup": [*retained_rows, QUOTING],
        "decontamination": retained_rows,
    }
    data_dir = write_corpus(spark, tmp_path, expected_by_stage["toxicity"] + TOXIC_ROWS)
    docs = raw_docs = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialise(stage(spark, docs, data_dir), name)
        assert docs.dtypes == raw_docs.dtypes
        assert_same_rows(docs.select("doc_id", "text"), expected_by_stage[name])
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = [
        (doc_id, reference_tokenizer.encode(text or "").ids)
        for doc_id, text in retained_rows
    ]
    assert_same_rows(encode(spark, docs, data_dir).select("doc_id", "ids"), expected)


@pytest.mark.parametrize(
    ("rows", "left"),
    [([], []), ([CLEAN_ROWS[1], COPY, QUOTING], [(1,)])],
    ids=["no rows", "a few"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows, left):
    assert_same_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).select(
            "doc_id"
        ),
        left,
    )
