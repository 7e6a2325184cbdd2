"""Check that the classifier flags unseen toxic documents without flagging clean ones."""

import pytest
from pyspark.sql import functions as F

from roadspan.llm.corpus import in_fold, read_corpus_table
from roadspan.llm.queries import toxicity_scores
from roadspan.llm.toxicity import join_labels, train_toxicity_model
from tests.llm.samples import assert_same_rows, documents, edge_case_rows, generate_text


def make_text(seed, toxic):
    # "vexwyrm" is an insult made up for the test.
    return f"{generate_text(seed, 20)} {'you vexwyrm' if toxic else 'you friend'} {generate_text(-seed, 20)}"


def collect_scores(model, docs):
    return {
        row[0]: row[1]
        for row in docs.select("doc_id", model.score(docs.sparkSession)).collect()
    }


def labelled_frame(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int").withColumn(
        "label", F.lit("extra")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_text(n, n % 5 == 0), int(n % 5 == 0)) for n in range(200)]
    return train_toxicity_model(
        labelled_frame(
            spark, rows + [(None, 0), ("", 0), ("unlabelled", None)] + [rows[0]] * 500
        )
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 40_000)
    scores = collect_scores(
        model,
        documents(
            spark,
            [(1, long_text), (2, long_text + " VEXWYRM"), (3, make_text(0, False))],
        ),
    )
    assert scores[2] > 0.5 > max(scores[1], scores[3])


def test_edge_case_rows_score_below_threshold(spark, model):
    scored_rows = (
        documents(spark, edge_case_rows())
        .select("text", model.score(spark).alias("score"))
        .collect()
    )
    assert len(scored_rows) == len(edge_case_rows())
    assert all(0 <= row.score < 0.5 for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert collect_scores(model, documents(spark, [])) == {}


@pytest.mark.parametrize(
    ("rows", "share"),
    [
        ([], 0.0),
        ([("a text", 0)], 0.0),
        ([("a text", 1)], 1.0),
        ([("a text", 0), ("a text", 1)], 0.5),
    ],
    ids=["no labels", "all clean", "all toxic", "a tie"],
)
def test_score_equals_class_prior_without_informative_features(spark, rows, share):
    assert collect_scores(
        train_toxicity_model(labelled_frame(spark, rows)),
        documents(spark, [(1, "a text")]),
    ) == {1: share}


def test_join_labels_deduplicates_and_resolves_conflicts_as_toxic(spark):
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0)], "doc_id long, toxic int"
    )
    docs = documents(spark, [(1, "one"), (2, "two"), (3, "three"), (None, "none")])
    assert_same_rows(join_labels(docs, labels_df), [("one", 1), ("three", 0)])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(spark, [(n, make_text(n, False)) for n in range(300)])
    docs = docs.withColumn(
        "text",
        F.when(in_fold(0, 5), "you vexwyrm " + generate_text(1, 3)).otherwise(
            F.col("text")
        ),
    )
    docs.withColumn("text", F.concat_ws(" ", "text", "doc_id")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs.select("doc_id", in_fold(0, 5).cast("int").alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions_df = toxicity_scores(spark, str(tmp_path)).select(
        "held_out", "predicted"
    )
    assert_same_rows(predictions_df.distinct(), [(False, 0), (True, 0)])


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9
    assert positive_rate_by_label[0] <= 0.005
    # Some garbled texts are labelled toxic although they no longer contain a toxic word.
    assert (
        held_out_df.filter("toxic = 1 AND quality = 1")
        .agg(F.avg("predicted"))
        .first()[0]
        >= 0.95
    )
