"""Queries that run each operator on its full table in a data directory. Large outputs are reported as digests."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.llm import bpe
from roadspan.llm.byte_dedup import remove_repeated_bytes
from roadspan.llm.class_model import score_documents, train_class_model
from roadspan.llm.corpus import in_fold, read_corpus_table
from roadspan.llm.decontamination import measure_contamination
from roadspan.llm.doubling import remove_repeated_words
from roadspan.llm.line_dedup import deduplicate_lines
from roadspan.llm.maxscore import quantise, top_k
from roadspan.llm.minhash import near_duplicate_groups
from roadspan.llm.prefix_counts import (
    max_prefix_length,
    prefix_token_counts,
    token_count,
)
from roadspan.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    join_labels,
    train_toxicity_model,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# (held-out fold, number of folds) for each model.
TOXICITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (2, 7)


def reference_sql() -> dict[str, str]:
    """Return reference DuckDB SQL by query name, for queries expressible in SQL. Tests compare results against it."""
    paths = files(__package__).joinpath("sql").iterdir()
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``, excluding the test fold."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_TEST_FOLD)
    )
    return train_toxicity_model(
        join_labels(_read_documents(spark, data_dir), labels_df)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    score = build_toxicity_model(spark, data_dir).score(spark)
    held_out = in_fold(*TOXICITY_TEST_FOLD)
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the first document in its near-duplicate group."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).drop("document")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, excluding itself."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    items_df = embeddings_df.select(
        F.col("vec_id").alias("id"), quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_k(
        items_df.filter(F.col("id") % 50 == 0), items_df, k=5
    ).withColumnRenamed("id", "vec_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and return a digest of each document's remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained on the documents outside the test fold."""
    docs_df = _read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    model = train_class_model(docs_df.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first, and return a digest of each document's remaining words."""
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and report how many of its characters fit in the context window."""
    return prefix_token_counts(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).cast("long").alias("n_chars_within_limit"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate lines or long lines within edit distance 2 of an earlier line."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching items."""
    return measure_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
