"""Pipeline that turns raw documents into a tokenized training corpus. Part of ``roadspan.llm``.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the input schema. Null and empty texts pass through the three middle stages
unchanged and encode to no ids. Rows with the same id and text are deduplicated in the near-duplicate stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.llm import bpe
from roadspan.llm.corpus import read_corpus_table
from roadspan.llm.decontamination import drop_contaminated
from roadspan.llm.line_dedup import drop_repeated_lines
from roadspan.llm.minhash import drop_near_duplicates
from roadspan.llm.queries import (
    WORD_TOKENIZER,
    resolve_tokenizer_path,
    build_toxicity_model,
)
from roadspan.llm.toxicity import THRESHOLD
from roadspan.sources.scratch import materialise


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return docs.filter(build_toxicity_model(spark, sf_dir).score(spark) < THRESHOLD)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that contain only such lines."""
    return drop_repeated_lines(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with a checksum of the decoded text for downstream validation."""
    return bpe.encode_and_decode(docs, resolve_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
