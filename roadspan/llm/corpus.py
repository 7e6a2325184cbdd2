"""Corpus table access and document keys.

A document is identified by its ``doc_id`` and ``text``. Rows that match on both are the same document and get
the same result, while rows that share only the id are different documents. Documents are ordered by id, nulls
last, with ties broken by a hash of the text. Null text is treated as empty.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.sources.tables import table_path

NULL_ID = 2**63 - 1
MAX_BROADCAST_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return a struct of ``id`` and ``variant`` that identifies a document and sorts in corpus order."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("variant"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its ``document`` key to avoid column name collisions in joins."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside array functions Spark would recompute it per use."""
    return F.transform(F.array(value), body)[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``MAX_BROADCAST_BYTES``; otherwise leave it to shuffle."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df
