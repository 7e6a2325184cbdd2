"""Word splitting and counting. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from roadspan.llm.tasks import Batches, combine_counts, map_batches, split_batches


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. ``starts`` and ``ends`` are byte offsets into the concatenated texts."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two 64-bit halves of each word's 128-bit hash."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.distinct.to_numpy(zero_copy_only=False))
        )
        halves = np.frombuffer(digests, np.uint64)
        return halves[0::2][self.codes], halves[1::2][self.codes]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into dictionary-encoded words. ``lower`` lowercases ASCII letters only."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = data[in_word]
    if lower:
        word_bytes[(word_bytes >= ord("A")) & (word_bytes <= ord("Z"))] += ord(
            "a"
        ) - ord("A")
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def count_words(texts_df: DataFrame, lower: bool = False) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column, as bytes, with its count in ``occurrences``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"], lower)
        return pa.record_batch(
            {"word": words.distinct, "occurrences": np.bincount(words.codes)}
        )

    def count_partition(batches: Batches) -> Batches:
        return combine_counts(map(count_batch, split_batches(batches)))

    counts_df = map_batches(
        texts_df.select("text"), count_partition, "word binary, occurrences long"
    )
    return counts_df.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def most_frequent_words(
    counts_df: DataFrame, max_words: int, min_occurrences: int, max_bytes: int = 64
) -> DataFrame:
    """Return the top ``max_words`` words by frequency, excluding those over ``max_bytes`` to bound the result size."""
    eligible_df = counts_df.filter(
        (F.col("occurrences") >= min_occurrences) & (F.length("word") <= max_bytes)
    )
    return eligible_df.orderBy(F.desc("occurrences"), "word").limit(max_words)
