"""A sharded join between the words of text chunks and a word lookup table, both of arbitrary size.

A chunk is a row with an id (``piece``) and its ``n_words`` distinct ``words``, packed into one value. The lookup
table is hash-partitioned into shards by ``word``. Each chunk emits one row per shard with all its words for that
shard, so Spark shuffles few rows and nothing is broadcast.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadspan.llm.arrays import to_binary_array, to_list_array, find_run_offsets
from roadspan.llm.tasks import Batches, map_batches

_SHARD_ENTRIES, _SHARD_WORDS = 1 << 15, 1 << 19
_WORD_INDEX_DTYPE = np.dtype([("number", np.int32)])
_LOOKUP_RESULT_SCHEMA = pa.schema({"piece": pa.int64(), "found": pa.binary()})


def pack_words(words: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row's words into one space-delimited value. Words never contain spaces."""
    return pc.binary_join(to_list_array(words, offsets), b" ")


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over the rows of the batches, converting one at a time to a dict."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def join_words(
    chunks_df: DataFrame,
    lookup_df: DataFrame,
    payload_dtype: np.dtype,
    build_payloads: Callable[[dict], list[np.ndarray]],
    build_result: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], list],
    schema: pa.Schema,
) -> DataFrame:
    """Shuffle per-word payloads to their lookup shards, inner join on the word, and return each shard's results.

    ``build_payloads`` returns a chunk's payload fields, where ``number`` is the word's index in the chunk.
    ``build_result`` takes a shard and its matches' row indices, chunk ids and payloads, and returns the output columns.
    """
    n_words = chunks_df.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(lookup_df.count() // _SHARD_ENTRIES, n_words // _SHARD_WORDS) + 1

    def partition_by_shard(batches: Batches) -> Batches:
        for chunk in iter_rows(batches):
            words = chunk["words"].split(b" ")
            payloads = np.rec.fromarrays(build_payloads(chunk), payload_dtype)
            shard_ids = (np.fromiter(map(zlib.crc32, words), np.int64) % n_shards)[
                payloads["number"]
            ]
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            shard_ids = shard_ids[order]
            payloads = payloads.take(order)
            offsets = find_run_offsets(shard_ids)
            columns = {
                "shard": shard_ids[offsets[:-1]],
                "piece": np.full(len(offsets) - 1, chunk["piece"]),
                "words": pack_words(
                    pa.array(words, pa.binary()).take(payloads["number"]), offsets
                ),
                "notes": to_binary_array(payloads, offsets),
            }
            yield pa.record_batch(columns)

    def join_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(requests) or not len(shard):
            return schema.empty_table()
        words = pc.split_pattern(requests["words"].combine_chunks(), b" ")
        row_indices = (
            pc.index_in(words.flatten(), value_set=shard["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        chunk_ids = np.repeat(
            requests["piece"].to_numpy(), words.value_lengths().to_numpy()
        )
        payloads = np.frombuffer(b"".join(requests["notes"].to_pylist()), payload_dtype)
        matched = np.flatnonzero(row_indices >= 0)
        return pa.table(
            build_result(
                shard, row_indices[matched], chunk_ids[matched], payloads.take(matched)
            ),
            schema=schema,
        )

    requests_df = map_batches(
        chunks_df.where(F.col("n_words") > 0),
        partition_by_shard,
        "shard long, piece long, words binary, notes binary",
    )
    shards_df = lookup_df.withColumn("shard", F.crc32("word") % n_shards)
    return (
        requests_df.groupBy("shard")
        .cogroup(shards_df.groupBy("shard"))
        .applyInArrow(join_shard, from_arrow_schema(schema))
    )


def look_up(
    chunks_df: DataFrame, lookup_df: DataFrame, entry_dtype: np.dtype
) -> DataFrame:
    """Replace each chunk's ``words`` with ``found``, a list of packed records for the matching lookup entries.

    Each record holds the word's index in the chunk (``number``), then the lookup columns named in ``entry_dtype``.
    """

    def pack_matches(
        shard: pa.Table,
        row_indices: np.ndarray,
        chunk_ids: np.ndarray,
        payloads: np.ndarray,
    ) -> list:
        fields = [
            payloads["number"],
            *(shard[name].to_numpy()[row_indices] for name in entry_dtype.names[1:]),
        ]
        offsets = find_run_offsets(chunk_ids)
        return [
            chunk_ids[offsets[:-1]],
            to_binary_array(np.rec.fromarrays(fields, entry_dtype), offsets),
        ]

    words_df = chunks_df.select("piece", "words", "n_words")
    entries_df = lookup_df.select("word", *entry_dtype.names[1:])
    matches_df = join_words(
        words_df,
        entries_df,
        _WORD_INDEX_DTYPE,
        lambda chunk: [np.arange(chunk["n_words"])],
        pack_matches,
        _LOOKUP_RESULT_SCHEMA,
    )
    chunk_matches_df = matches_df.groupBy("piece").agg(
        F.collect_list("found").alias("found")
    )
    return chunks_df.drop("words").join(chunk_matches_df, "piece", "left")
