"""Corpus-wide duplicate hash detection at every text position, shuffling only a few bytes per position.

A passage is a slice of a document: the document's ``id`` and ``variant``, a byte ``offset`` and the binary
``text``. Passages are materialised in chunks of a few megabytes. Each chunk packs its hashes into one request
per hash bucket, each bucket checks its records for duplicates, and the responses are shuffled back to the chunks.
A chunk sends each hash at most twice, so very frequent passages do not cause bucket skew.
"""

from collections.abc import Callable
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_pair,
    find_run_offsets,
)
from roadspan.llm.corpus import document_key, text_or_empty
from roadspan.llm.tasks import Batches, map_batches, split_batches, split_by_label
from roadspan.sources.scratch import materialise

POSITION_COLUMNS = ["id", "variant", "offset"]
PASSAGE_SCHEMA = "chunk long, id long, variant long, offset long, text binary"
SPAN_SCHEMA = "id long, variant long, start long, end long"

_RECORDS_PER_BUCKET = 500_000
_SHORT_HASH_DTYPE = np.dtype([("key", np.uint32)])
_POSITIONAL_HASH_DTYPE = np.dtype(
    [
        ("key", np.uint64),
        ("check", np.uint64),
        *((name, np.int64) for name in POSITION_COLUMNS),
    ]
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class HashScan(Protocol):
    """The result of scanning a chunk's passages: one 64-bit hash per occurrence."""

    hashes: np.ndarray


class PositionalHashScan(HashScan, Protocol):
    """A scan result that also provides 64 additional hash bits and the position of each occurrence."""

    def checks(self) -> np.ndarray: ...

    def places(self) -> dict[str, np.ndarray]: ...


def materialise_passages(passages: DataFrame) -> DataFrame:
    """Add a byte ``size`` column and materialise the passages for reuse across multiple passes."""
    return materialise(
        passages.withColumn("size", F.length("text").cast("long")), "passages"
    )


def total_size(passages: DataFrame) -> int:
    """Return the total size in bytes of materialised passages."""
    return passages.agg(F.sum("size")).first()[0] or 0


def materialise_in_chunks(passages: DataFrame) -> DataFrame:
    """Materialise passages with chunk ids assigned in input order, which avoids a shuffle and any key skew."""

    def assign_chunk_ids(batches: Batches) -> Batches:
        for chunk_id, batch in enumerate(
            split_batches(batches), start=TaskContext.get().partitionId() << 32
        ):
            yield batch.add_column(0, "chunk", pa.array(np.full(len(batch), chunk_id)))

    return materialise_passages(
        map_batches(
            passages.select(*POSITION_COLUMNS, "text"), assign_chunk_ids, PASSAGE_SCHEMA
        )
    )


def _to_keyed_bytes(docs: DataFrame) -> DataFrame:
    key = document_key()
    text = text_or_empty().cast("binary").alias("text")
    return docs.select(
        F.col("doc_id").cast("long"),
        key["id"].alias("id"),
        key["variant"].alias("variant"),
        text,
    )


def documents_to_passages(docs: DataFrame) -> DataFrame:
    """Convert each document row to a single passage and materialise the result."""
    return materialise_in_chunks(
        _to_keyed_bytes(docs).withColumn("offset", F.lit(0).cast("long"))
    )


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _exchange_records(
    passages: DataFrame,
    record_dtype: np.dtype,
    emit_records: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    evaluate_bucket: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    apply_responses: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle records from chunks to hash buckets, then shuffle the responses back.

    ``emit_records`` returns sorted bucket ids and their records, and may receive a chunk in several batches.
    ``evaluate_bucket`` returns a mask of the bucket's records that need a response, plus a response value for
    every record, with the dtype of its ``key``. ``apply_responses`` receives a complete chunk with the bucket ids
    and values of its responses.
    """

    def build_requests(batches: Batches) -> Batches:
        for chunk in (
            part
            for batch in batches
            for part in split_by_label(batch, batch["chunk"].to_numpy())
        ):
            buckets, records = emit_records(chunk)
            offsets = find_run_offsets(buckets)
            chunk_ids = pa.repeat(chunk["chunk"][0], len(offsets) - 1)
            payloads = to_binary_array(records, offsets)
            yield pa.record_batch(
                {"chunk": chunk_ids, "bucket": buckets[offsets[:-1]], "load": payloads}
            )

    def build_responses(requests: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(requests["load"].combine_chunks())
        mask, values = evaluate_bucket(data.view(record_dtype))
        offsets = lengths_to_offsets(mask)[offsets // record_dtype.itemsize]
        return requests.set_column(
            2, "load", to_binary_array(values[mask], offsets)
        ).filter(np.diff(offsets) > 0)

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(responses["load"].combine_chunks())
        buckets = np.repeat(
            responses["bucket"].to_numpy(),
            np.diff(offsets) // record_dtype["key"].itemsize,
        )
        return apply_responses(
            chunk.combine_chunks().to_batches()[0],
            buckets,
            data.view(record_dtype["key"]),
        )

    requests = map_batches(
        passages, build_requests, "chunk long, bucket long, load binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        build_responses, requests.schema
    )
    return (
        passages.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(process_chunk, schema)
    )


def map_duplicate_candidates[S: HashScan](
    passages: DataFrame,
    scan_fn: Callable[[pa.RecordBatch], S],
    map_fn: Callable[[S, np.ndarray], pa.Table],
    schema: str,
    bytes_per_hash: int,
) -> DataFrame:
    """Call ``map_fn`` with each chunk's scan result and a mask of the hashes that may be duplicated in the corpus.

    There are no false negatives. Only the bucket id and 32 more hash bits are shuffled, so the false positive
    rate is about one in 10,000.
    """
    n_buckets = total_size(passages) // (bytes_per_hash * _RECORDS_PER_BUCKET) + 1

    def truncate_hashes(scan: HashScan) -> np.ndarray:
        return _assign_buckets(scan.hashes, n_buckets) << 32 | scan.hashes.astype(
            np.uint32
        )

    def emit_records(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(truncate_hashes(scan_fn(chunk)))
        capped_keys = np.concatenate((keys[:2], keys[2:][keys[2:] != keys[:-2]]))
        return capped_keys >> 32, capped_keys.astype(np.uint32)

    def evaluate_bucket(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(records["key"])
        return _is_in(records["key"], keys[1:][keys[1:] == keys[:-1]]), records["key"]

    def apply_responses(
        chunk: pa.RecordBatch, buckets: np.ndarray, keys: np.ndarray
    ) -> pa.Table:
        scan = scan_fn(chunk)
        return map_fn(scan, _is_in(truncate_hashes(scan), buckets << 32 | keys))

    return _exchange_records(
        passages,
        _SHORT_HASH_DTYPE,
        emit_records,
        evaluate_bucket,
        apply_responses,
        schema,
    )


def map_later_occurrences[S: PositionalHashScan](
    passages: DataFrame,
    scan_fn: Callable[[pa.RecordBatch], S],
    map_fn: Callable[[S, np.ndarray], pa.Table],
    schema: str,
    bytes_per_hash: int,
) -> DataFrame:
    """Call ``map_fn`` with each chunk's scan result and a mask of the 128-bit hashes seen earlier in the corpus."""
    n_buckets = total_size(passages) // (bytes_per_hash * _RECORDS_PER_BUCKET) + 1

    def to_records(scan: PositionalHashScan) -> np.ndarray:
        positions = scan.places()
        return np.rec.fromarrays(
            [scan.hashes, scan.checks(), *map(positions.get, POSITION_COLUMNS)],
            dtype=_POSITIONAL_HASH_DTYPE,
        )

    def emit_records(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        records = to_records(scan_fn(chunk))
        earliest = np.flatnonzero(~_is_later_occurrence(records))
        earliest = records[earliest[np.argsort(records["key"][earliest])]]
        earliest = earliest[find_run_offsets(earliest["key"], earliest["check"])[:-1]]
        return _assign_buckets(earliest["key"], n_buckets), np.asarray(earliest)

    def evaluate_bucket(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _is_later_occurrence(records), _occurrence_keys(records)

    def apply_responses(
        chunk: pa.RecordBatch, _buckets: np.ndarray, duplicate_keys: np.ndarray
    ) -> pa.Table:
        records = to_records(scan := scan_fn(chunk))
        return map_fn(
            scan,
            _is_later_occurrence(records)
            | _is_in(_occurrence_keys(records), duplicate_keys),
        )

    return _exchange_records(
        passages,
        _POSITIONAL_HASH_DTYPE,
        emit_records,
        evaluate_bucket,
        apply_responses,
        schema,
    )


def _occurrence_keys(records: np.ndarray) -> np.ndarray:
    """Combine each hash and its position into a single key, used to match responses to a chunk's occurrences."""
    return reduce(
        hash_pair,
        (records[name].view(np.uint64) for name in POSITION_COLUMNS),
        records["key"],
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _is_later_occurrence(records: np.ndarray) -> np.ndarray:
    order = np.argsort(np.ascontiguousarray(records["key"]))
    offsets = find_run_offsets(records["key"][order], records["check"][order])
    is_later_sorted = np.zeros(len(records), bool)
    for name in POSITION_COLUMNS:
        values = np.where(is_later_sorted, np.iinfo(np.int64).max, records[name][order])
        is_later_sorted |= values > np.repeat(
            np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets)
        )
    is_later = np.empty_like(is_later_sorted)
    is_later[order] = is_later_sorted
    return is_later


def _merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_byte_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))


def remove_spans(
    docs: DataFrame, spans: DataFrame, size_fn: Callable[[bytes], int]
) -> DataFrame:
    """Remove byte spans from their documents.

    Returns each row's ``doc_id``, ``spans`` (with overlapping and adjacent spans merged), ``kept`` (the remaining
    bytes), and the original ``size`` and amount ``removed``, both measured with ``size_fn``.
    """

    def apply_removals(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts, merged = batch["text"].to_pylist(), [
                _merge_spans(row or []) for row in batch["spans"].to_pylist()
            ]
            cleaned = list(map(_remove_byte_spans, texts, merged))
            old_sizes, new_sizes = (
                np.fromiter(map(size_fn, column), np.int64)
                for column in (texts, cleaned)
            )
            columns = [
                batch["doc_id"],
                pa.array(merged, _SPAN_LIST_TYPE),
                pa.array(cleaned, pa.binary()),
                old_sizes,
                old_sizes - new_sizes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "spans", "kept", "size", "removed"]
            )

    sorted_spans = F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans_by_doc = materialise(
        spans.groupBy("id", "variant").agg(sorted_spans), "spans"
    )
    with_spans = (
        _to_keyed_bytes(docs)
        .join(spans_by_doc, ["id", "variant"], "left")
        .select("doc_id", "text", "spans")
    )
    schema = "doc_id long, spans array<struct<start: long, end: long>>, kept binary, size long, removed long"
    return map_batches(with_spans, apply_removals, schema)
