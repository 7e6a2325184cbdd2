"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Each non-zero vector component is treated as a term. Items are hash-partitioned into shards and queries into
blocks, both of bounded size, and each task searches one shard's posting lists for one query block. Nothing is
broadcast, so the query set can scale with the item set. The per-shard top-k results are merged at the end.

A score is bounded by the product of the two norms. If that could overflow a long, scoring falls back to
arbitrary-precision integers.
"""

import heapq
import math
from bisect import bisect_left
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspan.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from roadspan.llm.tasks import ship_library
from roadspan.sources.scratch import materialise

_MAX_SAFE_SCORE = 2.0**62
_SEED_TERMS, _SEEDS_PER_RESULT = 12, 8
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "score": pa.int64(),
        "order": pa.binary(),
    }
)
_to_python_int = np.frompyfunc(int, 1, 1)


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x), or null if not finite. Uses doubles, as longs could overflow."""

    def floor(value: Column) -> Column:
        # Doubles with magnitude >= 2**53 are already integers.
        return F.when(F.abs(value) < 2.0**53, F.floor(value).cast("double")).when(
            F.abs(value) < math.inf, value
        )

    return F.transform(
        F.transform(embedding, lambda component: component.cast("double") * scale),
        floor,
    )


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    weights = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max())), weights.dtype)
    matrix[
        offsets_to_row_indices(lengths_to_offsets(lengths)),
        concat_ranges(np.zeros_like(lengths), lengths),
    ] = weights
    return matrix


def _clamped_norms(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms clamped to at least 1, so the product of two norms also bounds both vectors' components."""
    return np.maximum(np.linalg.norm(vectors, axis=-1), 1)


def _encode_sort_key(score: int) -> bytes:
    """Encode an arbitrary-precision integer as bytes that sort in numeric order."""
    n_bytes = (score.bit_length() + 7) // 8
    return (2**15 + (n_bytes if score > 0 else -n_bytes)).to_bytes(2) + (
        score % 256**n_bytes
    ).to_bytes(n_bytes)


class _InvertedIndex:
    """Index of items sorted by id. Each term has a posting list for scans and a dense weight row for lookups."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.weights = np.ascontiguousarray(vectors.T, np.int64)
        self._postings = [(np.flatnonzero(row), row[row != 0]) for row in self.weights]
        self._lowest, self._highest = self.weights.min(
            axis=1, initial=0
        ), self.weights.max(axis=1, initial=0)

    def _traverse(
        self, terms: np.ndarray, query: np.ndarray, scores: np.ndarray
    ) -> None:
        for term in terms:
            items, weights = self._postings[term]
            np.add.at(scores, items, query[term] * weights)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k items, excluding those with the query's id."""
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) <= k:
            return self.ids[candidates], query @ self.weights[:, candidates]
        upper_bounds = np.maximum(query * self._highest, query * self._lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]

        # Fully score the best items on the highest-impact terms to get a lower bound for the top-k scores.
        scores = np.zeros(len(self.ids), np.int64)
        terms, seed_terms = terms[:-_SEED_TERMS], terms[-_SEED_TERMS:]
        self._traverse(seed_terms, query, scores)
        n_seeds = min(_SEEDS_PER_RESULT * k, len(candidates))
        seeds = candidates[np.argpartition(scores[candidates], -n_seeds)[-n_seeds:]]
        threshold = int(np.sort(query @ self.weights[:, seeds])[-k])

        # The lowest-impact terms are non-essential while their cumulative upper bound is below the threshold.
        cumulative_bounds = list(accumulate(upper_bounds[terms].tolist()))
        n_non_essential = bisect_left(cumulative_bounds, threshold)
        self._traverse(terms[n_non_essential:], query, scores)
        scores = scores[candidates]
        for i in reversed(range(n_non_essential)):
            competitive = np.flatnonzero(scores >= threshold - cumulative_bounds[i])
            candidates = candidates[competitive]
            scores = (
                scores[competitive]
                + query[terms[i]] * self.weights[terms[i]][candidates]
            )
        qualifying = np.flatnonzero(scores >= threshold)
        top_indices = qualifying[np.argsort(-scores[qualifying], kind="stable")[:k]]
        return self.ids[candidates[top_indices]], scores[top_indices]


class _ItemSearcher:
    """Searches items sorted by id with an inverted index, falling back to brute force if scores could overflow."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids = ids
        self._vectors = vectors
        self._norm = _clamped_norms(vectors).max()

    @cached_property
    def _index(self) -> _InvertedIndex:
        return _InvertedIndex(self._ids, self._vectors)

    @cached_property
    def _integers(self) -> np.ndarray:
        return _to_python_int(self._vectors)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k items, excluding those with the query's id."""
        if _clamped_norms(query) * self._norm <= _MAX_SAFE_SCORE:
            return self._index.search(query.astype(np.int64), query_id, k)
        scores = (self._integers * _to_python_int(query)).sum(axis=1)
        top_indices = heapq.nlargest(
            k, np.flatnonzero(self._ids != query_id), key=scores.item
        )
        return self._ids[top_indices], scores[top_indices]


def _split_by_norm(ids: np.ndarray, vectors: np.ndarray) -> list[_ItemSearcher]:
    """Put a shard's large-norm items in a separate searcher so they do not force the rest onto the slow path."""
    is_large = _clamped_norms(vectors) > math.sqrt(_MAX_SAFE_SCORE)
    return [
        _ItemSearcher(ids[mask], vectors[mask])
        for mask in (~is_large, is_large)
        if mask.any()
    ]


def _filter_valid_vectors(vectors: DataFrame, label: str) -> DataFrame:
    is_float = vectors.select("vector").dtypes[0][1] in (
        "array<float>",
        "array<double>",
    )
    vector = F.col("vector").cast("array<double>" if is_float else "array<long>")
    typed = vectors.select(F.col("id").cast("long"), vector)
    is_finite = F.forall(
        "vector", lambda weight: F.abs(weight.cast("double")) < math.inf
    )
    return materialise(
        typed.filter(F.col("id").isNotNull() & is_finite).distinct(), label
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    partitioned = vectors.withColumn(
        partition_col, F.pmod(F.hash("id", "vector"), F.lit(n_partitions))
    )
    return partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    shard_rows: int = 32_768,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for each query's top k items, breaking ties by lowest id.

    Both inputs need an ``id`` and an integer-valued ``vector``; other columns are ignored. A query never matches
    items with the same id. Shorter vectors are zero-padded. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Ranks are exact for vectors of any magnitude. A hit whose score overflows
    a long keeps its rank and has a null ``score``.
    Input rows are deduplicated. Distinct vectors with the same id are separate items, but as queries they share
    one ranked result list.
    """
    queries = _filter_valid_vectors(queries, "queries")
    items = _filter_valid_vectors(items, "items")
    n_blocks = math.ceil(queries.count() / block_rows) or 1
    n_shards = math.ceil(items.count() / shard_rows) or 1

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _HITS_SCHEMA.empty_table()
        shard = shard.sort_by("id")
        matrix = _to_matrix(shard["vector"].combine_chunks(), 0)
        searchers = _split_by_norm(shard["id"].to_numpy(), matrix)
        width = matrix.shape[1]
        query_ids = block["id"].to_numpy()
        vectors = _to_matrix(block["vector"].combine_chunks(), width)[:, :width]
        results = [
            (qid, *searcher.search(vector, qid, k))
            for searcher in searchers
            for qid, vector in zip(query_ids, vectors)
        ]
        result_qids, ids, score_arrays = zip(*results)
        scores = [
            score for query_scores in score_arrays for score in query_scores.tolist()
        ]
        long_scores = [score if -(2**63) <= score < 2**63 else None for score in scores]
        columns = [
            np.repeat(result_qids, list(map(len, ids))),
            np.concatenate(ids),
            long_scores,
            list(map(_encode_sort_key, scores)),
        ]
        return pa.table(columns, schema=_HITS_SCHEMA)

    ship_library(items.sparkSession)
    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        items, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    hits = blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id long, id long, score long, order binary"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("order"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
