"""Near-duplicate detection using circulant MinHash (Li and Li, 2022), LSH banding and exact verification.

An initial permutation is applied to each document's shingles. Circular shifts of a second permutation by 0, 1,
2, ... then produce the signature values. Documents whose signatures match on a band share a bucket.

To avoid enumerating all pairs in a bucket, each member is compared with the bucket's first member. This resolves
all two-member buckets and all buckets of mutual near-duplicates. If a bucket still spans several connected
components (e.g. unrelated documents with a shared passage), its members are re-bucketed by their rarest shingles
(prefix filtering; Xiao et al., 2008). This filter has no false negatives, and bounds each overlap tightly enough
that few candidate pairs need verification.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspan.llm.arrays import (
    lengths_to_offsets,
    hash_pair,
    to_list_array,
    find_run_offsets,
    rolling_hash,
)
from roadspan.llm.corpus import NULL_ID, document_key, pack_rows, text_or_empty
from roadspan.llm.tasks import Batches, map_batches, split_batches
from roadspan.llm.words import split_words
from roadspan.operators.components import connected_components
from roadspan.sources.scratch import materialise

_KEY_SCHEMA = "struct<id: long, variant: long>"
_UNIVERSE_BITS = 22
_PIECE_BYTES, _SHINGLES_AT_ONCE = 2 << 20, 1024
_PIVOTS_AT_ONCE = 128


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate matching settings. The default bands miss about one in 80 million pairs at 75% similarity."""

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 4
    seed: int = 1

    def reached[N: (int, Column)](
        self, overlap: N, left_size: N, right_size: N
    ) -> bool | Column:
        """Return whether two sets with the given sizes and overlap meet the Jaccard similarity threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


class CirculantHasher:
    """Computes MinHash signatures using two permutations of a shingle hash space of about four million values."""

    def __init__(self, n_hashes: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        universe = np.arange(1 << _UNIVERSE_BITS, dtype=np.uint32)
        self._first = rng.permutation(universe)
        second = rng.permutation(universe)
        # Row i holds the value that i maps to under each circular shift of the second permutation.
        self._shifted = sliding_window_view(
            np.concatenate((second, second[: n_hashes - 1])), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of 64-bit hashes."""
        permuted = self._first[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        minima = np.full(self._shifted.shape[1], 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(permuted), _SHINGLES_AT_ONCE):
            np.minimum(
                minima,
                self._shifted[permuted[start : start + _SHINGLES_AT_ONCE]].min(axis=0),
                out=minima,
            )
        return minima


def _hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts, lower=True)
    hashes, _ = words.hashes()
    window_hashes = rolling_hash(hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                hash_pair(
                    rolling_hash(hashes[start:end], end - start), np.uint64(end - start)
                )
            )
    return shingle_sets


def _exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Replace each row's text with the ``size`` and ``digest`` of its shingle set and its LSH ``buckets``."""
    bands, band_rows = config.bands, config.band_rows

    def sketch_batches(batches: Batches) -> Batches:
        hasher = CirculantHasher(bands * band_rows, config.seed)
        for batch in split_batches(batches, _PIECE_BYTES):
            shingle_sets = _hashed_shingles(batch["text"], config.shingle_words)
            signatures = np.array(
                [hasher.signature(shingles) for shingles in shingle_sets]
            )
            buckets = np.tile(np.arange(bands, dtype=np.uint64), len(shingle_sets))
            for band_row in signatures.reshape(-1, band_rows).T:
                buckets = hash_pair(buckets, band_row)
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
                .append_column(
                    "digest",
                    pa.array(
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ),
                )
                .append_column(
                    "buckets",
                    to_list_array(
                        buckets.view(np.int64), bands * np.arange(len(shingle_sets) + 1)
                    ),
                )
            )

    schema = f"doc_id long, document {_KEY_SCHEMA}, size long, digest binary, buckets array<long>"
    return materialise(map_batches(texts, sketch_batches, schema), "sketches")


def _verify_candidate_edges(
    members: DataFrame, pivots: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return verified edges between each bucket's pivots and its members in other components.

    The ``shared`` column is an upper bound on the overlap, used to prune candidate pairs.
    """

    def verify_pairs(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(
            lambda text: _exact_shingles(text, config.shingle_words)
        )
        for batch in batches:
            set_pairs = (
                (get_shingles(left.as_py()), get_shingles(right.as_py()))
                for left, right in zip(*batch.columns[2:])
            )
            is_similar = [
                config.reached(len(left & right), len(left), len(right))
                for left, right in set_pairs
            ]
            yield batch.select(["node", "component"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    max_overlap = F.least("member.shared", "pivot.shared")
    pairs = (
        members.alias("member")
        .join(pivots.alias("pivot"), "bucket")
        .filter(F.col("member.component") != F.col("pivot.component"))
        .filter(config.reached(max_overlap, F.col("member.size"), F.col("pivot.size")))
        .select(
            F.col("member.document").alias("node"),
            F.col("pivot.document").alias("component"),
        )
        .distinct()
    )
    # Join the member texts last to avoid skew: this spreads each pivot's pairs across the cluster for verification.
    with_texts = pairs.join(texts.toDF("component", "one"), "component").join(
        texts.toDF("node", "other"), "node"
    )
    schema = f"node {_KEY_SCHEMA}, component {_KEY_SCHEMA}"
    return materialise(
        map_batches(
            with_texts.select("node", "component", "one", "other"), verify_pairs, schema
        ),
        "links",
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(F.xxhash64(column)) < F.max(F.xxhash64(column))


def _filter_mixed_buckets(members: DataFrame, column: str) -> DataFrame:
    """Keep the members of buckets that have more than one distinct value in ``column``."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(_has_multiple_values(column).alias("mixed"))
        .filter("mixed")
    )
    # Materialise first so Spark can broadcast the buckets if there are few, or split skewed partitions otherwise.
    return members.join(materialise(mixed_buckets, "buckets"), "bucket", "left_semi")


def _with_components(df: DataFrame, join_key: str, components: DataFrame) -> DataFrame:
    joined = df.drop("component").join(
        components.withColumnRenamed("node", join_key), join_key, "left"
    )
    return joined.withColumn("component", F.coalesce("component", join_key))


def _compute_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its connected ``component``, omitting each component's representative (first) node."""
    return connected_components(edges, "node", "component").filter(
        F.col("node") != F.col("component")
    )


def _bucket_by_rarest_shingles(
    documents: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Assign each document a ``bucket`` for every shingle that could be the rarest it shares with a near-duplicate.

    ``shared`` counts that shingle and the more frequent ones, giving an upper bound on the pair's overlap.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _PIECE_BYTES):
            shingle_sets = _hashed_shingles(batch["text"], config.shingle_words)
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets(list(map(len, shingle_sets))),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    schema = f"document {_KEY_SCHEMA}, component {_KEY_SCHEMA}, shingles array<long>"
    shingled = materialise(
        map_batches(
            documents.select("document", "component", "text"), shingle_batches, schema
        ),
        "shingles",
    )
    size = F.size("shingles").cast("long").alias("size")
    postings = shingled.select(
        "document", "component", size, F.explode("shingles").alias("bucket")
    )
    # Shingles that occur in only one component are treated as the rarest.
    shingle_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("holders"),
        _has_multiple_values("component").alias("crosses"),
    )
    frequency_window = Window.partitionBy("document").orderBy(
        F.desc("holders"), "bucket"
    )
    ranked = postings.join(
        materialise(shingle_stats.filter("crosses"), "crossing"), "bucket"
    ).select(
        *postings.columns,
        F.row_number().over(frequency_window).cast("long").alias("shared"),
    )
    return ranked.filter(100 * F.col("shared") >= config.percent * F.col("size"))


def _cluster_hot_buckets(
    members: DataFrame, components: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Update the connected components with all near-duplicate edges within each bucket.

    Each iteration uses a batch of members outside the bucket's largest component as pivots, then removes them.
    Members that cannot meet the threshold even against the bucket's smallest member are pruned immediately.
    """
    while True:
        members = materialise(members, "members")
        component_stats = members.groupBy("bucket", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        largest = F.max(F.struct("n", "component"))["component"].alias("largest")
        bucket_stats = component_stats.groupBy("bucket").agg(
            largest, F.min("size").alias("smallest"), F.count("*").alias("parties")
        )
        candidates = members.join(
            materialise(bucket_stats.filter("parties > 1"), "buckets"), "bucket"
        ).filter(config.reached(F.col("shared"), F.col("size"), F.col("smallest")))
        pivot_rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy("size", "document")
        )
        pivot_candidates = candidates.filter(
            F.col("component") != F.col("largest")
        ).withColumn("turn", pivot_rank)
        pivot_queue = materialise(
            pivot_candidates.filter(F.col("turn") <= _PIVOTS_AT_ONCE + 1), "pivots"
        )
        pivots = pivot_queue.filter(F.col("turn") <= _PIVOTS_AT_ONCE)
        edges = _verify_candidate_edges(members, pivots, texts, config)
        if not edges.isEmpty():
            components = _compute_components(components.unionByName(edges))
        if pivot_queue.filter(F.col("turn") > _PIVOTS_AT_ONCE).isEmpty():
            return components
        remaining = candidates.select(*members.columns).join(
            pivots, ["bucket", "document"], "left_anti"
        )
        members = _with_components(remaining, "document", components)


def _cluster_buckets(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compute connected components equivalent to those from verifying every pair within each bucket."""
    initial_cols = {"component": F.col("document"), "shared": F.col("size")}
    first_members = members.groupBy("bucket").agg(
        F.min(F.struct("document", "size")).alias("first")
    )
    pivots = materialise(first_members.select("bucket", "first.*"), "pivots")
    components = _compute_components(
        _verify_candidate_edges(
            members.withColumns(initial_cols),
            pivots.withColumns(initial_cols),
            texts,
            config,
        )
    )
    remaining = _with_components(
        members.join(pivots, ["bucket", "document"], "left_anti"),
        "document",
        components,
    )
    unresolved = _filter_mixed_buckets(materialise(remaining, "members"), "component")
    if unresolved.isEmpty():
        return components
    documents = (
        unresolved.select("document", "component").distinct().join(texts, "document")
    )
    return _cluster_hot_buckets(
        _bucket_by_rarest_shingles(documents, config), components, texts, config
    )


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents whose word shingle sets are similar, either directly or transitively.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the id of its group's first document),
    ``kept`` (whether it is that document) and ``document`` key. Matching is case-insensitive for ASCII letters.
    A text shorter than the shingle width forms a single shingle. A null or blank text has no shingles and forms
    its own group. Texts are never truncated. See ``corpus`` for the handling of null ids, duplicate ids and
    duplicate rows. Other columns are ignored.
    """
    text = text_or_empty().cast("binary").alias("text")
    keyed = docs.select(
        F.col("doc_id").cast("long"), document_key().alias("document"), text
    )
    sketches = _compute_sketches(keyed, config)
    non_empty = sketches.filter(F.col("size") > 0)
    # Deduplicate identical shingle sets, using the first document as the representative from here on.
    representatives = non_empty.groupBy("digest").agg(
        F.min(F.struct("document", "size", "buckets")).alias("first")
    )
    representatives = materialise(representatives.select("digest", "first.*"), "sets")
    banded = representatives.select(
        F.explode("buckets").alias("bucket"), "document", "size"
    )
    members = materialise(_filter_mixed_buckets(banded, "document"), "members")
    member_texts = keyed.select("document", "text").join(
        members.select("document").distinct(), "document", "left_semi"
    )
    components = _cluster_buckets(
        members, materialise(member_texts.distinct(), "texts"), config
    )

    with_representative = sketches.join(
        representatives.select("digest", F.col("document").alias("first")),
        "digest",
        "left",
    )
    with_representative = with_representative.withColumn(
        "first", F.coalesce("first", "document")
    )
    return _with_components(with_representative, "first", components).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.nullif(F.col("component.id"), F.lit(NULL_ID)).alias("component_id"),
        (F.col("component") == F.col("document")).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each group from ``near_duplicate_groups``."""
    retained_keys = (
        near_duplicate_groups(docs, config).filter("kept").select("document")
    )
    retained_rows = pack_rows(docs).join(
        materialise(retained_keys, "kept"), "document", "left_semi"
    )
    return retained_rows.dropDuplicates(["document"]).select("row.*")
