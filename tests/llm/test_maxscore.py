"""Check MaxScore top-k search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadspan.llm.corpus import read_corpus_table
from roadspan.llm.maxscore import quantise, top_k
from roadspan.llm.queries import nearest_embeddings
from tests.llm.samples import assert_same_rows


def vectors(spark, rows):
    conflicting_columns = {"shard": F.lit(1), "score": F.lit(2)}
    return spark.createDataFrame(rows, "id long, vector array<long>").withColumns(
        conflicting_columns
    )


def brute_force_top_k(queries, items, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), item_id)
            for item_id, vector in items
            if item_id != query_id
        )
        yield from (
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    "weights",
    [range(-100, 101), [0] * 12 + [1, 2, 30], [-1, 0, 1], [-(2**27), 2**27, 3]],
    ids=["dense", "sparse", "many ties", "large"],
)
def test_top_k_is_exact_across_shards_and_blocks(spark, weights):
    rng = random.Random(4)
    items = [(n, rng.choices(weights, k=40)) for n in range(400)]
    items += [(1000 + n, items[0][1]) for n in range(200)]
    queries = items[::20] + [
        (5000, [0] * 40),
        (5001, [-abs(weight) for weight in items[1][1]]),
    ]
    result_df = top_k(
        vectors(spark, queries), vectors(spark, items), shard_rows=250, block_rows=12
    )
    assert_same_rows(result_df, brute_force_top_k(queries, items, 5))


def test_handles_edge_case_rows_and_fewer_than_k_items(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1, -1, -1, 7]), (7, [2**40])]
    rows = valid_rows + [valid_rows[0], (None, [9, 9]), (5, None), (6, [1, None])]
    assert_same_rows(
        top_k(vectors(spark, rows), vectors(spark, rows), shard_rows=2),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


def test_large_magnitude_embeddings_are_ranked_exactly(spark, tmp_path):
    rng = random.Random(5)
    rows = [(n, [rng.randint(-128, 128) / 256 for _ in range(3)]) for n in range(120)]
    rows += [
        (150, [1e7, 0.0, 0.5]),
        (200, [0.0, 2.0**127, 0.5]),
        (250, [0.0, -(2.0**50), 0.0]),
        (300, [0.0] * 3),
    ]
    rows += [(201, [0.0, 2.0**127, 0.25]), (202, [0.0, 2.0**127, 0.75])]
    embeddings_df = spark.createDataFrame(
        [*rows, (350, [math.inf]), (400, [math.nan])],
        "vec_id long, embedding array<float>",
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    items = [(n, [math.floor(256 * x) for x in embedding]) for n, embedding in rows]
    hits = brute_force_top_k([item for item in items if item[0] % 50 == 0], items, 5)
    expected = [
        (*hit, score if -(2**63) <= score < 2**63 else None) for *hit, score in hits
    ]
    assert_same_rows(nearest_embeddings(spark, str(tmp_path)), expected)


def test_shard_merge_preserves_order_at_int64_bounds(spark):
    scores = [
        2**80,
        2**63 + 1,
        2**63,
        2**63 - 1,
        256,
        0,
        -1,
        -255,
        -256,
        -(2**63),
        -(2**63) - 1,
        -(2**80),
    ]
    items = [
        (-rank, list(divmod(score, 2**40))) for rank, score in enumerate(scores, 1)
    ]
    result_df = top_k(
        vectors(spark, [(1, [2**40, 1])]), vectors(spark, items), k=12, shard_rows=3
    )
    expected_scores = [None] * 3 + scores[3:-2] + [None] * 2
    assert_same_rows(
        result_df,
        [(1, rank, -rank, score) for rank, score in enumerate(expected_scores, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert (
        top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, empty_df).collect()
        == top_k(single_row_df, single_row_df).collect()
        == []
    )


def test_quantise_floors_values_and_maps_non_finite_to_null(spark):
    floats_df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, math.inf, -math.inf, None, 3e38],)], "x array<float>"
    )
    large_value = 256 * int(np.float32(3e38))
    assert floats_df.select(quantise(F.col("x"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
        large_value,
    ]


def test_sample_embedding_neighbours_match_brute_force(spark, small_dir):
    rows = read_corpus_table(spark, small_dir, "embeddings").collect()
    items = [(row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in rows]
    queries = [item for item in items if item[0] % 50 == 0]
    assert_same_rows(
        nearest_embeddings(spark, small_dir), brute_force_top_k(queries, items, 5)
    )
