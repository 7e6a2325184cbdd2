"""Test byte-level deduplication with run-length indexes against the brute-force reference."""

import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadspan.llm.arrays import flatten_bytes
from roadspan.llm.byte_dedup import remove_repeated_bytes
from roadspan.llm.queries import repeated_bytes
from roadspan.llm.run_index import RunLengthIndex
from tests.llm import brute_force
from tests.llm.samples import (
    assert_same_rows,
    documents,
    in_corpus_order,
    edge_case_rows,
    generate_text,
    sha256,
)


def build_index(texts):
    return RunLengthIndex(*flatten_bytes(pa.array(texts, pa.binary())))


def assert_matches_brute_force(spark, rows, window, **options):
    docs = documents(spark, rows)
    expected = brute_force.without_repeated_bytes(in_corpus_order(docs), window)
    result = remove_repeated_bytes(docs, window, **options).withColumn(
        "spans", F.size("spans")
    )
    assert_same_rows(result, [(row[0], *expected[row]) for row in rows])


@pytest.mark.parametrize("seed", range(20))
def test_index_finds_valid_matches_and_all_later_occurrences(seed):
    rng = random.Random(seed)
    texts = [
        bytes(rng.choices(b"\x00a\xff"[: 1 + seed % 3], k=rng.randint(0, 40)))
        for _ in range(seed)
    ]
    symbols = [symbol for i, text in enumerate(texts) for symbol in (*text, -1 - i)]
    index = build_index(texts)
    for pos, (length, match_pos) in enumerate(zip(*index.matching_statistics(6))):
        assert length == 0 or (
            match_pos != pos
            and len(commonprefix([symbols[pos : pos + 6], symbols[match_pos:]]))
            == length
        )
    windows = [symbols[pos : pos + 6] for pos in range(len(symbols))]
    assert index.later_occurrences(6).tolist() == [
        pos for pos, window in enumerate(windows) if window in windows[:pos]
    ]


def test_duplicate_texts_add_few_runs():
    text = generate_text(1, 200).encode()
    assert build_index([text] * 50).n_runs <= build_index([text]).n_runs + 50


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 4000], ids=["one shard", "crowded anchors"]
)
def test_edge_cases_and_frequent_passage_match_brute_force(spark, shard_bytes):
    letters = "".join(random.Random(5).choices("abcdefghij", k=300))
    rows = [
        *edge_case_rows(),
        (1, letters),
        (2, f"<{letters[:99]}>"),
        (3, f"<{letters[100:200]}>"),
        (4, letters[-60:]),
    ]
    rows += [
        (5, letters[:50]),
        (6, letters[50:100]),
        (7, generate_text(7, 30) * 3),
        (0, "é" * 80 + letters[150:290]),
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 15)} {generate_text('passage', 40)} {generate_text(-n, 15)}",
        )
        for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, 100, shard_bytes=shard_bytes)


def test_short_windows_over_small_alphabet_match_brute_force(spark):
    rng = random.Random(6)
    rows = [(n, "".join(rng.choices("abc", k=rng.randint(0, 2500)))) for n in range(90)]
    assert_matches_brute_force(spark, rows, 13, shard_bytes=30_000)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_sample_corpus_digests_match_brute_force(spark, corpus_dir, corpus_rows):
    expected = brute_force.without_repeated_bytes(corpus_rows, 100)
    digests = [
        (doc_id, *counts, sha256(deduplicated))
        for (doc_id, _), (*counts, deduplicated) in expected.items()
    ]
    assert_same_rows(repeated_bytes(spark, corpus_dir), digests)
