"""Check MinHash near-duplicate groups against a brute-force comparison of all pairs."""

import random

import numpy as np

from roadspan.llm.minhash import (
    CirculantHasher,
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from roadspan.llm.queries import near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    assert_same_rows,
    documents,
    in_corpus_order,
    edge_case_rows,
    generate_text,
)


def apply_word_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def assert_groups_match_brute_force(spark, rows, config=MinHashConfig()):
    docs = documents(spark, rows)
    expected = brute_force.near_duplicate_groups(in_corpus_order(docs))
    assert_same_rows(
        near_duplicate_groups(docs, config).drop("document"),
        [(row[0], *expected[row]) for row in rows],
    )
    return expected


def test_signature_match_rate_approximates_jaccard_similarity():
    rng = np.random.default_rng(0)
    hasher = CirculantHasher(192, 1)
    matches = []
    for _ in range(100):
        hashes = rng.integers(2**64, size=2000, dtype=np.uint64)
        matches.append(
            hasher.signature(hashes[:1750]) == hasher.signature(hashes[250:])
        )
    assert abs(np.mean(matches) - 0.75) < 0.015
    assert abs(np.reshape(matches, (-1, 4)).all(axis=1).mean() - 0.75**4) < 0.025


def test_handles_edge_cases_transitive_matches_large_clusters_and_threshold(spark):
    words = generate_text("edge", 104).split()
    chain_words = generate_text("chain", 300).split()
    passage = generate_text("passage", 80)
    at_threshold = (2, " ".join(words[:79]).replace("k", "K"))
    below_threshold = (3, " ".join(words[26:]))
    rows = [
        *edge_case_rows(),
        (1, " ".join(words)),
        at_threshold,
        below_threshold,
        (4, "a b c"),
        (5, "a b b c"),
        (6, "A\tb  c"),
    ]
    rows += [(30 - n, " ".join(chain_words[10 * n : 10 * n + 100])) for n in range(12)]
    rows += [
        (100 + n, apply_word_edits(generate_text("crowd", 150), n, 1 + n % 5))
        for n in range(120)
    ]
    rows += [(300 + n, f"{passage} {generate_text(n, 10 + n % 30)}") for n in range(90)]
    expected = assert_groups_match_brute_force(spark, rows)
    assert (expected[at_threshold][1], expected[below_threshold][1]) == (1, 3)


def test_handles_clusters_requiring_multiple_pivot_batches(spark, monkeypatch):
    monkeypatch.setattr("roadspan.llm.minhash._PIVOTS_AT_ONCE", 4)
    rng = random.Random(13)
    passages = [generate_text(n, 40) for n in range(16)]
    rows = [(n, " ".join(sorted(rng.sample(passages, 10)))) for n in range(60)]
    assert_groups_match_brute_force(spark, rows, MinHashConfig(bands=24, band_rows=1))


def test_finds_near_duplicates_when_every_bucket_starts_with_a_non_match(spark):
    passage = generate_text("passage", 200)
    non_matching_rows = [(n, f"{passage} {generate_text(n, 6)}") for n in range(60)]
    near_duplicate_rows = [(100, f"{passage} twin a"), (101, f"{passage} twin b")]
    groups_df = near_duplicate_groups(
        documents(spark, non_matching_rows + near_duplicate_rows),
        MinHashConfig(percent=98, bands=4, band_rows=1),
    )
    assert_same_rows(
        groups_df.filter("not kept").select("doc_id", "component_id"), [(101, 100)]
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            (2, text),
            (1, text + " more"),
            (1, text + " more"),
            (3, None),
            (4, None),
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,), (4,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir, corpus_rows):
    expected = brute_force.near_duplicate_groups(corpus_rows)
    assert_same_rows(
        near_duplicates(spark, corpus_dir),
        [(row[0], *expected[row]) for row in corpus_rows],
    )
