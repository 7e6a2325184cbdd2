"""Test word-level deduplication by window doubling against the brute-force reference."""

import random

import pytest

from roadspan.llm.doubling import iter_doubling_levels, remove_repeated_words
from roadspan.llm.queries import repeated_words
from roadspan.session import session_options
from tests.llm import brute_force
from tests.llm.samples import (
    assert_same_rows,
    documents,
    in_corpus_order,
    edge_case_rows,
    generate_text,
    sha256,
    split_words,
)


def assert_matches_brute_force(spark, rows, window, **options):
    docs = documents(spark, rows)
    expected = brute_force.without_repeated_words(in_corpus_order(docs), window)
    result = remove_repeated_words(docs, window, **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        ((row[0], *expected[row]) for row in rows), key=repr
    )


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    words = generate_text("source", 100).split()
    rows = [
        *edge_case_rows(),
        (1, " ".join(words)),
        (2, " ".join(words[:19])),
        (3, "\n\t".join(words[30:50])),
    ]
    rows += [
        (4, " ".join(words[:10] + words[50:60])),
        (5, " ".join(words).upper()),
        (0, " ".join(words[75:])),
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 15)} {generate_text('passage', 60)} {generate_text(-n, 15)}",
        )
        for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize(("window", "first_length"), [(9, 2), (3, 5)])
def test_custom_windows_over_small_vocabulary_match_brute_force(
    spark, window, first_length
):
    rng = random.Random(7)
    rows = [
        (n, " ".join(rng.choices(["a", "bb", "é"], k=rng.randint(0, 200))))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, window, first_length=first_length)


def test_keeps_first_occurrence_when_chunk_spans_arrow_batches(spark):
    rows = [
        (
            n,
            " ".join(
                f"{generate_text(n, 25)} {separator}"
                for separator in ("one", "two", "three")
            ),
        )
        for n in range(30)
    ]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_matches_brute_force(spark, rows, 20)


def test_doubling_continues_until_no_candidates_remain(spark):
    short = generate_text("short", 12)
    long = generate_text("long", 25)
    docs = documents(
        spark,
        [
            (1, f"{short} one {long}"),
            (2, f"{long} two {short} {generate_text(2, 100)}"),
        ],
    )
    levels = [
        (n, sorted(row.text.decode() for row in candidates.collect()))
        for n, candidates in iter_doubling_levels(docs, 8)
    ]
    assert levels == [(8, sorted([short, long] * 2)), (16, [long] * 2), (32, [])]


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x\n\ny a b\tc z\n")])
    result = remove_repeated_words(docs, window=3).filter("doc_id = 2").first()
    assert (result.text, result.spans) == ("x\n\ny  z\n", [(5, 10)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []


def test_sample_corpus_digests_match_brute_force(spark, corpus_dir, corpus_rows):
    expected = brute_force.without_repeated_words(corpus_rows, 20)
    digests = [
        (doc_id, *counts, sha256(deduplicated))
        for (doc_id, _), (*counts, deduplicated) in expected.items()
    ]
    assert_same_rows(repeated_words(spark, corpus_dir), digests)
