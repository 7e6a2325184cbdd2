"""Test decontamination and the positional index against a brute-force sliding-window search."""

import random

import pytest
from pyspark.sql import functions as F

from roadspan.llm.corpus import read_corpus_table
from roadspan.llm.decontamination import measure_contamination, drop_contaminated
from roadspan.llm.positional_index import find_phrases, postings
from roadspan.llm.queries import benchmark_contamination
from tests.llm import brute_force
from tests.llm.samples import (
    assert_same_rows,
    documents,
    edge_case_rows,
    generate_text,
    sha256,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").withColumns(
        {"terms": F.lit(1), "label": F.lit(2)}
    )


def test_edge_cases_short_items_and_threshold_match_brute_force(spark):
    rng = random.Random(11)
    quoted = generate_text("quoted", 30).split()
    window = " ".join(quoted[:13])
    items = [
        (10, " ".join(quoted)),
        (9, window),
        (9, window),
        (2, "ONE!"),
        (3, None),
        (4, "?!"),
        (5, "la " * 20),
    ]
    items += [
        (None, generate_text("twice", 14)),
        (6, "日本語のテキスト"),
        (7, "never seen anywhere"),
    ]
    items += [
        (20 + n, " ".join(rng.choices("xy", k=rng.randint(5, 16)))) for n in range(10)
    ]
    at_threshold = (3, f"{window} {generate_text(3, 247)}")
    below_threshold = (4, f"{generate_text(4, 248)} {window}")
    rows = [
        *edge_case_rows(),
        (1, "_".join(quoted).replace("k", "K")),
        (2, " ".join(quoted[:12])),
        at_threshold,
        below_threshold,
    ]
    rows += [(100 + n, ", ".join(rng.choices("xyY", k=300))) for n in range(20)]
    expected = brute_force.contamination(rows, items)
    result = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(result, [(row[0], *expected[row]) for row in rows])
    assert expected[at_threshold][1:] == (13, ["10", "9"], True)
    assert expected[below_threshold][1:] == (13, ["10", "9"], False)


@pytest.mark.parametrize(("slop", "n_lists"), [(0, 1), (1, 3), (2, 2)])
def test_phrases_match_when_all_terms_are_within_slop(spark, slop, n_lists):
    rng = random.Random(12)
    texts = [rng.choices("abcdefg", k=40) for _ in range(20)]
    phrases = [(str(n), rng.choices("abcdefg", k=n)) for n in range(6)]
    docs = documents(spark, [(n, " ".join(terms)) for n, terms in enumerate(texts)])
    phrases_df = spark.createDataFrame(
        [*phrases, ("none", None)], "label string, terms array<string>"
    )
    matches_df = find_phrases(docs, postings(docs), phrases_df, slop, n_lists).select(
        "row.doc_id", F.inline("matches")
    )
    expected = [
        (n, [label], start)
        for n, terms in enumerate(texts)
        for label, phrase in phrases[1:]
        for start in range(len(terms) + slop)
        if all(
            term in terms[max(pos - slop, 0) : pos + slop + 1]
            for pos, term in enumerate(phrase, start)
        )
    ]
    assert_same_rows(
        matches_df.select("doc_id", "labels", F.explode("starts")), expected
    )


def test_drop_contaminated_with_stored_index_preserves_clean_rows_and_schema(
    spark, tmp_path
):
    docs = documents(
        spark, [(1, "What is two and two?"), (2, "Two and three."), (3, None)]
    )
    postings(docs).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    clean_docs = drop_contaminated(
        docs, benchmark(spark, [(1, "two and two")]), index=index
    )
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(clean_docs.select("doc_id"), [(2,), (3,)])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert_same_rows(
        measure_contamination(documents(spark, [(1, "a")]), benchmark(spark, [])),
        [(1, 1, 0, [], False)],
    )


def test_sample_corpus_contamination_matches_brute_force(
    spark, corpus_dir, corpus_rows
):
    reference = brute_force.contamination(
        corpus_rows, read_corpus_table(spark, corpus_dir, "benchmark").collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids)),
            is_contaminated,
        )
        for (doc_id, _), (
            n_words,
            n_matched,
            item_ids,
            is_contaminated,
        ) in reference.items()
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, corpus_dir), expected)
