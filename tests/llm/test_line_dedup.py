"""Check edit-distance line deduplication against a brute-force comparison with all earlier lines."""

import random

import pytest
from pyspark.sql import functions as F

from roadspan.llm.edit_distance import within_edit_distance
from roadspan.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from roadspan.llm.queries import repeated_lines
from tests.llm.brute_force import edit_distance, without_repeated_lines
from tests.llm.samples import (
    assert_same_rows,
    documents,
    in_corpus_order,
    edge_case_rows,
    generate_text,
)


def apply_char_edits(text, rng, n_edits, alphabet="abé😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_bit_parallel_edit_distance_matches_full_matrix(spark):
    rng = random.Random(9)
    limits = [0, 1, 2, 3, 7, 30]
    texts = [
        "".join(rng.choices("abé😀"[: rng.randint(1, 4)], k=rng.randint(0, 40)))
        for _ in range(1500)
    ]
    pairs = [
        (text, apply_char_edits(text, rng, rng.choice([0, 1, 2, 3, 4, 5, 12, 90])))
        for text in texts
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    result_df = pairs_df.select(
        "*",
        *(
            within_edit_distance(F.col("one"), F.col("other"), limit)
            for limit in limits
        ),
    )
    distances = [edit_distance(*pair) for pair in pairs]
    assert_same_rows(
        result_df,
        [
            (*pair, *(distance <= limit for limit in limits))
            for pair, distance in zip(pairs, distances)
        ],
    )


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_edge_cases_and_similar_line_clusters_match_brute_force(spark, max_edits):
    rng = random.Random(10)
    lines = [
        apply_char_edits(generate_text(n % 25, 5), rng, rng.randint(0, 4))
        for n in range(300)
    ]
    lines += [
        apply_char_edits(generate_text("crowd", 12), rng, rng.randint(1, 3), "xyzw")
        for _ in range(400)
    ]
    lines += [
        f"All rights reserved by the holder of ticket {rng.randrange(10**6):06}"
        for _ in range(400)
    ]
    lines += ["", "}"] * 20
    rng.shuffle(lines)
    long_line = generate_text("long", 30_000)
    rows = [
        *edge_case_rows(),
        (950, f"x{long_line}x"),
        *((n, "\n".join(lines[n::100])) for n in range(100)),
    ]
    docs = documents(spark, rows)
    expected = without_repeated_lines(in_corpus_order(docs), max_edits, 16)
    assert_same_rows(
        deduplicate_lines(docs, max_edits).drop("emptied"),
        [(row[0], *expected[row]) for row in rows],
    )


def test_preserves_schema_and_drops_emptied_documents(spark):
    footer = "Subscribe to our newsletter today"
    rows = [
        (1, f"{footer}\nok"),
        (2, f"ok\n{footer}!\nA line that is its own"),
        (3, f"ok\n{footer}"),
    ]
    docs = documents(spark, [*rows, (4, None), (5, "ok")]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (1, f"{footer}\nok", 36),
        (2, "A line that is its own", 22),
        (4, None, None),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_drops_duplicate_short_lines_but_keeps_similar_and_blank_lines(spark):
    # The boilerplate is synthetic test data.
    rows = [
        (1, "Advertisement\n\ncat\n \n}\n}"),
        (2, "car\n\nAdvertisement\n \ncap"),
        (3, "}\nAdvertisement"),
    ]
    expected = [
        (1, 6, 1, False, "Advertisement\n\ncat\n \n}"),
        (2, 5, 1, False, "car\n\n \ncap"),
        (3, 2, 2, True, ""),
    ]
    assert_same_rows(deduplicate_lines(documents(spark, rows)), expected)


def test_drops_document_only_if_line_removal_leaves_it_blank(spark):
    # The footer, shopping list and verse are synthetic test data.
    footer = "Subscribe to our newsletter today"
    shopping_list = "eggs\nflour\n\nmilk"
    verse = "山の朝\n川の音"
    unchanged_rows = [(1, footer), (2, " \n")]
    rows_with_unique_lines = [
        (3, f"{shopping_list}\n{footer}"),
        (4, f"{footer}!\n{verse}"),
    ]
    boilerplate_only_rows = [
        (5, f"\n{footer}\n\t\u3000\r"),
        (6, f"{footer}\n{' ' * 20}"),
    ]
    deduplicated_df = drop_repeated_lines(
        documents(
            spark, unchanged_rows + rows_with_unique_lines + boilerplate_only_rows
        )
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [*unchanged_rows, (3, shopping_list), (4, verse)],
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_sample_corpus_lines_match_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (row[0], *result)
        for row, result in without_repeated_lines(corpus_rows, 2, 16).items()
    ]
    assert_same_rows(repeated_lines(spark, corpus_dir).drop("emptied"), expected)
