"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F

from roadspan.llm.corpus import document_key

# Names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "row",
    "document",
    "id",
    "size",
    "bucket",
    "chunk",
    "line",
    "staying",
    "matches",
    "score",
    "kept",
    "a.b",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words):
    """Generate words from random syllables. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ten",
        "ur",
        "sho",
        "é",
        "ñ",
        "bra",
        "ist",
        "the",
        "ing",
        "Ou",
        "z",
        "7",
        "dö",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_rows():
    """Return rows covering nulls, blanks, duplicate rows and IDs, unusual characters, and very long texts and words."""
    duplicate_text = generate_text("twice", 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, generate_text("no id", 40)),
        (None, duplicate_text),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, generate_text("shared id", 50) + "\n" + duplicate_text),
        (904, generate_text("shared id", 50) + "\n" + generate_text("other end", 30)),
        (-5, "One"),
        (2**62, "one"),
        (
            905,
            "ΟΔΟΣ İstanbul e\u0301 ﬁn 😀😀 日本語のテキスト a\xa0b\u2028c\x85d\x1ce \x00 ▁x",
        ),
        (905, "  <s> it's <|endoftext|>!\r\n"),
        (906, "a" * 30_000 + " " + "ab" * 500),
        (907, generate_text("long", 30_000)),
        (908, "la " * 400),
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)
    return docs.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


def in_corpus_order(docs):
    """Collect the distinct (doc_id, text) rows, sorted by document key."""
    return list(
        map(
            tuple,
            docs.select("doc_id", "text").distinct().orderBy(document_key()).collect(),
        )
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_same_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, ignoring row order."""
    actual_rows = sorted(map(tuple, df.collect()), key=repr)
    expected_rows = sorted(expected, key=repr)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = actual_row == expected_row
        assert (
            is_equal
        ), f"{repr(actual_row)[:300]} instead of {repr(expected_row)[:300]}"
