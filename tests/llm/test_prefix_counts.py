"""Check prefix token counts against encoding each prefix separately with SentencePiece."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from roadspan.llm import prefix_counts
from roadspan.llm.prefix_counts import prefix_token_counts, token_count, truncated_text
from roadspan.llm.queries import PIECE_TOKENIZER, token_counts, resolve_tokenizer_path
from tests.llm.samples import assert_same_rows, documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    return lambda text: len(reference_tokenizer.encode(text or ""))


def test_prefix_counts_match_sentencepiece(spark, path, count):
    rng = random.Random(3)
    parts = ["   ", " " * 17, "====", "aa", "in", "tion", "12", *"  ▁\n\r;=aé😀𐍈\x00"]
    texts = (
        ["".join(rng.choices(parts, k=25)) for _ in range(300)]
        + [generate_text(n, 20) for n in range(30)]
        + ["", " "]
    )
    counts_df = prefix_token_counts(documents(spark, list(enumerate(texts))), path)
    expected = [
        (n, text, [count(text[:end]) for end in range(len(text) + 1)])
        for n, text in enumerate(texts)
    ]
    assert_same_rows(counts_df, expected)


def test_counts_tokens_in_edge_case_rows(spark, path, count):
    counts_df = prefix_token_counts(documents(spark, edge_case_rows()), path)
    assert_same_rows(
        counts_df.select("doc_id", token_count()),
        [(doc_id, count(text)) for doc_id, text in edge_case_rows()],
    )


def test_mid_word_cache_eviction_preserves_counts(path, count, monkeypatch):
    monkeypatch.setattr(prefix_counts, "_MAX_REMEMBERED", 50)
    texts = [generate_text(1, 500), generate_text(2, 200).replace(" ", "")]
    counter = prefix_counts._PrefixCounter(Path(path).read_bytes())
    counts_array = prefix_counts._count_prefixes(pa.array(texts), counter)
    assert [counts[-1] for counts in counts_array.to_pylist()] == list(
        map(count, texts)
    )


def test_truncation_keeps_longest_prefix_within_token_budget(spark, path, count):
    text = "international understanding " + generate_text(1, 12)
    budgets = [0, 1, 2, 9, 1000]
    counts_df = prefix_token_counts(documents(spark, [(1, text)]), path)
    prefixes = [text[:end] for end in range(len(text) + 1)]
    expected = tuple(
        max(prefix for prefix in prefixes if count(prefix) <= budget)
        for budget in budgets
    )
    assert_same_rows(counts_df.select(*map(truncated_text, budgets)), [expected])
    assert expected[2] == "international understanding"


def test_empty_input_returns_no_rows(spark, path):
    assert prefix_token_counts(documents(spark, []), path).collect() == []


def test_sample_corpus_counts_match_sentencepiece(
    spark, count, corpus_dir, corpus_rows
):
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in corpus_rows
    ]
    assert_same_rows(
        token_counts(spark, corpus_dir).drop("n_chars_within_limit"), expected
    )
