"""Test that the class-based language model has exact counts, is normalized, and beats unigrams on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from roadspan.llm.class_model import score_documents, train_class_model
from roadspan.llm.corpus import read_corpus_table
from roadspan.llm.exchange import find_best_class
from roadspan.llm.queries import language_model_scores
from tests.llm.samples import (
    documents,
    in_corpus_order,
    lower,
    edge_case_rows,
    split_words,
)

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "fox", "owl"],
    ["runs", "naps", "eats"],
]


def tokenize_with_eos(text):
    return [*split_words(lower(text)), None]


def unigram_results(training, rows):
    counts = Counter(token for _, text in training for token in tokenize_with_eos(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize_with_eos(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 1) / denominator) for count in freqs
        )


def assert_unigram_results(scored, expected):
    actual = sorted(
        ((row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored),
        key=repr,
    )
    assert actual == [
        (*exact_fields, pytest.approx(score))
        for *exact_fields, score in sorted(expected, key=repr)
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(8)
    return [
        (
            n,
            " ".join(rng.choice(words) for words in WORD_CLASSES * 6)
            + f" rare{n % 150}",
        )
        for n in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_class_model(documents(spark, training), n_classes=8, sweeps=3)


@pytest.mark.parametrize("seed", range(10))
def test_find_best_class_maximizes_recomputed_likelihood(seed):
    rng = np.random.default_rng(seed)
    sequence = rng.integers(8, size=200)
    classes = np.array([0, *rng.integers(1, 5, size=7)])
    successors, unit = np.roll(sequence, -1), 3

    def count_bigrams(assignment):
        return (
            np.bincount(5 * assignment[sequence] + assignment[successors], minlength=25)
            .reshape(5, 5)
            .astype(float)
        )

    def log_likelihood(target):
        counts = count_bigrams(np.where(np.arange(8) == unit, target, classes))
        return sum(
            n * math.log(n / counts[a].sum() / counts[:, b].sum())
            for (a, b), n in np.ndenumerate(counts)
            if n
        )

    successor_counts = np.bincount(
        classes[successors[sequence == unit]], minlength=5
    ).astype(float)
    predecessor_counts = np.bincount(
        classes[sequence[successors == unit]], minlength=5
    ).astype(float)
    n_self_loops = np.sum((sequence == unit) & (successors == unit))
    best_class = find_best_class(
        count_bigrams(classes),
        classes[unit],
        successor_counts,
        predecessor_counts,
        n_self_loops,
    )
    assert log_likelihood(best_class) == pytest.approx(
        max(map(log_likelihood, range(1, 5)))
    )


def test_no_class_mixes_parts_of_speech(model):
    articles, nouns, verbs = (
        set(model.classes[model.units_of(words)]) for words in WORD_CLASSES
    )
    assert not (articles & nouns or nouns & verbs or verbs & articles)


def test_transition_and_emission_probabilities_sum_to_one(model):
    assert np.allclose(model.transitions.sum(axis=-1), 1)
    rare_words = model.rare_words.collect()
    units = model.units_of([row.word.decode() for row in rare_words])
    emission_totals = np.bincount(model.classes, model.emissions)
    np.add.at(
        emission_totals,
        model.classes[units],
        model.emissions[units] * [10**row.gain for row in rare_words],
    )
    assert len(rare_words) == 150
    assert np.allclose(emission_totals[np.unique(model.classes)], 1)


def test_score_is_log_product_of_transitions_and_emissions(spark, model):
    words = ["the", "cat", "rare7", "unseen"]
    units = [0, 0, *model.units_of(words), 0]
    classes = model.classes[units]
    token_probs = (
        model.transitions[classes[:-2], classes[1:-1], classes[2:]]
        * model.emissions[units[2:]]
    )
    gain = model.rare_words.filter("word = binary('rare7')").first().gain
    scored = score_documents(
        documents(spark, [(0, "a fox eats"), (1, " ".join(words))]).coalesce(1), model
    )
    assert scored.filter("doc_id = 1").first().score == pytest.approx(
        np.log10(token_probs).sum() + gain
    )


def test_rare_words_are_classified_by_context(spark, training):
    # A synthetic noun and verb that share a suffix.
    rows = [
        *training,
        *((1000 + n, "the zorbix runs a cat plubix one dog naps") for n in range(6)),
    ]
    trained = train_class_model(
        documents(spark, rows), n_classes=8, n_frequent=10, sweeps=3
    )
    docs = documents(
        spark, [(1, "the zorbix plubix a cat"), (2, "the plubix zorbix a cat")]
    )
    grammatical, swapped = score_documents(docs, trained).orderBy("doc_id").collect()
    assert grammatical.score > swapped.score + 2

    rare_words = trained.rare_words.collect()
    class_by_word = {row.word.decode(): row.word_class for row in rare_words}
    assert class_by_word["zorbix"] in trained.classes[trained.units_of(WORD_CLASSES[1])]
    assert class_by_word["plubix"] in trained.classes[trained.units_of(WORD_CLASSES[2])]
    emission_totals = np.bincount(trained.classes, trained.emissions)
    oov_probs = trained.emissions[trained.units_of(list(class_by_word))]
    np.add.at(
        emission_totals,
        list(class_by_word.values()),
        oov_probs * [10**row.gain for row in rare_words],
    )
    assert np.allclose(emission_totals[np.unique(trained.classes)], 1)


def test_scrambled_word_order_increases_perplexity(spark, model):
    docs = documents(
        spark, [(1, "The cat runs a dog naps"), (2, "runs cat The naps dog a")]
    )
    grammatical, scrambled = score_documents(docs, model).orderBy("doc_id").collect()
    assert grammatical.base_score == pytest.approx(scrambled.base_score)
    assert grammatical.perplexity < scrambled.perplexity / 10


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_scores_edge_cases_with_degenerate_training_data(spark, rows):
    trained = train_class_model(
        documents(spark, rows), n_classes=4, n_frequent=50, sweeps=1
    )
    scored = score_documents(
        documents(spark, [*edge_case_rows(), (1, "never seen")]), trained
    ).collect()
    assert_unigram_results(
        scored, unigram_results(rows, [*edge_case_rows(), (1, "never seen")])
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_input_returns_no_rows(spark, model):
    assert score_documents(documents(spark, []), model).collect() == []


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(
    spark, small_dir
):
    rows = in_corpus_order(read_corpus_table(spark, small_dir, "documents"))
    training = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored = language_model_scores(spark, small_dir).collect()
    assert_unigram_results(scored, unigram_results(training, rows))
    assert {row.train_tokens for row in scored} == {
        sum(len(tokenize_with_eos(text)) for _, text in training)
    }
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(training)
    assert sum(row.score - row.base_score for row in held_out) > 0.3 * sum(
        row.n_tokens for row in held_out
    )
