"""A class-based n-gram language model (Brown et al., 1992).

A word's probability is the transition probability of its class given the preceding classes, times the word's
emission probability within that class. Classes are learned by exchange clustering of units. Each frequent word
is its own unit, while rare and unseen words map to a unit by suffix hash. Every rare word that meets the
minimum count is then reassigned to the class that best fits its contexts. The unit table has a bounded size;
rare-word counts and classes grow with the corpus, so they stay in a distributed table and are joined.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.llm.arrays import flatten_bytes, hash_pair, to_list_array, sum_by_row
from roadspan.llm.corpus import select_id_and_text, text_or_empty
from roadspan.llm.exchange import cluster_units, find_most_likely_classes
from roadspan.llm.tasks import Batches, map_batches, split_batches
from roadspan.llm.word_join import iter_rows, join_words, look_up, pack_words
from roadspan.llm.words import Words, count_words, most_frequent_words, split_words
from roadspan.sources.scratch import materialise

_ENDING_BYTES, _ENDING_BITS = 3, 10
# Unit 0 is the end-of-text token, followed by the suffix units and then the frequent words.
_END, _FIRST_WORD = 0, 1 + (1 << _ENDING_BITS)
# Below this count a word's class cannot be estimated reliably, so it keeps the class of its suffix.
_MIN_OCCURRENCES = 5
# Subtracted from the count of each such word to reserve probability mass for unseen words with its suffix.
_DISCOUNT = 0.6
_BATCH_BYTES = 2 << 20
_CONTEXT_DTYPE = np.dtype(
    [
        ("number", np.int32),
        ("after", np.int16),
        ("before", np.int16),
        ("uses", np.int32),
    ]
)
_ENTRY_DTYPE = np.dtype(
    [("number", np.int32), ("word_class", np.int32), ("occurrences", np.int64)]
)
_REASSIGNED_SCHEMA = pa.schema(
    {
        "word": pa.binary(),
        "occurrences": pa.int64(),
        "unit": pa.int64(),
        "word_class": pa.int64(),
    }
)


def _words_to_units(
    words: pa.BinaryArray, frequent_words: pa.BinaryArray
) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    suffix_hashes = np.zeros(len(words), np.uint64)
    for i in range(1, _ENDING_BYTES + 1):
        suffix_hashes = hash_pair(
            suffix_hashes, data[np.maximum(offsets[1:] - i, offsets[:-1])]
        )
    indices = pc.index_in(words, value_set=frequent_words).fill_null(-1).to_numpy()
    return np.where(
        indices >= 0,
        _FIRST_WORD + indices,
        1 + (suffix_hashes >> np.uint64(64 - _ENDING_BITS)).view(np.int64),
    )


def _build_unit_sequence(words: Words, units: np.ndarray) -> np.ndarray:
    return np.insert(units[words.codes], words.bounds[1:], _END)


def _split_into_parts(docs: DataFrame, frequent_words: pa.BinaryArray) -> DataFrame:
    """Pack each chunk into one row (a part) with its ``doc_ids``, ``units``, rare words and their token ``numbers``."""

    def tokenise(batches: Batches) -> Batches:
        for chunk in split_batches(batches, _BATCH_BYTES):
            words = split_words(chunk["text"], lower=True)
            units = _words_to_units(words.distinct, frequent_words).astype(
                np.min_scalar_type(_FIRST_WORD + len(frequent_words))
            )
            is_rare = units < _FIRST_WORD
            columns = {
                "doc_ids": to_list_array(chunk["doc_id"], np.array([0, len(chunk)])),
                "units": [_build_unit_sequence(words, units).tobytes()],
                "numbers": [
                    (np.cumsum(is_rare, dtype=np.int32) - 1)[
                        words.codes[is_rare[words.codes]]
                    ].tobytes()
                ],
                "words": pack_words(
                    words.distinct.filter(is_rare), np.array([0, is_rare.sum()])
                ),
                "n_words": [int(is_rare.sum())],
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_ids array<long>, units binary, numbers binary, words binary, n_words long"
    )
    parts = map_batches(select_id_and_text(docs), tokenise, schema)
    return materialise(
        parts.withColumn("piece", F.monotonically_increasing_id()), "parts"
    )


def _unpack_part(part: dict, n_units: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a part's unit sequence, the positions of its rare tokens, and their indices into its rare words."""
    sequence = np.frombuffer(part["units"], np.min_scalar_type(n_units))
    rare_positions = np.flatnonzero((sequence != _END) & (sequence < _FIRST_WORD))
    return sequence, rare_positions, np.frombuffer(part["numbers"], np.int32)


def _resolve_tokens(
    part: dict, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unit, class and rare-word count (0 if unmatched) for a part with lookup results."""
    sequence, rare_positions, word_indices = _unpack_part(part, len(classes))
    matches = np.frombuffer(b"".join(part["found"] or []), _ENTRY_DTYPE)
    entries = np.zeros(part["n_words"], _ENTRY_DTYPE)
    entries.put(matches["number"], matches)
    entries = entries.take(word_indices)
    token_classes = classes[sequence]
    rare_counts = np.zeros(len(sequence), np.int64)
    token_classes[rare_positions] = np.where(
        entries["occurrences"] > 0, entries["word_class"], token_classes[rare_positions]
    )
    rare_counts[rare_positions] = entries["occurrences"]
    return sequence, token_classes, rare_counts


def _discount_counts(occurrences: np.ndarray) -> np.ndarray:
    return occurrences - _DISCOUNT * (occurrences < _MIN_OCCURRENCES)


def _ngram_indices(classes: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Return the flat index of the n-gram ending at each token, left-padding texts with end-of-text tokens."""
    columns = [classes, np.roll(classes, 1)]
    while len(columns) < len(shape):
        columns.append(np.where(columns[-1] == _END, _END, np.roll(columns[-1], 1)))
    return np.ravel_multi_index(columns[::-1], shape)


def _smooth_witten_bell(counts: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, interpolating from class unigram probabilities up to the order of ``counts``."""
    for order in range(2, counts.ndim + 1):
        order_counts = counts.sum(axis=tuple(range(counts.ndim - order)))
        weight = np.count_nonzero(order_counts, axis=-1, keepdims=True) + 1
        probabilities = (order_counts + weight * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + weight
        )
    return probabilities


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based n-gram model.

    ``classes``, ``counts`` and ``emissions`` are indexed by unit. A suffix unit represents an unseen word, so its
    count is 0. ``transitions`` is indexed by the classes of an n-gram. ``rare_words`` holds the ``occurrences`` and
    ``word_class`` of each ``word`` not in ``frequent``, and its ``gain`` in log10 emission over an unseen word.
    """

    frequent: pa.BinaryArray
    classes: np.ndarray
    counts: np.ndarray
    emissions: np.ndarray
    class_sizes: np.ndarray
    transitions: np.ndarray
    rare_words: DataFrame
    n_tokens: int
    n_distinct: int

    def units_of(self, words: list[str]) -> np.ndarray:
        """Return the unit id of each word. Words must already be lowercased."""
        return _words_to_units(pa.array(words, pa.binary()), self.frequent)


def _assign_rare_word_classes(
    parts: DataFrame, words: DataFrame, classes: np.ndarray, bigram_counts: np.ndarray
) -> DataFrame:
    """Assign each rare word its most likely ``word_class`` given the classes of all its neighbours."""
    n_classes = len(bigram_counts)

    def count_contexts(part: dict) -> list[np.ndarray]:
        sequence, positions, word_indices = _unpack_part(part, len(classes))
        shape = (part["n_words"], n_classes, n_classes)
        cells = np.ravel_multi_index(
            (
                word_indices,
                classes[sequence[positions + 1]],
                classes[sequence[positions - 1]],
            ),
            shape,
        )
        cells, counts = np.unique(cells, return_counts=True)
        return [*np.unravel_index(cells, shape), counts]

    def assign_classes(
        shard: pa.Table, rows: np.ndarray, _: np.ndarray, contexts: np.ndarray
    ) -> list:
        next_counts, prev_counts = (
            np.bincount(
                rows * n_classes + contexts[side],
                contexts["uses"],
                len(shard) * n_classes,
            ).reshape(-1, n_classes)
            for side in ("after", "before")
        )
        return [
            shard["word"],
            shard["occurrences"],
            shard["unit"],
            find_most_likely_classes(bigram_counts, next_counts, prev_counts),
        ]

    return materialise(
        join_words(
            parts,
            words,
            _CONTEXT_DTYPE,
            count_contexts,
            assign_classes,
            _REASSIGNED_SCHEMA,
        ),
        "moved",
    )


def _count_class_ngrams(
    joined_parts: DataFrame, classes: np.ndarray, shape: tuple
) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Batches:
        totals = np.zeros(math.prod(shape), np.int64)
        for part in iter_rows(batches):
            _, token_classes, _ = _resolve_tokens(part, classes)
            totals += np.bincount(
                _ngram_indices(token_classes, shape), minlength=len(totals)
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "grams": totals[totals > 0]}
        )

    partial_counts = map_batches(joined_parts, count_ngrams, "cell long, grams long")
    # Materialising releases the lookup's shuffle files before scoring needs the disk space.
    total_counts = materialise(
        partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")), "grams"
    ).toArrow()
    counts = np.zeros(shape)
    counts.flat[total_counts["cell"].to_numpy()] = total_counts["grams"].to_numpy()
    return counts


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    order: int = 3,
    n_frequent: int = 1 << 15,
    sweeps: int = 2,
) -> ClassModel:
    """Train a model on ``text``, tokenised into ASCII-lowercased words plus one end-of-text token per row.

    Null text is treated as empty, duplicate rows are each counted, and other columns are ignored. On empty input,
    the end-of-text token and the unseen word of each suffix unit are equally likely.
    """
    if n_classes < 2 or order < 2:
        raise ValueError("a class model needs two classes and an order of two at least")
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = materialise(count_words(texts, lower=True), "vocabulary")
    frequent_words = (
        most_frequent_words(vocabulary, n_frequent, _MIN_OCCURRENCES)
        .toArrow()["word"]
        .combine_chunks()
    )

    def add_units(batches: Batches) -> Batches:
        return (
            batch.append_column(
                "unit", pa.array(_words_to_units(batch["word"], frequent_words))
            )
            for batch in batches
        )

    def to_units(column: pa.Array) -> np.ndarray:
        words = split_words(column, lower=True)
        return _build_unit_sequence(
            words, _words_to_units(words.distinct, frequent_words)
        )

    word_units = map_batches(
        vocabulary, add_units, "word binary, occurrences long, unit long"
    )
    aggregations = [F.sum("occurrences").alias("tokens"), F.count("*").alias("words")]
    unit_stats = materialise(word_units.groupBy("unit").agg(*aggregations), "units")
    token_counts, distinct_counts = np.zeros(
        (2, _FIRST_WORD + len(frequent_words)), np.int64
    )
    units, *totals = (column.to_numpy() for column in unit_stats.toArrow().columns)
    token_counts[units], distinct_counts[units] = totals
    token_counts[_END] = texts.count()
    distinct_counts[_END] = token_counts[_END] > 0
    n_tokens = int(token_counts.sum())
    n_distinct = int(distinct_counts.sum())

    classes, bigram_counts = cluster_units(
        texts, to_units, token_counts, n_classes, sweeps
    )
    parts = _split_into_parts(
        texts.withColumn("doc_id", F.lit(None)), frequent_words
    ).drop("doc_ids")
    rare_vocab = word_units.filter(F.col("unit") < _FIRST_WORD)
    reassigned = _assign_rare_word_classes(
        parts,
        rare_vocab.filter(F.col("occurrences") >= _MIN_OCCURRENCES),
        classes,
        bigram_counts,
    )
    move_stats = reassigned.groupBy("unit", "word_class").agg(*aggregations).toArrow()
    source_units, target_classes, moved_tokens, moved_words = (
        column.to_numpy() for column in move_stats.columns
    )
    np.subtract.at(token_counts, source_units, moved_tokens)
    np.subtract.at(distinct_counts, source_units, moved_words)

    # Add a pseudocount to the end-of-text token and each suffix unit to avoid zero probabilities.
    smoothed_counts = token_counts + (
        np.arange(len(token_counts)) < _FIRST_WORD
    ).astype(float)
    class_sizes = np.bincount(classes, smoothed_counts, n_classes) + np.bincount(
        target_classes, moved_tokens, n_classes
    )
    ngram_counts = _count_class_ngrams(
        look_up(parts, reassigned, _ENTRY_DTYPE), classes, (n_classes,) * order
    )
    counts = token_counts.copy()
    suffix_units = np.s_[_END + 1 : _FIRST_WORD]
    counts[suffix_units], smoothed_counts[suffix_units] = (
        0,
        _DISCOUNT * distinct_counts[suffix_units] + 1,
    )
    emissions = smoothed_counts / class_sizes[classes]

    def compute_rare_word_stats(batches: Batches) -> Batches:
        for batch in batches:
            occurrences, unit, assigned_class = (
                batch[name].to_numpy() for name in ("occurrences", "unit", "word_class")
            )
            word_class = np.where(assigned_class < 0, classes[unit], assigned_class)
            gain = np.log10(
                _discount_counts(occurrences)
                / class_sizes[word_class]
                / emissions[unit]
            )
            yield pa.record_batch(
                {
                    "word": batch["word"],
                    "occurrences": occurrences,
                    "word_class": word_class,
                    "gain": gain,
                }
            )

    with_classes = rare_vocab.join(
        reassigned.select("word", "word_class"), "word", "left"
    ).fillna(-1, "word_class")
    rare_words = map_batches(
        with_classes,
        compute_rare_word_stats,
        "word binary, occurrences long, word_class long, gain double",
    )
    return ClassModel(
        frequent=frequent_words,
        classes=classes,
        counts=counts,
        emissions=emissions,
        class_sizes=class_sizes,
        transitions=_smooth_witten_bell(ngram_counts, class_sizes / class_sizes.sum()),
        rare_words=materialise(rare_words, "rare_words"),
        n_tokens=n_tokens,
        n_distinct=n_distinct,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each row's log10 probability (``score``) and ``perplexity``.

    The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, an
    add-one unigram baseline. Null or blank text is scored as a single end-of-text token, and long texts are
    not truncated. Rows are scored independently, so null ids and duplicate rows are preserved. Other columns
    are ignored.
    """
    classes = model.classes
    counts = model.counts
    emissions = model.emissions
    class_sizes = model.class_sizes
    transitions = model.transitions
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)

    def score_batches(batches: Batches) -> Batches:
        for part in iter_rows(batches):
            sequence, token_classes, rare_counts = _resolve_tokens(part, classes)
            token_emissions = emissions[sequence]
            rare_positions = np.flatnonzero(rare_counts)
            token_emissions[rare_positions] = (
                _discount_counts(rare_counts[rare_positions])
                / class_sizes[token_classes[rare_positions]]
            )
            probabilities = (
                transitions.ravel()[_ngram_indices(token_classes, transitions.shape)]
                * token_emissions
            )
            occurrences = rare_counts + counts[sequence]
            offsets = np.append(0, np.flatnonzero(sequence == _END) + 1)
            columns = {
                "doc_id": pa.array(part["doc_ids"], pa.int64()),
                "n_tokens": np.diff(offsets),
                "n_known": sum_by_row(occurrences > 0, offsets),
                "base_score": np.add.reduceat(np.log10(occurrences + 1), offsets[:-1])
                - np.diff(offsets) * log_total,
                "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
            }
            yield pa.record_batch(columns)

    joined_parts = look_up(
        _split_into_parts(docs, model.frequent), model.rare_words, _ENTRY_DTYPE
    )
    scored = map_batches(
        joined_parts,
        score_batches,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
