"""A linear classifier over character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark computes each n-gram's document frequency in the toxic and clean classes. Discriminative n-grams become
features whose value, when present, is their log-count ratio. A logistic regression is then fitted on all
labelled texts. Because of the scaling, n-grams with the strongest ratios are regularised the least.

Candidates are all n-grams of 3 to 5 characters, plus word-initial n-grams of up to 12 to capture stems. A
single occurrence is often noise, so a second occurrence is a separate feature. Features are not normalised by
text length, which would dilute an insult in a long text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roadspan.llm.arrays import (
    lengths_to_offsets,
    hash_pair,
    to_list_array,
    offsets_to_row_indices,
    find_run_offsets,
    sum_by_row,
    rolling_hash,
)
from roadspan.llm.corpus import broadcast_if_small, text_or_empty
from roadspan.llm.tasks import (
    Batches,
    combine_counts,
    map_batches,
    split_batches,
    release_memory,
    ship_library,
)
from roadspan.sources.scratch import materialise

THRESHOLD = 0.5

_SHORTEST, _LONGEST, _LONGEST_STEM = 3, 5, 12
# An n-gram that is not at least twice as frequent in one class would be scaled to nearly zero.
_MIN_LOG_RATIO = math.log(2)
# Each occurrence is packed into one integer: n-gram hash in the high bits, batch row index in the low bits.
_TEXT_INDEX_BITS = 17
_BATCH_BYTES = 1 << _TEXT_INDEX_BITS
_PREFILTER_BITS = 22
_HASH_BITS = 63 - _TEXT_INDEX_BITS
_SECOND_OCCURRENCE = 1 << _HASH_BITS


def _hash_ngrams(
    code_points: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes for each n-gram length. Texts must begin and end with a space."""
    hashes = rolling_hash(code_points, _SHORTEST - 1)
    for length in range(_SHORTEST, _LONGEST + 1):
        hashes = hash_pair(hashes[:-1], code_points[length - 1 :])
        starts = np.flatnonzero(row_indices[: len(hashes)] == row_indices[length - 1 :])
        yield starts, hashes[starts]
    spaces = np.flatnonzero(code_points == ord(" "))
    long_words = np.flatnonzero(np.diff(spaces) >= _LONGEST)
    starts = spaces[long_words]
    ends = spaces[long_words + 1]
    hashes = hashes[starts]
    for offset in range(_LONGEST, _LONGEST_STEM):
        active = np.flatnonzero(starts + offset <= ends)
        starts, ends = starts[active], ends[active]
        hashes = hash_pair(hashes[active], code_points[starts + offset])
        yield starts, hashes


def _distinct_ngrams(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (n-gram hash, row index) pairs, keeping only those that pass ``prefilter`` if given."""
    padded = [f" {text.lower()} ".replace("\n", " ") for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    row_indices = offsets_to_row_indices(lengths_to_offsets(list(map(len, padded))))
    chunks = []
    for starts, hashes in _hash_ngrams(code_points, row_indices):
        grams = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        selected = (
            np.s_[:]
            if prefilter is None
            else np.flatnonzero(prefilter[grams & (len(prefilter) - 1)])
        )
        chunks.append(
            grams[selected] << _TEXT_INDEX_BITS | row_indices[starts[selected]]
        )
    occurrences = np.sort(np.concatenate(chunks))
    offsets = find_run_offsets(occurrences)
    distinct = occurrences[offsets[:-1]]
    repeated = np.flatnonzero(np.diff(offsets) > 1)
    grams = distinct >> _TEXT_INDEX_BITS
    gram_rows = distinct & (_BATCH_BYTES - 1)
    return np.concatenate(
        (grams, grams[repeated] | _SECOND_OCCURRENCE)
    ), np.concatenate((gram_rows, gram_rows[repeated]))


class _FeatureExtractor:
    def __init__(self, grams: np.ndarray) -> None:
        self._grams = grams
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[grams & (len(self._sieve) - 1)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (feature index, row index) pairs for the features present in ``texts``."""
        grams, row_indices = _distinct_ngrams(texts, self._sieve)
        feature_indices = np.searchsorted(self._grams, grams, side="right") - 1
        in_vocabulary = self._grams[feature_indices] == grams
        return feature_indices[in_vocabulary], row_indices[in_vocabulary]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted n-gram hashes, their log-odds weights and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is toxic.

        Null or empty text is scored from the intercept alone. Text is never truncated. Rows are scored
        independently, so null ids, duplicate rows and other columns have no effect.
        """
        ship_library(spark)

        @F.arrow_udf("double")
        def probability(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _FeatureExtractor(self.grams)
            for batch in split_batches(
                (pa.record_batch({"text": texts}) for texts in text_arrays),
                _BATCH_BYTES,
            ):
                feature_indices, row_indices = extractor.find(batch["text"])
                log_odds = self.intercept + np.bincount(
                    row_indices, self.weights[feature_indices], len(batch)
                )
                yield pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))
            release_memory()

        return probability(F.make_valid_utf8(text_or_empty()))


def join_labels(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of each labelled document. Conflicting labels resolve to toxic."""
    doc_labels_df = (
        labels_df.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast_if_small(doc_labels_df, F.lit(32)), "doc_id")
        .drop("doc_id")
    )


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, row_indices = _distinct_ngrams(batch["text"])
        offsets = find_run_offsets(grams)
        toxic_counts = sum_by_row(batch["label"].to_numpy()[row_indices], offsets)
        return pa.record_batch(
            {
                "gram": grams[offsets[:-1]],
                "toxic": toxic_counts,
                "clean": np.diff(offsets) - toxic_counts,
            }
        )

    def count_partition(batches: Batches) -> Batches:
        return combine_counts(map(count_batch, split_batches(batches, _BATCH_BYTES)))

    counts_df = map_batches(
        examples_df, count_partition, "gram long, toxic long, clean long"
    )
    return counts_df.groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Return the G statistic for the null hypothesis that an n-gram is equally frequent in both classes."""
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    cells = [(toxic, n_toxic * pooled_rate), (clean, n_clean * pooled_rate)]
    cells += [
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
        (n_clean - clean, n_clean * (1 - pooled_rate)),
    ]
    return 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )


def _build_feature_vectors(
    examples_df: DataFrame, grams: np.ndarray, log_ratios: np.ndarray
) -> DataFrame:
    def vectorise(batches: Batches) -> Batches:
        extractor = _FeatureExtractor(grams)
        for batch in split_batches(batches, _BATCH_BYTES):
            feature_indices, row_indices = extractor.find(batch["text"])
            feature_indices = feature_indices[
                np.argsort(row_indices, kind="stable")
            ].astype(np.int32)
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
            sparse_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(grams), np.int32),
                "indices": to_list_array(feature_indices, offsets),
                "values": to_list_array(log_ratios[feature_indices], offsets),
            }
            vectors = (
                pa.record_batch(sparse_fields)
                .to_struct_array()
                .cast(to_arrow_type(VectorUDT()))
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return map_batches(
        examples_df,
        vectorise,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )


def train_toxicity_model(
    labelled_df: DataFrame,
    max_features: int = 1 << 16,
    min_g_statistic: float = 10.8,
    l2_penalty: float = 3.0,
) -> ToxicityModel:
    """Train the classifier on all rows of ``text`` and ``toxic`` (0 or 1).

    Selects the top ``max_features`` n-grams by G statistic, subject to ``min_g_statistic``, whose default
    corresponds to p = 0.001. ``l2_penalty`` is the precision of the Gaussian prior on the weights. Examples
    are deduplicated on text and label, unlabelled rows are dropped, and other columns are ignored. If no
    feature is selected, every text is scored as the fraction of toxic examples, or 0 if there are none.
    """
    label = (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    valid_df = labelled_df.select(
        F.make_valid_utf8(text_or_empty()).alias("text"), label
    ).dropna()
    examples_df = materialise(valid_df.distinct(), "examples")
    class_counts = dict(examples_df.groupBy("label").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)

    # Smooth with one pseudocount, split in proportion to class size, to keep every ratio finite.
    smoothing = 1 / (n_toxic + n_clean + 1)
    log_ratio = F.log(
        (F.col("toxic") / max(n_toxic, 1) + smoothing)
        / (F.col("clean") / max(n_clean, 1) + smoothing)
    )
    stats_df = _count_ngrams(examples_df).select(
        "gram",
        log_ratio.alias("ratio"),
        _g_statistic(n_toxic, n_clean).alias("evidence"),
    )
    candidates_df = stats_df.where(
        (F.col("evidence") >= min_g_statistic) & (F.abs("ratio") >= _MIN_LOG_RATIO)
    )
    top_features_df = materialise(
        candidates_df.orderBy(F.desc("evidence"), "gram").limit(max_features),
        "features",
    )
    feature_table = top_features_df.toArrow().sort_by("gram")
    grams = feature_table["gram"].to_numpy()
    log_ratios = feature_table["ratio"].to_numpy()
    if not len(grams):
        with np.errstate(divide="ignore"):
            return ToxicityModel(
                grams,
                log_ratios,
                np.log(n_toxic) - np.log(n_clean) if n_toxic else -np.inf,
            )

    vectors_df = materialise(
        _build_feature_vectors(examples_df, grams, log_ratios), "vectors"
    )
    estimator = LogisticRegression(
        regParam=l2_penalty / (n_toxic + n_clean), standardization=False, tol=1e-5
    )
    model = estimator.fit(vectors_df)
    return ToxicityModel(
        grams, model.coefficients.toArray() * log_ratios, model.intercept
    )
