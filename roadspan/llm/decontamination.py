"""Detect benchmark contamination in training documents using the positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspan.llm.corpus import let, text_or_empty
from roadspan.llm.positional_index import find_phrases, postings, extract_terms
from roadspan.sources.scratch import materialise


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    threshold_pct: int,
    index: DataFrame | None,
) -> DataFrame:
    def extract_ngrams(terms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.slice(terms, start, window))

    def get_matched_positions(match: Column) -> Column:
        return F.flatten(
            F.transform(
                match["starts"],
                lambda start: F.sequence(start, start + F.size(match["terms"]) - 1),
            )
        )

    label = F.col("item_id").cast("string").alias("label")
    phrases = benchmark.select(
        label,
        F.explode(let(extract_terms(text_or_empty()), extract_ngrams)).alias("terms"),
    )
    index = materialise(postings(docs), "postings") if index is None else index
    overlap_stats = find_phrases(docs, index, phrases).select(
        "row",
        F.col("n_terms").alias("n_words"),
        F.size(
            F.array_distinct(F.flatten(F.transform("matches", get_matched_positions)))
        )
        .cast("long")
        .alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("matches.labels"))).alias("items"),
    )
    n_hit = F.col("n_hit")
    return overlap_stats.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= threshold_pct * F.col("n_words"))
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    index: DataFrame | None = None,
) -> DataFrame:
    """Measure each document's n-gram overlap with the ``text`` of benchmark items.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Each output row has
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``items`` (matched ``item_id`` values as
    sorted strings) and ``contaminated`` (whether the overlap is nonzero and at least ``threshold_pct`` percent).
    Pass a precomputed ``index`` of the documents' postings to reuse it across benchmarks; otherwise one is built.

    Null and blank texts have no words, and long texts are not truncated. Duplicate rows get the same result,
    and duplicate items count once. Items with a null id count towards ``n_hit`` but are not listed. Other columns
    are ignored.
    """
    scored = _score_contamination(docs, benchmark, window, threshold_pct, index)
    return scored.select("row.doc_id", "n_words", "n_hit", "items", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    index: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, preserving all input columns."""
    return (
        _score_contamination(docs, benchmark, window, threshold_pct, index)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )
