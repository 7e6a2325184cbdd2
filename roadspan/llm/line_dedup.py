"""Remove near-duplicate lines with a partition-based edit distance join (Li et al., 2011).

Each line is split into ``max_edits + 1`` segments, so any line within that distance contains one of them
unchanged, at nearly the same position. Segments are indexed by line length and segment number. Each line
probes for lines of equal or shorter length with the few substrings that could match, and the candidates are
verified. All steps are DataFrame operations.

Three optimisations limit the cost of skew. Exact duplicates are removed first. Hot buckets are split by their
lines' distinguishing trigrams. A line that matches one of a bucket's earliest lines skips further comparisons.
The remaining candidate pairs are filtered by bigram signature before being joined to their texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspan.llm.corpus import (
    broadcast_if_small,
    document_key,
    let,
    pack_rows,
    text_or_empty,
)
from roadspan.llm.edit_distance import within_edit_distance
from roadspan.sources.scratch import materialise

_CHARACTER_BYTES = 4
_HOT_BUCKET_THRESHOLD = 32
_INITIAL_CANDIDATES = 8
_NGRAM_SIZE = 3
_LAST_PART = 2**63 - 1


def _encode_fixed_width(lines: DataFrame) -> DataFrame:
    """Encode each line as UTF-32 ``characters`` so substrings can be taken without scanning from the start."""
    return lines.select(
        "line",
        "length",
        F.encode(F.make_valid_utf8("text"), "UTF-32").alias("characters"),
    )


def _bucket_key(
    max_edits: int, segment_idx: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Build the bucket key that matches a segment, offset by ``shift``, of lines ``length_diff`` characters shorter."""
    length = F.col("length").cast("long") - length_diff
    start, end = (
        F.floor(length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment_idx, segment_idx + 1)
    )
    segment = F.substring(
        "characters",
        _CHARACTER_BYTES * (start + shift) + 1,
        _CHARACTER_BYTES * (end - start),
    )
    return F.xxhash64(length, F.lit(segment_idx), segment)


def _index_buckets(max_edits: int) -> list[Column]:
    return [_bucket_key(max_edits, segment_idx) for segment_idx in range(max_edits + 1)]


def _probe_buckets(max_edits: int) -> list[Column]:
    """Build the bucket keys to probe in addition to the line's own.

    Shifts are bounded because some unchanged segment has no more edits than segments on either side of it.
    """
    return [
        _bucket_key(max_edits, segment_idx, length_diff, shift)
        for length_diff in range(max_edits + 1)
        for segment_idx in range(max_edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
        and (length_diff, shift) != (0, 0)
    ]


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"(?U)\S")


def _is_short_blank(line: Column, min_length: int) -> Column:
    """Check whether the line is blank and shorter than ``min_length``, such as a paragraph separator."""
    return (F.length(line) < min_length) & _is_blank(line)


def _distinct_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return distinct lines, except short blanks, with a ``line`` id, ``text``, ``length`` and first position (``place``)."""
    keyed = docs.select(document_key().alias("document"), "text")
    numbered = keyed.select(
        "document", F.posexplode(F.split(text_or_empty(), "\n")).alias("number", "text")
    )
    eligible_lines = numbered.filter(~_is_short_blank(F.col("text"), min_length))
    # The hash comes first in the grouping key only to speed up sorting.
    first_occurrences = eligible_lines.groupBy(F.xxhash64("text"), "text").agg(
        F.min(F.struct("document", "number")).alias("place")
    )
    columns = [
        F.monotonically_increasing_id().alias("line"),
        "text",
        F.length("text").alias("length"),
        "place",
    ]
    return materialise(first_occurrences.select(*columns), "lines")


def _probe_index(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``line`` with every ``bucket`` it shares with another. ``indexed`` is false for probe entries."""
    index_keys = _index_buckets(max_edits)
    segments = lines.select("line", F.explode(F.array(*index_keys)).alias("bucket"))
    aggregations = [
        F.count("*").alias("members"),
        F.min("line").alias("one"),
        F.max("line").alias("another"),
    ]
    index = materialise(segments.groupBy("bucket").agg(*aggregations), "index")
    probes = lines.select(
        "line",
        F.posexplode(F.array(*index_keys, *_probe_buckets(max_edits))).alias(
            "probe", "bucket"
        ),
    )
    hits = probes.join(index, "bucket").filter(
        (F.col("members") > 1) | (F.col("line") != F.col("one"))
    )
    hits = materialise(
        hits.withColumn("indexed", F.col("probe") < len(index_keys)).drop("probe"),
        "hits",
    )
    singletons = hits.filter(F.col("members") == 1).withColumns(
        {"line": F.col("one"), "indexed": F.lit(True)}
    )
    return hits.unionByName(singletons.distinct())


def _grams(text_col: str, size: int = _NGRAM_SIZE) -> Column:
    return F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def _bigram_signature() -> Column:
    """Build a 64-bit signature, flipping one bit per bigram. An edit replaces up to two bigrams, so flips at most four."""

    def flip_bit(signature: Column, bigram: Column) -> Column:
        return signature.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash(bigram).bitwiseAND(63)
            )
        )

    return F.aggregate(_grams("text", 2), F.lit(0).cast("long"), flip_bit)


def _split_hot_buckets(hits: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each hit to one or more sub-buckets (``part``) by prefix filtering, so that near-duplicates share one.

    Trigrams of two sample members are treated as common to the bucket and excluded. An edit destroys at most three
    trigrams, so two near-duplicates either both have their smallest shared trigram hash among their first few, or
    have so few trigrams left that both fall into ``_LAST_PART``.
    """
    hot_hits = hits.filter(F.col("members") > _HOT_BUCKET_THRESHOLD)
    for name in ("one", "another", "line"):
        hot_hits = hot_hits.join(
            texts.select(
                F.col("line").alias(name), F.col("text").alias(f"{name}_text")
            ),
            name,
        )
    distinctive_grams = F.array_except(
        _grams("line_text"), F.concat(_grams("one_text"), _grams("another_text"))
    )
    sorted_hashes = F.array_append(
        F.sort_array(F.transform(distinctive_grams, lambda gram: F.xxhash64(gram))),
        _LAST_PART,
    )
    columns = ["bucket", "line", "indexed"]
    split_hits = hot_hits.select(
        *columns,
        F.explode(F.slice(sorted_hashes, 1, _NGRAM_SIZE * max_edits + 1)).alias("part"),
    )
    return split_hits.unionByName(
        hits.filter(F.col("members") <= _HOT_BUCKET_THRESHOLD).select(
            *columns, F.lit(_LAST_PART).alias("part")
        )
    )


def _verify_candidates(
    entries: DataFrame, candidates: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return each ``line`` in ``entries`` that is within ``max_edits`` of an earlier line in ``candidates``."""
    pairs = (
        entries.alias("later")
        .join(candidates.alias("earlier"), ["bucket", "part"])
        .filter(
            (F.col("earlier.place") < F.col("later.place"))
            & (F.col("earlier.indexed") | F.col("later.indexed"))
        )
        .filter(
            F.bit_count(F.col("earlier.sketch").bitwiseXOR(F.col("later.sketch")))
            <= 4 * max_edits
        )
        .select("later.line", F.col("earlier.line").alias("partner"))
        .distinct()
        .join(
            texts.select(
                F.col("line").alias("partner"), F.col("text").alias("partner_text")
            ),
            "partner",
        )
        .join(texts.select("line", "text"), "line")
    )
    matches = pairs.filter(
        within_edit_distance(F.col("text"), F.col("partner_text"), max_edits)
    )
    return materialise(matches.select("line").distinct(), "repeats")


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ids of the distinct lines that are within ``max_edits`` of an earlier line."""
    hits = _probe_index(_encode_fixed_width(lines), max_edits)
    candidate_lines = lines.join(
        broadcast_if_small(hits.select("line"), F.lit(16)), "line", "left_semi"
    )
    texts = materialise(
        candidate_lines.withColumn("sketch", _bigram_signature()), "texts"
    )
    entries = materialise(
        _split_hot_buckets(hits, texts, max_edits).join(
            texts.drop("text", "length"), "line"
        ),
        "entries",
    )
    rank = F.row_number().over(
        Window.partitionBy("bucket", "part").orderBy("place", "indexed")
    )
    initial_candidates = materialise(
        entries.withColumn("turn", rank).filter(F.col("turn") <= _INITIAL_CANDIDATES),
        "leaders",
    )
    matched = _verify_candidates(entries, initial_candidates, texts, max_edits)
    remaining_candidates = entries.join(
        initial_candidates, ["bucket", "part", "line", "indexed"], "left_anti"
    )
    return matched.unionByName(
        _verify_candidates(
            entries.join(matched, "line", "left_anti"),
            remaining_candidates,
            texts,
            max_edits,
        )
    )


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    if min_length <= 2 * max_edits:
        raise ValueError("lines must be over twice as long as the number of edits")
    lines = _distinct_lines(docs, min_length)
    near_duplicates = _find_near_duplicate_lines(
        lines.filter(F.col("length") >= min_length), max_edits
    )
    retained = lines.join(near_duplicates, "line", "left_anti").select("place.*")
    retained_by_doc = materialise(
        retained.groupBy("document").agg(F.collect_list("number").alias("staying")),
        "staying",
    )
    retained_indices = F.coalesce("staying", F.array().cast("array<int>"))

    def filter_lines(doc_lines: Column) -> Column:
        blank_indices = F.array_compact(
            F.transform(
                doc_lines, lambda line, i: F.when(_is_short_blank(line, min_length), i)
            )
        )
        remaining_lines = F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)),
            lambda i: F.get(doc_lines, i),
        )
        return F.struct(
            F.size(doc_lines).cast("long").alias("n_lines"),
            remaining_lines.alias("left"),
        )

    result = let(F.split(F.coalesce("row.text", F.lit("")), "\n"), filter_lines)
    joined = pack_rows(docs).join(retained_by_doc, "document", "left")
    return joined.select("row", F.inline(F.array(result))).select(
        "row",
        "n_lines",
        (F.col("n_lines") - F.size("left")).alias("n_removed"),
        ((F.size("left") < F.col("n_lines")) & F.forall("left", _is_blank)).alias(
            "emptied"
        ),
        F.when(F.col("row.text").isNotNull(), F.array_join("left", "\n")).alias("text"),
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 16
) -> DataFrame:
    """Remove each line within ``max_edits`` edits of an earlier line in the corpus, even one that was itself removed.

    Each output row has ``doc_id``, ``n_lines``, ``n_removed``, ``emptied`` and the remaining ``text``.
    ``emptied`` is true if lines were removed and no non-blank lines remain.

    Lines are split on line feeds and compared in full. Exact duplicates are removed at any length. Fuzzy matching
    applies only to lines of at least ``min_length`` characters, since shorter ones could match unrelated lines.
    Short blank lines are preserved as paragraph separators, and null or empty text is unchanged. Null ids, shared
    ids and duplicate rows are ordered as described in ``corpus``, so identical rows are not deduplicated against
    each other. Other columns are ignored.
    """
    return _remove_duplicate_lines(docs, max_edits, min_length).select(
        "row.doc_id", "n_lines", "n_removed", "emptied", "text"
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 16
) -> DataFrame:
    """Return rows not emptied by ``deduplicate_lines``, keeping all columns and updating ``text`` and any ``n_chars``."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, new_length).otherwise(F.col("row.n_chars")),
        )
    return (
        _remove_duplicate_lines(docs, max_edits, min_length)
        .filter(~F.col("emptied"))
        .select(row.alias("row"))
        .select("row.*")
    )
