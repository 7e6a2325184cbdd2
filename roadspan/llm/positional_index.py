"""A positional inverted index of a corpus, and phrase and proximity search in it. All of it is DataFrame code.

The index is partitioned by document and not by term, so it is built without a shuffle and the postings of a
very common term lie all over the cluster. A search reads only the lists of each phrase's rarest terms, moves
them back by the terms' offsets and intersects them. The few starts that remain are confirmed in the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspan.llm.corpus import (
    broadcast_if_small,
    document_key,
    let,
    lower_ascii,
    pack_rows,
    text_or_empty,
)
from roadspan.sources.scratch import materialise

# A term is a run of ASCII letters, digits and characters beyond ASCII.
_TERM_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def extract_terms(text: Column) -> Column:
    """The terms of a text in order, with A to Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(_TERM_PATTERN), 0)


def postings(docs: DataFrame) -> DataFrame:
    """Every ``term`` of every text with its ``position`` and ``doc``, a hash of the document's key."""
    # As a generator's output, the key is hashed once for a text and not again for each of its terms.
    keyed = docs.select(
        F.explode(F.array(F.xxhash64(document_key()))).alias("doc"),
        text_or_empty().alias("text"),
    )
    return keyed.select(
        "doc", F.posexplode(extract_terms(F.col("text"))).alias("position", "term")
    )


def _select_rarest_terms(
    index: DataFrame, phrases: DataFrame, n_lists: int
) -> DataFrame:
    wanted = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    vocabulary = broadcast_if_small(
        wanted.select("term").distinct(), F.octet_length("term") + 32
    )
    frequencies = (
        index.join(vocabulary, "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("frequency"))
    )
    in_phrase = Window.partitionBy("phrase")
    ranked = (
        wanted.join(frequencies, "term", "left")
        .fillna({"frequency": 0})
        .select(
            "term",
            "phrase",
            "offset",
            F.row_number().over(in_phrase.orderBy("frequency", "offset")).alias("list"),
            F.least(F.count("*").over(in_phrase), F.lit(n_lists)).alias("n_lists"),
            (F.min("frequency").over(in_phrase) > 0).alias("possible"),
        )
    )
    return materialise(
        ranked.filter(F.col("possible") & (F.col("list") <= n_lists)).drop("possible"),
        "probes",
    )


def _intersect_postings(index: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """The ``starts`` in each ``doc`` on which all the chosen lists of a ``phrase`` agree."""
    lists = index.join(broadcast_if_small(probes, F.octet_length("term") + 64), "term")
    exact = F.col("position") - F.col("offset")
    adjusted = lists.withColumn(
        "start", F.explode(F.sequence(exact - slop, exact + slop))
    ).filter(F.col("start") >= 0)
    agreeing = F.bit_count(F.bit_or(F.expr("shiftleft(1L, list)")))
    votes = adjusted.groupBy("doc", "phrase", "start").agg(
        (agreeing == F.max("n_lists")).alias("agreed")
    )
    return (
        votes.filter("agreed")
        .groupBy("doc", "phrase")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )


def _verify_matches(candidates: Column, terms: Column, slop: int) -> Column:
    def occurs(phrase: Column, start: Column) -> Column:
        def is_near(term: Column, offset: Column) -> Column:
            nearby = F.array(
                *(
                    F.get(terms, start + offset + shift)
                    for shift in range(-slop, slop + 1)
                )
            )
            return F.array_contains(nearby, term).eqNullSafe(True)

        return F.array_min(F.transform(phrase, is_near))

    def confirm(match: Column) -> Column:
        return match.withField(
            "starts",
            F.filter(match["starts"], lambda start: occurs(match["terms"], start)),
        )

    return F.filter(
        F.transform(candidates, confirm), lambda match: F.size(match["starts"]) > 0
    )


def find_phrases(
    docs: DataFrame,
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    n_lists: int = 2,
) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``n_terms`` and its ``matches`` of phrases.

    ``index`` holds the ``postings`` of the documents, and ``phrases`` has a ``label`` and an array of ``terms``.
    A match has the ``terms``, their ``labels`` and the ``starts``, counted in terms from 0. A phrase matches at a
    start if each of its terms lies within ``slop`` positions of its place, so 0 asks for the exact phrase.
    ``n_lists`` says how many posting lists are intersected, and does not affect the result. Empty and null
    phrases match nothing, and null labels are not listed.
    """
    distinct = (
        phrases.filter(F.size("terms") > 0)
        .groupBy("terms")
        .agg(F.collect_set("label").alias("labels"))
    )
    numbered = materialise(
        distinct.withColumn("phrase", F.monotonically_increasing_id()), "phrases"
    )
    starts = _intersect_postings(
        index, _select_rarest_terms(index, numbered, n_lists), slop
    ).join(numbered, "phrase")
    listed = F.collect_list(F.struct("terms", "labels", "starts")).alias("candidates")
    lengths = index.groupBy("doc").agg(
        (F.max("position") + 1).cast("long").alias("n_terms")
    )
    by_doc = materialise(
        lengths.join(starts.groupBy("doc").agg(listed), "doc", "left"), "candidates"
    )

    candidates = F.col("candidates")
    matches = let(
        extract_terms(F.col("row.text")),
        lambda terms: _verify_matches(candidates, terms, slop),
    )
    joined = (
        pack_rows(docs)
        .withColumn("doc", F.xxhash64("document"))
        .join(by_doc, "doc", "left")
    )
    return joined.select(
        "row",
        F.zeroifnull("n_terms").alias("n_terms"),
        F.when(candidates.isNotNull(), matches).otherwise(F.array()).alias("matches"),
    )
