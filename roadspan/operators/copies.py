"""Pre-aggregate heavily duplicated detections before a join or sort.

A detection sent a million times would overload one task and fan out into duplicate trips, so it must
be aggregated first. But almost all detections arrive only once or twice, and aggregating those too
would double the cost of pairing. Sampling identifies the hot keys. It affects only the query plan, not
the results: every row is accounted for, whether aggregated or not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sampling misses a detection with 2,000 duplicates one time in two million, and larger groups almost never.
_SAMPLED_SHARE, _SAMPLED_COPIES = 0.01, 3
_MAX_LISTED_PLATES = 1_000


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def collapse_duplicates(
    df: DataFrame, max_hot_plates: int = _MAX_LISTED_PLATES
) -> DataFrame:
    """Collapse heavily duplicated rows and add a ``copies`` count. Small groups of duplicates may remain.

    Deduplicates all rows of each plate with many duplicates, or the whole table if there are more than
    ``max_hot_plates`` such plates. ``plate`` must not be null. Calling this eagerly scans the input once.
    """
    duplicates = _count_duplicates(df.sample(_SAMPLED_SHARE, seed=0)).filter(
        F.col("copies") >= _SAMPLED_COPIES
    )
    hot_plates = [
        row.plate
        for row in duplicates.select("plate").distinct().take(max_hot_plates + 1)
    ]
    if len(hot_plates) > max_hot_plates:
        return _count_duplicates(df)
    is_hot_plate = F.col("plate").isin(hot_plates) if hot_plates else F.lit(False)
    return (
        df.filter(~is_hot_plate)
        .withColumn("copies", F.lit(1))
        .unionByName(_count_duplicates(df.filter(is_hot_plate)))
    )
