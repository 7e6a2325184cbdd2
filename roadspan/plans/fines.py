"""Fine reports: totals, ambiguous violations, fine notices, review samples and what-if analysis."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import DAY_MS, hour_of_day, utc_date
from roadspan.functions.plates import is_well_formed
from roadspan.functions.speed import compliance_pct, excess_kmh, fine_eur, speed_kmh
from roadspan.operators.limits import with_posted_limit
from roadspan.operators.pairing import (
    TRIP_KEY,
    weighted_trips,
    deduplicate_detections,
    distinct_trips,
    distinct_violations,
    entries,
    exits,
    filter_plausible_trips,
)
from roadspan.operators.quantiles import count_where
from roadspan.plans.passages import deduplicate_passages
from roadspan.plans.plates import find_suspected_clones
from roadspan.plans.trips import pair_nearest
from roadspan.settings import ENTRY_RADAR, DEFAULT_RULES, Rules
from roadspan.sources.scratch import materialise
from roadspan.sources.tables import read_detections, read_table

# Longer than any archive; a larger pairing range adds no matches and could overflow.
_MAX_RANGE_MS = 1_000 * 365 * DAY_MS


def _fine_aggregates() -> list[Column]:
    """Return aggregate expressions over weighted trips, counting duplicates caused by resent detections."""
    return [
        F.sum("copies").alias("trips"),
        count_where(F.col("violation"), "copies").alias("violations"),
        F.count_distinct("plate").alias("plates"),
        F.sum(F.col("copies") * F.col("fine_eur")).alias("total_eur"),
    ]


def aggregate_by_fine(trips: DataFrame) -> DataFrame:
    """Aggregate trips, violations, distinct plates and total fines by fine amount."""
    return trips.groupBy("fine_eur").agg(*_fine_aggregates())


def roll_up_trips(trips: DataFrame) -> DataFrame:
    """Roll up counts, fines, compliance and speeds by hour, by day and overall in a single pass."""
    dated_trips = trips.withColumns(
        {"day": utc_date("ts_ms_a"), "hour_of_day": hour_of_day("ts_ms_a")}
    )
    totals = dated_trips.rollup("day", "hour_of_day").agg(
        *_fine_aggregates(),
        F.sum(F.col("copies") * F.col("avg_speed_kmh")).alias("summed_kmh"),
        F.max("avg_speed_kmh").alias("max_kmh"),
    )
    level = (
        F.when(F.col("day").isNull(), "all")
        .when(F.col("hour_of_day").isNull(), "day")
        .otherwise("hour")
    )
    return totals.select(
        level.alias("level"),
        *["day", "hour_of_day", "trips", "violations", "plates", "total_eur"],
        compliance_pct(F.col("violations"), F.col("trips")).alias("compliance_pct"),
        (F.col("summed_kmh") / F.col("trips")).alias("mean_kmh"),
        "max_kmh",
    )


def find_ambiguous_violations(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the violations that share an entry or exit with another trip, with the lowest candidate speed.

    Trips are pre-aggregated by detection before the shuffle, so a detection with many matches causes no skew.
    """
    trip_speeds = materialise(trips.select(*TRIP_KEY, "avg_speed_kmh"), "trips")

    def find_shared_detections(ts_col: str, side: str) -> DataFrame:
        aggregates = F.count("*").alias(f"{side}_trips"), F.min("avg_speed_kmh").alias(
            f"{side}_kmh"
        )
        return (
            trip_speeds.groupBy(ts_col, "plate")
            .agg(*aggregates)
            .filter(F.col(f"{side}_trips") > 1)
        )

    slowest_kmh = F.least("entry_kmh", "exit_kmh")
    return (
        trip_speeds.filter(F.col("avg_speed_kmh") > rules.limit_kmh)
        .join(find_shared_detections("ts_ms_a", "entry"), ["ts_ms_a", "plate"], "left")
        .join(find_shared_detections("ts_ms_b", "exit"), ["ts_ms_b", "plate"], "left")
        .filter(slowest_kmh.isNotNull())
        .select(
            *trip_speeds.columns,
            "entry_trips",
            "exit_trips",
            slowest_kmh.alias("slowest_kmh"),
        )
        .fillna(1, ["entry_trips", "exit_trips"])
        .withColumn("lawful_reading", F.col("slowest_kmh") <= rules.limit_kmh)
    )


def find_posted_limit_violations(
    trips: DataFrame, limit_changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the trips that exceed the limit posted at entry time, with the resulting excess speed and fine."""
    kmh = F.col("avg_speed_kmh")
    limit = F.col("limit_kmh")
    return (
        with_posted_limit(
            trips.select(*TRIP_KEY, "avg_speed_kmh"),
            "ts_ms_a",
            limit_changes,
            rules.limit_kmh,
        )
        .filter(kmh > limit)
        .withColumn("excess_kmh", excess_kmh(kmh, limit))
        .withColumn("fine_eur", fine_eur(F.col("excess_kmh"), rules.fine_steps))
    )


def build_fine_notices(
    detections: DataFrame, limit_changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one fine notice per speeding passage, unlike the feed, which has one fine per message pair.

    Ambiguity is resolved in the motorist's favour. Only well-formed plates are considered, travel time runs
    from the first entry detection to the last exit detection, and the posted limit applies. Implausible
    speeds and all trips of suspected cloned plates are excluded. So are passages whose event time is later
    than their broker arrival time, since that indicates a faulty radar clock.
    """
    passages = deduplicate_passages(detections.filter(is_well_formed(F.col("plate"))))
    lenient_ts_ms = F.when(F.col("radar_id") == ENTRY_RADAR, F.col("ts_ms")).otherwise(
        F.col("last_ts_ms")
    )
    paired = pair_nearest(passages.withColumn("ts_ms", lenient_ts_ms), rules)
    trips = materialise(
        paired.select(*TRIP_KEY, "travel_ms", "avg_speed_kmh"), "passage_trips"
    )
    violations = find_posted_limit_violations(
        filter_plausible_trips(trips), limit_changes, rules
    )
    future_dated = materialise(
        deduplicate_detections(
            detections.filter(F.col("ts_ms") > F.unix_millis("received_at"))
        ),
        "ahead",
    )
    return (
        violations.join(entries(future_dated), ["plate", "ts_ms_a"], "left_anti")
        .join(exits(future_dated), ["plate", "ts_ms_b"], "left_anti")
        .join(find_suspected_clones(trips), "plate", "left_anti")
        .select(*violations.columns)
    )


def draw_stratified_sample(
    violations: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a uniform, reproducible sample of distinct violations, stratified by day and fine amount.

    Rows are ranked by a seeded hash of the trip key. Spark applies the rank limit before the shuffle, so
    each task emits only its top ``per_stratum`` rows of each stratum.
    """
    stratum_cols = ["day", "fine_eur"]
    population = violations.select(
        utc_date("ts_ms_a").alias("day"), "fine_eur", *TRIP_KEY
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), *TRIP_KEY), *TRIP_KEY
    )
    sample = population.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).filter(F.col("draw_no") <= per_stratum)
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    return sample.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw_no", "stratum_size", *TRIP_KEY
    )


def _travel_histogram(trips: DataFrame) -> DataFrame:
    """For each travel time, count the ``trips`` and the ``plates`` whose fastest trip took that time."""
    travel_times = trips.select(
        "plate", "copies", "travel_ms", F.col("travel_ms").alias("bin")
    )
    subtotals = travel_times.groupingSets([["bin"], ["plate"]], "bin", "plate").agg(
        F.min("travel_ms").alias("travel_ms"), F.sum("copies").alias("copies")
    )
    return subtotals.groupBy("travel_ms").agg(
        count_where(F.col("plate").isNull(), "copies").alias("trips"),
        F.count("plate").alias("plates"),
    )


def _with_fine_steps(rule_sets: DataFrame, fine_tiers: DataFrame) -> DataFrame:
    """Add each rule set's ``steps``, sorted by threshold and then by fine, both descending."""
    steps = F.sort_array(F.collect_set(F.struct("above_kmh", "fine_eur")), asc=False)
    schedules = fine_tiers.dropna().groupBy("rule_set_id").agg(steps.alias("steps"))
    return rule_sets.join(schedules, "rule_set_id", "left")


def compare_rule_sets(
    detections: DataFrame, rule_sets: DataFrame, fine_tiers: DataFrame
) -> DataFrame:
    """Compute trips, violations, offenders and total fines under each complete rule set.

    Detections are paired once, using the largest pairing range. A violation depends only on travel time,
    and a plate is an offender if and only if its fastest trip is a violation. The rule sets can therefore be
    applied to a travel time histogram, whose size is independent of the archive size.
    """
    valid_rule_sets = rule_sets.dropna(
        subset=["distance_km", "limit_kmh", "max_travel_ms"]
    )
    max_range_ms = valid_rule_sets.agg(F.max("max_travel_ms")).first()[0] or 0
    pairing_rules = replace(
        DEFAULT_RULES, max_travel_ms=min(max(max_range_ms, 1), _MAX_RANGE_MS)
    )
    histogram = _travel_histogram(weighted_trips(detections, pairing_rules))

    # Use the bit length of the travel time as a join key so the range join runs as an equi-join.
    def bit_length(col_name: str) -> Column:
        return F.length(F.bin(F.greatest(col_name, F.lit(1))))

    binned_rule_sets = _with_fine_steps(valid_rule_sets, fine_tiers).withColumn(
        "digits", F.explode(F.sequence(F.lit(1), bit_length("max_travel_ms")))
    )
    in_range = (bit_length("travel_ms") == F.col("digits")) & (
        F.col("travel_ms") <= F.col("max_travel_ms")
    )
    kmh, limit = F.col("kmh"), F.col("limit_kmh")
    matched_step = F.get(
        F.filter("steps", lambda step: step["above_kmh"] < F.col("excess_kmh")), 0
    )
    totals = (
        histogram.join(binned_rule_sets, in_range)
        .withColumn("kmh", speed_kmh(F.col("travel_ms"), F.col("distance_km")))
        .withColumn("excess_kmh", excess_kmh(kmh, limit))
        .groupBy("rule_set_id")
        .agg(
            F.sum("trips").alias("trips"),
            count_where(kmh > limit, "trips").alias("violations"),
            count_where(kmh > limit, "plates").alias("offenders"),
            F.sum(F.when(kmh > limit, F.col("trips") * matched_step["fine_eur"])).alias(
                "total_eur"
            ),
        )
    )
    return (
        valid_rule_sets.select("rule_set_id")
        .join(totals, "rule_set_id", "left")
        .fillna(0)
    )


def fine_tier_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate trips, vehicles and total fines for each fine tier."""
    return aggregate_by_fine(weighted_trips(read_detections(spark, data_dir), rules))


def enforcement_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the dashboard KPIs and fines due from the archive by hour, by day and overall."""
    return roll_up_trips(weighted_trips(read_detections(spark, data_dir), rules))


def ambiguous_fines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the fines that can be challenged because one of their detections has multiple matches."""
    return find_ambiguous_violations(
        distinct_trips(read_detections(spark, data_dir), rules), rules
    )


def variable_limit_violations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find violations of the speed limit posted at each trip's entry time, rather than a fixed limit."""
    trips = distinct_trips(read_detections(spark, data_dir), rules)
    return find_posted_limit_violations(
        trips, read_table(spark, data_dir, "limit_changes"), rules
    )


def fine_notices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the fines that are safe to issue: one per passage, with ambiguity resolved in the motorist's favour."""
    return build_fine_notices(
        read_detections(spark, data_dir),
        read_table(spark, data_dir, "limit_changes"),
        rules,
    )


def violation_review_sample(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sample five violations per day and fine tier for manual review."""
    violations = distinct_violations(read_detections(spark, data_dir), rules)
    return draw_stratified_sample(
        materialise(violations.select(*TRIP_KEY, "fine_eur"), "violations")
    )


def rule_set_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive under alternative distances, limits, pairing ranges and fine schedules."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("detections", "rule_sets", "fine_tiers")
    )
    return compare_rule_sets(*tables)
