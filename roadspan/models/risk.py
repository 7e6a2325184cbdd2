"""Predict each vehicle's probability of speeding in the next week with logistic regression.

To avoid data leakage, training features are computed as of one week before the cutoff. The label
is whether the vehicle had a violation during that final week.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import WEEK_MS, epoch_ms
from roadspan.models.evaluation import TRAINING_END, write_quality_report
from roadspan.operators.pairing import distinct_trips
from roadspan.settings import MAX_PLAUSIBLE_KMH, DEFAULT_RULES, Rules
from roadspan.sources.scratch import work_folder, write_new
from roadspan.sources.tables import read_detections

FEATURES = [
    "violation_odds",
    "recent_trips",
    "recent_violations",
    "free_speed",
    "top_speed",
]

_RECENT_MS = 2 * WEEK_MS
# Speeds below this fraction of the limit reflect congestion rather than driver behaviour.
_FREE_FLOW_RATIO = 0.7
# Pseudocounts of speeding and lawful trips, which smooth the odds for vehicles with little history.
_PRIOR_VIOLATIONS, _PRIOR_LAWFUL = 0.2, 2.0


def _aggregate_history_before(cutoff_ms: int, rules: Rules) -> Column:
    """Aggregate a plate's trips that ended before ``cutoff_ms`` into a struct of counts and features."""
    is_history = F.col("ts_ms_b") < cutoff_ms
    is_violation = F.col("violation")
    is_recent = is_history & (F.col("ts_ms_b") >= cutoff_ms - _RECENT_MS)
    trips = F.count_if(is_history)
    violations = F.count_if(is_history & is_violation)
    speed_kmh = F.col("avg_speed_kmh")
    is_free_flow = is_history & speed_kmh.between(
        _FREE_FLOW_RATIO * rules.limit_kmh, MAX_PLAUSIBLE_KMH
    )
    excess_ratio = F.when(is_free_flow, speed_kmh / rules.limit_kmh - 1)
    return F.struct(
        trips.alias("past_trips"),
        violations.alias("past_violations"),
        F.log(
            (violations + _PRIOR_VIOLATIONS) / (trips - violations + _PRIOR_LAWFUL)
        ).alias("violation_odds"),
        F.log1p(F.count_if(is_recent)).alias("recent_trips"),
        F.log1p(F.count_if(is_recent & is_violation)).alias("recent_violations"),
        F.coalesce(F.avg(excess_ratio), F.lit(_FREE_FLOW_RATIO - 1)).alias(
            "free_speed"
        ),
        F.coalesce(F.max(excess_ratio), F.lit(_FREE_FLOW_RATIO - 1)).alias("top_speed"),
    )


def build_vehicle_features(
    trips: DataFrame, cutoff_ms: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each plate's ``now`` and ``week_ago`` feature snapshots and their violation labels in one pass."""
    exit_ms = F.col("ts_ms_b")
    is_violation = F.col("violation")
    features = trips.groupBy("plate").agg(
        _aggregate_history_before(cutoff_ms - WEEK_MS, rules).alias("week_ago"),
        F.bool_or(
            is_violation & exit_ms.between(cutoff_ms - WEEK_MS, cutoff_ms - 1)
        ).alias("offended_last_week"),
        _aggregate_history_before(cutoff_ms, rules).alias("now"),
        F.bool_or(is_violation & (exit_ms >= cutoff_ms)).alias("offended"),
    )
    return features.filter(F.col("now.past_trips") > 0)


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Fit the model on the ``week_ago`` feature snapshot."""
    examples = features.filter(F.col("week_ago.past_trips") > 0).select(
        *[f"week_ago.{name}" for name in FEATURES],
        F.col("offended_last_week").cast("double").alias("label"),
    )
    # Add one all-zero example per class so the fit is defined when the history is short or has only one class.
    prior = features.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in FEATURES],
        F.col("id").cast("double").alias("label"),
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples.unionByName(prior))


def score_vehicles(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each plate's historical counts, predicted ``risk`` and actual ``offended`` label."""
    scored = model.transform(features.select("plate", "now.*", "offended"))
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return scored.select("plate", "past_trips", "past_violations", "offended", risk)


def evaluate_risk_scores(scored: DataFrame) -> DataFrame:
    """Return one row of ranking (ROC AUC) and calibration (offender rate vs. mean risk) metrics."""
    labelled = scored.withColumn("label", F.col("offended").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("cases"),
        F.lit(auc).alias("area_under_roc"),
        F.avg("label").alias("offender_share"),
        F.avg("risk").alias("mean_risk"),
    )


def violation_risk_model(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    training_end: str = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Score each vehicle's speeding risk, save the fitted model and report its evaluation metrics."""
    folder = folder or work_folder(spark, "violation_risk")
    trips = distinct_trips(read_detections(spark, data_dir), rules)
    features = write_new(
        build_vehicle_features(trips, epoch_ms(training_end), rules),
        f"{folder}/records",
    )
    model = fit_risk_model(features)
    model.save(f"{folder}/model")
    scored = write_new(score_vehicles(model, features), f"{folder}/scores")
    write_quality_report(evaluate_risk_scores(scored), f"{folder}/quality")
    return scored
