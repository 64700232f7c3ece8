"""Predict subscriber churn with logistic regression on listening and plan features."""

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    greatest,
    lit,
    log1p,
    struct,
)

from tunetally.functions.dates import Month, add_months, month_literal
from tunetally.operators.listening import deduplicate_plays
from tunetally.sources.scratch import materialize_and_aggregate

# Lookback windows for play counts, in days before the end of the month.
_LOOKBACK_DAYS = (7, 14, 30, 60)
# Service names and fees are hashed into this many features, regardless of their cardinality.
_NUM_PLAN_FEATURES = 64


def is_held_out() -> Column:
    """Return whether an account is in the holdout set (about 20%, split by registration day)."""
    return dayofmonth("registered_on") % 5 == 0


def _with_features(
    subscribers: DataFrame, play_events: DataFrame, month: Month
) -> DataFrame:
    as_of_date = month_literal(add_months(month, 1))
    days_ago = datediff(as_of_date, "played_at")
    recent_counts = {
        f"plays_{days}d": count_if(days_ago <= days) for days in _LOOKBACK_DAYS
    }
    counts = {"plays": count("*"), **recent_counts}
    play_stats = (
        deduplicate_plays(
            play_events.dropna(subset=["user_id"]), "user_id", "played_at"
        )
        .groupBy("user_id")
        .agg(
            F.min(days_ago).alias("silent_days"),
            *(counts[name].alias(name) for name in counts),
        )
    )
    log_inactive_days = log1p(greatest("silent_days", lit(0)))
    tenure_days = greatest(datediff(as_of_date, "registered_on"), lit(0))
    behavior_features = array(
        *(log1p(name) for name in counts),
        *((col(name) == 0).cast("double") for name in counts),
        log_inactive_days,
        # Interaction term: inactivity is a stronger signal for previously heavy listeners.
        log_inactive_days * log1p("plays"),
        log1p(tenure_days),
        (tenure_days < 365).cast("double"),
    )
    return (
        subscribers.join(play_stats, "user_id", "left")
        .fillna(0, list(counts))
        .select(
            "user_id",
            "plays",
            "service_name",
            col("monthly_fee").cast("string"),
            behavior_features.alias("habits"),
            (~col("is_active")).cast("double").alias("label"),
            is_held_out().alias("held_out"),
        )
    )


def _build_pipeline(n_examples: int) -> Pipeline:
    """Build a logistic regression pipeline with stronger regularization for smaller training sets.

    The model is fit with Newton's method (IRLS), which takes a few passes where gradient-based
    solvers take dozens.
    """
    plan_columns = ["service_name", "monthly_fee"]
    reg_param = 1e-3 + 10 / n_examples
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=plan_columns, outputCol="plan", numFeatures=_NUM_PLAN_FEATURES
            ),
            VectorAssembler(inputCols=["habits", "plan"], outputCol="everything"),
            VarianceThresholdSelector(featuresCol="everything", outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial", regParam=reg_param, tol=1e-2
            ),
        ]
    )


def predict_churn_risk(
    subscribers: DataFrame, play_events: DataFrame, month: Month
) -> DataFrame:
    """Return `user_id`, `lapsed`, predicted churn `risk` and `plays` for each holdout account."""
    is_train = ~col("held_out")
    is_churned = col("label") == 1
    accounts, (n_examples, n_churned) = materialize_and_aggregate(
        _with_features(subscribers, play_events, month),
        struct(count_if(is_train), count_if(is_train & is_churned)),
    )
    accounts = accounts.withColumn("habits", array_to_vector(col("habits")))
    if 0 < n_churned < n_examples:
        scored = (
            _build_pipeline(n_examples)
            .fit(accounts.filter(is_train))
            .transform(accounts)
        )
    else:
        scored = accounts.withColumn(
            "prediction", lit((n_churned + 1) / (n_examples + 2))
        )
    risk = col("prediction").alias("risk")
    return scored.filter("held_out").select(
        "user_id", is_churned.alias("lapsed"), risk, "plays"
    )


def evaluate_auc(scored: DataFrame) -> tuple[float, float]:
    """Return the ROC AUC of the model and of a baseline that ranks accounts by fewest plays."""
    labeled = scored.withColumn("label", col("lapsed").cast("double"))

    def compute_auc(score: Column) -> float:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        return evaluator.evaluate(labeled.withColumn("score", score))

    return compute_auc(col("risk")), compute_auc(-col("plays").cast("double"))
