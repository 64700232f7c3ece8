"""Modeling jobs on listening data. Model and baseline metrics are recorded in `model_scores`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import Month, add_months, as_month
from tunetally.operators import churn, forecast, fraud, recommendations
from tunetally.operators.listening import filter_by_month
from tunetally.sources.dataset import Append, Dataset
from tunetally.sources.scratch import materialize, materialize_and_aggregate

log = logging.getLogger(__name__)


def _record_model_score(
    data: Dataset,
    job: str,
    month: Month,
    metric: str,
    model: float | None,
    baseline: float | None,
) -> None:
    log.info(
        "%s: %s is %s for the model and %s for the baseline",
        job,
        metric,
        model,
        baseline,
    )
    score = dict(
        job=job, month=as_month(month), metric=metric, model=model, baseline=baseline
    )
    columns = (lit(value).alias(name) for name, value in score.items())
    data.commit(
        Append("model_scores", data.spark.range(1, numPartitions=1).select(*columns))
    )


def forecast_song_plays(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH, back_test: bool = True
) -> DataFrame:
    """Forecast each song's plays and royalties, using the previous month as a naive baseline.

    With `back_test`, forecast the last closed month before `month` and evaluate against its
    actual plays. Otherwise, forecast `month` itself and skip evaluation, as it has no actuals yet.
    """
    data = Dataset.open(spark, path)
    target_month = add_months(month, -1 if back_test else 0)
    forecasts = forecast.forecast_plays(data["play_log"], data["songs"], target_month)
    if back_test:
        errors = forecast.evaluate_forecasts(forecasts)
        _record_model_score(
            data, "forecast_song_plays", target_month, "mean_squared_log_error", *errors
        )
    return forecasts.drop("previous")


def predict_lapsed_subscribers(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH
) -> DataFrame:
    """Predict churn risk for held-out accounts. The baseline ranks accounts by fewest plays."""
    data = Dataset.open(spark, path)
    predictions = churn.predict_churn_risk(
        data["subscribers"], data["play_events"], month
    )
    auc_scores = churn.evaluate_auc(predictions)
    _record_model_score(
        data, "predict_lapsed_subscribers", month, "area_under_roc", *auc_scores
    )
    return predictions.drop("plays")


def recommend_songs(
    spark: SparkSession, path: str, month: Month = OPEN_MONTH, count: int = 10
) -> DataFrame:
    """Recommend unplayed songs based on listening history before `month`.

    The model and a popularity baseline are both evaluated by hit count: the number of their
    recommendations that were played during `month`.
    """
    data = Dataset.open(spark, path)
    listens = materialize(recommendations.listens(data, month))
    candidates = materialize(
        recommendations.generate_candidates(listens, data["song_genres"], count)
    )
    model_recs = recommendations.select_top_songs(candidates, "score", count)
    model_recs, hits = materialize_and_aggregate(model_recs, count_if("is_hit"))
    baseline_recs = recommendations.select_top_songs(candidates, "listeners", count)
    _record_model_score(
        data,
        "recommend_songs",
        month,
        "hits",
        hits,
        baseline_recs.filter("is_hit").count(),
    )
    return model_recs.drop("is_hit")


def detect_play_fraud(
    spark: SparkSession,
    path: str,
    month: Month = OPEN_MONTH,
    thresholds: fraud.Thresholds = fraud.Thresholds(),
) -> DataFrame:
    """Flag accounts and songs with suspected fraudulent plays in `month`, with the amount at risk."""
    data = Dataset.open(spark, path)
    return fraud.flag_play_fraud(
        filter_by_month(data["play_events"], month), data, thresholds
    )


def screen_partner_plays(
    spark: SparkSession, path: str, thresholds: fraud.Thresholds = fraud.Thresholds()
) -> DataFrame:
    """Run fraud detection on all plays reported by partner apps, none of which has been paid yet."""
    data = Dataset.open(spark, path)
    return fraud.flag_play_fraud(data["partner_plays"], data, thresholds)
