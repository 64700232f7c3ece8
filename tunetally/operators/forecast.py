"""Forecast a song's monthly plays from its play history.

A single linear model is fitted across all songs. It works on ln(1 + plays) and predicts a month's
deviation from the median of the song's recent months, which makes it robust to outliers such as
mistyped counts.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    months_between,
    sort_array,
)

from tunetally.functions.dates import Month, month_literal
from tunetally.functions.money import zero_if_null
from tunetally.sources.scratch import materialize_and_aggregate

# Number of monthly lag features per song. Every earlier month is still used as a training target.
_NUM_LAGS = 6
# Lag features are clipped to this deviation from the song's median, in log plays.
_MAX_LOG_CHANGE = 2.0


def _log_plays(plays: Column) -> Column:
    return log1p(greatest(plays, lit(0)))


def _clip_log_change(log_change: Column) -> Column:
    return greatest(least(log_change, lit(_MAX_LOG_CHANGE)), lit(-_MAX_LOG_CHANGE))


def _build_examples(play_log: DataFrame, songs: DataFrame, month: Month) -> DataFrame:
    """Build one example per song and logged month, with the following month as its target.

    `months_back` is the number of months from the example's target to `month`.
    """
    forecast_month = month_literal(month)
    plays = col("plays")
    song_window = Window.partitionBy("song_id").orderBy("offset")

    def shift_by_months(value: Column, months: int) -> Column:
        return F.max(value).over(song_window.rangeBetween(months, months))

    months_back = -col("offset") - 1
    return (
        play_log.filter(col("month") <= forecast_month)
        .groupBy(
            "song_id",
            months_between("month", forecast_month).cast("int").alias("offset"),
        )
        .agg(F.sum(plays).alias("plays"))
        .join(songs, "song_id")
        .select(
            "song_id",
            "royalty_rate",
            months_back.alias("months_back"),
            greatest(shift_by_months(plays, 1), lit(0)).alias("actual"),
            plays.alias("previous"),
            array(
                [shift_by_months(_log_plays(plays), -lag) for lag in range(_NUM_LAGS)]
            ).alias("recent"),
            greatest(
                months_between(forecast_month, "released_on") - months_back, lit(0)
            ).alias("age"),
        )
        .filter(col("months_back") >= 0)
    )


def _with_features(examples: DataFrame) -> DataFrame:
    lags = [col("recent")[lag] for lag in range(_NUM_LAGS)]
    sorted_lags = col("ranked")
    lag_count = col("known")
    level = col("level")
    median = (
        sorted_lags[((lag_count - 1) / 2).cast("int")]
        + sorted_lags[(lag_count / 2).cast("int")]
    ) / 2
    deviations = [_clip_log_change(zero_if_null(lag - level)) for lag in lags]
    lag_count_one_hot = [
        (lag_count == months).cast("double") for months in range(1, _NUM_LAGS)
    ]
    recency = 1 / (1 + col("age"))
    return (
        # Sort descending so that nulls (months missing from the play log) come last.
        examples.withColumn("ranked", sort_array("recent", asc=False))
        .withColumn("known", sum(lag.isNotNull().cast("int") for lag in lags))
        .withColumn("level", median)
        .withColumn(
            "features",
            array(level, *deviations, *lag_count_one_hot, recency, recency * recency),
        )
        .withColumn("label", _log_plays(col("actual")) - level)
        .drop("recent", "ranked", "known", "age")
    )


def forecast_plays(play_log: DataFrame, songs: DataFrame, month: Month) -> DataFrame:
    """Forecast plays in `month` for each catalog song with a play log row in the previous month.

    The model is trained on earlier months only. `actual` and `previous` are kept for evaluation.
    """
    is_training = col("months_back") > 0
    examples, training_count = materialize_and_aggregate(
        _with_features(_build_examples(play_log, songs, month)), count_if(is_training)
    )
    examples = examples.withColumn("features", array_to_vector(col("features")))
    targets = examples.filter(~is_training)
    if training_count:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(
            examples.filter(is_training)
        )
        targets = model.transform(targets)
    else:
        targets = targets.withColumn("prediction", lit(0.0))
    forecast = expm1(greatest(col("level") + col("prediction"), lit(0.0)))
    return targets.select(
        "song_id",
        "actual",
        forecast.alias("forecast"),
        (forecast * col("royalty_rate")).alias("forecast_royalty"),
        "previous",
    )


def evaluate_forecasts(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """Return the MSE in ln(1 + plays) of the model and of a naive previous-month baseline."""
    mse_exprs = [
        avg(F.pow(_log_plays(col(prediction_col)) - _log_plays(col("actual")), 2))
        for prediction_col in ("forecast", "previous")
    ]
    model_mse, baseline_mse = forecasts.agg(*mse_exprs).first()
    return model_mse, baseline_mse
