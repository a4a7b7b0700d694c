"""Next-day forecasts of mention counts per country.

A single long broadcast can multiply a day's count, so the model works in log space to limit the effect of outliers.
It therefore predicts the typical count rather than the mean.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.plans.coverage import with_publication_date
from airtime.sources.scratch import materialize

HISTORY_DAYS = 21
# Each feature is the mean log count over an inclusive range of lags, in days. Days without mentions count as 0.
_LAG_WINDOWS = {
    "week": (1, 7),
    "yesterday": (1, 1),
    "three_days": (1, 3),
    "history": (1, HISTORY_DAYS),
}
_L2_PENALTY = 0.01


def daily_mentions(video_mentions: DataFrame, state: DataFrame) -> DataFrame:
    """Sum mentions by country and publication date, across all domains."""
    return (
        with_publication_date(video_mentions, state)
        .groupBy("pais", "day")
        .agg(F.sum("mencoes").alias("mencoes"))
    )


def forecast_mentions(
    daily_counts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the actual ``mencoes`` and a one-day-ahead ``forecast`` per country and day in the date range.

    Only countries mentioned before the range are included. A single ridge regression for all countries, trained on the
    days before the range, predicts a correction to the trailing 7-day baseline.
    """
    daily_counts = materialize(daily_counts)
    past_counts = daily_counts.filter(F.col("day") < first_day)
    history = _with_history(daily_counts)
    dummy_row = daily_counts.sparkSession.sql("SELECT 0L AS mencoes")
    training_data = history.filter(F.col("day") < first_day).unionByName(
        dummy_row, allowMissingColumns=True
    )
    regression = LinearRegression(
        weightCol="weight", regParam=_L2_PENALTY, fitIntercept=False, solver="normal"
    )
    model = regression.fit(materialize(_with_features(training_data)))

    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    scoring_data = (
        past_counts.select("pais")
        .distinct()
        .withColumn("day", days)
        .join(history, ["pais", "day"], "left")
    )
    forecast = F.greatest(F.expm1(F.col("week") + F.col("prediction")), F.lit(0.0))
    return model.transform(_with_features(scoring_data)).select(
        "pais", "day", "mencoes", forecast.alias("forecast")
    )


def _with_history(daily_counts: DataFrame) -> DataFrame:
    """Compute lag features by exploding each count over later days, which fills date gaps without a calendar table."""

    def mean_log_count(min_lag: int, max_lag: int) -> Column:
        return total(
            F.when(F.col("lag").between(min_lag, max_lag), F.log1p("mencoes"))
        ) / (max_lag - min_lag + 1)

    return (
        daily_counts.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_DAYS)))
        )
        .groupBy("pais", F.date_add("day", "lag").alias("day"))
        .agg(
            total(F.when(F.col("lag") == 0, F.col("mencoes"))).alias("mencoes"),
            *(
                mean_log_count(*lag_range).alias(name)
                for name, lag_range in _LAG_WINDOWS.items()
            ),
        )
    )


def _with_features(history: DataFrame) -> DataFrame:
    """Add features and a label relative to the 7-day baseline, plus a sample weight.

    Frequently mentioned countries get higher weights because their absolute errors are larger.
    """
    baseline = F.col("week")
    deltas = (F.col(name) - baseline for name in _LAG_WINDOWS if name != "week")
    weekend_interaction = F.when(F.weekday("day") >= 5, baseline).otherwise(0.0)
    return history.fillna(0).withColumns(
        {
            "features": array_to_vector(
                F.array(*deltas, baseline, weekend_interaction)
            ),
            "label": F.log1p("mencoes") - baseline,
            "weight": F.exp("history"),
        }
    )
