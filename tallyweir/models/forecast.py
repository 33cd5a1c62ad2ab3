"""Forecasting of hourly ERROR counts from each topic's daily seasonality.

Outages produce outliers that skew the mean far above a typical hour, so three predictors are compared:
the mean of the same hour on earlier days, its median, and the median over that hour and the adjacent hours.
Each is backtested one day ahead on the training days, and each topic uses the one with the lowest absolute error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import DAY, HOUR, period_start, period_index
from tallyweir.operators.logs import parse_error_lines
from tallyweir.operators.records import count_records
from tallyweir.workspace import materialize

HOURS_PER_DAY = DAY // HOUR
# Listed in order of preference for breaking ties.
PREDICTORS = ("mean", "median", "smooth_median")


def hourly_errors(records: DataFrame) -> DataFrame:
    """Count ERROR lines as ``actual_count`` per topic and append-time ``day`` and ``hour``, zero-filling gaps."""
    day = period_index("append_time", DAY)
    lines = parse_error_lines(records).withColumns(
        {"day": day, "hour": F.hour("append_time")}
    )
    counts = materialize(
        count_records(lines, ["topic", "day", "hour"], "actual_count"), "hourly-errors"
    )
    # The collected set has one entry per calendar day, regardless of the number of records.
    days = records.agg(F.collect_set(day)).scalar()
    grid = (
        counts.groupBy("topic")
        .agg(F.min("day").alias("first_day"))
        .withColumn("days", days)
        .select(
            "topic",
            "first_day",
            F.array_max("days").alias("last_day"),
            F.explode("days").alias("day"),
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
    )
    return grid.join(counts, ["topic", "day", "hour"], "left").fillna(
        0, ["actual_count"]
    )


def _with_predictions(series: DataFrame) -> DataFrame:
    """Add each predictor's forecast for each hour, using only data from earlier days."""
    is_unshifted = F.col("shift") == 0
    same_hour_count = F.when(is_unshifted, F.col("actual_count"))
    history_window = (
        Window.partitionBy(
            "topic", F.pmod(F.col("hour") + F.col("shift"), F.lit(HOURS_PER_DAY))
        )
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    predictions = {
        "mean": F.avg(same_hour_count),
        "median": F.percentile(same_hour_count, 0.5),
        "smooth_median": F.percentile("actual_count", 0.5),
    }
    return (
        series.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .withColumns(
            {name: predictions[name].over(history_window) for name in PREDICTORS}
        )
        .filter(is_unshifted)
    )


def forecast_last_day(records: DataFrame) -> DataFrame:
    """Hold out the last date of ``append_time``, and predict its 24 hours for each topic with earlier data."""
    is_holdout = F.col("day") == F.col("last_day")
    series = hourly_errors(records).filter(F.col("first_day") < F.col("last_day"))
    topic_window = Window.partitionBy("topic")
    candidates = [
        F.struct(
            F.sum(F.when(~is_holdout, F.abs(F.col(name) - F.col("actual_count"))))
            .over(topic_window)
            .alias("error"),
            F.lit(preference).alias("preference"),
            F.col(name).alias("prediction"),
        )
        for preference, name in enumerate(PREDICTORS)
    ]
    hour_start = period_start(f"day * {HOURS_PER_DAY} + hour", HOUR)
    return (
        _with_predictions(series)
        .withColumn("predicted_count", F.least(*candidates)["prediction"])
        .filter(is_holdout)
        .select(
            "topic", hour_start.alias("hour_start"), "actual_count", "predicted_count"
        )
    )
