"""Hourly anomaly scoring against each host's baseline log volume and level distribution.

A host's volume is modelled as its own rate times the fleet-wide daily seasonality, and its level mix as fixed
proportions of four line categories. Both are estimated from the host's *other* hours (leave-one-out), so an outage
can't skew its own baseline. An hour's score is the sum of two deviances (Poisson for the volume, multinomial for
the mix), each scaled down for hosts whose normal hours are overdispersed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions import loglines
from tallyweir.functions.clock import DAY, HOUR, period_start, period_index
from tallyweir.operators.hosts import filter_known_hosts
from tallyweir.operators.records import count_records
from tallyweir.workspace import materialize

KINDS = ["routine", "warning", "error", "invalid"]
# Additive smoothing: a pseudocount per host and kind, so that unseen kinds have non-zero probability.
PRIOR_LINES = 0.5
# Chi-squared quantiles: the medians for one and three degrees of freedom, and the 99.999th percentile for four.
TYPICAL_VOLUME_DEVIANCE = 0.455
TYPICAL_MIX_DEVIANCE = 2.366
ANOMALY_SCORE = 28.5


def count_host_hours(records: DataFrame) -> DataFrame:
    """Compute ``line_count`` and per-kind counts for each host and append-time ``hour`` that has records."""
    level = loglines.extract_level("payload")
    kind = (
        F.when(F.isnull("payload") | ~loglines.is_valid("payload"), "invalid")
        .when(level.isin("ERROR", "FATAL"), "error")
        .when(level.isin("WARN", "WARNING"), "warning")
        .otherwise("routine")
    )
    lines = filter_known_hosts(records).withColumns(
        {"hour": period_index("append_time", HOUR), "kind": kind}
    )
    kind_counts = [
        F.sum(F.when(F.col("kind") == name, F.col("lines")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in KINDS
    ]
    return (
        count_records(lines, ["host", "hour", "kind"], "lines")
        .groupBy("host", "hour")
        .agg(F.sum("lines").alias("line_count"), *kind_counts)
    )


def _fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill fleet-active hours between each host's first and last, and add fleet seasonality as ``rhythm``."""
    hour_of_day_window = Window.partitionBy(F.col("hour") % (DAY // HOUR))
    # The collected list has one entry per calendar hour, regardless of the number of hosts.
    calendar = (
        hourly_counts.groupBy("hour")
        .agg(F.sum("line_count").alias("lines"))
        .withColumn("rhythm", F.median("lines").over(hour_of_day_window))
        .agg(F.collect_list(F.struct("hour", "rhythm")))
        .scalar()
    )
    hours_in_range = F.filter(
        "calendar", lambda entry: entry["hour"].between(F.col("first"), F.col("last"))
    )
    grid = (
        hourly_counts.groupBy("host")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn("calendar", calendar)
        .select("host", F.inline(hours_in_range))
    )
    metric_cols = ["rhythm", "line_count", *(f"{kind}_count" for kind in KINDS)]
    # A single shuffle by host is reused by this aggregation and all downstream windows.
    return (
        grid.unionByName(hourly_counts, allowMissingColumns=True)
        .repartition("host")
        .groupBy("host", "hour")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .fillna(0)
    )


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    return 2 * (
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        - observed
        + expected
    )


def score_host_hours(records: DataFrame) -> DataFrame:
    """Return counts, expected volume, scores and an anomaly flag for every hour in each host's active range."""
    host_hours = _fill_missing_hours(
        materialize(count_host_hours(records), "host-hours")
    )
    host_window = Window.partitionBy("host")
    line_count = F.col("line_count")

    def sum_other_hours(column: str) -> Column:
        return F.sum(column).over(host_window) - F.col(column)

    def baseline_share(kind: str) -> Column:
        return (sum_other_hours(f"{kind}_count") + PRIOR_LINES) / (
            sum_other_hours("line_count") + PRIOR_LINES * len(KINDS)
        )

    def scale_deviance(deviance_col: str, expected_median: float) -> Column:
        return F.col(deviance_col) / F.greatest(
            F.median(deviance_col).over(host_window) / expected_median, F.lit(1.0)
        )

    # A host seen in only one hour has no baseline and scores 0.
    rate = F.try_divide(sum_other_hours("line_count"), sum_other_hours("rhythm"))
    mix_deviance = sum(
        _poisson_deviance(F.col(f"{kind}_count"), line_count * baseline_share(kind))
        for kind in KINDS
    )
    deviances = host_hours.withColumns(
        {
            "expected_count": F.coalesce(rate * F.col("rhythm"), line_count),
            "mix": F.when(rate.isNotNull(), mix_deviance).otherwise(0),
        }
    ).withColumn("volume", _poisson_deviance(line_count, F.col("expected_count")))
    scored = deviances.select(
        "host",
        period_start("hour", HOUR).alias("hour_start"),
        "line_count",
        *(f"{kind}_count" for kind in KINDS),
        "expected_count",
        scale_deviance("volume", TYPICAL_VOLUME_DEVIANCE).alias("volume_score"),
        scale_deviance("mix", TYPICAL_MIX_DEVIANCE).alias("mix_score"),
    )
    score = F.col("volume_score") + F.col("mix_score")
    return scored.withColumns({"score": score, "is_anomalous": score > ANOMALY_SCORE})
