"""Tests for the models: holdout accuracy on sample data and detection of known patterns in synthetic logs."""

import itertools
import math
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel

from tallyweir.models import anomalies, levels, templates
from tallyweir.models.forecast import forecast_last_day
from tallyweir.plans.errors.queries import error_forecast
from tallyweir.plans.hosts.queries import anomalous_host_hours
from tallyweir.plans.logs.queries import log_level_classifier, log_template_mining
from tests.support import (
    NOON,
    as_dict,
    make_df,
    record,
    records,
    collect_sorted_rows,
    sql_rows,
)

MIDNIGHT = datetime(2024, 3, 5)


def log_records(spark, lines):
    """Build records from ``(time, host, level and message)`` tuples, duplicate each, and add two malformed records."""
    rows = [
        record(offset, f"{timestamp} {text}", key=host, at=timestamp)
        for offset, (timestamp, host, text) in enumerate(lines)
    ]
    malformed_rows = [
        record(offset, payload, 1, key=None, at=lines[0][0])
        for offset, payload in enumerate([None, b"\xff"])
    ]
    return records(spark, rows * 2 + malformed_rows)


def test_forecast_beats_hourly_mean_baseline_on_holdout_day(spark, sample_dir):
    hourly_rows = sql_rows(
        sample_dir,
        "SELECT topic, date_trunc('hour', append_time), count(*) FROM errors GROUP BY ALL",
    )
    counts = Counter({(topic, hour): count for topic, hour, count in hourly_rows})
    num_days = len({hour.date() for _, hour in counts})
    forecast = collect_sorted_rows(error_forecast(spark, sample_dir))
    assert len(forecast) == 24 * len({topic for topic, _ in counts})
    forecast_error = baseline_error = 0
    for topic, hour, actual, predicted in forecast:
        assert actual == counts[topic, hour]
        hourly_mean = sum(
            counts[topic, hour - timedelta(days=lag)] for lag in range(1, num_days)
        ) / (num_days - 1)
        forecast_error = forecast_error + abs(predicted - actual)
        baseline_error = baseline_error + abs(hourly_mean - actual)
    assert forecast_error < baseline_error


def test_forecast_preserves_daily_peak_and_ignores_outages_and_holdout_day(spark):
    errors_per_hour = {24 * day + 3: 8 for day in range(6)} | {
        24 + 12: 50,
        24 * 5 + 20: 70,
    }
    lines = [
        (MIDNIGHT + timedelta(hours=hour), b"h", "ERROR")
        for hour, n in errors_per_hour.items()
        for _ in range(n)
    ]
    forecast = as_dict(
        forecast_last_day(log_records(spark, lines)), "hour_start", "predicted_count"
    )
    assert forecast == {
        MIDNIGHT + timedelta(days=5, hours=hour): 8 * (hour == 3) for hour in range(24)
    }


def test_saved_classifier_beats_majority_baseline_and_labels_new_lines(
    spark, sample_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    predictions = collect_sorted_rows(
        log_level_classifier(spark, sample_dir, model_path)
    )
    assert [row[:4] for row in predictions] == sql_rows(
        sample_dir,
        """SELECT topic, partition_id, record_offset, log_level FROM lines
           WHERE log_level IN ('DEBUG', 'INFO', 'WARN', 'ERROR')
             AND append_time::DATE = (SELECT max(append_time)::DATE FROM log_records)""",
    )
    majority_class_count = max(Counter(row[3] for row in predictions).values())
    assert sum(
        row[3] == row[4] for row in predictions
    ) >= majority_class_count + 0.15 * len(predictions)

    expected = {
        "connection refused by peer 1": "ERROR",
        "heartbeat 2 sent": "DEBUG",
        "": "INFO",
    }
    unlabelled_df = make_df(
        spark, [(message,) for message in expected], "message string"
    )
    predictions_df = levels.predict_levels(
        unlabelled_df, PipelineModel.load(model_path)
    )
    assert as_dict(predictions_df, "message", "predicted_level") == expected


def test_levels_missing_from_training_data_do_not_shift_label_indices(spark):
    train_df = levels.labelled_lines(
        log_records(spark, [(NOON, b"h", "ERROR broke"), (NOON, b"h", "INFO fine")] * 5)
    )
    predictions_df = levels.predict_levels(
        train_df, levels.train_level_classifier(train_df)
    )
    assert set(
        collect_sorted_rows(predictions_df.select("log_level", "predicted_level"))
    ) == {("ERROR", "ERROR"), ("INFO", "INFO")}


def test_templates_mask_names_and_numbers_without_merging_distinct_statements(spark):
    services = ["ash", "elm", "fir", "oak"]
    tenants = ["red", "tan", "blue", "pink", "grey"]
    texts = [
        f"{level} [{service}] {statement} for {tenant} after {len(tenant)} tries"
        for (level, statement), service, tenant in itertools.product(
            [
                ("ERROR", "login denied"),
                ("INFO", "login granted"),
                ("ERROR:", "quota reached"),
            ],
            services,
            tenants,
        )
    ]
    texts += [
        "ERROR [yew] login denied for mauve after 1 tries req=f00",
        "ERROR disk on fire",
        "ERROR",
    ]
    records_df = log_records(spark, [(NOON, b"h", text) for text in texts])
    counts_df = templates.count_errors_per_template(
        records_df, templates.learn_templates(records_df)
    )
    assert as_dict(counts_df, "template", "log_count") == {
        "<*> login denied for <*> after <*> tries": 21,
        "<*> quota reached for <*> after <*> tries": 20,
        "disk on fire": 1,
        "": 1,
    }


def test_top_templates_cover_sample_and_all_error_lines_are_counted(spark, sample_dir):
    by_minute, by_template = Counter(), Counter()
    for template, minute, count in collect_sorted_rows(
        log_template_mining(spark, sample_dir)
    ):
        by_minute[minute] += count
        by_template[template] += count
    assert by_minute == dict(
        sql_rows(sample_dir, "SELECT log_minute, count(*) FROM errors GROUP BY ALL")
    )
    assert (
        sum(count for _, count in by_template.most_common(50))
        >= 0.98 * by_template.total()
    )
    assert {
        "<*> login denied for tenant <*>",
        "<*> quota used up for tenant <*>",
    } <= set(by_template)


def test_flags_only_injected_spike_gap_and_level_distribution_shift(spark):
    rng = random.Random(2)
    baseline_levels = {
        b"calm": ["INFO"] * 9 + ["WARN"],
        b"noisy": ["ERROR", "INFO"],
        b"other": ["INFO"],
    }
    injected_anomalies = {
        (b"calm", 30): ["INFO"] * 150,
        (b"calm", 50): ["ERROR"] * 30,
        (b"noisy", 40): [],
    }
    lines = [
        (MIDNIGHT + timedelta(hours=hour), host, level)
        for host, hour in itertools.product(baseline_levels, range(72))
        for level in injected_anomalies.get(
            (host, hour), rng.choices(baseline_levels[host], k=rng.randint(25, 35))
        )
    ]
    scored_df = anomalies.score_host_hours(
        log_records(spark, [*lines, (MIDNIGHT, b"once", "ERROR")])
    )
    flagged_rows = collect_sorted_rows(
        scored_df.filter("is_anomalous").select("host", "hour_start")
    )
    assert set(flagged_rows) == {
        (host.decode(), MIDNIGHT + timedelta(hours=hour))
        for host, hour in injected_anomalies
    }


def test_edge_case_hosts_have_finite_scores_and_complete_counts(spark, awkward_dir):
    scored_rows = collect_sorted_rows(
        anomalous_host_hours(spark, awkward_dir).select(
            "host", "hour_start", "line_count", "score"
        )
    )
    assert all(math.isfinite(score) for *_, score in scored_rows)
    assert [row[:3] for row in scored_rows if row[2]] == sql_rows(
        awkward_dir,
        "SELECT host, date_trunc('hour', append_time), count(*) FROM logs WHERE host IS NOT NULL GROUP BY ALL",
    )
