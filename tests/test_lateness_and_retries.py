"""Tests for watermark loss, clock skew and producer retries against hand-computed results and a real watermark."""

from datetime import timedelta

from pyspark.sql import functions as F

from tallyweir import schemas
from tallyweir.operators.duplicates import retry_overcount, find_producer_retries
from tallyweir.operators.lateness import estimate_clock_skew, compute_watermark_loss
from tallyweir.operators.logs import parse_log_lines
from tallyweir.sources.files import stream_files
from tests.support import NOON, append_stream_file, record, records, collect_sorted_rows


def seconds_after_noon(seconds: float):
    return NOON + timedelta(seconds=seconds)


def make_one_error_per_batch(*event_times: str) -> list[tuple]:
    return [
        record(
            batch_id,
            f"2024-01-01 {event_time} ERROR",
            at=seconds_after_noon(5 * batch_id),
        )
        for batch_id, event_time in enumerate(event_times)
    ]


def test_watermark_loss_matches_rows_dropped_by_streaming_query(spark, tmp_path):
    # Only 10:05:00 and 10:28:59 are dropped: row two arrives before the watermark applies, and the 10:29 window is still open.
    rows = make_one_error_per_batch(
        "10:30:00", "10:00:00", "10:05:00", "10:29:00", "10:28:59"
    )
    for row in rows:
        append_stream_file(tmp_path / "inbox", [row])
    parsed_df = parse_log_lines(
        stream_files(
            spark, str(tmp_path / "inbox"), schemas.RECORDS_SCHEMA, batch_bytes=1
        )
    )
    watermarked_df = parsed_df.withColumn(
        "at", F.to_timestamp("log_time")
    ).withWatermark("at", "60 seconds")
    writer = (
        watermarked_df.groupBy(F.window("at", "1 minute"))
        .count()
        .writeStream.outputMode("update")
        .format("noop")
    )
    query = (
        writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    num_dropped = sum(
        progress.stateOperators[0].numRowsDroppedByWatermark
        for progress in query.recentProgress
    )
    assert num_dropped == 2
    assert collect_sorted_rows(compute_watermark_loss(records(spark, rows), [60])) == [
        ("logs", 60, 5, num_dropped, num_dropped)
    ]


def test_capping_event_time_prevents_watermark_loss_from_future_timestamps(spark):
    records_df = records(
        spark, make_one_error_per_batch("15:00:00", "12:00:01", "12:00:02", "12:00:03")
    )
    assert collect_sorted_rows(compute_watermark_loss(records_df, [3600, 86400])) == [
        ("logs", 3600, 4, 2, 0),
        ("logs", 86400, 4, 0, 0),
    ]


def test_retry_requires_same_partition_key_and_payload_within_one_minute(spark):
    line = f"{NOON} ERROR boom"
    rows = [
        record(offset, line, at=seconds_after_noon(delay))
        for offset, delay in [(0, 0), (1, 60), (1, 60), (2, 90), (3, 151)]
    ]
    rows += [
        record(4, line, key=None),
        record(5, line, key=b""),
        record(6, line, partition=1),
        record(7, f"{line}!"),
    ]
    assert collect_sorted_rows(find_producer_retries(records(spark, rows))) == [
        ("logs", 0, 1, 0, 0),
        ("logs", 0, 2, 1, 0),
    ]
    assert collect_sorted_rows(retry_overcount(records(spark, rows))) == [
        (NOON, 8, 2, 6)
    ]


def test_clock_skew_is_estimated_from_median_delay_per_host(spark):
    delays_by_host = {
        b"fast": [-100, -90, 2],
        b"fine": [1, 30, 9000],
        b"slow": [31, 40, 50, 60],
    }
    samples = [
        (host, delay) for host, delays in delays_by_host.items() for delay in delays
    ]
    rows = [
        record(offset, f"{NOON} INFO", key=host, at=seconds_after_noon(delay))
        for offset, (host, delay) in enumerate(samples)
    ]
    assert collect_sorted_rows(estimate_clock_skew(records(spark, rows * 2))) == [
        ("fast", 3, -90.0, "ahead"),
        ("fine", 3, 30.0, "ok"),
        ("slow", 4, 40.0, "behind"),
    ]
