"""Tests for the skew-resistant operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyweir import schemas
from tallyweir.operators import components
from tallyweir.operators.pages import in_offset_order
from tallyweir.operators.ranges import join_records_to_ranges, with_records_below
from tallyweir.operators.records import count_records
from tallyweir.operators.selection import exact_percentile
from tallyweir.operators.sizing import fits_broadcast, join_lookup, join_large_lookup
from tallyweir.operators.spans import merge_spans, bucket_events_into_spans
from tallyweir.operators.windows import with_preceding, with_trailing
from tallyweir.schemas import MAX_OFFSET, MIN_OFFSET, PARTITION_KEYS
from tests.support import (
    NOON,
    as_dict,
    make_df,
    in_order,
    make_positions_df,
    collect_sorted_rows,
)

SERIES_SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def identities(rng):
    """Record IDs, including duplicates, clustered around widely spaced block and bucket boundaries."""
    centres = [-64, 0, 4096, 2**14, 2**32, 10**15]
    return [
        ("logs", rng.randrange(2), rng.choice(centres) + rng.randint(-70, 70))
        for _ in range(900)
    ]


def test_bitmap_count_deduplicates_records(spark, identities):
    counts_df = count_records(
        make_df(spark, identities, schemas.RECORD_ID_SCHEMA),
        ["partition_id"],
        "records",
    )
    assert as_dict(counts_df, "partition_id", "records") == Counter(
        row[1] for row in set(identities)
    )


def test_assigns_rank_and_predecessor_across_pages(spark, identities):
    ordered_df = in_offset_order(make_df(spark, identities, schemas.RECORD_ID_SCHEMA))

    def compute_expected(partition, offset):
        lower_offsets = {
            row[2] for row in identities if row[1] == partition and row[2] < offset
        }
        return len(lower_offsets), (
            {"record_offset": max(lower_offsets)} if lower_offsets else None
        )

    assert collect_sorted_rows(ordered_df) == in_order(
        (*row, *compute_expected(*row[1:])) for row in set(identities)
    )


def test_range_join_matches_records_to_all_containing_ranges(spark, rng, identities):
    start_offsets = [row[2] for row in rng.sample(identities, 60)]
    intervals = [
        (start, start + rng.choice([-5, 0, 1, 64, 2**14 - 1, 2**14 + 64, 10**15]))
        for start in start_offsets
    ]
    intervals += [(MIN_OFFSET, MAX_OFFSET), (MIN_OFFSET, 0)]
    ranges = [("logs", rng.randrange(3), *interval) for interval in intervals]
    joined_df = join_records_to_ranges(
        make_df(spark, identities, schemas.RECORD_ID_SCHEMA),
        make_df(spark, ranges, schemas.RANGES_SCHEMA),
    )
    assert collect_sorted_rows(joined_df) == in_order(
        (*row, start, end)
        for row in set(identities)
        for _, partition, start, end in ranges
        if partition == row[1] and start <= row[2] < end
    )


def test_counts_distinct_records_below_offset(spark, rng, identities):
    positions = [
        ("logs", rng.randrange(3), row[2] + rng.choice([0, 1, 500]))
        for row in identities[:150]
    ]
    positions += [("logs", 0, MIN_OFFSET), ("logs", 0, MAX_OFFSET)]
    counts_df = with_records_below(
        make_df(spark, positions, schemas.POSITIONS_SCHEMA),
        "next_offset",
        make_df(spark, identities, schemas.RECORD_ID_SCHEMA),
    )
    assert collect_sorted_rows(counts_df) == in_order(
        (
            *position,
            sum(
                row[1] == position[1] and row[2] < position[2]
                for row in set(identities)
            ),
        )
        for position in positions
    )


def test_finds_next_record_across_blocks_and_buckets(spark, rng, identities):
    deltas = [-(2**20), -1, 0, 1, 500, 2**20]
    positions = [
        ("logs", rng.choice([0, 1, 2, None]), row[2] + rng.choice(deltas))
        for row in identities
    ]
    positions += [("logs", 0, MIN_OFFSET), ("logs", 0, MAX_OFFSET)]
    result_df = with_records_below(
        make_df(spark, positions, schemas.POSITIONS_SCHEMA),
        "next_offset",
        make_df(spark, identities, schemas.RECORD_ID_SCHEMA),
        "following",
    )
    assert collect_sorted_rows(result_df.drop("records_below")) == in_order(
        (
            *position,
            min(
                (
                    row[2]
                    for row in identities
                    if row[1] == position[1] and row[2] >= position[2]
                ),
                default=None,
            ),
        )
        for position in positions
    )


@pytest.mark.parametrize("bucket_bits", [0, 3, 20])
def test_preceding_aggregates_are_independent_of_bucket_size(spark, rng, bucket_bits):
    rows = [
        (rng.choice(["a", None]), rng.randint(-50, 50), rng.choice([None, 1, 5, 9]))
        for _ in range(150)
    ]
    value_col = F.col("value")
    result_df = with_preceding(
        make_df(spark, rows, SERIES_SCHEMA),
        ["key"],
        F.col("place"),
        bucket_bits=bucket_bits,
        total=(F.sum, value_col),
        low=(F.min, value_col),
    )

    def compute_expected(key, position):
        preceding_values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < position and row[2] is not None
        ]
        return (
            (sum(preceding_values), min(preceding_values))
            if preceding_values
            else (None, None)
        )

    assert collect_sorted_rows(result_df) == in_order(
        (*row, *compute_expected(*row[:2])) for row in rows
    )


@pytest.mark.parametrize("back, until", [(3, 0), (5, -1)])
def test_trailing_aggregates_cross_bucket_boundaries(spark, rng, back, until):
    rows = [
        (rng.choice("ab"), rng.randrange(300), rng.randrange(1, 9)) for _ in range(400)
    ]
    result_df = with_trailing(
        make_df(spark, rows, SERIES_SCHEMA),
        ["key"],
        F.col("place"),
        (-back, until),
        total=F.sum("value"),
    )
    assert collect_sorted_rows(result_df) == in_order(
        (
            *row,
            sum(
                value
                for key, position, value in rows
                if key == row[0] and -back <= position - row[1] <= until
            )
            or None,
        )
        for row in rows
    )


def test_late_event_merges_spans_only_within_max_gap(spark):
    def build_spans(*seconds):
        events_df = make_df(
            spark,
            [("h", NOON + timedelta(seconds=s)) for s in seconds],
            "host string, at timestamp_ntz",
        )
        return merge_spans(
            bucket_events_into_spans(events_df, ["host"], "at", 10), ["host"], 10
        )

    merged_df = merge_spans(
        build_spans(0, 0, 20, 41).union(build_spans(10, 30)), ["host"], 10
    )
    assert collect_sorted_rows(merged_df) == in_order(
        [
            ("h", NOON, NOON + timedelta(seconds=30), 5),
            ("h", *[NOON + timedelta(seconds=41)] * 2, 1),
        ]
    )


@pytest.mark.parametrize("percent", [1, 95])
def test_exact_percentile_uses_nearest_rank(spark, rng, percent):
    groups = {
        "one": [7],
        "twenty": list(range(20)),
        "tied": [5] * 99 + [6],
        "wide": [rng.randint(-(2**26), 2**26) for _ in range(301)],
    }
    df = make_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value bigint",
    )
    assert as_dict(exact_percentile(df, ["key"], "value", percent), "key", "value") == {
        key: sorted(values)[math.ceil(len(values) * percent / 100) - 1]
        for key, values in groups.items()
    }


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_connected_components_of_long_chain_star_and_cycle(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, 1001 + leaf) for leaf in range(300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = make_df(
        session, [*chain, *star, *cycle, (3000, 3000)], "left bigint, right bigint"
    )
    labels = as_dict(components.connected_components(edges_df), "node", "component")
    members = [
        sorted(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    ]
    assert sorted(members) == [
        list(range(401)),
        list(range(1000, 1301)),
        [2000, 2001, 2002],
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, identities, threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    lookup_df = make_positions_df(session, {0: 5, 9: 6})
    assert fits_broadcast(lookup_df) == (threshold == "10m")
    joined_df = join_lookup(
        make_df(session, identities, schemas.RECORD_ID_SCHEMA),
        lookup_df,
        PARTITION_KEYS,
        "left",
    )
    assert collect_sorted_rows(joined_df) == in_order(
        (*row, 5 if row[1] == 0 else None) for row in identities
    )
    large_joined_df = join_large_lookup(
        make_df(session, identities, schemas.RECORD_ID_SCHEMA),
        lookup_df,
        PARTITION_KEYS,
        ["record_offset"],
        "left",
    )
    assert collect_sorted_rows(large_joined_df) == collect_sorted_rows(joined_df)
