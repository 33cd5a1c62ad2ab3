"""Tests that approximate aggregates stay within their documented error bounds."""

import math
import random
import re
from collections import Counter

import pytest

from tallyweir.jobs.words import WORD_SUMMARY, FrequentWords
from tallyweir.operators import sketches
from tallyweir.plans.logs.queries import approx_delay_quantiles
from tallyweir.plans.words.queries import approx_distinct_words, approx_frequent_words
from tallyweir.sources import FileSource
from tallyweir.stores import FolderStore
from tests.support import (
    append_stream_file,
    physical_plan,
    record,
    records,
    collect_sorted_rows,
    sql_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_words(
    actual_rows: list[tuple],
    true_counts: dict[tuple[str, str], int],
    inverse_support: int,
) -> None:
    topic_totals = Counter()
    for (topic, _), count in true_counts.items():
        topic_totals[topic] += count
    reported_keys = {row[:2] for row in actual_rows}
    assert len(reported_keys) == len(actual_rows)
    assert (
        reported_keys
        >= {
            key
            for key, count in true_counts.items()
            if count * inverse_support >= topic_totals[key[0]]
        }
        != set()
    )
    for topic, word, total, estimate in actual_rows:
        error_bound = total / (2 * inverse_support)
        assert total == topic_totals[topic]
        assert true_counts[topic, word] >= error_bound
        assert abs(estimate - true_counts[topic, word]) <= error_bound


def test_distinct_word_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        """SELECT topic, period, count(*), count(DISTINCT word)
           FROM (SELECT *, unnest([append_time::DATE::VARCHAR, 'all']) AS period FROM words WHERE word <> '')
           GROUP BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_distinct_words(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=0.05, abs=2))


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        "SELECT topic, word, count(*) FROM words WHERE word <> '' GROUP BY ALL",
    )
    counts = {(topic, word): count for topic, word, count in exact_rows}
    assert_frequent_words(
        collect_sorted_rows(approx_frequent_words(spark, data_dir)), counts, 1000
    )


def test_small_sketch_retains_globally_frequent_word_across_restarts(spark, tmp_path):
    rng, counts = random.Random(5), Counter()
    source = FileSource(spark, str(tmp_path / "inbox"))
    store = FolderStore(spark, str(tmp_path / "store"))
    for batch_id in range(3):
        batch_top_words = [f"fad{batch_id}-{index}" for index in range(5)] * 14
        words = (
            ["steady"] * 11
            + batch_top_words
            + [f"rare{rng.randrange(500)}" for _ in range(25)]
        )
        counts.update(("logs", word) for word in words)
        append_stream_file(
            tmp_path / "inbox", [record(9 - batch_id, " ".join(words))] * 2
        )
        result_df = (
            FrequentWords(one_in=10).start(source, None, store, drain=True).result()
        )
        assert_frequent_words(collect_sorted_rows(result_df), counts, 10)
        assert store.read(WORD_SUMMARY).count() == 1


def test_sketch_size_and_error_stay_bounded_when_cardinality_exceeds_capacity(spark):
    rng = random.Random(6)
    counts = Counter()
    merged_df = None
    for batch_id in range(3):
        words = [
            f"near{count}" for count in range(400, 1101, 100) for _ in range(count)
        ] + [f"fad{batch_id}"] * 2000
        words += [f"rare{batch_id}-{index}" for index in range(20_000 - len(words))]
        rng.shuffle(words)
        counts.update(("logs", word) for word in words)
        sketch_df = sketches.build_frequency_sketches(
            records(
                spark,
                [record(offset, " ".join(words[offset::50])) for offset in range(50)],
            ),
            20,
        )
        assert not re.search(
            r"Exchange hashpartitioning\([^)]*word", physical_plan(sketch_df)
        )
        merged_df = sketches.merge_frequency_sketches(
            sketch_df if merged_df is None else merged_df.unionByName(sketch_df), 20
        )
        assert len(merged_df.first().sketch.sketch) < 10_000
        assert_frequent_words(
            collect_sorted_rows(sketches.estimate_frequent_words(merged_df, 20)),
            counts,
            20,
        )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        """SELECT topic, append_time::DATE, list_sort(list((epoch_us(append_time) - epoch_us(log_time)) / 1e6))
           FROM lines GROUP BY ALL""",
    )
    for actual, (*key, delays) in zip(
        collect_sorted_rows(approx_delay_quantiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        count = len(delays)
        assert actual[:3] == (*key, count)
        for quantile, estimate in zip((0.5, 0.95, 0.99), actual[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
