"""Test source mixing against hand-computed targets, and check sampling accuracy and determinism."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyweir.llm.mixing import mix_sources, plan_mix, source_rates
from tallyweir.llm.queries import source_mix
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import capture_physical_plans, largest_task_share


def test_assigns_weights_in_code_point_order_and_redistributes_excess_over_cap(
    plain_session,
):
    sizes = {"B": 10, "a": 70, "b": 150, "é": 400, None: 170}
    docs_df = make_documents_df(
        plain_session,
        [(0, "word " * size, None, source) for source, size in sizes.items()],
    )
    rates = collect_by_id(source_rates(docs_df, (5, 2, 1), 1.5, 2))
    assert [rates[source].weight for source in sizes] == [5, 2, 1, 5, 2]
    # Of the 1,200-word budget, "B" is capped at 20 and "a" at 140. The remaining 1,040 are split by weight, 1:5:2.
    assert [rates[source].target for source in sizes] == pytest.approx(
        [20, 140, 130, 650, 260]
    )


def test_plan_handles_edge_case_rows_and_mix_replicates_whole_rows(spark):
    rows = [
        (1, "a\tb c\n"),
        (1, "a\tb c\n"),
        (None, "d " * 100_000),
        (2, None),
        (3, " ", None, "blank"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (4, "e", None, "unnamed")]),
        "size",
        "rate",
        "_mix",
        "_source",
    )
    weights = {None: 1, "blank": 1}
    actual = (
        plan_mix(docs_df, weights, share=5)
        .select("doc_id", "size", "copies", "_mix")
        .collect()
    )
    expected = [
        (1, 2, 2),
        (1, 2, 2),
        (None, 100_000, 2),
        (2, 0, 2),
        (3, 0, 0),
        (4, 1, 0),
    ]
    assert Counter(actual) == Counter((*row, "extra") for row in expected)
    mixed_df = mix_sources(docs_df, weights, share=5)
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(docs_df.collect()[:4] * 2)


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, []), (5, 2, 1)).collect() == []


def test_hot_source_avoids_skew_and_sampling_meets_targets_regardless_of_partitioning(
    plain_session,
):
    def build_mix_plan(num_partitions: int):
        ids_df = plain_session.range(40_000, numPartitions=num_partitions)
        docs_df = ids_df.selectExpr(
            "id AS doc_id",
            "repeat('w ', int(id % 7)) AS text",
            "string(id % 10 = 0) AS source",
        )
        return plan_mix(docs_df, (4, 1), share=0.9)

    def collect_sampled_totals(plan_df):
        return collect_by_id(
            plan_df.groupBy("target").agg(
                F.expr("sum(size * copies)"), F.expr("sum(doc_id * copies)")
            )
        )

    plan_df = build_mix_plan(2)
    assert largest_task_share(plan_df) < 1 / 4
    assert (totals := collect_sampled_totals(plan_df)) == collect_sampled_totals(
        build_mix_plan(5)
    )
    assert [row[1] for row in totals.values()] == pytest.approx(list(totals), rel=0.02)


def test_sample_mix_targets_150_percent_of_word_count_without_python_udfs(
    spark, sample_dir
):
    assert not re.search(
        "Python|Pandas|Arrow",
        capture_physical_plans(lambda: source_mix(spark, sample_dir)),
    )
    actual = collect_by_id(source_mix(spark, sample_dir))
    docs = read_sample_rows(sample_dir, "documents")
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        d["doc_id"]: len(d["text"].split()) for d in docs
    }
    targets = {doc["source"]: actual[doc["doc_id"]].target for doc in docs}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in actual.values())
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual.values())
