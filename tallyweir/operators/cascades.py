"""Grouping of ERROR lines into failure cascades, linked by shared requests and repeatedly failing hosts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import period_index
from tallyweir.functions.loglines import extract_request_token
from tallyweir.operators.components import connected_components
from tallyweir.operators.logs import parse_error_lines
from tallyweir.operators.records import select_distinct_records
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.operators.spans import with_span_start
from tallyweir.schemas import RECORD_ID_COLUMNS
from tallyweir.workspace import materialize


def _cascade_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial statistics for a group of lines."""
    return [
        F.min("least").alias("least"),
        F.sum("line_count").alias("line_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def _bucket_errors(records: DataFrame, gap: float) -> DataFrame:
    """Aggregate ERROR lines that have a key or request by key, request and time bucket (``cell``) of ``gap`` seconds."""
    request = extract_request_token("message").alias("request")
    time = F.col("log_time")
    buckets = (
        select_distinct_records(
            parse_error_lines(records), "record_key", "log_time", request
        )
        .filter("record_key IS NOT NULL OR request IS NOT NULL")
        .withColumns(
            {
                "least": F.struct(*RECORD_ID_COLUMNS),
                "line_count": F.lit(1),
                "first_time": time,
                "last_time": time,
            }
        )
        .groupBy("record_key", "request", period_index("log_time", gap).alias("cell"))
        .agg(*_cascade_aggregates())
    )
    # Materialize the non-deterministic ids before use, so that recomputed tasks can't assign different ones.
    return materialize(
        buckets.withColumn("clump_id", F.monotonically_increasing_id()), "error-clumps"
    )


def _with_session_node(buckets: DataFrame, gap: float) -> DataFrame:
    """Add ``node``, a session id shared by a host's consecutive buckets at most ``gap`` seconds apart."""
    host_buckets = (
        buckets.filter(F.col("record_key").isNotNull())
        .groupBy("record_key", "cell")
        .agg(*_cascade_aggregates(), F.min("clump_id").alias("clump_id"))
    )
    session_id = F.min("clump_id").over(Window.partitionBy("record_key", "span_start"))
    sessions = with_span_start(host_buckets, ["record_key"], gap).select(
        "record_key", "cell", session_id.alias("node")
    )
    sessionized = join_large_lookup(
        buckets, sessions, ["record_key", "cell"], spread_by=["clump_id"], how="left"
    )
    return materialize(
        sessionized.withColumn("node", F.coalesce("node", "clump_id")), "error-streaks"
    )


def find_failure_cascades(records: DataFrame, gap: float = 10) -> DataFrame:
    """Find groups of two or more ERROR lines linked by a request, or by the same key within ``gap`` seconds.

    To avoid generating pairs of lines, each host session is a single graph node, and each request links its
    nodes to the one with the lowest id. A cascade is identified by its minimum record id.
    """
    buckets = _with_session_node(_bucket_errors(records, gap), gap)
    request_nodes = (
        buckets.filter("request IS NOT NULL")
        .select("request", F.col("node").alias("left"))
        .distinct()
    )
    min_nodes = request_nodes.groupBy("request").agg(F.min("left").alias("right"))
    components = connected_components(
        join_large_lookup(request_nodes, min_nodes, ["request"], spread_by=["left"])
    )
    return (
        buckets.groupBy("node", "record_key")
        .agg(*_cascade_aggregates())
        .join(components, "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(*_cascade_aggregates(), F.count_distinct("record_key").alias("host_count"))
        .filter(F.col("line_count") > 1)
        .select("least.*", "line_count", "host_count", "first_time", "last_time")
    )
