"""Request tracing across hosts and topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.loglines import extract_request_token
from tallyweir.operators.logs import ERROR, parse_log_lines
from tallyweir.operators.records import select_distinct_records
from tallyweir.stores import Combine, Table, Transaction
from tallyweir.streaming.views import StreamView

# One row per request and host, since distinct host counts aren't additive across batches.
REQUEST_HOSTS = Table(
    "request_hosts",
    "request string, record_key binary, line_count bigint, error_count bigint, first_time timestamp_ntz, "
    "last_time timestamp_ntz, first_error struct<log_time: timestamp_ntz, topic: string>",
    Combine(
        line_count="sum",
        error_count="sum",
        first_time="min",
        last_time="max",
        first_error="min",
    ),
)


class RequestTraces(StreamView):
    """Line count, host count, time range and topic of the first error for each request, updated for late data."""

    name = "request_traces"
    columns = ("record_key", "payload")

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        lines_df = (
            parse_log_lines(records_df)
            .withColumn("request", extract_request_token("message"))
            .filter("request IS NOT NULL")
        )
        is_error = (F.col("log_level") == ERROR).alias("is_error")
        log_time = F.col("log_time")
        metrics = {
            "line_count": F.lit(1),
            "error_count": F.col("is_error").cast("int"),
            "first_time": log_time,
            "last_time": log_time,
            "first_error": F.when(F.col("is_error"), F.struct(log_time, "topic")),
        }
        deduplicated_df = select_distinct_records(
            lines_df, "request", "record_key", log_time, is_error
        )
        transaction.add(REQUEST_HOSTS, deduplicated_df.withColumns(metrics))

    def report(self, snapshot: Transaction) -> DataFrame:
        return (
            snapshot.read(REQUEST_HOSTS)
            .groupBy("request")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("error_count").alias("error_count"),
                F.count("record_key").alias("host_count"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.min("first_error")["topic"].alias("first_error_topic"),
            )
        )
