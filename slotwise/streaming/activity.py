"""Hourly booking-flow activity from the live event stream.

Each batch appends its counts per clock hour (UTC), kind and client.  Hours
are summed when they are read, so a row counts in its own hour however late
it lands, and a busy client is one row per batch and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import new_run_dir
from slotwise.streaming.common import read_batches, run_batches, stream_table, write_batch

COUNTS = "window_start TIMESTAMP, kind STRING, client_id BIGINT, events BIGINT, ok_events BIGINT"


def count_activity(events: DataFrame, out: str) -> None:
    """Append the counts of the events that arrived since the last run on ``out``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy(F.date_trunc("hour", "ts").alias("window_start"), "kind", "client_id").agg(
            F.count(F.lit(1)).alias("events"), F.count_if("ok").alias("ok_events"))
        write_batch(counts, f"{out}/counts", batch_id)

    run_batches(events, batch, out)


def hourly_activity(spark: SparkSession, out: str) -> DataFrame:
    """window_start, kind, events, ok_events and distinct clients, of all batches so far."""
    by_client = (read_batches(spark, f"{out}/counts", COUNTS).groupBy("window_start", "kind", "client_id")
                 .agg(F.sum("events").alias("events"), F.sum("ok_events").alias("ok_events")))
    return by_client.groupBy("window_start", "kind").agg(
        F.sum("events").alias("events"), F.sum("ok_events").alias("ok_events"),
        F.count("client_id").alias("clients"))


def client_activity_hourly_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                      pattern: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "client_activity_hourly_stream")
    count_activity(stream_table(spark, tables_dir, "session_events", pattern, max_files_per_trigger), out)
    return hourly_activity(spark, out)


CLIENT_ACTIVITY_HOURLY_STREAM_SQL = """
SELECT date_trunc('hour', ts) AS window_start, kind, count(*) AS events,
       count(*) FILTER (WHERE ok) AS ok_events, count(DISTINCT client_id) AS clients
FROM (SELECT DISTINCT * FROM session_events) GROUP BY 1, 2"""
