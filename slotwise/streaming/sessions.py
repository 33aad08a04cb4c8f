"""Streaming replay of the booking flow.

Steps arrive out of order and up to three days late.  They are filed in
order of time as they arrive.  A day is settled once no step of it can still be on its
way; its steps are then replayed in (ts, request_id) order after the steps
that open sessions still need, and its bookings are appended, each once.
Steps of the days that are not settled are replayed whenever the results are
read, so a run never closes the input and the next one goes on from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.sessions import count_sessions, open_steps, replay_counted
from slotwise.session import new_run_dir
from slotwise.streaming.common import (read_batch, read_batches, read_history, run_batches, stream_table, write_batch,
                                       write_history)

LATENESS = dt.timedelta(days=3)
# Open day before anything is settled; earlier than any step.
FIRST_DAY = dt.date(1900, 1, 1)

STEP = ("request_id BIGINT, ts TIMESTAMP, client_id BIGINT, kind STRING, ok BOOLEAN, date STRING, slot STRING, "
        "phone STRING, city STRING, name STRING, address STRING, email STRING")
BOOKING = ("request_id BIGINT, client_id BIGINT, ts TIMESTAMP, date STRING, slot STRING, phone STRING, city STRING, "
           "name STRING, address STRING, email STRING, otp_verified BOOLEAN")


SETTLED = "settled_batch BIGINT, open_from DATE"


def _settled(spark: SparkSession, out: str, batch_id: int) -> tuple[int, dt.date]:
    """As of a batch: the last batch that settled steps, and the first day that is still open."""
    return read_batch(spark, f"{out}/settled", SETTLED, batch_id).first() if batch_id >= 0 else (-1, FIRST_DAY)


def _open_sessions(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The steps that sessions needed after a batch settled, marked as resumed."""
    kept = read_batch(spark, f"{out}/sessions", STEP, batch_id) if batch_id >= 0 else spark.createDataFrame([], STEP)
    return kept.withColumn("resumed", F.lit(True))


def track_sessions(events: DataFrame, out: str, require_otp: bool = False,
                   ttl: dt.timedelta | None = None, now: dt.datetime | None = None) -> None:
    """File the steps that arrived since the last run on ``out`` and append the bookings they settle.

    A step more than three days late is replayed with the batch it arrives
    in, after what is settled by then.  Steps dated after their arrival, which
    is ``now`` or else the time of the batch, settle nothing and wait for
    their day.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark, day = df.sparkSession, F.to_date("ts")
        steps = df.withColumn("day", day)
        write_history(steps, f"{out}/steps", batch_id, ["ts", "request_id"])
        arrived = F.lit(now or dt.datetime.now(dt.timezone.utc))
        first, last = steps.agg(F.min("day"), F.max(F.when(F.col("ts") <= arrived, F.col("day")))).first()
        previous, settled = _settled(spark, out, batch_id - 1)
        open_from = max(settled, last - LATENESS) if last else settled
        if open_from > settled or (first and first < settled):
            filed = read_history(spark, f"{out}/steps", f"{STEP}, day DATE", before=batch_id)
            due = (filed.where(F.col("day") >= F.lit(settled)).unionByName(steps)
                   .where(F.col("day") < F.lit(open_from)).drop("day").withColumn("resumed", F.lit(False)))
            counted, key = count_sessions(_open_sessions(spark, out, previous).unionByName(due), ttl)
            write_batch(replay_counted(counted, require_otp, key), f"{out}/bookings", batch_id)
            write_batch(open_steps(counted, require_otp, key).drop("resumed"), f"{out}/sessions", batch_id)
            previous = batch_id
        write_batch(spark.createDataFrame([(previous, open_from)], SETTLED).coalesce(1), f"{out}/settled", batch_id)

    run_batches(events, batch, out)


def tracked_bookings(spark: SparkSession, out: str, require_otp: bool = False,
                     ttl: dt.timedelta | None = None) -> DataFrame:
    """Every booking of the steps so far: the settled ones, and those of the days still open."""
    newest = read_batches(spark, f"{out}/settled", SETTLED).agg(F.max("batch")).first()[0]
    newest = -1 if newest is None else newest
    last, settled = _settled(spark, out, newest)
    recent = (read_history(spark, f"{out}/steps", f"{STEP}, day DATE", before=newest + 1)
              .where(F.col("day") >= F.lit(settled)).drop("day").withColumn("resumed", F.lit(False)))
    counted, key = count_sessions(_open_sessions(spark, out, last).unionByName(recent), ttl)
    return (read_batches(spark, f"{out}/bookings", BOOKING).drop("batch")
            .unionByName(replay_counted(counted, require_otp, key)))


def track_sessions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       pattern: str | None = None, max_files_per_trigger: int | None = None,
                       require_otp: bool = False, ttl: dt.timedelta | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    """Run the session stream over the files present and return all bookings so far."""
    out = out_dir or new_run_dir(spark, "track_sessions")
    track_sessions(stream_table(spark, tables_dir, "session_events", pattern, max_files_per_trigger), out,
                   require_otp, ttl, now)
    return tracked_bookings(spark, out, require_otp, ttl)
