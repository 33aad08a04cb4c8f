"""Streaming intake: validation, raw-body parsing, chat posts, callbacks and
bookings, applied micro-batch by micro-batch.

Each batch reuses the bulk operators on the rows that arrived, against the
tables as they stood at the start plus every row earlier batches added, so
ids stay unique and rising and a pair booked in an earlier batch is taken.
Outputs go to per-batch folders (a retried batch rewrites only its own), in
dependency order: table rows first, then notifications, then outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.dates import parse_ymd
from slotwise.operators import changes
from slotwise.operators.validation import rejection_report
from slotwise.session import new_run_dir
from slotwise.sources.ingest import ingest_requests
from slotwise.sources.tables import scan_table
from slotwise.streaming.common import (IdHighWaterMark, read_batches, read_history, run_batches, stream_table,
                                       write_batch, write_history)

CUSTOMER = "id BIGINT, name STRING, address STRING, email STRING, phone STRING, city STRING"
SLOT = "date DATE, slot STRING"


def _grown(spark: SparkSession, base: DataFrame, folder: str, schema: str, batch_id: int) -> DataFrame:
    """``base`` plus the rows earlier batches appended to it."""
    return base.unionByName(read_history(spark, folder, schema, before=batch_id))


def validate_requests_stream(spark: SparkSession, requests: DataFrame, out: str) -> None:
    """Stateless validation; accepted and rejected requests go to their own tables."""
    def batch(df: DataFrame, batch_id: int) -> None:
        report = rejection_report(df).select("request_id", "report")
        labelled = df.join(report, "request_id", "left").persist()
        write_batch(labelled.where(F.col("report").isNull()).drop("report"), f"{out}/accepted", batch_id)
        write_batch(labelled.where(F.col("report").isNotNull()), f"{out}/quarantine", batch_id)
        write_batch(labelled.select("request_id", F.col("report").isNull().alias("accepted"), "report"),
                    f"{out}/results", batch_id)
        labelled.unpersist()
    run_batches(requests, batch, out)


def raw_ingest_stream(spark: SparkSession, raw: DataFrame, out: str) -> None:
    """Parse raw bodies; corrupt ones to a quarantine folder, typed rows per route."""
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = ingest_requests(df).persist()
        write_batch(rows.where("corrupt").select("request_id", "ts", "route", "body"),
                    f"{out}/quarantine", batch_id)
        (rows.where("NOT corrupt").drop("body").write.mode("overwrite").partitionBy("route")
         .parquet(f"{out}/typed/batch={batch_id:012d}"))
        write_batch(rows, f"{out}/results", batch_id)
        rows.unpersist()
    run_batches(raw, batch, out)


def chat_intake_stream(spark: SparkSession, posts: DataFrame, chat_queries: DataFrame, out: str) -> None:
    ids = IdHighWaterMark(spark, chat_queries, f"{out}/chat_queries")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.where(F.col("form") == "chat").persist()
        outcomes, added = changes.save_chat_queries(df, None, id_base=ids.before(batch_id))
        write_batch(added, f"{out}/chat_queries", batch_id)
        write_batch(outcomes, f"{out}/outcomes", batch_id)
        ids.after(batch_id, added)
        df.unpersist()
    run_batches(posts, batch, out)


def callback_registration_stream(spark: SparkSession, posts: DataFrame, customers: DataFrame,
                                 call_requests: DataFrame, out: str) -> None:
    call_ids = IdHighWaterMark(spark, call_requests, f"{out}/call_requests")
    customer_ids = IdHighWaterMark(spark, customers, f"{out}/customers")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.where(F.col("form") == "callback").persist()
        known = _grown(spark, customers, f"{out}/customers", CUSTOMER, batch_id)
        outcomes, new_customers, new_calls = changes.register_callbacks(
            df, known, None, call_id_base=call_ids.before(batch_id),
            customer_id_base=customer_ids.before(batch_id))
        write_history(new_customers, f"{out}/customers", batch_id, ["phone"])
        write_batch(new_calls, f"{out}/call_requests", batch_id)
        write_batch(outcomes, f"{out}/outcomes", batch_id)
        call_ids.after(batch_id, new_calls)
        customer_ids.after(batch_id, new_customers)
        df.unpersist()
    run_batches(posts, batch, out)


def booking_feed(spark: SparkSession, requests: DataFrame, slots: DataFrame, appointments: DataFrame,
                 customers: DataFrame, out: str) -> None:
    """Book as requests arrive; notify only after a batch's rows are written."""
    appt_ids = IdHighWaterMark(spark, appointments, f"{out}/appointments")
    cust_ids = IdHighWaterMark(spark, customers, f"{out}/customers")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        # Only ledger rows in the batch's date range can collide; the range
        # filter reaches the Parquet scan.
        span = df.select(parse_ymd(F.col("date")).alias("d")).agg(F.min("d"), F.max("d")).first()
        ledger = _grown(spark, slots, f"{out}/slots", SLOT, batch_id)
        if span[0] is not None:
            ledger = ledger.where(F.col("date").between(F.lit(span[0]), F.lit(span[1])))
        outcomes, new_appts, new_custs, new_slots, notes = changes.book_appointments(
            df, ledger, None, None, appointment_id_base=appt_ids.before(batch_id),
            customer_id_base=cust_ids.before(batch_id))
        write_batch(new_appts, f"{out}/appointments", batch_id)
        write_batch(new_custs, f"{out}/customers", batch_id)
        write_history(new_slots, f"{out}/slots", batch_id, ["date", "slot"])
        write_batch(notes, f"{out}/notifications", batch_id)
        write_batch(outcomes, f"{out}/outcomes", batch_id)
        appt_ids.after(batch_id, new_appts)
        cust_ids.after(batch_id, new_custs)
        df.unpersist()
    run_batches(requests, batch, out)


# Jobs over a folder of tables: stream the log until no file is left and
# return the consolidated results.

def _out(spark, job, out_dir):
    return out_dir or new_run_dir(spark, job)


def validate_requests_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 pattern: str | None = None, max_files_per_trigger: int | None = None):
    out = _out(spark, "validate_requests_stream", out_dir)
    validate_requests_stream(spark, stream_table(spark, tables_dir, "booking_requests", pattern,
                                                 max_files_per_trigger), out)
    return read_batches(spark, f"{out}/results", "request_id BIGINT, accepted BOOLEAN, report STRING").drop("batch")


def raw_ingest_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          pattern: str | None = None, max_files_per_trigger: int | None = None):
    out = _out(spark, "raw_ingest_stream", out_dir)
    raw_ingest_stream(spark, stream_table(spark, tables_dir, "raw_requests", pattern,
                                          max_files_per_trigger), out)
    fields = ", ".join(f"{f} STRING" for f in ["date", "slot", "phone", "city", "name", "address",
                                                "email", "question", "otp"])
    schema = f"request_id BIGINT, ts TIMESTAMP, route STRING, corrupt BOOLEAN, {fields}, body STRING"
    return read_batches(spark, f"{out}/results", schema).drop("batch")


def chat_intake_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           pattern: str | None = None, max_files_per_trigger: int | None = None):
    out = _out(spark, "chat_intake_stream", out_dir)
    chat_intake_stream(spark, stream_table(spark, tables_dir, "form_posts", pattern, max_files_per_trigger),
                       scan_table(spark, tables_dir, "chat_queries"), out)
    return read_batches(spark, f"{out}/outcomes", "request_id BIGINT, outcome STRING, id BIGINT").drop("batch")


def callback_registration_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                     pattern: str | None = None, max_files_per_trigger: int | None = None):
    out = _out(spark, "callback_registration_stream", out_dir)
    callback_registration_stream(
        spark, stream_table(spark, tables_dir, "form_posts", pattern, max_files_per_trigger),
        scan_table(spark, tables_dir, "customers"), scan_table(spark, tables_dir, "call_requests"), out)
    schema = ("request_id BIGINT, outcome STRING, customer_id BIGINT, new_customer BOOLEAN, "
              "call_request_id BIGINT")
    return read_batches(spark, f"{out}/outcomes", schema).select(
        "request_id", "outcome", "customer_id", "new_customer")


def booking_feed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     pattern: str | None = None, max_files_per_trigger: int | None = None):
    out = _out(spark, "booking_feed", out_dir)
    booking_feed(spark, stream_table(spark, tables_dir, "booking_requests", pattern, max_files_per_trigger),
                 scan_table(spark, tables_dir, "slots"), scan_table(spark, tables_dir, "appointments"),
                 scan_table(spark, tables_dir, "customers"), out)
    schema = ("request_id BIGINT, outcome STRING, messages ARRAY<STRING>, appointment_id BIGINT, "
              "name STRING, address STRING, email STRING")
    return read_batches(spark, f"{out}/outcomes", schema).select("request_id", "outcome", "messages")


def _validate_stream_sql() -> str:
    from slotwise.operators.validation import REJECTION_REPORT_SQL
    return f"""
SELECT r.request_id, j.report IS NULL AS accepted, j.report
FROM (SELECT DISTINCT request_id FROM booking_requests) r
LEFT JOIN ({REJECTION_REPORT_SQL}) j USING (request_id)"""


VALIDATE_REQUESTS_STREAM_SQL = _validate_stream_sql()
