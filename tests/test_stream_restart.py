"""Streams over several micro-batches with a stop and restart in the middle.

A table is split into files in its row (arrival) order; the stream reads one
file per trigger, stops after the first files, and resumes from its
checkpoint once the remaining files land.
"""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from slotwise.operators import changes, sessions
from slotwise.sources.tables import read_requests
from slotwise.streaming import intake
from slotwise.streaming import sessions as stream_sessions
from tests.conftest import rows_of


def _split(source: str, table: str, parts: int, folder: str, first: int) -> list[str]:
    """Write the first ``first`` of ``parts`` arrival-ordered chunks; return the rest as pending."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    size = -(-rows.num_rows // parts)
    chunks = [rows.slice(i * size, size) for i in range(parts)]
    pending = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/part-{i:04d}.parquet"
        if i < first:
            pq.write_table(chunk, path)
        else:
            pending.append((path, chunk))
    return pending


def _land(pending):
    for path, chunk in pending:
        pq.write_table(chunk, path)


@pytest.mark.parametrize("rules", [{}, {"require_otp": True}, {"ttl": dt.timedelta(hours=6)}])
def test_track_sessions_goes_on_after_every_run(spark, sf0001, rules):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pending = _split(sf0001, "session_events", 4, folder, first=2)
    for _ in range(2):
        got = stream_sessions.track_sessions_job(spark, folder, out_dir=out, pattern="*.parquet",
                                                 max_files_per_trigger=1, **rules)
        steps = spark.read.parquet(folder).dropDuplicates(["request_id"])
        assert rows_of(got) == rows_of(sessions.replay_sessions(steps, **rules))
        _land(pending)
    assert spark.read.parquet(f"{out}/bookings").count() > 0


def test_validate_stream_across_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pending = _split(sf001, "booking_requests", 4, folder, first=2)
    intake.validate_requests_stream_job(spark, folder, out_dir=out, pattern="*.parquet", max_files_per_trigger=1)
    _land(pending)
    got = intake.validate_requests_stream_job(spark, folder, out_dir=out, pattern="*.parquet",
                                              max_files_per_trigger=1)
    rows = rows_of(got)
    assert len({r[0] for r in rows}) == len(rows)
    want = rows_of(intake.validate_requests_stream_job(spark, sf001))
    assert rows == want


def test_chat_and_callback_streams_across_batches(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_chat = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(_split(sf001, "form_posts", 4, folder, first=0))
    for name in ("chat_queries", "customers", "call_requests"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    chat = intake.chat_intake_stream_job(spark, folder, out_dir=out_chat, pattern="part-*.parquet",
                                         max_files_per_trigger=1)
    bulk = {r["request_id"]: r["outcome"] for r in changes.save_chat_queries_job(spark, sf001).collect()}
    got = {r["request_id"]: (r["outcome"], r["id"]) for r in chat.collect()}
    assert {k: v[0] for k, v in got.items()} == bulk
    ids = [v[1] for v in got.values() if v[1] is not None]
    start = spark.read.parquet(f"{sf001}/chat_queries.parquet").agg({"id": "max"}).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > start

    calls = intake.callback_registration_stream_job(spark, folder, out_dir=out_calls, pattern="part-*.parquet",
                                                    max_files_per_trigger=1).collect()
    bulk = {r["request_id"]: r for r in changes.register_callbacks_job(spark, sf001).collect()}
    assert {r["request_id"]: r["outcome"] for r in calls} == {k: v["outcome"] for k, v in bulk.items()}
    posts = {r["request_id"]: r["phone"] for r in read_requests(spark, sf001, "form_posts").collect()}
    customers = spark.read.parquet(f"{sf001}/customers.parquet")
    known = {r["phone"]: r["id"] for r in customers.groupBy("phone").agg({"id": "min"})
             .withColumnRenamed("min(id)", "id").collect()}
    by_phone, creators = {}, {}
    for r in calls:
        if r["outcome"] != "queued":
            continue
        phone = posts[r["request_id"]]
        if phone in known:
            assert r["customer_id"] == known[phone] and not r["new_customer"]
        else:
            by_phone.setdefault(phone, set()).add(r["customer_id"])
            creators[phone] = creators.get(phone, 0) + int(r["new_customer"])
    assert all(len(ids) == 1 for ids in by_phone.values())
    assert all(n == 1 for n in creators.values())


def test_booking_feed_across_batches(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(_split(sf001, "booking_requests", 4, folder, first=0))
    for name in ("slots", "appointments", "customers"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    got = {r["request_id"]: r for r in intake.booking_feed_job(
        spark, folder, out_dir=out, pattern="part-*.parquet", max_files_per_trigger=1).collect()}
    bulk = {r["request_id"]: r for r in changes.book_appointments_job(spark, sf001).collect()}
    assert {k: (v["outcome"] == "rejected", v["messages"]) for k, v in got.items()} == \
           {k: (v["outcome"] == "rejected", v["messages"]) for k, v in bulk.items()}
    booked = spark.read.parquet(f"{out}/slots").collect()
    pairs = [(r["date"], r["slot"]) for r in booked]
    assert len(pairs) == len(set(pairs))
    start = {(r["date"], r["slot"]) for r in spark.read.parquet(f"{sf001}/slots.parquet").collect()}
    assert not set(pairs) & start
    assert sum(v["outcome"] == "booked" for v in got.values()) == len(pairs)
    notes = spark.read.parquet(f"{out}/notifications").count()
    assert notes == len(pairs)
