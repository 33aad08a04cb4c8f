"""What streams keep for later batches: few folders, and steps with a wrong date; all rows are invented."""

import datetime as dt

from slotwise.sources.schemas import SCHEMAS
from slotwise.streaming import common
from slotwise.streaming.sessions import track_sessions_job


def test_history_of_a_long_stream_lies_in_few_folders():
    for before in range(600):
        covered = [b for first, size in common.pieces(before) for b in range(first, first + size)]
        assert covered == list(range(before))
    folders = [len(list(common.pieces(n))) for n in (20, 200, 100_000, 30_000_000)]
    assert folders[1] <= folders[0] and max(folders) <= 7 * 9


def test_history_holds_every_batch_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "FANOUT", 2)
    folder, schema = f"{scratch}/history", "id long, day int"
    for batch in [0, 1, 2, 3, 3, 4, 5]:  # the fourth is retried
        rows = [(10 * batch + k, batch) for k in range(batch % 3)]
        common.write_history(spark.createDataFrame(rows, schema), folder, batch, ["day", "id"])
        got = common.read_history(spark, folder, schema, before=batch + 1)
        assert sorted(r["id"] for r in got.collect()) == [10 * b + k for b in range(batch + 1) for k in range(b % 3)]
    assert common.read_history(spark, folder, schema, before=0).count() == 0
    assert len({f.rsplit("/", 2)[-2] for f in common.read_history(spark, folder, schema, before=6).inputFiles()}) == 2


def test_a_step_dated_far_ahead_loses_no_booking(spark, scratch):
    """A submit lands one run before its check; another client's clock is a year ahead."""
    inbox, out, day = f"{scratch}/ahead", f"{scratch}/ahead_out", dt.datetime(2025, 3, 1)
    names = [f.name for f in SCHEMAS["session_events"].fields]

    def run(number, *steps):
        rows = [tuple(s.get(n) for n in names) for s in steps]
        spark.createDataFrame(rows, SCHEMAS["session_events"]).coalesce(1).write.parquet(f"{inbox}/{number}")
        got = track_sessions_job(spark, f"{inbox}/*", out_dir=out, pattern="*.parquet", now=day + dt.timedelta(days=2))
        return sorted(r["request_id"] for r in got.collect())

    hours = lambda n: day + dt.timedelta(hours=n)
    check = {"kind": "check", "ok": True, "date": "2025-04-01", "slot": "slot1", "phone": "+999", "city": "Dunmere"}
    submit = {"kind": "submit", "ok": True, "name": "A", "address": "B", "email": "a@example.com"}
    assert run(1, submit | {"request_id": 2, "client_id": 1, "ts": hours(2)},
               check | {"request_id": 9, "client_id": 2, "ts": hours(24 * 365)}) == []
    assert run(2, check | {"request_id": 1, "client_id": 1, "ts": hours(1)}) == [2]
    assert run(3, submit | {"request_id": 10, "client_id": 2, "ts": hours(24 * 365 + 1)}) == [2, 10]
