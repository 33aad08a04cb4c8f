import datetime as dt

from slotwise.sources.schemas import SCHEMAS
from slotwise.streaming import activity, intake


def _write(spark, folder, table, number, rows):
    names = [f.name for f in SCHEMAS[table].fields]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table]).coalesce(1).write.parquet(
        f"{folder}/{number}")


def _at(day):
    return dt.datetime(2025, 3, 1) + dt.timedelta(days=day)


def test_late_requests_are_handled_once_across_runs(spark, scratch):
    """Invented chat posts: some land weeks late, one is delivered again after a stop."""
    inbox, out = f"{scratch}/late_posts", f"{scratch}/late_out"
    post = {"form": "chat", "name": "A", "email": "a@example.com", "phone": "1", "question": "q"}
    base = spark.createDataFrame([(4, "x", "x", "x", "x")], "id long, name string, email string, phone string, question string")

    def run():
        stream = spark.readStream.schema(SCHEMAS["form_posts"]).parquet(f"{inbox}/*")
        intake.chat_intake_stream(spark, stream, base, out)

    _write(spark, inbox, "form_posts", 1, [post | {"request_id": 1, "ts": _at(30)}])
    run()
    _write(spark, inbox, "form_posts", 2, [post | {"request_id": 2, "ts": _at(1)}, post | {"request_id": 1, "ts": _at(30)}])
    run()
    _write(spark, inbox, "form_posts", 3, [post | {"request_id": 2, "ts": _at(1)}, post | {"request_id": 3, "ts": _at(0)}])
    run()
    rows = spark.read.parquet(f"{out}/outcomes").collect()
    assert sorted(r["request_id"] for r in rows) == [1, 2, 3]
    assert sorted(r["id"] for r in rows) == [5, 6, 7]


def test_activity_counts_late_steps_in_a_later_run(spark, scratch):
    """Invented steps of two clients in one hour, the second landing after a stop."""
    inbox, out = f"{scratch}/late_steps", f"{scratch}/late_counts"
    step = {"kind": "check", "ok": True}

    def run():
        activity.count_activity(spark.readStream.schema(SCHEMAS["session_events"]).parquet(f"{inbox}/*"), out)
        return {(r["window_start"], r["events"], r["clients"]) for r in activity.hourly_activity(spark, out).collect()}

    _write(spark, inbox, "session_events", 1, [step | {"request_id": 1, "client_id": 1, "ts": _at(9)},
                                               step | {"request_id": 2, "client_id": 1, "ts": _at(1)}])
    assert run() == {(_at(9), 1, 1), (_at(1), 1, 1)}
    _write(spark, inbox, "session_events", 2, [step | {"request_id": 3, "client_id": 2, "ts": _at(1)},
                                               step | {"request_id": 2, "client_id": 1, "ts": _at(1)}])
    assert run() == {(_at(9), 1, 1), (_at(1), 2, 2)}
