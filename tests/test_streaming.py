from slotwise.operators import changes, sessions, validation
from slotwise.streaming import activity, intake
from slotwise.streaming import sessions as stream_sessions
from tests.conftest import rows_of


def test_validate_stream_equals_batch(spark, sf001, duck):
    from slotwise.sources.tables import read_requests
    from tests.conftest import duck_rows
    got = rows_of(intake.validate_requests_stream_job(spark, sf001))
    assert got == duck_rows(duck, intake.VALIDATE_REQUESTS_STREAM_SQL)
    report = validation.rejection_report(read_requests(spark, sf001, "booking_requests"))
    reqs = read_requests(spark, sf001, "booking_requests").select("request_id")
    want = rows_of(reqs.join(report.select("request_id", "report"), "request_id", "left")
                   .selectExpr("request_id", "report IS NULL AS accepted", "report"))
    assert got == want


def test_chat_and_callback_streams_equal_batch(spark, sf001):
    got = rows_of(intake.chat_intake_stream_job(spark, sf001))
    want = rows_of(changes.save_chat_queries_job(spark, sf001))
    assert got == want
    got = rows_of(intake.callback_registration_stream_job(spark, sf001))
    want = rows_of(changes.register_callbacks_job(spark, sf001).drop("call_request_id"))
    assert got == want


def test_booking_feed_single_batch_equals_bulk(spark, sf001):
    got = rows_of(intake.booking_feed_job(spark, sf001))
    want = rows_of(changes.book_appointments_job(spark, sf001).select("request_id", "outcome", "messages"))
    assert got == want


def test_track_sessions_equals_replay(spark, sf001):
    got = rows_of(stream_sessions.track_sessions_job(spark, sf001))
    want = rows_of(sessions.replay_sessions_job(spark, sf001))
    assert got == want


def test_hourly_activity_counts(spark, sf001, duck):
    from pyspark.sql import functions as F
    from slotwise.sources.tables import read_requests
    from tests.conftest import duck_rows
    got = rows_of(activity.client_activity_hourly_stream_job(spark, sf001))
    assert got == duck_rows(duck, activity.CLIENT_ACTIVITY_HOURLY_STREAM_SQL)
    events = read_requests(spark, sf001, "session_events")
    want = rows_of(events.groupBy(F.date_trunc("hour", "ts").alias("window_start"), "kind").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("ok"), 1)).alias("ok_events"),
        F.count_distinct("client_id").alias("clients")))
    assert got == want
