import datetime as dt

from pyspark.sql import functions as F

from slotwise.operators import sessions as se
from tests.conftest import assert_same, rows_of


def sequential_replay(rows, require_otp=False, ttl=None):
    """One-event-at-a-time model of the booking flow that gives the expected bookings."""
    by_client = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        by_client.setdefault(r["client_id"], []).append(r)
    out = {}
    for client, events in by_client.items():
        held, requested, verified, fresh = None, False, False, False
        last = None
        for r in events:
            if ttl is not None and last is not None and r["ts"] - last > ttl:
                held, requested, verified, fresh = None, False, False, False
            last = r["ts"]
            if not r["ok"]:
                continue
            if r["kind"] == "check":
                held = (r["date"], r["slot"], r["phone"], r["city"])
                requested, fresh = True, False
            elif r["kind"] == "verify":
                if requested:
                    verified = fresh = True
            elif r["kind"] == "submit":
                if held and all(x not in (None, "") for x in held) and (fresh or not require_otp):
                    out[r["request_id"]] = (client, *held, r["name"], r["address"], r["email"], verified)
                    held, requested, verified, fresh = None, False, False, False
    return out


def test_replay_matches_sequential_model(spark, sf001):
    events = spark.read.parquet(f"{sf001}/session_events.parquet").dropDuplicates(["request_id"])
    want = sequential_replay([r.asDict() for r in events.collect()])
    got = {r["request_id"]: (r["client_id"], r["date"], r["slot"], r["phone"], r["city"], r["name"],
                             r["address"], r["email"], r["otp_verified"])
           for r in se.replay_sessions(events).collect()}
    assert got == want


def test_replay_matches_sql(spark, sf001, duck):
    assert_same(se.replay_sessions_job(spark, sf001), duck, se.REPLAY_SESSIONS_SQL)
    assert_same(se.client_booking_counts_job(spark, sf001), duck, se.CLIENT_BOOKING_COUNTS_SQL)
    assert_same(se.session_funnel_daily_job(spark, sf001), duck, se.SESSION_FUNNEL_DAILY_SQL)


def _events(spark, rows):
    t0 = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    full = [(i + 1, t0 + dt.timedelta(minutes=i), 1, kind, ok, *payload)
            for i, (kind, ok, payload) in enumerate(rows)]
    return spark.createDataFrame(full, "request_id bigint, ts timestamp, client_id bigint, kind string, "
                                       "ok boolean, date string, slot string, phone string, city string, "
                                       "name string, address string, email string")


# Made-up booking-flow payloads for the tests.
CHK = ("2030-02-01", "slot1", "+111", "Town", None, None, None)
CHK2 = ("2030-02-02", "slot2", "+222", "Town", None, None, None)
SUB = (None, None, None, None, "Ann", "addr", "a@e")
NONE = (None,) * 7


def test_session_rules(spark):
    # check, submit: booked, not verified
    got = se.replay_sessions(_events(spark, [("check", True, CHK), ("submit", True, SUB)])).collect()
    assert [(r["request_id"], r["otp_verified"]) for r in got] == [(2, False)]
    # check, verify, check with another phone, submit: second phone, verified
    got = se.replay_sessions(_events(spark, [("check", True, CHK), ("verify", True, NONE),
                                             ("check", True, CHK2), ("submit", True, SUB)])).collect()
    assert [(r["phone"], r["otp_verified"]) for r in got] == [("+222", True)]
    # check, failed check, submit, submit: first check booked, second submit finds no session
    got = se.replay_sessions(_events(spark, [("check", True, CHK), ("check", False, CHK2),
                                             ("submit", True, SUB), ("submit", True, SUB)])).collect()
    assert [(r["request_id"], r["phone"]) for r in got] == [(3, "+111")]
    # check with null city, submit: nothing
    nocity = ("2030-02-01", "slot1", "+111", None, None, None, None)
    assert se.replay_sessions(_events(spark, [("check", True, nocity), ("submit", True, SUB)])).count() == 0
    # verify before any check does not count; verification resets after a booking
    got = se.replay_sessions(_events(spark, [
        ("verify", True, NONE), ("check", True, CHK), ("submit", True, SUB),
        ("verify", True, NONE), ("check", True, CHK2), ("submit", True, SUB),
        ("check", True, CHK), ("verify", True, NONE), ("submit", None, SUB), ("submit", True, SUB)])).collect()
    assert sorted((r["request_id"], r["otp_verified"]) for r in got) == [(3, False), (6, False), (10, True)]


def test_estimates_within_bounds(spark, sf001):
    events = spark.read.parquet(f"{sf001}/session_events.parquet").dropDuplicates(["request_id"])
    exact = {r["day"]: r["n"] for r in events.selectExpr("to_date(ts) AS day", "client_id")
             .groupBy("day").agg(F.count_distinct("client_id").alias("n")).collect()}
    for r in se.daily_active_clients_approx(events).collect():
        n = exact[r["day"]]
        assert (r["clients_approx"] == n) if n < 100 else abs(r["clients_approx"] - n) <= 0.03 * n
    approved = spark.read.parquet(f"{sf001}/approved_appointments.parquet")
    exact = {r["city"]: r["n"] for r in approved.groupBy("city").agg(
        F.count_distinct("phone").alias("n")).collect()}
    for r in se.distinct_patients_per_city_approx(approved).collect():
        n = exact[r["city"]]
        assert (r["patients_approx"] == n) if n < 100 else abs(r["patients_approx"] - n) <= 0.05 * n


def test_lead_time_quantiles_within_rank_bounds(spark, sf001):
    import math
    events = spark.read.parquet(f"{sf001}/session_events.parquet").dropDuplicates(["request_id"])
    bookings = se.replay_sessions(events)
    leads = {}
    for r in bookings.collect():
        try:
            d = dt.date.fromisoformat(r["date"]) if len(r["date"]) == 10 else None
        except ValueError:
            d = None
        if d is not None:
            leads.setdefault(r["city"], []).append((d - r["ts"].date()).days)
    for r in se.booking_lead_time_quantiles(bookings).collect():
        values = sorted(leads[r["city"]])
        n = len(values)
        assert r["bookings"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_replay_requiring_a_code_matches_sequential_model(spark, sf001):
    events = spark.read.parquet(f"{sf001}/session_events.parquet").dropDuplicates(["request_id"])
    want = sequential_replay([r.asDict() for r in events.collect()], require_otp=True)
    got = {r["request_id"]: (r["client_id"], r["date"], r["slot"], r["phone"], r["city"], r["name"],
                             r["address"], r["email"], r["otp_verified"])
           for r in se.replay_sessions(events, require_otp=True).collect()}
    assert got == want
    assert all(v[-1] for v in got.values())


def test_stream_requiring_a_code_equals_batch(spark, scratch):
    import tempfile
    from slotwise.streaming import sessions as stream_sessions
    events = _events(spark, [("check", True, CHK), ("submit", True, SUB), ("verify", True, NONE),
                             ("check", True, CHK2), ("submit", True, SUB), ("verify", True, NONE),
                             ("submit", True, SUB), ("submit", True, SUB)])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events.write.mode("overwrite").parquet(f"{folder}/steps")
    got = stream_sessions.track_sessions_job(spark, f"{folder}/steps", pattern="*.parquet", require_otp=True)
    want = se.replay_sessions(events, require_otp=True)
    assert rows_of(got) == rows_of(want)
    assert [r["request_id"] for r in want.collect()] == [7]


def test_replay_with_expiry_matches_sequential_model(spark, sf001):
    ttl = dt.timedelta(hours=6)
    events = spark.read.parquet(f"{sf001}/session_events.parquet").dropDuplicates(["request_id"])
    want = sequential_replay([r.asDict() for r in events.collect()], ttl=ttl)
    assert want != sequential_replay([r.asDict() for r in events.collect()])
    got = {r["request_id"]: (r["client_id"], r["date"], r["slot"], r["phone"], r["city"], r["name"],
                             r["address"], r["email"], r["otp_verified"])
           for r in se.replay_sessions(events, ttl=ttl).collect()}
    assert got == want


def test_stream_with_expiry_equals_batch(spark):
    import tempfile
    from slotwise.streaming import sessions as stream_sessions
    events = _events(spark, [("check", True, CHK), ("verify", True, NONE), ("submit", True, SUB),
                             ("check", True, CHK2), ("submit", True, SUB)])
    # Steps 1 to 3 are a minute apart; step 4 comes a day later.
    events = events.withColumn("ts", F.when(F.col("request_id") >= 4, F.col("ts") + F.expr("INTERVAL 1 DAY"))
                               .otherwise(F.col("ts")))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events.write.mode("overwrite").parquet(f"{folder}/steps")
    ttl = dt.timedelta(hours=1)
    got = stream_sessions.track_sessions_job(spark, f"{folder}/steps", pattern="*.parquet", ttl=ttl)
    want = se.replay_sessions(events, ttl=ttl)
    assert rows_of(got) == rows_of(want)
    assert [(r["request_id"], r["otp_verified"]) for r in want.collect()] == [(3, True), (5, False)]
