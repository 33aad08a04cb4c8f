"""Replaying the three-step booking flow (check, verify, submit).

Per client, in (ts, request_id) order: a successful check replaces the held
date, slot, phone and city (nulls included) and sets "requested"; a
successful verify sets "verified" when requested; a successful submit books
when all four held fields are non-empty, then clears everything.  Failed
steps change nothing.

Instead of a per-client scan (which would run a busy shared kiosk in one
task) the replay is expressed with running counts and aggregates:

* ``g`` = successful checks so far.  Between two checks the held fields are
  those of check ``g``, and at most the first successful submit of each
  ``g`` can book (the booking clears the held fields).
* ``v`` = successful verifies so far.  A booking was verified when a
  successful verify happened after the first check following the previous
  booking, i.e. when ``v`` grew between that check and the booking.

Running counts come from ``running_totals`` (range slices plus a carry
table), first submits from a map-side min aggregate, and the rest are
joins on unique keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.dates import parse_ymd, utc_date
from slotwise.functions.text import is_blank
from slotwise.plans.ordering import earliest_per_key, number_within, running_totals
from slotwise.sources.tables import read_requests

ORDER = ["ts", "request_id"]
HELD = ["date", "slot", "phone", "city"]
BOOKING_COLUMNS = ["request_id", "client_id", "ts", "date", "slot", "phone", "city",
                   "name", "address", "email", "otp_verified"]


def _ok(kind: str):
    return (F.col("kind") == kind) & F.coalesce(F.col("ok"), F.lit(False))


CLIENT = ["client_id"]


def count_steps(events: DataFrame, key: list[str] = CLIENT) -> DataFrame:
    """Add ``g`` (successful checks so far) and ``v`` (successful verifies so far) per session key.

    The replay reads the counted steps several times, so they are
    checkpointed.
    """
    counted = running_totals(events, key, ORDER, {"g": _ok("check").cast("long"), "v": _ok("verify").cast("long")})
    return counted.checkpoint()


def held_checks(counted: DataFrame, key: list[str] = CLIENT) -> DataFrame:
    """Each successful check as (key, g) with the fields it holds and ``v`` at that point."""
    return counted.where(_ok("check")).select(
        *key, "g", *[F.col(c).alias(f"held_{c}") for c in HELD], F.col("v").alias("check_v"))


def booked_groups(counted: DataFrame, checks: DataFrame, require_otp: bool = False,
                  key: list[str] = CLIENT) -> DataFrame:
    """(key, g, request_id of the booking submit, held fields) per group that booked.

    With ``require_otp`` a submit counts only after a successful verify that
    followed the group's check; an earlier submit changes nothing.
    """
    submits = counted.where(_ok("submit") & (F.col("g") >= 1))
    if require_otp:
        check_v = checks.select(*key, "g", F.col("check_v").alias("_cv"))
        submits = submits.join(check_v, [*key, "g"]).where(F.col("v") > F.col("_cv")).drop("_cv")
    firsts = earliest_per_key(submits, [*key, "g"], ORDER, out="request_id")
    complete = F.lit(True)
    for c in HELD:
        complete = complete & ~is_blank(F.col(f"held_{c}"))
    return firsts.join(checks, [*key, "g"]).where(complete)


def replay_counted(counted: DataFrame, require_otp: bool = False, key: list[str] = CLIENT) -> DataFrame:
    """Bookings from events that already carry ``g`` and ``v`` per session key."""
    checks = held_checks(counted, key)
    booked = booked_groups(counted, checks, require_otp, key)
    numbered = number_within(booked, key, ["g"], "k")
    previous = numbered.select(*key, (F.col("k") + 1).alias("k"), F.col("g").alias("prev_g"))
    with_prev = (numbered.join(previous, [*key, "k"], "left")
                 .withColumn("epoch_check", F.coalesce("prev_g", F.lit(0)) + 1))
    epoch_start = checks.select(*key, F.col("g").alias("epoch_check"), F.col("check_v").alias("start_v"))
    rows = counted.select("request_id", "ts", "name", "address", "email", F.col("v").alias("book_v"))
    return (with_prev.join(epoch_start, [*key, "epoch_check"]).join(rows, "request_id")
            .select("request_id", "client_id", "ts", *[F.col(f"held_{c}").alias(c) for c in HELD],
                    "name", "address", "email", (F.col("book_v") > F.col("start_v")).alias("otp_verified")))


def open_steps(counted: DataFrame, require_otp: bool = False, key: list[str] = CLIENT) -> DataFrame:
    """The few steps per client that its unfinished session depends on.

    Later steps replayed after these give the same bookings as after all
    steps: the first and the latest successful check since the last booking,
    and the first successful verify after each.  With expiring sessions only
    the latest segment counts, and its last step is kept for its time.
    """
    checks = counted.where(_ok("check"))
    booked = (booked_groups(counted, held_checks(counted, key), require_otp, key)
              .groupBy(*key).agg(F.max("g").alias("booked")))
    sessions = (checks.groupBy(*key).agg(F.max("g").alias("latest")).join(booked, key, "left")
                .withColumn("first", F.coalesce("booked", F.lit(0)) + 1).where(F.col("first") <= F.col("latest")))
    last = None
    if "segment" in key:
        newest = (counted.groupBy("client_id").agg(F.max(F.struct("segment", *ORDER)).alias("n"))
                  .select("client_id", "n.segment", "n.request_id"))
        sessions = sessions.join(newest, key, "left_semi")
        last = counted.join(newest.join(sessions, key, "left_semi"), "request_id", "left_semi")
    starts = checks.join(sessions.select(*key, F.explode(F.array("first", "latest")).alias("g")).distinct(),
                         [*key, "g"], "left_semi")
    codes = starts.select(*key, (F.col("v") + 1).alias("v")).distinct()
    steps = starts.unionByName(counted.where(_ok("verify")).join(codes, [*key, "v"], "left_semi"))
    if last is not None:
        steps = steps.unionByName(last).dropDuplicates(["request_id"])
    return steps.drop("g", "v", "segment")


def session_segments(events: DataFrame, ttl: dt.timedelta) -> DataFrame:
    """Add ``segment``: per client, how many gaps longer than ``ttl`` came before the step.

    Steps marked ``resumed`` (see ``open_steps``) belong to one session, so
    gaps between them do not count.

    Each step is joined to the previous step of its client by step number,
    a unique key, so no client is gathered in one task.
    """
    ttl_us = int(ttl / dt.timedelta(microseconds=1))
    numbered = number_within(events, CLIENT, ORDER, "_n")
    previous = numbered.select("client_id", (F.col("_n") + 1).alias("_n"), F.col("ts").alias("_prev_ts"))
    gap = F.unix_micros("ts") - F.unix_micros("_prev_ts") > F.lit(ttl_us)
    if "resumed" in events.columns:
        gap = gap & ~F.col("resumed")
    flagged = (numbered.join(previous, ["client_id", "_n"], "left")
               .withColumn("_gap", F.coalesce(gap, F.lit(False)).cast("long")))
    return running_totals(flagged, CLIENT, ORDER, {"segment": F.col("_gap")}).drop("_n", "_prev_ts", "_gap")


def count_sessions(events: DataFrame, ttl: dt.timedelta | None = None) -> tuple[DataFrame, list[str]]:
    """Counted steps and the columns that tell sessions apart."""
    if ttl is None:
        return count_steps(events), CLIENT
    key = [*CLIENT, "segment"]
    return count_steps(session_segments(events, ttl), key), key


def replay_sessions(events: DataFrame, require_otp: bool = False, ttl: dt.timedelta | None = None) -> DataFrame:
    """Completed bookings of de-duplicated booking-flow events.

    With ``require_otp`` a submit books only when a code was verified after
    the latest successful check; otherwise it changes nothing.  With ``ttl``
    a session expires when a client is silent for longer than ``ttl``
    between two steps.
    """
    counted, key = count_sessions(events, ttl)
    return replay_counted(counted, require_otp, key)


def client_booking_counts(events: DataFrame, bookings: DataFrame) -> DataFrame:
    per = events.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_ok("check"), F.lit(1))).alias("checks_ok"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    done = bookings.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("otp_verified"), F.lit(1))).alias("verified_bookings"))
    return per.join(done, "client_id", "left").select(
        "client_id", "events", "checks_ok", F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("verified_bookings", F.lit(0)).alias("verified_bookings"), "first_ts", "last_ts")


def session_funnel_daily(events: DataFrame, bookings: DataFrame) -> DataFrame:
    per = events.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_ok("check"), F.lit(1))).alias("checks_ok"),
        F.count(F.when(_ok("verify"), F.lit(1))).alias("verifies_ok"),
        F.count(F.when(F.col("kind") == "submit", F.lit(1))).alias("submits"))
    done = bookings.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("otp_verified"), F.lit(1))).alias("verified_bookings"))
    return per.join(done, "day", "left").select(
        "day", "events", "checks_ok", "verifies_ok", "submits",
        F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("verified_bookings", F.lit(0)).alias("verified_bookings"))


def booking_lead_time_quantiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of days booked ahead, per held city.

    ``percentile_approx`` keeps a mergeable sketch per city (rank error
    1/accuracy), so a busy city is combined map-side.
    """
    lead = bookings.select("city", F.datediff(parse_ymd(F.col("date")), utc_date(F.col("ts"))).alias("lead"))
    return (lead.where(F.col("lead").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx("lead", [0.5, 0.9], accuracy).alias("q"))
        .select("city", "bookings", F.col("q")[0].cast("int").alias("p50_days"),
                F.col("q")[1].cast("int").alias("p90_days")))


# Approximate distinct counts use HyperLogLog sketches (DataSketches), which
# count exactly while small and merge map-side.
HLL_LG_K = 16


def daily_active_clients_approx(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", HLL_LG_K)).alias("clients_approx"))


def distinct_patients_per_city_approx(approved: DataFrame) -> DataFrame:
    return approved.groupBy("city").agg(
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("phone", HLL_LG_K)), F.lit(0))
        .alias("patients_approx"))


# Jobs over a folder of tables.

def _events(spark, tables_dir):
    return read_requests(spark, tables_dir, "session_events")


def replay_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_sessions(_events(spark, tables_dir))


def client_booking_counts_job(spark, tables_dir):
    events = _events(spark, tables_dir)
    return client_booking_counts(events, replay_sessions(events))


def session_funnel_daily_job(spark, tables_dir):
    events = _events(spark, tables_dir)
    return session_funnel_daily(events, replay_sessions(events))


def booking_lead_time_quantiles_job(spark, tables_dir):
    return booking_lead_time_quantiles(replay_sessions(_events(spark, tables_dir)))


def daily_active_clients_approx_job(spark, tables_dir):
    return daily_active_clients_approx(_events(spark, tables_dir))


def distinct_patients_per_city_approx_job(spark, tables_dir):
    from slotwise.sources.tables import scan_table
    return distinct_patients_per_city_approx(scan_table(spark, tables_dir, "approved_appointments"))


# SQL statements of the same results, used to test the jobs.  The SQL
# follows the same counting argument with plain per-client windows.

REPLAY_SESSIONS_SQL = """
WITH c AS (
  SELECT *, coalesce(ok, false) AS okb,
    sum(CASE WHEN kind = 'check' AND coalesce(ok, false) THEN 1 ELSE 0 END) OVER w AS g,
    sum(CASE WHEN kind = 'verify' AND coalesce(ok, false) THEN 1 ELSE 0 END) OVER w AS v
  FROM (SELECT DISTINCT * FROM session_events)
  WINDOW w AS (PARTITION BY client_id ORDER BY ts, request_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
chk AS (SELECT client_id, g, date AS hd, slot AS hs, phone AS hp, city AS hc, v AS cv
        FROM c WHERE kind = 'check' AND okb),
fs AS (SELECT client_id, g, arg_min(request_id, (ts, request_id)) AS rid
       FROM c WHERE kind = 'submit' AND okb AND g >= 1 GROUP BY client_id, g),
b AS (SELECT fs.*, chk.hd, chk.hs, chk.hp, chk.hc FROM fs JOIN chk USING (client_id, g)
      WHERE coalesce(hd, '') <> '' AND coalesce(hs, '') <> '' AND coalesce(hp, '') <> ''
        AND coalesce(hc, '') <> ''),
b2 AS (SELECT *, coalesce(lag(g) OVER (PARTITION BY client_id ORDER BY g), 0) AS pg FROM b)
SELECT c.request_id, c.client_id, c.ts, b2.hd AS date, b2.hs AS slot, b2.hp AS phone, b2.hc AS city,
       c.name, c.address, c.email, c.v > s.cv AS otp_verified
FROM b2 JOIN c ON c.request_id = b2.rid
JOIN chk s ON s.client_id = b2.client_id AND s.g = b2.pg + 1"""

CLIENT_BOOKING_COUNTS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM session_events), b AS ({REPLAY_SESSIONS_SQL})
SELECT e.client_id, count(*) AS events,
       count(*) FILTER (WHERE kind = 'check' AND coalesce(ok, false)) AS checks_ok,
       coalesce(any_value(bb.n), 0) AS bookings, coalesce(any_value(bb.nv), 0) AS verified_bookings,
       min(e.ts) AS first_ts, max(e.ts) AS last_ts
FROM e LEFT JOIN (SELECT client_id, count(*) AS n, count(*) FILTER (WHERE otp_verified) AS nv
                  FROM b GROUP BY client_id) bb USING (client_id)
GROUP BY e.client_id"""

SESSION_FUNNEL_DAILY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM session_events), b AS ({REPLAY_SESSIONS_SQL}),
     d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS events,
                  count(*) FILTER (WHERE kind = 'check' AND coalesce(ok, false)) AS checks_ok,
                  count(*) FILTER (WHERE kind = 'verify' AND coalesce(ok, false)) AS verifies_ok,
                  count(*) FILTER (WHERE kind = 'submit') AS submits
           FROM e GROUP BY 1),
     bd AS (SELECT CAST(ts AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE otp_verified) AS nv
            FROM b GROUP BY 1)
SELECT d.day, events, checks_ok, verifies_ok, submits, coalesce(n, 0) AS bookings,
       coalesce(nv, 0) AS verified_bookings
FROM d LEFT JOIN bd USING (day)"""
