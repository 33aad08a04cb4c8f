"""Slot availability, admission and ledger reports.

One calendar serves every city: a (date, slot) pair is taken when any
ledger row holds it.  The ledger is reduced to distinct pairs with a
partial aggregation before any join, so repeated ledger rows never repeat a
request.  Who wins a contested pair is a min aggregate over (ts,
request_id), combined map-side, rather than a window that would sort a hot
pair in one task; the winner is joined back on the unique request_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import rules
from slotwise.functions.dates import (calendar, iso_weekday, menu_for, on_menu,
                                      parse_ymd)
from slotwise.plans.ordering import earliest_per_key, join_per_key
from slotwise.sources.tables import read_requests, scan_table

ADMITTED = "admitted"
DEFAULT_START, DEFAULT_END = "2025-01-01", "2026-12-31"


def taken_pairs(slots: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (calendar keys, date, slot) held by the ledger.

    ``keys`` name extra calendar columns (for example a city, when each
    city keeps its own ledger); by default one calendar serves everyone.
    """
    return (slots.where(F.col("date").isNotNull() & F.col("slot").isNotNull())
            .groupBy(*keys, "date", "slot").agg(F.lit(True).alias("taken")))


def with_taken(df: DataFrame, slots: DataFrame, date_col: str = "date",
               slot_col: str = "slot", out: str = "taken", keys: tuple[str, ...] = ()) -> DataFrame:
    """Add a boolean ``out``: the row's pair is in the ledger (of its calendar)."""
    pairs = taken_pairs(slots, keys).select(
        *[F.col(k).alias(f"_tk_{k}") for k in keys], F.col("date").alias("_td"),
        F.col("slot").alias("_ts"), F.col("taken").alias("_hit"))
    cond = (df[date_col] == pairs["_td"]) & (df[slot_col] == pairs["_ts"])
    for k in keys:
        cond = cond & (df[k] == pairs[f"_tk_{k}"])
    return (df.join(pairs, cond, "left")
            .withColumn(out, F.col("_hit").isNotNull())
            .drop("_td", "_ts", "_hit", *[f"_tk_{k}" for k in keys]))


def slot_check(requests: DataFrame, slots: DataFrame,
               cutoff_hour: int = rules.DEFAULT_CUTOFF_HOUR) -> DataFrame:
    checked = requests.select(
        "request_id", parse_ymd(F.col("date")).alias("d"), "slot",
        rules.messages_of(rules.slot_check_errors(
            F.col("date"), F.col("slot"), F.col("phone"), F.col("ts"), cutoff_hour)).alias("messages"))
    flagged = with_taken(checked, slots, "d", "slot")
    valid = F.size("messages") == 0
    return flagged.select("request_id", valid.alias("valid"), "messages",
                          F.when(valid, ~F.col("taken")).alias("available"))


def check_availability(requests: DataFrame, slots: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    asked = (requests.select("request_id", *keys, parse_ymd(F.col("date")).alias("date"), "slot")
             .where(F.col("date").isNotNull() & F.col("slot").isNotNull()))
    return with_taken(asked, slots, keys=keys).select(
        "request_id", *keys, "date", "slot", (~F.col("taken")).alias("available"))


def split_availability(requests: DataFrame, slots: DataFrame,
                       keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(free, taken) requests, by whether the ledger holds their pair."""
    checked = check_availability(requests, slots, keys)
    return checked.where("available"), checked.where("NOT available")


def valid_slot_requests(requests: DataFrame, cutoff_hour: int = rules.DEFAULT_CUTOFF_HOUR,
                        keys: tuple[str, ...] = ()) -> DataFrame:
    """Requests passing every slot-check rule, with the parsed date."""
    errors = rules.slot_check_errors(F.col("date"), F.col("slot"), F.col("phone"), F.col("ts"),
                                     cutoff_hour)
    return (requests.where(F.size(errors) == 0)
            .select("request_id", "ts", *keys, parse_ymd(F.col("date")).alias("date"), "slot"))


def admit(candidates: DataFrame, slots: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Outcome per candidate (request_id, ts, keys, date, slot): earliest free request wins."""
    flagged = with_taken(candidates, slots, keys=keys)
    winners = earliest_per_key(flagged.where(~F.col("taken")), [*keys, "date", "slot"],
                               ["ts", "request_id"], out="request_id")
    won = winners.select("request_id", F.lit(True).alias("_won"))
    return (flagged.join(won, "request_id", "left")
            .withColumn("outcome", F.when(F.col("_won"), F.lit(ADMITTED))
                        .otherwise(F.lit(rules.MSG_SLOT_TAKEN)))
            .drop("_won"))


def admit_bookings(requests: DataFrame, slots: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return (admit(valid_slot_requests(requests, keys=keys), slots, keys)
            .select("request_id", *keys, "date", "slot", "outcome"))


def offered_slots(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Explode each date into the slot labels its menu offers."""
    return dates.select("*", F.explode(menu_for(F.col(date_col))).alias("slot"))


def free_slots(slots: DataFrame, start: str, end: str, calendars: DataFrame | None = None) -> DataFrame:
    """Offered slots from ``start`` to ``end`` with no ledger row.

    ``calendars``, when given, lists one row per calendar (its key columns,
    which the ledger also carries); each calendar gets its own menu.
    """
    keys = tuple(calendars.columns) if calendars is not None else ()
    days = F.explode(F.when(F.lit(end).cast("date") >= F.lit(start).cast("date"),
                            F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))).alias("date")
    base = calendars.select(*keys, days) if calendars is not None else calendar(slots.sparkSession, start, end)
    menu = offered_slots(base)
    ledger = (slots.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
              .select(*keys, "date", "slot"))
    return (menu.join(ledger, [*keys, "date", "slot"], "left_anti")
            .select(*keys, "date", "slot", iso_weekday(F.col("date")).alias("weekday")))


def next_free_slot(requests: DataFrame, slots: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Nearest free offered slot within ``horizon_days`` after each refused request's date.

    Candidates are built per distinct refused date (at most six labels a day
    over the horizon), not per request, and the best one is a min aggregate.
    """
    outcomes = admit(valid_slot_requests(requests), slots)
    refused = outcomes.where(F.col("outcome") == rules.MSG_SLOT_TAKEN).select("request_id", "date")
    admitted = outcomes.where(F.col("outcome") == ADMITTED).select("date", "slot")
    taken = slots.select("date", "slot").unionByName(admitted)
    days = refused.select(F.col("date").alias("from_date")).distinct()
    spans = days.select("from_date", F.explode(F.sequence(
        F.col("from_date"), F.date_add(F.col("from_date"), horizon_days))).alias("date"))
    free = offered_slots(spans).join(taken, ["date", "slot"], "left_anti")
    best = free.groupBy("from_date").agg(F.min(F.struct("date", "slot")).alias("best"))
    return (refused.join(best, refused["date"] == best["from_date"], "left")
            .select("request_id", F.col("best.date").alias("next_date"),
                    F.col("best.slot").alias("next_slot")))


def slot_waitlist(requests: DataFrame, slots: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Every free slot on the same weekday within ``horizon_days`` after each refused request's date.

    Alternatives are worked out once per refused date, at most six a week,
    and joined to the requests slice by slice, so a date that many ask for is
    spread over tasks.
    """
    outcomes = admit(valid_slot_requests(requests), slots)
    refused = outcomes.where(F.col("outcome") == rules.MSG_SLOT_TAKEN).select("request_id", "date")
    taken = slots.select("date", "slot").unionByName(
        outcomes.where(F.col("outcome") == ADMITTED).select("date", "slot"))
    weeks = F.explode(F.array(*[F.lit(7 * week) for week in range(1, horizon_days // 7 + 1)]).cast("array<int>"))
    days = refused.select(F.col("date").alias("asked")).distinct().select("asked", weeks.alias("after"))
    free = (offered_slots(days.select("asked", F.date_add("asked", F.col("after")).alias("date")))
            .join(taken, ["date", "slot"], "left_anti"))
    per_date = free.groupBy(F.col("asked").alias("date")).agg(
        F.sort_array(F.collect_list(F.struct("date", "slot"))).alias("alternatives"))
    offers = join_per_key(refused, per_date, ["date"], ["request_id"]).select("request_id", "alternatives")
    return offers.join(requests.select("request_id", "phone"), "request_id").select(
        "request_id", "phone",
        F.coalesce("alternatives", F.array().cast("array<struct<date:date,slot:string>>")).alias("alternatives"))


def contested_slots(requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Pairs asked by two or more valid requests, the winner and same-second count.

    Two aggregations (per second, then per pair) keep a hot pair combinable
    map-side.
    """
    valid = valid_slot_requests(requests).withColumn("sec", F.date_trunc("second", F.col("ts")))
    per_second = valid.groupBy("date", "slot", "sec").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("ts", "request_id")).alias("first"))
    per_pair = per_second.groupBy("date", "slot").agg(
        F.sum("n").alias("requests"), F.min(F.struct("sec", "n")).alias("first_sec"),
        F.min("first").alias("first")).where(F.col("requests") >= 2)
    flagged = with_taken(per_pair, slots, out="taken_before")
    return flagged.select(
        "date", "slot", "requests", "taken_before",
        F.when(~F.col("taken_before"), F.col("first.request_id")).alias("winner_request_id"),
        F.col("first_sec.n").alias("same_second"))


def slot_occupancy_daily(slots: DataFrame, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    spark = slots.sparkSession
    days = calendar(spark, start, end).withColumn(
        "offered", F.when(F.dayofweek("date") == 1, 6).otherwise(3))
    offered = on_menu(F.col("date"), F.col("slot"))
    per_day = (slots.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
               .groupBy("date").agg(
                   F.count(F.lit(1)).alias("ledger_rows"),
                   F.count(F.when(~offered, F.lit(1))).alias("off_menu_rows"),
                   F.count_distinct(F.when(offered, F.col("slot"))).alias("taken")))
    joined = days.join(per_day, "date", "left")
    taken = F.coalesce(F.col("taken"), F.lit(0)).cast("int")
    return joined.select(
        "date", F.col("offered").cast("int").alias("offered"), taken.alias("taken"),
        (F.col("offered") - taken).cast("int").alias("free"),
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        F.coalesce("off_menu_rows", F.lit(0)).alias("off_menu_rows"))


def _bookings(appointments: DataFrame, approved: DataFrame) -> DataFrame:
    """Pending and completed bookings tagged by source."""
    pending = appointments.select("date", "slot", F.lit(1).alias("p"), F.lit(0).alias("a"))
    done = approved.select("date", "slot", F.lit(0).alias("p"), F.lit(1).alias("a"))
    return pending.unionByName(done)


def _ledger_counts(slots: DataFrame) -> DataFrame:
    return (slots.where(F.col("date").isNotNull() & F.col("slot").isNotNull())
            .groupBy("date", "slot").agg(F.count(F.lit(1)).alias("ledger_rows")))


def double_booked_slots(appointments: DataFrame, approved: DataFrame, slots: DataFrame) -> DataFrame:
    per = (_bookings(appointments, approved)
           .where(F.col("date").isNotNull() & F.col("slot").isNotNull())
           .groupBy("date", "slot").agg(F.sum("p").alias("pending"), F.sum("a").alias("approved"))
           .where(F.col("pending") + F.col("approved") > 1))
    return (per.join(_ledger_counts(slots), ["date", "slot"], "left")
            .select("date", "slot", F.col("pending").cast("long"), F.col("approved").cast("long"),
                    F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows")))


def ledger_reconciliation(appointments: DataFrame, approved: DataFrame, slots: DataFrame) -> DataFrame:
    per = (_bookings(appointments, approved)
           .where(F.col("date").isNotNull() & F.col("slot").isNotNull())
           .groupBy("date", "slot").agg(F.count(F.lit(1)).alias("bookings")))
    joined = per.join(_ledger_counts(slots), ["date", "slot"], "full_outer")
    bookings = F.coalesce("bookings", F.lit(0))
    ledger = F.coalesce("ledger_rows", F.lit(0))
    status = (F.when(ledger == 0, F.lit("missing_in_ledger"))
              .when(bookings == 0, F.lit("orphan_in_ledger")).otherwise(F.lit("count_mismatch")))
    return (joined.where(bookings != ledger)
            .select("date", "slot", bookings.alias("bookings"), ledger.alias("ledger_rows"),
                    status.alias("status")))


def slot_popularity(appointments: DataFrame, approved: DataFrame) -> DataFrame:
    per = (_bookings(appointments, approved).where(F.col("date").isNotNull())
           .groupBy(iso_weekday(F.col("date")).alias("weekday"), "slot")
           .agg(F.sum("p").cast("long").alias("pending"), F.sum("a").cast("long").alias("approved")))
    on = _weekday_on_menu(F.col("weekday"), F.col("slot"))
    return per.select("weekday", "slot", "pending", "approved", on.alias("on_menu"))


def _weekday_on_menu(weekday: Column, slot: Column) -> Column:
    daily = slot.isin("slot1", "slot2", "slot3")
    sunday = (weekday == 7) & slot.isin("slot4", "slot5", "slot6")
    return F.coalesce(daily | sunday, F.lit(False))


# Jobs over a folder of tables.

def _req(spark, tables_dir):
    return read_requests(spark, tables_dir, "booking_requests")


def _slots(spark, tables_dir):
    return scan_table(spark, tables_dir, "slots")


def slot_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slot_check(_req(spark, tables_dir), _slots(spark, tables_dir))


def check_availability_job(spark, tables_dir):
    return check_availability(_req(spark, tables_dir), _slots(spark, tables_dir))


def admit_bookings_job(spark, tables_dir):
    return admit_bookings(_req(spark, tables_dir), _slots(spark, tables_dir))


def free_slots_job(spark, tables_dir, start: str = DEFAULT_START, end: str = DEFAULT_END):
    return free_slots(_slots(spark, tables_dir), start, end)


def next_free_slot_job(spark, tables_dir):
    return next_free_slot(_req(spark, tables_dir), _slots(spark, tables_dir))


def slot_waitlist_job(spark, tables_dir):
    return slot_waitlist(_req(spark, tables_dir), _slots(spark, tables_dir))


def contested_slots_job(spark, tables_dir):
    return contested_slots(_req(spark, tables_dir), _slots(spark, tables_dir))


def slot_occupancy_daily_job(spark, tables_dir):
    return slot_occupancy_daily(_slots(spark, tables_dir))


def double_booked_slots_job(spark, tables_dir):
    return double_booked_slots(scan_table(spark, tables_dir, "appointments"),
                               scan_table(spark, tables_dir, "approved_appointments"),
                               _slots(spark, tables_dir))


def ledger_reconciliation_job(spark, tables_dir):
    return ledger_reconciliation(scan_table(spark, tables_dir, "appointments"),
                                 scan_table(spark, tables_dir, "approved_appointments"),
                                 _slots(spark, tables_dir))


def slot_popularity_job(spark, tables_dir):
    return slot_popularity(scan_table(spark, tables_dir, "appointments"),
                           scan_table(spark, tables_dir, "approved_appointments"))


# SQL statements of the same results, used to test the jobs.

SLOT_MESSAGES_SQL = """
SELECT request_id, ts, d, slot,
  list_filter([
    CASE WHEN d IS NULL THEN 'Invalid date format' END,
    CASE WHEN d < CAST(ts AS DATE) THEN 'Date cannot be in the past' END,
    CASE WHEN d = CAST(ts AS DATE) AND hour(ts) >= 3 THEN 'Cannot register for today after 11 AM' END,
    CASE WHEN slot IS NULL OR slot = '' THEN 'Slot is required' END,
    CASE WHEN NOT coalesce(regexp_full_match(phone, '\\+?[0-9]{7,15}'), false)
         THEN 'Invalid phone number' END], lambda x: x IS NOT NULL) AS messages
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(date AS DATE) END AS d
      FROM (SELECT DISTINCT * FROM booking_requests))"""

TAKEN_SQL = "(SELECT DISTINCT date, slot FROM slots WHERE date IS NOT NULL AND slot IS NOT NULL)"

SLOT_CHECK_SQL = f"""
SELECT m.request_id, len(m.messages) = 0 AS valid, m.messages,
       CASE WHEN len(m.messages) = 0 THEN t.date IS NULL END AS available
FROM ({SLOT_MESSAGES_SQL}) m LEFT JOIN {TAKEN_SQL} t ON t.date = m.d AND t.slot = m.slot"""

CHECK_AVAILABILITY_SQL = f"""
SELECT m.request_id, m.d AS date, m.slot, t.date IS NULL AS available
FROM ({SLOT_MESSAGES_SQL}) m LEFT JOIN {TAKEN_SQL} t ON t.date = m.d AND t.slot = m.slot
WHERE m.d IS NOT NULL AND m.slot IS NOT NULL"""

ADMIT_BOOKINGS_SQL = f"""
WITH v AS (SELECT m.request_id, m.ts, m.d AS date, m.slot, t.date IS NOT NULL AS taken
           FROM ({SLOT_MESSAGES_SQL}) m LEFT JOIN {TAKEN_SQL} t ON t.date = m.d AND t.slot = m.slot
           WHERE len(m.messages) = 0)
SELECT request_id, date, slot,
       CASE WHEN NOT taken AND row_number() OVER (PARTITION BY date, slot, taken
                                                  ORDER BY ts, request_id) = 1
            THEN 'admitted' ELSE 'Slot not available' END AS outcome
FROM v"""

FREE_SLOTS_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS date
             FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)),
     menu AS (SELECT date, s AS slot FROM cal, unnest(CASE WHEN dayofweek(date) = 0
                THEN ['slot1', 'slot2', 'slot3', 'slot4', 'slot5', 'slot6']
                ELSE ['slot1', 'slot2', 'slot3'] END) u(s))
SELECT date, slot, CAST(isodow(date) AS INTEGER) AS weekday FROM menu
WHERE NOT EXISTS (SELECT 1 FROM slots l WHERE l.date = menu.date AND l.slot = menu.slot)"""

NEXT_FREE_SLOT_SQL = f"""
WITH a AS ({ADMIT_BOOKINGS_SQL}),
     taken AS (SELECT date, slot FROM slots UNION ALL SELECT date, slot FROM a WHERE outcome = 'admitted'),
     r AS (SELECT request_id, date FROM a WHERE outcome = 'Slot not available'),
     c AS (SELECT r.request_id, CAST(g.d AS DATE) AS cdate
           FROM r, generate_series(CAST(r.date AS TIMESTAMP), CAST(r.date AS TIMESTAMP) + INTERVAL 30 DAY,
                                   INTERVAL 1 DAY) g(d)),
     m AS (SELECT request_id, cdate, s AS cslot FROM c, unnest(CASE WHEN dayofweek(cdate) = 0
             THEN ['slot1', 'slot2', 'slot3', 'slot4', 'slot5', 'slot6']
             ELSE ['slot1', 'slot2', 'slot3'] END) u(s)),
     f AS (SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.date = m.cdate AND t.slot = m.cslot)),
     best AS (SELECT request_id, min((cdate, cslot)) AS b FROM f GROUP BY request_id)
SELECT r.request_id, best.b[1] AS next_date, best.b[2] AS next_slot
FROM r LEFT JOIN best USING (request_id)"""

SLOT_WAITLIST_SQL = f"""
WITH a AS ({ADMIT_BOOKINGS_SQL}),
     taken AS (SELECT date, slot FROM slots UNION ALL SELECT date, slot FROM a WHERE outcome = 'admitted'),
     r AS (SELECT request_id, date FROM a WHERE outcome = 'Slot not available'),
     m AS (SELECT d.date AS asked, CAST(d.date + CAST(7 * k AS INTEGER) AS DATE) AS date, s AS slot
           FROM (SELECT DISTINCT date FROM r) d, range(1, 5) w(k), unnest(CASE WHEN dayofweek(d.date) = 0
             THEN ['slot1', 'slot2', 'slot3', 'slot4', 'slot5', 'slot6']
             ELSE ['slot1', 'slot2', 'slot3'] END) u(s)),
     f AS (SELECT asked, list({{'date': date, 'slot': slot}} ORDER BY date, slot) AS alternatives FROM m
           WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.date = m.date AND t.slot = m.slot) GROUP BY asked)
SELECT r.request_id, b.phone, coalesce(f.alternatives, []) AS alternatives
FROM r JOIN (SELECT DISTINCT request_id, phone FROM booking_requests) b USING (request_id)
LEFT JOIN f ON f.asked = r.date"""

CONTESTED_SLOTS_SQL = f"""
WITH v AS (SELECT request_id, ts, d AS date, slot FROM ({SLOT_MESSAGES_SQL}) WHERE len(messages) = 0),
     g AS (SELECT date, slot, count(*) AS requests, arg_min(request_id, (ts, request_id)) AS first_id,
                  min(ts) AS first_ts
           FROM v GROUP BY date, slot HAVING count(*) >= 2)
SELECT g.date, g.slot, g.requests, t.date IS NOT NULL AS taken_before,
       CASE WHEN t.date IS NULL THEN g.first_id END AS winner_request_id,
       (SELECT count(*) FROM v WHERE v.date = g.date AND v.slot = g.slot
          AND date_trunc('second', v.ts) = date_trunc('second', g.first_ts)) AS same_second
FROM g LEFT JOIN {TAKEN_SQL} t ON t.date = g.date AND t.slot = g.slot"""

SLOT_OCCUPANCY_DAILY_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS date
             FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) g(d)),
     l AS (SELECT date, slot, coalesce(slot IN ('slot1', 'slot2', 'slot3')
                   OR (dayofweek(date) = 0 AND slot IN ('slot4', 'slot5', 'slot6')), false) AS offered
           FROM slots WHERE date IS NOT NULL),
     p AS (SELECT date, count(*) AS ledger_rows, count(*) FILTER (WHERE NOT offered) AS off_menu_rows,
                  count(DISTINCT slot) FILTER (WHERE offered) AS taken FROM l GROUP BY date)
SELECT cal.date, CAST(CASE WHEN dayofweek(cal.date) = 0 THEN 6 ELSE 3 END AS INTEGER) AS offered,
       CAST(coalesce(p.taken, 0) AS INTEGER) AS taken,
       CAST(CASE WHEN dayofweek(cal.date) = 0 THEN 6 ELSE 3 END - coalesce(p.taken, 0) AS INTEGER) AS free,
       coalesce(p.ledger_rows, 0) AS ledger_rows, coalesce(p.off_menu_rows, 0) AS off_menu_rows
FROM cal LEFT JOIN p USING (date)"""

BOOKINGS_SQL = """(SELECT date, slot, 1 AS p, 0 AS a FROM appointments
  UNION ALL SELECT date, slot, 0, 1 FROM approved_appointments)"""

DOUBLE_BOOKED_SLOTS_SQL = f"""
WITH b AS (SELECT date, slot, sum(p) AS pending, sum(a) AS approved FROM {BOOKINGS_SQL}
           WHERE date IS NOT NULL AND slot IS NOT NULL GROUP BY date, slot HAVING count(*) > 1),
     l AS (SELECT date, slot, count(*) AS n FROM slots GROUP BY date, slot)
SELECT b.date, b.slot, CAST(b.pending AS BIGINT) AS pending, CAST(b.approved AS BIGINT) AS approved,
       coalesce(l.n, 0) AS ledger_rows
FROM b LEFT JOIN l ON l.date = b.date AND l.slot = b.slot"""

LEDGER_RECONCILIATION_SQL = f"""
WITH b AS (SELECT date, slot, count(*) AS n FROM {BOOKINGS_SQL}
           WHERE date IS NOT NULL AND slot IS NOT NULL GROUP BY date, slot),
     l AS (SELECT date, slot, count(*) AS n FROM slots
           WHERE date IS NOT NULL AND slot IS NOT NULL GROUP BY date, slot)
SELECT coalesce(b.date, l.date) AS date, coalesce(b.slot, l.slot) AS slot,
       coalesce(b.n, 0) AS bookings, coalesce(l.n, 0) AS ledger_rows,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'missing_in_ledger'
            WHEN coalesce(b.n, 0) = 0 THEN 'orphan_in_ledger' ELSE 'count_mismatch' END AS status
FROM b FULL OUTER JOIN l ON b.date = l.date AND b.slot = l.slot
WHERE coalesce(b.n, 0) <> coalesce(l.n, 0)"""

SLOT_POPULARITY_SQL = f"""
SELECT weekday, slot, pending, approved,
       coalesce(slot IN ('slot1', 'slot2', 'slot3')
                OR (weekday = 7 AND slot IN ('slot4', 'slot5', 'slot6')), false) AS on_menu
FROM (SELECT CAST(isodow(date) AS INTEGER) AS weekday, slot,
             CAST(sum(p) AS BIGINT) AS pending, CAST(sum(a) AS BIGINT) AS approved
      FROM {BOOKINGS_SQL} WHERE date IS NOT NULL GROUP BY 1, 2)"""


def duplicate_pending_bookings(appointments: DataFrame) -> DataFrame:
    """Pending bookings that share a phone and a date: likely double submissions.

    One row per (phone, date) with two or more bookings: how many, how many
    different slots, and the lowest and highest booking id.
    """
    return (appointments.where(F.col("phone").isNotNull() & F.col("date").isNotNull())
            .groupBy("phone", "date").agg(
                F.count(F.lit(1)).alias("bookings"), F.count_distinct("slot").alias("distinct_slots"),
                F.min("id").alias("min_id"), F.max("id").alias("max_id"))
            .where(F.col("bookings") > 1))


def duplicate_pending_bookings_job(spark, tables_dir):
    return duplicate_pending_bookings(scan_table(spark, tables_dir, "appointments"))


DUPLICATE_PENDING_BOOKINGS_SQL = """
SELECT phone, date, count(*) AS bookings, count(DISTINCT slot) AS distinct_slots, min(id) AS min_id,
       max(id) AS max_id
FROM appointments WHERE phone IS NOT NULL AND date IS NOT NULL
GROUP BY phone, date HAVING count(*) > 1"""
