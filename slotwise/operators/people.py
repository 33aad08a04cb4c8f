"""Jobs on people, known by their phone however it was typed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import person_of
from slotwise.operators.sessions import REPLAY_SESSIONS_SQL, replay_sessions
from slotwise.plans.ordering import join_per_key, running_totals
from slotwise.session import work_dir
from slotwise.sources.sinks import read_output
from slotwise.sources.stored import StoredTables, publish_change
from slotwise.sources.tables import read_requests, scan_table

DAY_SECONDS = 86_400


def enquiry_conversion_monthly(posts: DataFrame, bookings: DataFrame, days: int = 30) -> DataFrame:
    """Per month and form: enquiries, those followed by a booking within ``days``, and the mean wait in days.

    A running count tells each enquiry how many bookings its person had so
    far; the next one, if any, is the booking that follows it.
    """
    asked = posts.select(person_of(F.col("phone")).alias("person"), "ts", "form", "request_id",
                         F.lit(0).alias("booking"))
    made = bookings.select(person_of(F.col("phone")).alias("person"), "ts", F.lit(None).cast("string").alias("form"),
                           "request_id", F.lit(1).alias("booking"))
    steps = asked.unionByName(made.where("person IS NOT NULL"))
    # at equal times bookings come first: they do not follow the enquiry
    counted = running_totals(steps, ["person"], ["ts", F.col("booking").desc(), "request_id"],
                             {"made": F.col("booking")}).checkpoint()
    following = counted.where("booking = 1").select("person", (F.col("made") - 1).alias("made"),
                                                    F.col("ts").alias("booked_ts"))
    joined = join_per_key(counted.where("booking = 0"), following, ["person", "made"], ["ts", "request_id"])
    wait = (F.unix_micros("booked_ts") - F.unix_micros("ts")) / F.lit(1e6 * DAY_SECONDS)
    in_time = F.when(wait <= days, wait)
    return (joined.groupBy(F.trunc("ts", "month").alias("month"), "form")
            .agg(F.count("*").alias("enquiries"), F.count(in_time).alias("converted"),
                 F.avg(in_time).alias("mean_days")))


def enquiry_conversion_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    return enquiry_conversion_monthly(read_requests(spark, tables_dir, "form_posts"),
                                      replay_sessions(read_requests(spark, tables_dir, "session_events")))


ENQUIRY_CONVERSION_MONTHLY_SQL = f"""
WITH e AS (SELECT DISTINCT request_id, ts, form, ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS person
           FROM form_posts),
     b AS (SELECT ts, ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS person FROM ({REPLAY_SESSIONS_SQL})),
     w AS (SELECT e.request_id, e.ts, e.form, min(epoch_us(b.ts) - epoch_us(e.ts)) / 86400e6 AS days
           FROM e LEFT JOIN b ON b.person = e.person AND e.person <> '' AND b.ts > e.ts
                              AND epoch_us(b.ts) - epoch_us(e.ts) <= 30 * 86400000000
           GROUP BY ALL)
SELECT date_trunc('month', ts)::DATE AS month, form, count(*) AS enquiries, count(days) AS converted,
       avg(days) AS mean_days
FROM w GROUP BY ALL"""


def inactive_people(seen: list[DataFrame], before: str) -> DataFrame:
    """(person, last_seen) of people last seen before a date; ``seen`` tables hold (phone, day)."""
    days = reduce(DataFrame.unionByName, seen).select(person_of(F.col("phone")).alias("person"), "day")
    return (days.where("person IS NOT NULL AND day IS NOT NULL").groupBy("person")
            .agg(F.max("day").alias("last_seen")).where(F.col("last_seen") < F.lit(before).cast("date")))


def purge_inactive_people_job(spark: SparkSession, tables_dir: str, before: str = "2026-10-01",
                              published: str | None = None) -> DataFrame:
    """Remove people without activity since ``before`` from the stored tables.

    Returns each such person with ``last_seen`` and the rows removed per
    kind.  People never seen on any day stay, as do request logs and slots.
    """
    work_dir(spark)

    def change(stored: StoredTables) -> dict:
        dated = [stored.table(name).select("phone", F.col("date").alias("day"))
                 for name in ["appointments", "approved_appointments"]]
        logged = [scan_table(spark, tables_dir, name).select("phone", F.to_date("ts").alias("day"))
                  for name in ["booking_requests", "form_posts", "session_events"]]
        gone = inactive_people(dated + logged, before).checkpoint()

        def split(name: str) -> tuple[DataFrame, DataFrame]:
            rows = stored.table(name).withColumn("person", person_of(F.col("phone")))
            return (rows.join(gone, "person", "left_anti").drop("person"),
                    rows.join(gone.select("person"), "person", "left_semi"))

        kept, removed = {}, {}
        for name in ["appointments", "approved_appointments", "customers", "chat_queries"]:
            kept[name], removed[name] = split(name)
        owners = removed["customers"].select(F.col("id").alias("customer_id"), "person").distinct().checkpoint()
        calls = stored.table("call_requests")
        kept["call_requests"] = calls.join(owners, "customer_id", "left_anti").select(calls.columns)

        counts = {"visits": removed["appointments"].select("person").unionAll(
                      removed["approved_appointments"].select("person")),
                  "customers": removed["customers"], "call_requests": calls.join(owners, "customer_id"),
                  "questions": removed["chat_queries"]}
        rows = reduce(DataFrame.unionAll, [df.select("person", F.lit(kind).alias("kind")) for kind, df in counts.items()])
        totals = rows.groupBy("person").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in counts])
        report = gone.join(totals, "person", "left").select(
            "person", "last_seen", *[F.coalesce(kind, F.lit(0)).alias(kind) for kind in counts])
        return {"replaced": kept, "outputs": {"people": report}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "people")
