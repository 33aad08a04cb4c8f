"""Jobs that run the practice: monthly invoices, a trial of calendars per city, and one record per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.dates import SERVICE_CITIES
from slotwise.functions.text import unicode_trim
from slotwise.operators.availability import ADMITTED, ADMIT_BOOKINGS_SQL, SLOT_MESSAGES_SQL, admit, valid_slot_requests
from slotwise.operators.contacts import _WS_SQL, CUSTOMER_IDENTITY_GROUPS_SQL, customer_identity_groups
from slotwise.operators.history import PATIENT
from slotwise.session import work_dir
from slotwise.sources.sinks import read_output
from slotwise.sources.stored import StoredTables, publish_change
from slotwise.sources.tables import read_requests, scan_table

# Price in pounds of one, five and ten sessions.  Larger plans are cheaper per
# session and never dearer than what they replace, so they are filled first.
SINGLE, FIVE, TEN = 49, 239, 459


def monthly_invoices(approved: DataFrame) -> DataFrame:
    """One invoice per patient and month with dated visits, at the cheapest mix of plans.

    A patient's very first visit is free.  It is found among the months'
    first visits, so no patient's visits are gathered beyond one month.
    """
    visit = F.struct("date", "id", "slot")
    months = (approved.where(F.col("date").isNotNull()).groupBy(*PATIENT, F.trunc("date", "month").alias("month"))
              .agg(F.max_by(F.struct("address", "email"), "id").alias("_to"),
                   F.sort_array(F.collect_list(visit)).alias("_visits"), F.min(F.struct("date", "id")).alias("_first")))
    first = F.min("_first").over(Window.partitionBy(*PATIENT))
    paid = (F.size("_visits") - F.when(F.col("_first") == first, 1).otherwise(0)).cast("long")
    tens, fives, singles = F.floor(F.col("_paid") / 10), F.floor(F.col("_paid") % 10 / 5), F.col("_paid") % 5
    return months.withColumn("_paid", paid).select(
        *PATIENT, "month", "_to.address", "_to.email",
        F.transform("_visits", lambda v: F.struct(v["id"].alias("id"), v["date"].alias("date"), v["slot"].alias("slot")))
        .alias("visits"),
        tens.alias("tens"), fives.alias("fives"), singles.alias("singles"),
        (tens * TEN + fives * FIVE + singles * SINGLE).alias("amount"))


def city_calendar_trial(requests: DataFrame, slots: DataFrame, appointments: DataFrame, approved: DataFrame) -> DataFrame:
    """city, requests, admitted_shared, admitted_own: what one calendar serves, and one per city would."""
    valid = valid_slot_requests(requests, keys=("city",))
    served = F.col("city").isin(*SERVICE_CITIES)
    bookings = [t.where(served).select("city", "date", "slot") for t in (appointments, approved)]
    shared = admit(valid, slots).where(served).select("city", F.lit(1).alias("asked"),
                                                      (F.col("outcome") == ADMITTED).cast("int").alias("shared"), F.lit(0).alias("own"))
    own = (admit(valid.where(served), bookings[0].unionByName(bookings[1]), ("city",)).where(F.col("outcome") == ADMITTED)
           .select("city", F.lit(0).alias("asked"), F.lit(0).alias("shared"), F.lit(1).alias("own")))
    cities = requests.sparkSession.createDataFrame([(c, 0, 0, 0) for c in SERVICE_CITIES], own.schema)
    return (shared.unionByName(own).unionByName(cities).groupBy("city")
            .agg(F.sum("asked").alias("requests"), F.sum("shared").alias("admitted_shared"), F.sum("own").alias("admitted_own")))


CUSTOMER_TEXTS = ["name", "address", "email", "phone", "city"]


def merge_customers(customers: DataFrame, call_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per person with merged_rows and call_requests, the callback queue with the persons' ids).

    A person is a group of rows linked by phone or e-mail.  Each text is the
    newest one that is not blank.
    """
    groups = customer_identity_groups(customers).select("id", "group_id").checkpoint()
    newest = {c: F.max_by(c, F.struct(F.coalesce(unicode_trim(F.col(c)) != "", F.lit(False)), F.col("id"))).alias(c)
              for c in CUSTOMER_TEXTS}
    people = (customers.join(groups, "id").groupBy("group_id")
              .agg(*newest.values(), F.count("*").alias("merged_rows")))
    calls = (call_requests.join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
             .select("id", F.coalesce("group_id", "customer_id").alias("customer_id"), "name", "group_id"))
    waiting = calls.where("group_id IS NOT NULL").groupBy("group_id").agg(F.count("*").alias("call_requests"))
    merged = people.join(waiting, "group_id", "left").select(
        F.col("group_id").alias("id"), *CUSTOMER_TEXTS, "merged_rows", F.coalesce("call_requests", F.lit(0)).alias("call_requests"))
    return merged, calls.drop("group_id")


# Jobs over a folder of tables.

def monthly_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_invoices(scan_table(spark, tables_dir, "approved_appointments"))


def city_calendar_trial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_calendar_trial(read_requests(spark, tables_dir, "booking_requests"),
                               *[scan_table(spark, tables_dir, t) for t in ("slots", "appointments", "approved_appointments")])


def merge_customers_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Publish both tables and return one row per person."""
    work_dir(spark)

    def change(stored: StoredTables) -> dict:
        people, calls = merge_customers(stored.table("customers"), stored.table("call_requests"))
        people = people.checkpoint()
        return {"replaced": {"customers": people.drop("merged_rows", "call_requests"), "call_requests": calls},
                "outputs": {"people": people}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "people")


# SQL statements of the same results, used to test the jobs.

MONTHLY_INVOICES_SQL = f"""
WITH v AS (SELECT *, date_trunc('month', date)::DATE AS month,
                  row_number() OVER (PARTITION BY name, phone ORDER BY date, id) = 1 AS free
           FROM approved_appointments WHERE date IS NOT NULL),
     m AS (SELECT name, phone, month, arg_max_null(address, id) AS address, arg_max_null(email, id) AS email,
                  list({{'id': id, 'date': date, 'slot': slot}} ORDER BY date, id) AS visits,
                  count(*) FILTER (WHERE NOT free) AS paid
           FROM v GROUP BY name, phone, month)
SELECT name, phone, month, address, email, visits, t AS tens, f AS fives, paid - 10 * t - 5 * f AS singles,
       {TEN} * t + {FIVE} * f + {SINGLE} * (paid - 10 * t - 5 * f) AS amount
FROM (SELECT m.*, t, f, row_number() OVER (PARTITION BY name, phone, month ORDER BY
             {TEN} * t + {FIVE} * f + {SINGLE} * (paid - 10 * t - 5 * f)) AS place
      FROM m, range(0, 40) a(t), range(0, 80) b(f) WHERE 10 * t + 5 * f <= paid) WHERE place = 1"""

CITY_CALENDAR_TRIAL_SQL = f"""
WITH c AS (SELECT unnest({SERVICE_CITIES!r}) AS city),
     r AS (SELECT DISTINCT request_id, city FROM booking_requests WHERE city IN (SELECT city FROM c)),
     s AS (SELECT r.city, count(*) AS asked, count(*) FILTER (WHERE outcome = 'admitted') AS shared
           FROM ({ADMIT_BOOKINGS_SQL}) JOIN r USING (request_id) GROUP BY r.city),
     o AS (SELECT city, count(*) AS own
           FROM (SELECT DISTINCT r.city, m.d, m.slot FROM ({SLOT_MESSAGES_SQL}) m JOIN r USING (request_id)
                 WHERE len(m.messages) = 0
                 EXCEPT SELECT city, date, slot FROM appointments EXCEPT SELECT city, date, slot FROM approved_appointments)
           GROUP BY city)
SELECT city, coalesce(asked, 0) AS requests, coalesce(shared, 0) AS admitted_shared, coalesce(own, 0) AS admitted_own
FROM c LEFT JOIN s USING (city) LEFT JOIN o USING (city)"""

_NEWEST_SQL = ", ".join(
    f"arg_max_null({c}, (coalesce(regexp_replace({c}, '^{_WS_SQL}+', ''), '') <> '', c.id)) AS {c}" for c in CUSTOMER_TEXTS)

MERGE_CUSTOMERS_SQL = f"""
WITH g AS MATERIALIZED ({CUSTOMER_IDENTITY_GROUPS_SQL}),
     q AS (SELECT group_id, count(*) AS n FROM call_requests r JOIN g ON g.id = r.customer_id GROUP BY group_id)
SELECT group_id AS id, {_NEWEST_SQL}, count(*) AS merged_rows, coalesce(max(q.n), 0) AS call_requests
FROM customers c JOIN g ON g.id = c.id LEFT JOIN q USING (group_id) GROUP BY group_id"""
