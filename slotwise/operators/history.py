"""Patient histories over completed visits.

A patient is a group of ``approved_appointments`` rows with exactly equal
(name, phone); case and white space matter and null is a value of its own
(grouping keeps null keys together).  Search by name ignores case.  Visits
are numbered over range slices, so a patient with a third of all visits is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.plans.ordering import SLICE, slices
from slotwise.sources.lookups import visits_named
from slotwise.sources.stored import StoredTables
from slotwise.sources.tables import scan_table

PATIENT = ["name", "phone"]


def search_visits(approved: DataFrame, q: str) -> DataFrame:
    """Completed visits whose name equals ``q`` ignoring case (no trim, no wildcard)."""
    return approved.where(F.lower(F.col("name")) == F.lower(F.lit(q)))


def most_frequent_name(approved: DataFrame) -> str | None:
    """The most frequent lower-cased name (ties: smallest), as a search term.

    One aggregate plus a top-1; only that single name reaches the driver.
    """
    row = (approved.where(F.col("name").isNotNull())
           .groupBy(F.lower("name").alias("n")).count()
           .orderBy(F.desc("count"), F.asc("n")).limit(1).first())
    return None if row is None else row["n"]


def visit_counts(approved: DataFrame, q: str | None = None) -> DataFrame:
    """Visits per patient, optionally only patients whose name matches ``q`` ignoring case."""
    rows = approved if q is None else search_visits(approved, q)
    return rows.groupBy(*PATIENT).agg(F.count(F.lit(1)).alias("visit_count"))


def patient_history(approved: DataFrame, q: str | None = None) -> DataFrame:
    """One row per patient: first address and every visit in id order.

    The visits array holds the whole group by definition; use
    ``history_lines`` for a flat form that never gathers a group.
    """
    rows = approved if q is None else search_visits(approved, q)
    return rows.groupBy(*PATIENT).agg(
        F.min_by("address", "id").alias("address"),
        F.sort_array(F.collect_list(F.struct("id", "date", "slot", "remarks"))).alias("visits"))


def history_lines(approved: DataFrame) -> DataFrame:
    """One line per visit with patient details, visit count and visit number.

    Each slice of a patient's visits gets a row with the patient's details
    ahead of its visits, so a patient is never gathered in one task.
    """
    visits = slices(approved.select(*PATIENT, "id", "date", "slot", "remarks", "address"), PATIENT, ["id"])
    parts = visits.groupBy(SLICE, *PATIENT).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "address")).alias("first"))
    patient = Window.partitionBy(*PATIENT)
    earlier = patient.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    details = parts.select(SLICE, *PATIENT, F.struct(
        F.min("first").over(patient)["address"].alias("address"), F.sum("n").over(patient).alias("visit_count"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")).alias("of"))
    in_order = Window.partitionBy(SLICE, *PATIENT).orderBy(F.col("of").isNull(), "id")
    lines = visits.unionByName(details, allowMissingColumns=True).select(
        *PATIENT, "id", "date", "slot", "remarks", F.col("of").isNull().alias("visit"),
        F.first("of", ignorenulls=True).over(in_order).alias("of"), (F.row_number().over(in_order) - 1).alias("n"))
    return lines.where("visit").select(
        *PATIENT, "of.address", "of.visit_count", (F.col("of.earlier") + F.col("n")).cast("int").alias("visit_no"),
        "id", "date", "slot", "remarks")


def patient_history_report(approved: DataFrame, q: str) -> DataFrame:
    """History lines of the patients whose name matches ``q`` ignoring case."""
    return history_lines(search_visits(approved, q)).select(
        "name", "phone", "address", "visit_count", "visit_no", "date", "slot", "remarks")


def patient_visit_summary(approved: DataFrame) -> DataFrame:
    return approved.groupBy(*PATIENT).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("slot").alias("distinct_slots"))


def city_monthly_visits(approved: DataFrame) -> DataFrame:
    """Visits and distinct (name, phone) patients per city and month."""
    return (approved.where(F.col("date").isNotNull())
            .groupBy("city", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct(F.struct(*PATIENT)).alias("patients")))


def patient_retention_monthly(approved: DataFrame) -> DataFrame:
    """How many patients of each starting month have a visit in each later month.

    Visits are counted per patient and month first, so the windows see a few
    rows per patient and per cohort.  Visits without a date do not count.
    """
    monthly = (approved.where(F.col("date").isNotNull()).groupBy(*PATIENT, F.trunc("date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("visits")))
    started = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy(*PATIENT)))
    active = started.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_patients"), F.sum("visits").alias("visits"))
    first_month = F.when(F.col("month") == F.col("cohort"), F.col("active_patients"))
    return active.select("cohort", "month", F.max(first_month).over(Window.partitionBy("cohort")).alias(
        "cohort_patients"), "active_patients", "visits")


# Jobs over a folder of tables.  The search term, when not given, is the
# busiest lower-cased name typed in upper case.

def search_visits_job(spark: SparkSession, tables_dir: str, q: str | None = None) -> DataFrame:
    approved = scan_table(spark, tables_dir, "approved_appointments")
    q = q if q is not None else (most_frequent_name(approved) or "").upper()
    return search_visits(approved, q)


def stored_visit_search_job(spark: SparkSession, tables_dir: str, published: str | None = None,
                            q: str | None = None) -> DataFrame:
    """Completed visits by name, from the copy in name order of the last published run."""
    stored = StoredTables(spark, tables_dir, published)
    if q is None:
        q = (most_frequent_name(stored.table("approved_appointments")) or "").upper()
    return visits_named(stored, q)


def patient_history_job(spark: SparkSession, tables_dir: str, q: str | None = None) -> DataFrame:
    return patient_history(scan_table(spark, tables_dir, "approved_appointments"), q)


def visit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_counts(scan_table(spark, tables_dir, "approved_appointments"))


def history_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_lines(scan_table(spark, tables_dir, "approved_appointments"))


def patient_history_report_job(spark: SparkSession, tables_dir: str,
                               q: str | None = None) -> DataFrame:
    approved = scan_table(spark, tables_dir, "approved_appointments")
    q = q if q is not None else (most_frequent_name(approved) or "").upper()
    return patient_history_report(approved, q)


def patient_visit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_visit_summary(scan_table(spark, tables_dir, "approved_appointments"))


def city_monthly_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_monthly_visits(scan_table(spark, tables_dir, "approved_appointments"))


def patient_retention_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_retention_monthly(scan_table(spark, tables_dir, "approved_appointments"))


# SQL statements of the same results, used to test the jobs.

BUSIEST_NAME_SQL = """(SELECT upper(n) FROM (SELECT lower(name) AS n, count(*) AS c
  FROM approved_appointments WHERE name IS NOT NULL GROUP BY 1 ORDER BY c DESC, n LIMIT 1))"""

SEARCH_VISITS_SQL = f"""
SELECT id, name, address, email, phone, city, date, slot, remarks
FROM approved_appointments WHERE lower(name) = lower({BUSIEST_NAME_SQL})"""

VISIT_COUNTS_SQL = """
SELECT name, phone, count(*) AS visit_count FROM approved_appointments GROUP BY name, phone"""

HISTORY_LINES_SQL = """
SELECT name, phone,
       first_value(address) OVER (PARTITION BY name, phone ORDER BY id) AS address,
       count(*) OVER (PARTITION BY name, phone) AS visit_count,
       CAST(row_number() OVER (PARTITION BY name, phone ORDER BY id) AS INTEGER) AS visit_no,
       id, date, slot, remarks
FROM approved_appointments"""

PATIENT_HISTORY_REPORT_SQL = f"""
WITH m AS (SELECT * FROM approved_appointments WHERE lower(name) = lower({BUSIEST_NAME_SQL}))
SELECT name, phone,
       first_value(address) OVER (PARTITION BY name, phone ORDER BY id) AS address,
       count(*) OVER (PARTITION BY name, phone) AS visit_count,
       CAST(row_number() OVER (PARTITION BY name, phone ORDER BY id) AS INTEGER) AS visit_no,
       date, slot, remarks
FROM m"""

PATIENT_HISTORY_SQL = """
SELECT name, phone,
       arg_min_null(address, id) AS address,
       list({'id': id, 'date': date, 'slot': slot, 'remarks': remarks} ORDER BY id) AS visits
FROM approved_appointments GROUP BY name, phone"""

PATIENT_VISIT_SUMMARY_SQL = """
SELECT name, phone, count(*) AS visits, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT slot) AS distinct_slots
FROM approved_appointments GROUP BY name, phone"""

CITY_MONTHLY_VISITS_SQL = """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT (name, phone)) AS patients
FROM approved_appointments WHERE date IS NOT NULL GROUP BY 1, 2"""

PATIENT_RETENTION_MONTHLY_SQL = """
WITH v AS (SELECT (name, phone) AS p, CAST(date_trunc('month', date) AS DATE) AS month
           FROM approved_appointments WHERE date IS NOT NULL),
     c AS (SELECT p, min(month) AS cohort FROM v GROUP BY p),
     n AS (SELECT cohort, count(*) AS cohort_patients FROM c GROUP BY cohort)
SELECT cohort, month, any_value(cohort_patients) AS cohort_patients, count(DISTINCT v.p) AS active_patients,
       count(*) AS visits
FROM v JOIN c ON v.p IS NOT DISTINCT FROM c.p JOIN n USING (cohort) GROUP BY cohort, month"""
