"""Listings and exports of the stored tables.

Filters use literal values so Catalyst folds them and pushes them into the
Parquet scan; only the selected columns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.dates import parse_ymd
from slotwise.plans.ordering import with_positions
from slotwise.session import new_run_dir
from slotwise.sources.lookups import bookings_on
from slotwise.sources.sinks import json_line, write_json_lines
from slotwise.sources.stored import StoredTables
from slotwise.sources.tables import read_requests, scan_table

APPOINTMENT_COLUMNS = ["id", "name", "address", "email", "phone", "city", "date", "slot"]


def dashboard_appointments(appointments: DataFrame, day: str | None = None) -> DataFrame:
    """Pending bookings, all of them or those on ``day`` (yyyy-MM-dd).

    A null or empty day means no filter; a day that is not a real date
    matches nothing.
    """
    if day is None or day == "":
        return appointments
    return appointments.where(F.col("date") == parse_ymd(F.lit(day)))


def approved_listing(approved: DataFrame) -> DataFrame:
    return approved.select("name", "id", "date", "phone", "city", "slot")


def lookup_appointments(actions: DataFrame, appointments: DataFrame) -> DataFrame:
    """The pending booking named by each approve or cancel command, or a miss."""
    commands = actions.where(F.col("action").isin("approve", "cancel")).select(
        "request_id", "appointment_id")
    a = appointments.select(*APPOINTMENT_COLUMNS).withColumnRenamed("id", "_aid")
    joined = commands.join(a, commands["appointment_id"] == a["_aid"], "left")
    return joined.select("request_id", "appointment_id",
                         F.col("_aid").isNotNull().alias("found"),
                         *APPOINTMENT_COLUMNS[1:])


def due_date(as_of: str | dt.datetime) -> dt.date:
    """The UTC date after ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return as_of.date() + dt.timedelta(days=1)


def due_reminders(appointments: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Pending bookings dated the UTC day after ``as_of``."""
    return appointments.where(F.col("date") == F.lit(due_date(as_of)))


def appointments_by_date(appointments: DataFrame) -> DataFrame:
    """Pending bookings numbered by date (nulls last), then id."""
    numbered = with_positions(
        appointments, [F.col("date").asc_nulls_last(), F.col("id").asc()])
    return numbered.select("position", *APPOINTMENT_COLUMNS)


def chat_inbox_lines(chat_queries: DataFrame) -> DataFrame:
    """The inbox as (id, JSON line), newest id first."""
    cols = ["id", "name", "email", "phone", "question"]
    return (chat_queries.select("id", json_line(chat_queries, cols).alias("line"))
            .orderBy(F.desc("id")))


def export_json(table: DataFrame) -> DataFrame:
    """The row's id and its JSON line with every column, nulls written as null.

    A request log's id is its request_id; a table without ids gives lines alone.
    """
    key = [c for c in ("id", "request_id") if c in table.columns][:1]
    return table.select(*key, json_line(table).alias("line"))


def busiest_date(appointments: DataFrame) -> dt.date | None:
    """Date holding the most rows (ties: earliest); one value to the driver."""
    row = (appointments.where(F.col("date").isNotNull()).groupBy("date").count()
           .orderBy(F.desc("count"), F.asc("date")).limit(1).first())
    return None if row is None else row["date"]


# Jobs over a folder of tables.

def scan_table_job(spark: SparkSession, tables_dir: str, table: str = "session_events") -> DataFrame:
    return scan_table(spark, tables_dir, table)


def dashboard_appointments_job(spark: SparkSession, tables_dir: str,
                               day: str | None = None) -> DataFrame:
    return dashboard_appointments(scan_table(spark, tables_dir, "appointments"), day)


def stored_day_sheet_job(spark: SparkSession, tables_dir: str, published: str | None = None,
                         day: dt.date | None = None) -> DataFrame:
    """Pending bookings of one day, by default the busiest, from the copy by month of the last published run."""
    stored = StoredTables(spark, tables_dir, published)
    return bookings_on(stored, day or busiest_date(stored.table("appointments")) or dt.date(1970, 1, 1))


def approved_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approved_listing(scan_table(spark, tables_dir, "approved_appointments"))


def lookup_appointments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_appointments(read_requests(spark, tables_dir, "admin_actions"),
                               scan_table(spark, tables_dir, "appointments"))


def due_reminders_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    appointments = scan_table(spark, tables_dir, "appointments")
    if as_of is None:
        busiest = busiest_date(appointments)
        as_of = f"{busiest - dt.timedelta(days=1)}T08:00:00+00:00" if busiest else "1970-01-01T08:00:00+00:00"
    return due_reminders(appointments, as_of)


def appointments_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appointments_by_date(scan_table(spark, tables_dir, "appointments"))


def chat_inbox_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the inbox as JSON Lines, newest first, and return the lines."""
    lines = chat_inbox_lines(scan_table(spark, tables_dir, "chat_queries"))
    write_json_lines(lines, out_dir or new_run_dir(spark, "chat_inbox_export"))
    return lines


def export_json_job(spark: SparkSession, tables_dir: str, table: str = "approved_appointments",
                    out_dir: str | None = None) -> DataFrame:
    lines = export_json(scan_table(spark, tables_dir, table))
    write_json_lines(lines, out_dir or new_run_dir(spark, "export_json"))
    return lines


# SQL statements of the same results, used to test the jobs.

BUSIEST_DATE_SQL = """(SELECT date FROM appointments WHERE date IS NOT NULL
  GROUP BY date ORDER BY count(*) DESC, date LIMIT 1)"""

SCAN_TABLE_SQL = """
SELECT request_id, ts, client_id, kind, ok, date, slot, phone, city, name, address, email
FROM session_events"""

DASHBOARD_APPOINTMENTS_SQL = "SELECT id, name, address, email, phone, city, date, slot FROM appointments"

DUE_REMINDERS_SQL = f"{DASHBOARD_APPOINTMENTS_SQL} WHERE date = {BUSIEST_DATE_SQL}"

APPROVED_LISTING_SQL = "SELECT name, id, date, phone, city, slot FROM approved_appointments"

LOOKUP_APPOINTMENTS_SQL = """
WITH c AS (SELECT DISTINCT request_id, appointment_id FROM admin_actions
           WHERE action IN ('approve', 'cancel'))
SELECT c.request_id, c.appointment_id, a.id IS NOT NULL AS found,
       a.name, a.address, a.email, a.phone, a.city, a.date, a.slot
FROM c LEFT JOIN appointments a ON a.id = c.appointment_id"""

APPOINTMENTS_BY_DATE_SQL = """
SELECT row_number() OVER (ORDER BY date NULLS LAST, id) AS position,
       id, name, address, email, phone, city, date, slot FROM appointments"""

CHAT_INBOX_EXPORT_SQL = """
SELECT id, json_object('id', id, 'name', name, 'email', email, 'phone', phone,
                       'question', question)::VARCHAR AS line
FROM chat_queries"""

EXPORT_JSON_SQL = """
SELECT id, json_object('id', id, 'name', name, 'address', address, 'email', email,
                       'phone', phone, 'city', city, 'date', date, 'slot', slot,
                       'remarks', remarks)::VARCHAR AS line
FROM approved_appointments"""
