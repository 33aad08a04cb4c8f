"""Reminder e-mails, booking notifications and review links.

The reminder outbox is an append-only Parquet folder of batches.  A batch is
visible only once Spark's job commit has moved its files in, so a stopped
run leaves nothing behind, and each run subtracts every (id, date) already
queued, so a rerun for the same day adds nothing.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import mail_escape, percent_encode
from slotwise.operators.listings import busiest_date, due_date
from slotwise.session import new_run_dir
from slotwise.sources.tables import scan_table

SUBJECT = "Your Appointment Reminder"
NOTIFICATION_TITLE = "New Appointment Added"
DEFAULT_SENDER = "reminders@example.com"
OUTBOX_SCHEMA = ("id BIGINT, date DATE, sender STRING, recipient STRING, subject STRING, "
                 "body STRING")


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def booking_notifications(appointments: DataFrame) -> DataFrame:
    """One new-appointment message per booking: title, body and their JSON."""
    body = F.concat(F.lit("New appointment with "), _text(F.col("name")), F.lit(" on "),
                    _text(F.col("date")), F.lit(" during "), _text(F.col("slot")), F.lit("."))
    out = appointments.select("id", F.lit(NOTIFICATION_TITLE).alias("title"), body.alias("body"))
    return out.withColumn("message", F.to_json(F.struct("title", "body")))


# The reminder e-mail; {name}, {date} and {slot} are filled per booking.
DEFAULT_TEMPLATE = ("<!DOCTYPE html><html><body><p>Dear {name},</p>"
                    "<p>This is a reminder that your home visit is scheduled on {date} during the "
                    "{slot} slot.</p><p>If you need to change it, please contact us.</p></body></html>")
_PLACEHOLDER = re.compile(r"\{(name|date|slot)\}")


def fill_template(template: str = DEFAULT_TEMPLATE) -> F.Column:
    """The template as one expression: name and slot escaped again, date as yyyy-MM-dd."""
    values = {"name": mail_escape(F.col("name")), "date": _text(F.col("date")),
              "slot": mail_escape(F.col("slot"))}
    parts, last = [], 0
    for m in _PLACEHOLDER.finditer(template):
        parts += [F.lit(template[last:m.start()]), values[m.group(1)]]
        last = m.end()
    parts.append(F.lit(template[last:]))
    return F.concat(*parts)


def reminder_body(template: str = DEFAULT_TEMPLATE) -> F.Column:
    return fill_template(template)


def render_reminders(appointments: DataFrame, as_of, sender: str = DEFAULT_SENDER,
                     template: str = DEFAULT_TEMPLATE) -> DataFrame:
    due = appointments.where(F.col("date") == F.lit(due_date(as_of)))
    return due.select("id", F.lit(sender).alias("sender"), F.col("email").alias("recipient"),
                      F.lit(SUBJECT).alias("subject"), reminder_body(template).alias("body"))


def review_links(appointments: DataFrame, base_url: str, message: str) -> DataFrame:
    """A follow-up link per booking: the phone as stored, the message percent-encoded."""
    tail = F.lit("&text=" + percent_encode(message))
    link = F.concat(F.lit(base_url + "?phone="), F.coalesce(F.col("phone"), F.lit("")), tail)
    return appointments.select("id", "phone", link.alias("link"))


def read_outbox(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Every committed outbox row (an empty table when nothing was queued)."""
    try:
        return spark.read.schema(OUTBOX_SCHEMA).parquet(f"{outbox_dir}/batch=*")
    except AnalysisException:
        return spark.createDataFrame([], OUTBOX_SCHEMA)


def _queue(spark: SparkSession, due: DataFrame, outbox_dir: str, sender: str, label: str) -> DataFrame:
    rows = due.select("id", "date", F.lit(sender).alias("sender"), F.col("email").alias("recipient"),
                      F.lit(SUBJECT).alias("subject"), reminder_body().alias("body"))
    queued = read_outbox(spark, outbox_dir).select("id", "date")
    new = rows.join(queued, ["id", "date"], "left_anti")
    batch = f"{outbox_dir}/batch={label}-{uuid.uuid4().hex[:12]}"
    new.write.mode("errorifexists").parquet(batch)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(batch)


def reminder_outbox(appointments: DataFrame, outbox_dir: str, as_of,
                    sender: str = DEFAULT_SENDER) -> DataFrame:
    """Queue reminders for tomorrow's bookings not queued before; returns the new rows."""
    spark = appointments.sparkSession
    day = due_date(as_of)
    due = appointments.where(F.col("date") == F.lit(day))
    return _queue(spark, due, outbox_dir, sender, day.isoformat())


def reminder_backfill(appointments: DataFrame, outbox_dir: str, start: str, end: str,
                      sender: str = DEFAULT_SENDER) -> DataFrame:
    """The daily job for every day from ``start`` to ``end`` at 08:00 UTC, at once."""
    spark = appointments.sparkSession
    first = dt.date.fromisoformat(start) + dt.timedelta(days=1)
    last = dt.date.fromisoformat(end) + dt.timedelta(days=1)
    due = appointments.where(F.col("date").between(F.lit(first), F.lit(last)))
    new = _queue(spark, due, outbox_dir, sender, f"{first}-{last}")
    return new.select("id", "date", "recipient", "subject")


# Jobs over a folder of tables.

REVIEW_BASE_URL = "https://msg.example.com/send"
REVIEW_MESSAGE = "Thank you! How was your visit? Rate us 1-5 & reply ✓ (café)"


def _default_as_of(appointments: DataFrame) -> str:
    busiest = busiest_date(appointments)
    day = (busiest - dt.timedelta(days=1)) if busiest else dt.date(1970, 1, 1)
    return f"{day}T08:00:00+00:00"


def booking_notifications_job(spark, tables_dir):
    return booking_notifications(scan_table(spark, tables_dir, "appointments"))


def render_reminders_job(spark, tables_dir, as_of: str | None = None, sender: str = DEFAULT_SENDER):
    appointments = scan_table(spark, tables_dir, "appointments")
    return render_reminders(appointments, as_of or _default_as_of(appointments), sender)


def review_links_job(spark, tables_dir, base_url: str = REVIEW_BASE_URL, message: str = REVIEW_MESSAGE):
    return review_links(scan_table(spark, tables_dir, "appointments"), base_url, message)


def reminder_outbox_job(spark, tables_dir, as_of: str | None = None, outbox_dir: str | None = None,
                        sender: str = DEFAULT_SENDER):
    appointments = scan_table(spark, tables_dir, "appointments")
    outbox = outbox_dir or new_run_dir(spark, "reminder_outbox")
    return reminder_outbox(appointments, outbox, as_of or _default_as_of(appointments), sender)


def reminder_backfill_job(spark, tables_dir, start: str = "2025-01-01", end: str = "2026-12-30",
                          outbox_dir: str | None = None, sender: str = DEFAULT_SENDER):
    appointments = scan_table(spark, tables_dir, "appointments")
    outbox = outbox_dir or new_run_dir(spark, "reminder_backfill")
    return reminder_backfill(appointments, outbox, start, end, sender)


# SQL statements of the same results, used to test the jobs.

BOOKING_NOTIFICATIONS_SQL = """
SELECT id, 'New Appointment Added' AS title,
       'New appointment with ' || coalesce(name, '') || ' on ' || coalesce(CAST(date AS VARCHAR), '')
       || ' during ' || coalesce(slot, '') || '.' AS body,
       json_object('title', 'New Appointment Added', 'body',
         'New appointment with ' || coalesce(name, '') || ' on ' || coalesce(CAST(date AS VARCHAR), '')
         || ' during ' || coalesce(slot, '') || '.')::VARCHAR AS message
FROM appointments"""

REVIEW_LINKS_SQL = f"""
SELECT id, phone, '{REVIEW_BASE_URL}?phone=' || coalesce(phone, '') || '&text='
       || '{percent_encode(REVIEW_MESSAGE)}' AS link
FROM appointments"""

REMINDER_BACKFILL_SQL = """
SELECT id, date, email AS recipient, 'Your Appointment Reminder' AS subject FROM appointments
WHERE date BETWEEN DATE '2025-01-02' AND DATE '2026-12-31'"""


def _mail_escape_sql(c: str) -> str:
    t = f"coalesce({c}, '')"
    for old, new in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;")]:
        t = f"replace({t}, '{old.replace(chr(39), chr(39) * 2)}', '{new}')"
    return t


_BODY_SQL = ("'<!DOCTYPE html><html><body><p>Dear ' || " + _mail_escape_sql("name")
             + " || ',</p><p>This is a reminder that your home visit is scheduled on ' || "
             "coalesce(CAST(date AS VARCHAR), '') || ' during the ' || " + _mail_escape_sql("slot")
             + " || ' slot.</p><p>If you need to change it, please contact us.</p></body></html>'")

_DUE_SQL = """date = (SELECT date FROM appointments WHERE date IS NOT NULL
                      GROUP BY date ORDER BY count(*) DESC, date LIMIT 1)"""

RENDER_REMINDERS_SQL = f"""
SELECT id, '{DEFAULT_SENDER}' AS sender, email AS recipient, '{SUBJECT}' AS subject, {_BODY_SQL} AS body
FROM appointments WHERE {_DUE_SQL}"""

REMINDER_OUTBOX_SQL = f"""
SELECT id, date, '{DEFAULT_SENDER}' AS sender, email AS recipient, '{SUBJECT}' AS subject, {_BODY_SQL} AS body
FROM appointments WHERE {_DUE_SQL}"""


# A deliverable address: something, one '@', a domain with a dot; no spaces.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def unreachable_reminders(appointments: DataFrame, as_of) -> DataFrame:
    """Bookings due after ``as_of`` whose reminder cannot be delivered.

    reason is 'missing' for a null or blank address and 'malformed' when
    the stored text is not a single user@domain address.
    """
    due = appointments.where(F.col("date") == F.lit(due_date(as_of)))
    email = F.trim(F.col("email"))
    reason = (F.when(F.col("email").isNull() | (email == ""), F.lit("missing"))
              .when(~F.col("email").rlike(EMAIL_PATTERN), F.lit("malformed")))
    return (due.select("id", "name", "phone", "date", "slot", "email", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unreachable_reminders_job(spark, tables_dir, as_of: str | None = None):
    appointments = scan_table(spark, tables_dir, "appointments")
    return unreachable_reminders(appointments, as_of or _default_as_of(appointments))


UNREACHABLE_REMINDERS_SQL = f"""
SELECT id, name, phone, date, slot, email,
       CASE WHEN email IS NULL OR trim(email) = '' THEN 'missing'
            WHEN NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN 'malformed' END AS reason
FROM appointments
WHERE {_DUE_SQL}
  AND (email IS NULL OR trim(email) = '' OR NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'))"""
