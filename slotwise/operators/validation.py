"""Request validation as table jobs.

Every rule is a column expression evaluated in one projection, so a bad
row gets messages and never fails the job, and validation is a narrow
(map-only) stage after the request-id deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import rules
from slotwise.functions.dates import SERVICE_CITIES, on_menu, parse_ymd, utc_date
from slotwise.functions.text import is_blank
from slotwise.session import new_run_dir
from slotwise.sources.tables import read_requests

OTP_OUTCOMES = [
    # (rule, outcome) in checking order; the first failure decides.
    ("length", "Invalid OTP"),
    ("requested", "OTP not requested"),
    ("provider", "Failed to verify OTP"),
    ("status", "Invalid OTP"),
]


def validate_slot_requests(requests: DataFrame, cutoff_hour: int = rules.DEFAULT_CUTOFF_HOUR) -> DataFrame:
    return requests.select("request_id", rules.slot_check_errors(
        F.col("date"), F.col("slot"), F.col("phone"), F.col("ts"), cutoff_hour).alias("errors"))


def clean_booking_details(requests: DataFrame, escape: bool = True) -> DataFrame:
    return requests.select(
        "request_id",
        rules.cleaned(F.col("name"), escape).alias("name"),
        rules.cleaned(F.col("address"), escape).alias("address"),
        rules.cleaned(F.col("email"), escape).alias("email"),
        rules.detail_errors(F.col("name"), F.col("address"), F.col("email")).alias("errors"))


def require_fields(posts: DataFrame) -> DataFrame:
    """Label each chat or callback post valid, or with its form's message."""
    chat_missing = (is_blank(F.col("name")) | is_blank(F.col("email"))
                    | is_blank(F.col("phone")) | is_blank(F.col("question")))
    callback_missing = is_blank(F.col("name")) | is_blank(F.col("phone"))
    message = (F.when((F.col("form") == "chat") & chat_missing, F.lit(rules.MSG_CHAT_MISSING))
               .when((F.col("form") == "callback") & callback_missing,
                     F.lit(rules.MSG_CALLBACK_MISSING)))
    return posts.select("request_id", "form", message.isNull().alias("valid"),
                        message.alias("message"))


def split_required(rows: DataFrame, fields: list[str], message: str) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows: rejected when a field is null or empty, with ``message``."""
    missing = F.lit(False)
    for f in fields:
        missing = missing | is_blank(F.col(f))
    return rows.where(~missing), rows.where(missing).withColumn("message", F.lit(message))


def classify_otp_attempts(attempts: DataFrame) -> DataFrame:
    length_bad = F.col("otp_length").isNull() | ~F.col("otp_length").between(4, 6)
    failing = [length_bad, ~F.col("otp_requested"), F.col("provider_status").isNull(),
               F.col("provider_status") != F.lit("approved")]
    outcome, rule = F.lit("verified"), F.lit("ok")
    for cond, (name, msg) in reversed(list(zip(failing, OTP_OUTCOMES))):
        outcome = F.when(cond, F.lit(msg)).otherwise(outcome)
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return attempts.select("request_id", outcome.alias("outcome"), rule.alias("rule"))


def flag_off_menu(requests: DataFrame, cities: list[str] | None = None) -> DataFrame:
    cities = SERVICE_CITIES if cities is None else cities
    d = parse_ymd(F.col("date"))
    city_off = F.coalesce(~F.col("city").isin(*cities), F.lit(True))
    slot_off = ~on_menu(d, F.col("slot"))
    return requests.select("request_id", city_off.alias("city_off"), slot_off.alias("slot_off"))


def request_messages(requests: DataFrame) -> DataFrame:
    """(request_id, ts, messages): slot-check messages, then detail messages."""
    errors = rules.slot_check_errors(F.col("date"), F.col("slot"), F.col("phone"), F.col("ts"))
    details = rules.detail_errors(F.col("name"), F.col("address"), F.col("email"))
    return requests.select("request_id", "ts",
                           F.concat(rules.messages_of(errors), details).alias("messages"))


def rejection_report(requests: DataFrame) -> DataFrame:
    return (request_messages(requests).where(F.size("messages") > 0)
            .select("request_id", F.size("messages").cast("int").alias("message_count"),
                    F.array_join("messages", "\n").alias("report")))


def validation_error_counts(requests: DataFrame) -> DataFrame:
    return (request_messages(requests)
            .select(utc_date(F.col("ts")).alias("day"), F.explode("messages").alias("message"),
                    "request_id")
            .groupBy("day", "message").agg(F.count_distinct("request_id").alias("requests")))


def otp_outcome_daily(attempts: DataFrame) -> DataFrame:
    labelled = classify_otp_attempts(attempts).join(attempts.select("request_id", "ts"), "request_id")
    return (labelled.groupBy(utc_date(F.col("ts")).alias("day"), "outcome", "rule")
            .agg(F.count(F.lit(1)).alias("attempts")))


# Jobs over a folder of tables.

def validate_slot_requests_job(spark, tables_dir):
    return validate_slot_requests(read_requests(spark, tables_dir, "booking_requests"))


def clean_booking_details_job(spark, tables_dir):
    return clean_booking_details(read_requests(spark, tables_dir, "booking_requests"))


def require_fields_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label contact-form posts and write valid and rejected posts apart."""
    posts = read_requests(spark, tables_dir, "form_posts")
    labelled = require_fields(posts)
    out = out_dir or new_run_dir(spark, "require_fields")
    full = posts.join(labelled.select("request_id", "valid", "message"), "request_id")
    full.where("valid").drop("valid", "message").write.parquet(f"{out}/valid")
    full.where("NOT valid").drop("valid").write.parquet(f"{out}/rejected")
    return labelled


def classify_otp_attempts_job(spark, tables_dir):
    return classify_otp_attempts(read_requests(spark, tables_dir, "otp_attempts"))


def flag_off_menu_job(spark, tables_dir):
    return flag_off_menu(read_requests(spark, tables_dir, "booking_requests"))


def rejection_report_job(spark, tables_dir):
    return rejection_report(read_requests(spark, tables_dir, "booking_requests"))


def validation_error_counts_job(spark, tables_dir):
    return validation_error_counts(read_requests(spark, tables_dir, "booking_requests"))


def otp_outcome_daily_job(spark, tables_dir):
    return otp_outcome_daily(read_requests(spark, tables_dir, "otp_attempts"))


# SQL statements of the same results, used to test the jobs.  The date
# check guards the cast with a pattern, as casts of other forms succeed.

REQUESTS_SQL = "(SELECT DISTINCT * FROM booking_requests)"

MESSAGES_SQL = f"""
SELECT request_id, ts,
  list_filter([
    CASE WHEN d IS NULL THEN 'Invalid date format' END,
    CASE WHEN d < day THEN 'Date cannot be in the past' END,
    CASE WHEN d = day AND hour(ts) >= 3 THEN 'Cannot register for today after 11 AM' END,
    CASE WHEN slot IS NULL OR slot = '' THEN 'Slot is required' END,
    CASE WHEN NOT coalesce(regexp_full_match(phone, '\\+?[0-9]{{7,15}}'), false)
         THEN 'Invalid phone number' END,
    CASE WHEN coalesce(regexp_replace(name, '^[\\t\\n\\x{{000B}}\\f\\r \\p{{Z}}\\x{{0085}}\\x{{FEFF}}]+|[\\t\\n\\x{{000B}}\\f\\r \\p{{Z}}\\x{{0085}}\\x{{FEFF}}]+$', '', 'g'), '') = '' THEN 'Name is required' END,
    CASE WHEN coalesce(regexp_replace(address, '^[\\t\\n\\x{{000B}}\\f\\r \\p{{Z}}\\x{{0085}}\\x{{FEFF}}]+|[\\t\\n\\x{{000B}}\\f\\r \\p{{Z}}\\x{{0085}}\\x{{FEFF}}]+$', '', 'g'), '') = '' THEN 'Address is required' END,
    CASE WHEN coalesce(regexp_replace(email, '^[\\t\\n\\x{{000B}}\\f\\r \\p{{Z}}\\x{{0085}}\\x{{FEFF}}]+|[\\t\\n\\x{{000B}}\\f\\r \\p{{Z}}\\x{{0085}}\\x{{FEFF}}]+$', '', 'g'), '') = '' THEN 'Email is required' END
  ], lambda x: x IS NOT NULL) AS messages
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(date AS DATE) END AS d,
             CAST(ts AS DATE) AS day
      FROM {REQUESTS_SQL})"""

REJECTION_REPORT_SQL = f"""
SELECT request_id, CAST(len(messages) AS INTEGER) AS message_count,
       array_to_string(messages, chr(10)) AS report
FROM ({MESSAGES_SQL}) WHERE len(messages) > 0"""

VALIDATION_ERROR_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, m AS message, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, ts, unnest(messages) AS m FROM ({MESSAGES_SQL}))
GROUP BY 1, 2"""

CLASSIFY_OTP_ATTEMPTS_SQL = """
SELECT request_id,
  CASE WHEN otp_length IS NULL OR otp_length NOT BETWEEN 4 AND 6 THEN 'Invalid OTP'
       WHEN NOT otp_requested THEN 'OTP not requested'
       WHEN provider_status IS NULL THEN 'Failed to verify OTP'
       WHEN provider_status <> 'approved' THEN 'Invalid OTP' ELSE 'verified' END AS outcome,
  CASE WHEN otp_length IS NULL OR otp_length NOT BETWEEN 4 AND 6 THEN 'length'
       WHEN NOT otp_requested THEN 'requested'
       WHEN provider_status IS NULL THEN 'provider'
       WHEN provider_status <> 'approved' THEN 'status' ELSE 'ok' END AS rule
FROM (SELECT DISTINCT * FROM otp_attempts)"""

OTP_OUTCOME_DAILY_SQL = f"""
SELECT CAST(o.ts AS DATE) AS day, c.outcome, c.rule, count(*) AS attempts
FROM ({CLASSIFY_OTP_ATTEMPTS_SQL}) c JOIN (SELECT DISTINCT request_id, ts FROM otp_attempts) o
  USING (request_id)
GROUP BY 1, 2, 3"""

REQUIRE_FIELDS_SQL = """
SELECT request_id, form,
  NOT (CASE WHEN form = 'chat' THEN coalesce(name, '') = '' OR coalesce(email, '') = ''
                OR coalesce(phone, '') = '' OR coalesce(question, '') = ''
            WHEN form = 'callback' THEN coalesce(name, '') = '' OR coalesce(phone, '') = ''
            ELSE false END) AS valid,
  CASE WHEN form = 'chat' AND (coalesce(name, '') = '' OR coalesce(email, '') = ''
                OR coalesce(phone, '') = '' OR coalesce(question, '') = '')
       THEN 'Missing required fields'
       WHEN form = 'callback' AND (coalesce(name, '') = '' OR coalesce(phone, '') = '')
       THEN 'Name and phone number are required' END AS message
FROM (SELECT DISTINCT * FROM form_posts)"""

FLAG_OFF_MENU_SQL = """
SELECT request_id,
  coalesce(city NOT IN ('Amberford', 'Brisk Hollow', 'Calloway', 'Dunmere', 'Eastvale',
                        'Fernwick', 'Glenmarsh', 'Harrowgate Vale', 'Ivel Crossing',
                        'Juniper Bay'), true) AS city_off,
  NOT coalesce(d IS NOT NULL AND (slot IN ('slot1', 'slot2', 'slot3')
               OR (dayofweek(d) = 0 AND slot IN ('slot4', 'slot5', 'slot6'))), false) AS slot_off
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(date AS DATE) END AS d
      FROM (SELECT DISTINCT * FROM booking_requests))"""

WS = "[\\t\\n\\x{000B}\\f\\r \\p{Z}\\x{0085}\\x{FEFF}]"
TRIM_SQL = "regexp_replace(COLUMN, '^" + WS + "+|" + WS + "+$', '', 'g')"


def _trim_sql(c: str) -> str:
    return TRIM_SQL.replace("COLUMN", c)


def _escaped_sql(c: str) -> str:
    t = _trim_sql(c)
    for old, new in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"),
                     ("/", "&#x2F;"), ("\\", "&#x5C;"), ("`", "&#96;")]:
        t = f"replace({t}, '{old.replace(chr(39), chr(39) * 2)}', '{new}')"
    return t


VALIDATE_SLOT_REQUESTS_SQL = """
SELECT request_id,
  list_filter([
    CASE WHEN d IS NULL THEN {'field': 'date', 'msg': 'Invalid date format'} END,
    CASE WHEN d < CAST(ts AS DATE) THEN {'field': 'date', 'msg': 'Date cannot be in the past'} END,
    CASE WHEN d = CAST(ts AS DATE) AND hour(ts) >= 3
         THEN {'field': 'date', 'msg': 'Cannot register for today after 11 AM'} END,
    CASE WHEN slot IS NULL OR slot = '' THEN {'field': 'slot', 'msg': 'Slot is required'} END,
    CASE WHEN NOT coalesce(regexp_full_match(phone, '\\+?[0-9]{7,15}'), false)
         THEN {'field': 'phone', 'msg': 'Invalid phone number'} END], lambda x: x IS NOT NULL) AS errors
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(date AS DATE) END AS d
      FROM (SELECT DISTINCT * FROM booking_requests))"""

CLEAN_BOOKING_DETAILS_SQL = f"""
SELECT request_id, {_escaped_sql("name")} AS name, {_escaped_sql("address")} AS address,
       {_escaped_sql("email")} AS email,
       list_filter([
         CASE WHEN coalesce({_trim_sql("name")}, '') = '' THEN 'Name is required' END,
         CASE WHEN coalesce({_trim_sql("address")}, '') = '' THEN 'Address is required' END,
         CASE WHEN coalesce({_trim_sql("email")}, '') = '' THEN 'Email is required' END],
         lambda x: x IS NOT NULL) AS errors
FROM (SELECT DISTINCT * FROM booking_requests)"""
