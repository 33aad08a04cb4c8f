"""Table audits and staff-activity reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slotwise.functions.dates import utc_date
from slotwise.sources.schemas import REQUEST_LOGS, STORED_TABLES
from slotwise.sources.tables import read_requests, scan_table


def table_audit(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and empty strings per column, repeated rows and keys.

    One aggregation per table computes every figure; the per-column rows
    are then unpivoted from that single summary row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
            F.count_distinct(F.col(df.columns[0])).alias("distinct_keys")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.when(F.col(f.name).isNull(), F.lit(1))).alias(f"n{i}"))
        empty = (F.count(F.when(F.col(f.name) == F.lit(""), F.lit(1)))
                 if isinstance(f.dataType, StringType) else F.lit(0).cast("long"))
        aggs.append(empty.alias(f"e{i}"))
    summary = df.agg(*aggs)
    key_nulls = F.col("n0") if fields else F.lit(0)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"e{i}").alias("empty")) for i, f in enumerate(fields)]))
    # Distinct counts skip a null key; a null first value is one more distinct value.
    distinct_keys = F.col("distinct_keys") + F.when(key_nulls > 0, 1).otherwise(0)
    return summary.select(
        F.lit(name).alias("table_name"), stack.alias("c"), "rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("rows") - distinct_keys).alias("repeated_keys")).select(
        "table_name", "c.column_name", "rows", "c.nulls", "c.empty", "repeated_rows", "repeated_keys")


def stored_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    audits = [table_audit(t, scan_table(spark, tables_dir, t)) for t in STORED_TABLES + REQUEST_LOGS]
    return reduce(DataFrame.unionByName, audits)


def admin_activity_daily(actions: DataFrame, appointments: DataFrame, call_requests: DataFrame) -> DataFrame:
    target = F.when(F.col("action") == "delete_call", F.col("call_request_id")).otherwise(F.col("appointment_id"))
    kind = F.when(F.col("action") == "delete_call", F.lit("call")).otherwise(F.lit("booking"))
    cmds = actions.select("request_id", utc_date(F.col("ts")).alias("day"), "action",
                          target.alias("target"), kind.alias("kind"))
    present = (appointments.select(F.col("id").alias("target"), F.lit("booking").alias("kind"))
               .unionByName(call_requests.select(F.col("id").alias("target"), F.lit("call").alias("kind")))
               .withColumn("present", F.lit(True)))
    joined = cmds.join(present, ["kind", "target"], "left")
    return joined.groupBy("day", "action").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_distinct("target").alias("distinct_targets"),
        F.count(F.when(F.col("present").isNull(), F.lit(1))).alias("unknown_targets"))


def stored_table_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_table_audit(spark, tables_dir)


def admin_activity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admin_activity_daily(read_requests(spark, tables_dir, "admin_actions"),
                                scan_table(spark, tables_dir, "appointments"),
                                scan_table(spark, tables_dir, "call_requests"))


ADMIN_ACTIVITY_DAILY_SQL = """
WITH c AS (SELECT DISTINCT request_id, ts, action,
                  CASE WHEN action = 'delete_call' THEN call_request_id ELSE appointment_id END AS target
           FROM admin_actions)
SELECT CAST(ts AS DATE) AS day, action, count(*) AS commands, count(DISTINCT target) AS distinct_targets,
       count(*) FILTER (WHERE target IS NULL OR (action = 'delete_call'
             AND target NOT IN (SELECT id FROM call_requests))
           OR (action <> 'delete_call' AND target NOT IN (SELECT id FROM appointments))) AS unknown_targets
FROM c GROUP BY 1, 2"""


def _table_audit_sql(table: str) -> str:
    from slotwise.sources.schemas import SCHEMAS
    fields = SCHEMAS[table].fields
    cols = ", ".join(f.name for f in fields)
    key = fields[0].name
    parts = []
    for f in fields:
        empty = (f"count(*) FILTER (WHERE {f.name} = '')" if isinstance(f.dataType, StringType)
                 else "CAST(0 AS BIGINT)")
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, {empty} AS empty, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS repeated_rows, "
            f"count(*) - (SELECT count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) "
            f"FROM {table}) AS repeated_keys FROM {table}")
    return "\nUNION ALL\n".join(parts)


STORED_TABLE_AUDIT_SQL = "\nUNION ALL\n".join(_table_audit_sql(t) for t in STORED_TABLES + REQUEST_LOGS)


def approval_lag_monthly(actions: DataFrame, appointments: DataFrame) -> DataFrame:
    """How long after the visit date staff mark bookings done, per month of the command.

    Approvals are the approve commands that would move a booking (the first
    per pending booking in arrival order).  lag is the command's UTC date
    minus the booking's date; bookings without a date count as approvals
    but not in the lag figures.
    """
    from slotwise.operators.changes import first_success
    commands = actions.where(F.col("action") == "approve").select("request_id", "ts", "appointment_id")
    done = first_success(commands, appointments.select("id"), "appointment_id").where("ok")
    dated = done.join(appointments.select(F.col("id").alias("appointment_id"), "date"), "appointment_id")
    lag = F.datediff(utc_date(F.col("ts")), F.col("date"))
    return (dated.groupBy(F.trunc(utc_date(F.col("ts")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("approvals"),
        F.count(lag).alias("dated"),
        F.coalesce(F.sum(lag), F.lit(0)).cast("long").alias("total_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count(F.when(lag < 0, F.lit(1))).alias("before_visit"),
        F.count(F.when(lag > 7, F.lit(1))).alias("over_week")))


def approval_lag_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval_lag_monthly(read_requests(spark, tables_dir, "admin_actions"),
                                scan_table(spark, tables_dir, "appointments"))


APPROVAL_LAG_MONTHLY_SQL = """
WITH c AS (SELECT DISTINCT request_id, ts, appointment_id FROM admin_actions WHERE action = 'approve'),
     f AS (SELECT c.*, a.date, row_number() OVER (PARTITION BY c.appointment_id ORDER BY c.ts, c.request_id) AS n
           FROM c JOIN appointments a ON a.id = c.appointment_id),
     d AS (SELECT ts, date, CAST(ts AS DATE) - date AS lag FROM f WHERE n = 1)
SELECT CAST(date_trunc('month', CAST(ts AS DATE)) AS DATE) AS month, count(*) AS approvals,
       count(lag) AS dated, CAST(coalesce(sum(lag), 0) AS BIGINT) AS total_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag < 0) AS before_visit, count(*) FILTER (WHERE lag > 7) AS over_week
FROM d GROUP BY 1"""
