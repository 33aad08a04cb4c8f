"""Learned scores and forecasts built on the booking tables.

* Booking conversion: from replayed past sessions, the chance that a
  successful slot check ends in a completed booking; open sessions (a
  client's latest check with no booking yet) are scored.
* Cancellation risk: from closed bookings, the chance that a booking is
  cancelled rather than approved; pending bookings are scored.
* Demand forecast: daily successful slot checks per service city for the
  coming weeks, as the average of the same weekday over recent weeks.

Features are Spark expressions and aggregates; models are Spark ML
estimators trained with distributed aggregation.  Each learned model is
checked on held-out rows, the latest fifth of examples by time, and its score
there is returned beside every prediction, so readers know how far to trust it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.dates import SERVICE_CITIES, iso_weekday, parse_ymd, utc_date, utc_hour
from slotwise.functions.rules import PHONE_PATTERN
from slotwise.functions.text import is_blank
from slotwise.operators.sessions import booked_groups, count_steps, held_checks
from slotwise.plans.ordering import running_totals
from slotwise.sources.tables import read_requests, scan_table

HOLDOUT_SHARE = 0.2


def _time_split(df: DataFrame, ts_col: str) -> tuple[DataFrame, DataFrame, object]:
    """Examples before and after the time that leaves the latest fifth out."""
    cut = df.select(F.percentile_approx(ts_col, 1 - HOLDOUT_SHARE, 1000)).first()[0]
    return df.where(F.col(ts_col) < F.lit(cut)), df.where(F.col(ts_col) >= F.lit(cut)), cut


def _classifier(categorical: list[str], numeric: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric,
                                outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _probability() -> F.Column:
    """Probability of the positive class from a classifier's output vector."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col("probability"))[1]


def _auc(scored: DataFrame) -> float | None:
    labels = scored.agg(F.countDistinct("label")).first()[0]
    if labels < 2:
        return None
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)


# Booking conversion.

CHECK_CATEGORICAL = ["slot_label", "weekday", "city_group", "hour_band"]
CHECK_NUMERIC = ["lead_days", "prior_checks", "prior_bookings", "phone_ok", "verified_before"]


def session_checks(events: DataFrame) -> DataFrame:
    """Every successful check with its features and whether its session booked."""
    counted = count_steps(events)
    checks = counted.where((F.col("kind") == "check") & F.coalesce(F.col("ok"), F.lit(False)))
    booked = booked_groups(counted, held_checks(counted)).select("client_id", "g", F.lit(1.0).alias("_b"))
    d = parse_ymd(F.col("date"))
    feats = checks.join(booked, ["client_id", "g"], "left").select(
        "request_id", "client_id", "ts", "g", "date", "slot", "city",
        F.coalesce("_b", F.lit(0.0)).alias("label"),
        F.when(is_blank(F.col("slot")), F.lit("none")).otherwise(F.col("slot")).alias("slot_label"),
        F.coalesce(iso_weekday(d).cast("string"), F.lit("bad")).alias("weekday"),
        F.when(F.col("city").isin(*SERVICE_CITIES), F.col("city")).otherwise(F.lit("other")).alias("city_group"),
        (utc_hour(F.col("ts")) / 6).cast("int").cast("string").alias("hour_band"),
        F.coalesce(F.datediff(d, utc_date(F.col("ts"))), F.lit(-1)).cast("double").alias("lead_days"),
        (F.col("g") - 1).cast("double").alias("prior_checks"),
        F.coalesce(F.col("phone").rlike(PHONE_PATTERN), F.lit(False)).cast("double").alias("phone_ok"),
        (F.col("v") > 0).cast("double").alias("verified_before"))
    prior = running_totals(feats, ["client_id"], ["g"], {"prior_bookings": F.col("label").cast("long")})
    return prior.withColumn("prior_bookings", (F.col("prior_bookings") - F.col("label")).cast("double"))


def booking_conversion_model(events: DataFrame, history: DataFrame):
    """Returns (scores of the open sessions of ``events``, held-out AUC on ``history``)."""
    checks = session_checks(events)
    last = checks.groupBy("client_id").agg(F.max("g").alias("g"))
    open_sessions = checks.join(last, ["client_id", "g"]).where(F.col("label") == 0)
    train, test, _ = _time_split(session_checks(history).persist(), "ts")
    model = _classifier(CHECK_CATEGORICAL, CHECK_NUMERIC).fit(train)
    auc = _auc(model.transform(test))
    scores = model.transform(open_sessions).select(
        "client_id", F.col("request_id").alias("check_request_id"), "ts", "date", "slot", "city",
        _probability().alias("p_booking"))
    return scores, auc


# Cancellation risk.

BOOKING_CATEGORICAL = ["slot_label", "weekday", "city_group"]
BOOKING_NUMERIC = ["has_email", "past_closed", "cancelled_share"]


def booking_features(closed: DataFrame, pending: DataFrame) -> DataFrame:
    """Features of both tables' bookings, with what became of the same phone's earlier ones by then.

    A pending booking without the time it was made counts as made last.
    """
    made = "booked_at" if "booked_at" in pending.columns else "TIMESTAMP '9999-12-31 00:00:00'"
    booked = (closed.selectExpr("*", "booked_at AS at", "false AS open")
              .unionByName(pending.selectExpr("*", f"{made} AS at", "true AS open"), allowMissingColumns=True)
              .withColumn("step", F.lit(0)))
    closings = closed.select("phone", F.col("acted_at").alias("at"), "id", F.lit(1).alias("step"),
                             (F.col("action") == "cancel").cast("int").alias("cancelled"))
    known = running_totals(booked.unionByName(closings, allowMissingColumns=True), ["phone"], ["at", "step", "open", "id"],
                           {"_closed": F.col("step"), "_cancelled": F.col("cancelled")}).where("step = 0")
    return known.select(
        "id", "open", "at", "date", "slot", "city", (F.col("action") == "cancel").cast("double").alias("label"),
        F.when(is_blank(F.col("slot")), F.lit("none")).otherwise(F.col("slot")).alias("slot_label"),
        F.coalesce(iso_weekday(F.col("date")).cast("string"), F.lit("none")).alias("weekday"),
        F.when(F.col("city").isin(*SERVICE_CITIES), F.col("city")).otherwise(F.lit("other")).alias("city_group"),
        (~is_blank(F.col("email"))).cast("double").alias("has_email"),
        F.log1p("_closed").alias("past_closed"),
        ((F.col("_cancelled") + 1) / (F.col("_closed") + 3)).alias("cancelled_share"),
        F.coalesce(F.datediff("date", F.to_date("at")), F.lit(0)).cast("double").alias("lead_days"))


def cancellation_risk_model(history: DataFrame, pending: DataFrame):
    """Returns (risk of each pending booking, held-out AUC on the closed bookings of ``history``).

    How long ahead a booking was made counts where ``pending`` has ``booked_at``.
    """
    examples = booking_features(history.where("action IS NOT NULL"), pending).persist()
    train, test, _ = _time_split(examples.where("NOT open"), "at")
    numeric = BOOKING_NUMERIC + (["lead_days"] if "booked_at" in pending.columns else [])
    model = _classifier(BOOKING_CATEGORICAL, numeric).fit(train)
    scores = model.transform(examples.where("open")).select("id", "date", "slot", "city", _probability().alias("p_cancel"))
    return scores, _auc(model.transform(test))


# Demand forecast.

def daily_checks(events: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("ok"), F.lit(False))
    return (events.where((F.col("kind") == "check") & ok & F.col("city").isin(*SERVICE_CITIES))
            .groupBy("city", utc_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("checks")))


def _dense(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every city and day in [first, last], zero where nothing happened."""
    spark = daily.sparkSession
    grid = _city_days(spark, first, last)
    return grid.join(daily, ["city", "day"], "left").withColumn("checks", F.coalesce("checks", F.lit(0)))


def _city_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per service city and day: a generated calendar, ten rows a day."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return days.select(F.explode(F.array(*[F.lit(c) for c in SERVICE_CITIES])).alias("city"), "day")


def seasonal_forecast(history: DataFrame, start: dt.date, horizon_days: int, weeks: int) -> DataFrame:
    """Mean of the same weekday over the ``weeks`` weeks before ``start``."""
    spark = history.sparkSession
    window_start = start - dt.timedelta(days=7 * weeks)
    profile = (history.where((F.col("day") >= F.lit(window_start)) & (F.col("day") < F.lit(start)))
               .groupBy("city", F.dayofweek("day").alias("dow")).agg(F.avg("checks").alias("expected_checks")))
    ahead = _city_days(spark, start, start + dt.timedelta(days=horizon_days - 1))
    return (ahead.withColumn("dow", F.dayofweek("day"))
            .join(profile, ["city", "dow"], "left")
            .select("city", "day", F.coalesce("expected_checks", F.lit(0.0)).alias("expected_checks")))


def booking_demand_forecast(events: DataFrame, horizon_days: int = 28, weeks: int = 8):
    """Returns (forecast for the days after the last observed day, backtest MAE)."""
    daily = daily_checks(events).persist()
    span = daily.agg(F.min("day"), F.max("day")).first()
    first, last = span[0], span[1]
    history = _dense(daily, first, last)
    forecast = seasonal_forecast(history, last + dt.timedelta(days=1), horizon_days, weeks)
    holdout_start = last - dt.timedelta(days=horizon_days - 1)
    backtest = seasonal_forecast(history, holdout_start, horizon_days, weeks)
    mae = (backtest.join(history, ["city", "day"])
           .agg(F.avg(F.abs(F.col("expected_checks") - F.col("checks")))).first()[0])
    return forecast, mae


# Jobs over a folder of tables.

def booking_conversion_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p_booking of every open session, and the model's held_out_auc."""
    scores, auc = booking_conversion_model(read_requests(spark, tables_dir, "session_events"),
                                           read_requests(spark, tables_dir, "session_history"))
    return scores.withColumn("held_out_auc", F.lit(auc).cast("double"))


def cancellation_risk_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p_cancel of every pending booking that no staff command names yet, and the model's held_out_auc."""
    commanded = (read_requests(spark, tables_dir, "admin_actions").where(F.col("action").isin("approve", "cancel"))
                 .select(F.col("appointment_id").alias("id")))
    pending = scan_table(spark, tables_dir, "appointments").join(commanded, "id", "left_anti")
    scores, auc = cancellation_risk_model(scan_table(spark, tables_dir, "booking_history"), pending)
    return scores.withColumn("held_out_auc", F.lit(auc).cast("double"))


def open_booking_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p_cancel of the open bookings of the booking history, whose lead time is known, and the held_out_auc."""
    history = scan_table(spark, tables_dir, "booking_history")
    scores, auc = cancellation_risk_model(history, history.where("action IS NULL").drop("action", "acted_at"))
    return scores.withColumn("held_out_auc", F.lit(auc).cast("double"))


def booking_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """expected_checks per service city and coming day, and the mean error of the same forecast for the last weeks."""
    forecast, error = booking_demand_forecast(read_requests(spark, tables_dir, "session_history"))
    return forecast.withColumn("backtest_error", F.lit(error).cast("double"))
