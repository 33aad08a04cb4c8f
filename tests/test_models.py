"""The models beat simple baselines on what they did not learn from."""

import pytest
from pyspark.sql import functions as F

from slotwise.operators import models
from slotwise.sources.tables import read_requests, scan_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return f"{data_root()}/sf0.1"


def test_conversion_model_scores_open_sessions(spark, sf001):
    rows = models.booking_conversion_model_job(spark, sf001).collect()
    assert rows and all(0.0 <= r["p_booking"] <= 1.0 for r in rows)
    assert len({r["client_id"] for r in rows}) == len(rows)
    assert rows[0]["held_out_auc"] > 0.55


def test_cancellation_model_beats_past_cancellations_alone(spark, tables):
    scores = models.cancellation_risk_model_job(spark, tables)
    commanded = read_requests(spark, tables, "admin_actions").select(F.col("appointment_id").alias("id"))
    assert scores.join(commanded, "id").count() == 0
    assert scores.count() > 0 and scores.where("p_cancel < 0 OR p_cancel > 1").count() == 0
    history = scan_table(spark, tables, "booking_history")
    examples = models.booking_features(history.where("action IS NOT NULL"), history.where("action IS NULL").limit(0))
    _, test, _ = models._time_split(examples, "at")
    alone = models._auc(test.withColumn("rawPrediction", F.col("cancelled_share")))
    auc, with_lead = scores.first()["held_out_auc"], models.open_booking_risk_job(spark, tables).first()["held_out_auc"]
    assert 0.55 < alone < auc - 0.02 and auc + 0.02 < with_lead


def test_past_closings_are_those_known_when_the_booking_was_made(spark):
    """Invented bookings of one phone."""
    day = "CAST('2026-01-%02d 10:00:00' AS TIMESTAMP)"
    rows = [(1, 1, 5, "cancel"), (2, 4, 8, "approve"), (3, 6, 9, "cancel"), (4, 10, None, None)]
    history = spark.range(1).selectExpr("inline(array(" + ", ".join(
        f"struct({i}L id, {day % made} booked_at, 'n' name, 'a' address, 'e' email, '1' phone, 'Dunmere' city, "
        f"DATE'2026-01-20' date, 'slot1' slot, {repr(act) if act else 'CAST(NULL AS STRING)'} action, "
        f"{day % done if done else 'CAST(NULL AS TIMESTAMP)'} acted_at)" for i, made, done, act in rows) + "))")
    got = models.booking_features(history.where("action IS NOT NULL"), history.where("action IS NULL").drop("action", "acted_at"))
    shares = {r["id"]: r["cancelled_share"] for r in got.collect()}
    assert shares == {1: 1 / 3, 2: 1 / 3, 3: 2 / 4, 4: 3 / 6}


def test_demand_forecast_beats_the_mean_of_all_days(spark, tables):
    history = read_requests(spark, tables, "session_history")
    forecast, error = models.booking_demand_forecast(history, 28)
    assert forecast.count() == 10 * 28
    assert forecast.where("expected_checks < 0").count() == 0
    daily = models.daily_checks(history)
    last = daily.agg(F.max("day")).first()[0]
    recent = F.col("day") > F.date_sub(F.lit(last), 28)
    mean = daily.where(~recent).groupBy("city").agg(F.avg("checks").alias("mean"))
    plain = daily.where(recent).join(mean, "city").agg(F.avg(F.abs(F.col("mean") - F.col("checks")))).first()[0]
    assert error < 0.9 * plain
