import datetime as dt

from pyspark.sql import functions as F

from slotwise.operators import history as h
from slotwise.plans.ordering import SLICE, slices
from tests.conftest import assert_same, rows_of


def test_patient_history_report_matches_sql(spark, sf001, duck):
    assert_same(h.patient_history_report_job(spark, sf001), duck, h.PATIENT_HISTORY_REPORT_SQL)


def test_history_lines_matches_sql(spark, sf001, duck):
    assert_same(h.history_lines_job(spark, sf001), duck, h.HISTORY_LINES_SQL)


def test_no_slice_holds_all_visits_of_a_hot_patient(spark):
    # A third of all visits belong to one made-up patient, another third to nobody.
    visits = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'ANN' WHEN 1 THEN concat('P', id) END AS name", "'1' AS phone", "id",
        "DATE'2030-01-01' AS date", "'slot1' AS slot", "'' AS remarks", "concat('street ', id) AS address")
    sliced = slices(visits, h.PATIENT, ["id"])
    assert sliced.where("name = 'ANN'").groupBy(SLICE).count().agg({"count": "max"}).first()[0] < 900
    for name, first in (("ANN", 0), (None, 2)):
        lines = h.history_lines(visits).where(F.col("name").eqNullSafe(F.lit(name))).orderBy("id").collect()
        assert [r["visit_no"] for r in lines] == list(range(1, 1001))
        assert {(r["visit_count"], r["address"]) for r in lines} == {(1000, f"street {first}")}


def test_search_and_counts_match_sql(spark, sf001, duck):
    assert_same(h.search_visits_job(spark, sf001), duck, h.SEARCH_VISITS_SQL)
    assert_same(h.visit_counts_job(spark, sf001), duck, h.VISIT_COUNTS_SQL)
    assert_same(h.patient_visit_summary_job(spark, sf001), duck, h.PATIENT_VISIT_SUMMARY_SQL)
    assert_same(h.city_monthly_visits_job(spark, sf001), duck, h.CITY_MONTHLY_VISITS_SQL)


def test_patient_history_matches_sql(spark, sf001, duck):
    assert_same(h.patient_history_job(spark, sf001), duck, h.PATIENT_HISTORY_SQL)


def _approved(spark, rows):
    schema = ("id bigint, name string, address string, email string, phone string, "
              "city string, date date, slot string, remarks string")
    return spark.createDataFrame(rows, schema)


def test_grouping_edge_cases(spark):
    d = dt.date(2025, 1, 2)
    # Made-up completed visits for the test.
    rows = [(5, "Ann", "a2", None, "p1", "X", d, "slot1", None),
            (3, "Ann", None, None, "p1", "X", d, "slot2", ""),
            (4, "ANN", "a3", None, "p1", "X", d, "slot1", "r"),
            (6, "Ann", "a4", None, "p2", "X", d, "slot1", "r"),
            (7, None, "n1", None, None, "X", None, None, None),
            (8, None, "n2", None, None, "X", d, "slot1", None),
            (9, "O&#x27;Neil", "z", None, "p9", "X", d, "slot3", None)]
    approved = _approved(spark, rows)
    report = rows_of(h.patient_history_report(approved, "ann"))
    # Three patients match; the first keeps the lower id's (null) address.
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in report] == [
        ("ANN", "p1", "a3", 1, 1), ("Ann", "p1", None, 2, 1),
        ("Ann", "p1", None, 2, 2), ("Ann", "p2", "a4", 1, 1)]
    assert rows_of(h.search_visits(approved, "O'Neil")) == []
    hist = {(r["name"], r["phone"]): r for r in h.patient_history(approved).collect()}
    assert [v["id"] for v in hist[(None, None)]["visits"]] == [7, 8]
    assert hist[("Ann", "p1")]["address"] is None
    lines = h.history_lines(approved)
    assert lines.count() == len(rows)
    counts = h.visit_counts(approved).agg(F.sum("visit_count")).first()[0]
    assert counts == len(rows)


def test_query_case_does_not_change_result(spark, sf001):
    a = h.patient_history_report_job(spark, sf001, q="patient 7")
    b = h.patient_history_report_job(spark, sf001, q="PATIENT 7")
    assert rows_of(a) == rows_of(b)


def test_visit_counts_for_one_name(spark, sf001):
    approved = spark.read.parquet(f"{sf001}/approved_appointments.parquet")
    q = h.most_frequent_name(approved).upper()
    counts = h.visit_counts(approved, q)
    assert counts.agg(F.sum("visit_count")).first()[0] == h.search_visits(approved, q).count()


def test_patient_retention(spark, sf001, duck):
    got = h.patient_retention_monthly_job(spark, sf001)
    assert_same(got, duck, h.PATIENT_RETENTION_MONTHLY_SQL)
    assert got.where("cohort = month AND active_patients <> cohort_patients").count() == 0
