import datetime as dt

from slotwise.operators import validation as v
from tests.conftest import assert_same


def _requests(spark, rows):
    schema = ("request_id bigint, ts timestamp, date string, slot string, phone string, "
              "city string, name string, address string, email string")
    return spark.createDataFrame(rows, schema)


def test_messages_match_sql(spark, sf001, duck):
    assert_same(v.rejection_report_job(spark, sf001), duck, v.REJECTION_REPORT_SQL)
    assert_same(v.validation_error_counts_job(spark, sf001), duck, v.VALIDATION_ERROR_COUNTS_SQL)
    assert_same(v.classify_otp_attempts_job(spark, sf001), duck, v.CLASSIFY_OTP_ATTEMPTS_SQL)
    assert_same(v.otp_outcome_daily_job(spark, sf001), duck, v.OTP_OUTCOME_DAILY_SQL)
    assert_same(v.require_fields_job(spark, sf001), duck, v.REQUIRE_FIELDS_SQL)
    assert_same(v.flag_off_menu_job(spark, sf001), duck, v.FLAG_OFF_MENU_SQL)


def test_slot_rules_edge_cases(spark):
    utc = dt.timezone.utc
    day = dt.datetime(2025, 3, 10, 2, 59, 59, tzinfo=utc)
    late = dt.datetime(2025, 3, 10, 3, 0, 0, tzinfo=utc)
    # Made-up slot requests for the test.
    rows = [(1, day, "2025-03-10", "slot1", "+4470000000", "c", "n", "a", "e"),
            (2, late, "2025-03-10", "slot1", "+4470000000", "c", "n", "a", "e"),
            (3, day, "2025-03-09", "", "x", "c", "n", "a", "e"),
            (4, day, "2025-02-30", " ", "12345678\n", "c", "n", "a", "e"),
            (5, day, "01/02/2020", None, None, "c", "n", "a", "e"),
            (6, day, None, "slot1", "1234567", "c", "n", "a", "e"),
            (7, day, "2025-03-10T00:00:00", "slot1", "+123456789012345", "c", "n", "a", "e")]
    got = {r["request_id"]: [e["msg"] for e in r["errors"]]
           for r in v.validate_slot_requests(_requests(spark, rows)).collect()}
    assert got[1] == []
    assert got[2] == ["Cannot register for today after 11 AM"]
    assert got[3] == ["Date cannot be in the past", "Slot is required", "Invalid phone number"]
    assert got[4] == ["Invalid date format", "Invalid phone number"]
    assert got[5] == ["Invalid date format", "Slot is required", "Invalid phone number"]
    assert got[6] == ["Invalid date format"]
    assert got[7] == ["Invalid date format"]


def test_cleaning_edge_cases(spark):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up booking details for the test.
    rows = [(1, ts, None, None, None, None, "\t ", " 1/2 A&B <Block> \"C\" ", "nope"),
            (2, ts, None, None, None, None, " O'Neil `x` \\﻿", "", None)]
    got = {r["request_id"]: r for r in v.clean_booking_details(_requests(spark, rows)).collect()}
    assert got[1]["name"] == ""
    assert got[1]["address"] == "1&#x2F;2 A&amp;B &lt;Block&gt; &quot;C&quot;"
    assert got[1]["email"] == "nope"
    assert got[1]["errors"] == ["Name is required"]
    assert got[2]["name"] == "O&#x27;Neil &#96;x&#96; &#x5C;"
    assert got[2]["errors"] == ["Address is required", "Email is required"]
    plain = {r["request_id"]: r for r in v.clean_booking_details(_requests(spark, rows), escape=False).collect()}
    assert plain[1]["address"] == "1/2 A&B <Block> \"C\""


def test_otp_and_fields_edge_cases(spark):
    # Made-up code checks and form posts for the test.
    attempts = spark.createDataFrame(
        [(1, 3, False, "approved"), (2, 5, False, "approved"), (3, 5, True, None),
         (4, 6, True, "Approved"), (5, 4, True, "approved"), (6, None, True, "approved")],
        "request_id bigint, otp_length int, otp_requested boolean, provider_status string")
    got = {r["request_id"]: (r["outcome"], r["rule"]) for r in v.classify_otp_attempts(attempts).collect()}
    assert got == {1: ("Invalid OTP", "length"), 2: ("OTP not requested", "requested"),
                   3: ("Failed to verify OTP", "provider"), 4: ("Invalid OTP", "status"),
                   5: ("verified", "ok"), 6: ("Invalid OTP", "length")}
    posts = spark.createDataFrame(
        [(1, "chat", " ", "e", "p", "q"), (2, "chat", "n", "e", "p", ""),
         (3, "callback", "0", None, "p", None), (4, "callback", None, "e", "p", None)],
        "request_id bigint, form string, name string, email string, phone string, question string")
    got = {r["request_id"]: (r["valid"], r["message"]) for r in v.require_fields(posts).collect()}
    assert got == {1: (True, None), 2: (False, "Missing required fields"),
                   3: (True, None), 4: (False, "Name and phone number are required")}


def test_structured_results_match_sql(spark, sf001, duck):
    assert_same(v.validate_slot_requests_job(spark, sf001), duck, v.VALIDATE_SLOT_REQUESTS_SQL)
    assert_same(v.clean_booking_details_job(spark, sf001), duck, v.CLEAN_BOOKING_DETAILS_SQL)
