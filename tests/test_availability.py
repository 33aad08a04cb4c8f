import datetime as dt

from slotwise.operators import availability as av
from slotwise.sources.tables import read_requests, scan_table
from tests.conftest import assert_same, rows_of


def test_availability_matches_sql(spark, sf001, duck):
    assert_same(av.slot_check_job(spark, sf001), duck, av.SLOT_CHECK_SQL)
    assert_same(av.check_availability_job(spark, sf001), duck, av.CHECK_AVAILABILITY_SQL)
    assert_same(av.admit_bookings_job(spark, sf001), duck, av.ADMIT_BOOKINGS_SQL)
    assert_same(av.contested_slots_job(spark, sf001), duck, av.CONTESTED_SLOTS_SQL)


def test_calendar_reports_match_sql(spark, sf001, duck):
    assert_same(av.free_slots_job(spark, sf001), duck, av.FREE_SLOTS_SQL)
    assert_same(av.slot_occupancy_daily_job(spark, sf001), duck, av.SLOT_OCCUPANCY_DAILY_SQL)
    assert_same(av.next_free_slot_job(spark, sf001), duck, av.NEXT_FREE_SLOT_SQL)


def test_ledger_reports_match_sql(spark, sf001, duck):
    assert_same(av.double_booked_slots_job(spark, sf001), duck, av.DOUBLE_BOOKED_SLOTS_SQL)
    assert_same(av.ledger_reconciliation_job(spark, sf001), duck, av.LEDGER_RECONCILIATION_SQL)
    assert_same(av.slot_popularity_job(spark, sf001), duck, av.SLOT_POPULARITY_SQL)


def test_free_slot_ranges(spark):
    slots = spark.createDataFrame([(dt.date(2024, 1, 1), "slot1"), (dt.date(2024, 1, 1), "slot1"),
                                   (dt.date(2024, 1, 7), "slot9")], "date date, slot string")
    week = rows_of(av.free_slots(slots, "2024-01-01", "2024-01-07"))
    assert len(week) == 6 * 3 + 6 - 1
    assert av.free_slots(slots, "2024-01-07", "2024-01-01").count() == 0


def test_admission_ties_and_partitioning(spark):
    ts = dt.datetime(2030, 1, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up booking requests for the test.
    rows = [(2, ts, "2030-02-01", "slot1", "+1234567", "c", "n", "a", "e"),
            (1, ts, "2030-02-01", "slot1", "+1234567", "c", "n", "a", "e"),
            (3, ts, "2030-02-02", "slot1", "+1234567", "c", "n", "a", "e")]
    requests = spark.createDataFrame(rows, "request_id bigint, ts timestamp, date string, slot string, "
                                           "phone string, city string, name string, address string, email string")
    slots = spark.createDataFrame([(dt.date(2030, 2, 2), "slot1")], "date date, slot string")
    got = {r["request_id"]: r["outcome"] for r in av.admit_bookings(requests, slots).collect()}
    assert got == {1: "admitted", 2: "Slot not available", 3: "Slot not available"}
    again = {r["request_id"]: r["outcome"] for r in av.admit_bookings(requests.repartition(3), slots).collect()}
    assert again == got


def test_split_availability_partitions_requests(spark, sf001):
    from slotwise.sources.tables import read_requests, scan_table
    requests, slots = read_requests(spark, sf001, "booking_requests"), scan_table(spark, sf001, "slots")
    free, taken = av.split_availability(requests, slots)
    total = av.check_availability(requests, slots).count()
    assert free.count() + taken.count() == total
    assert free.join(taken, "request_id").count() == 0


def test_calendars_per_city(spark):
    # Made-up requests and per-city ledgers for the test.
    ts = dt.datetime(2030, 1, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, ts, "2030-02-01", "slot1", "+1234567", "North", "n", "a", "e"),
            (2, ts, "2030-02-01", "slot1", "+1234567", "South", "n", "a", "e"),
            (3, ts, "2030-02-01", "slot1", "+1234567", "South", "n", "a", "e"),
            (4, ts, "2030-02-02", "slot2", "+1234567", "North", "n", "a", "e")]
    requests = spark.createDataFrame(rows, "request_id bigint, ts timestamp, date string, slot string, "
                                           "phone string, city string, name string, address string, email string")
    slots = spark.createDataFrame([("North", dt.date(2030, 2, 2), "slot2"), ("South", dt.date(2030, 2, 2), "slot1")],
                                  "city string, date date, slot string")
    got = {r["request_id"]: r["outcome"] for r in av.admit_bookings(requests, slots, keys=("city",)).collect()}
    assert got == {1: "admitted", 2: "admitted", 3: "Slot not available", 4: "Slot not available"}
    one_calendar = {r["request_id"]: r["outcome"]
                    for r in av.admit_bookings(requests, slots.drop("city")).collect()}
    assert one_calendar == {1: "admitted", 2: "Slot not available", 3: "Slot not available",
                            4: "Slot not available"}
    cities = spark.createDataFrame([("North",), ("South",)], "city string")
    free = av.free_slots(slots, "2030-02-02", "2030-02-02", calendars=cities).collect()
    assert sorted((r["city"], r["slot"]) for r in free) == [
        ("North", "slot1"), ("North", "slot3"), ("South", "slot2"), ("South", "slot3")]


def test_duplicate_pending_bookings_match_sql(spark, sf001, duck):
    from tests.conftest import assert_same
    assert_same(av.duplicate_pending_bookings_job(spark, sf001), duck, av.DUPLICATE_PENDING_BOOKINGS_SQL)


def test_slot_waitlist(spark, sf001, duck):
    assert_same(av.slot_waitlist_job(spark, sf001), duck, av.SLOT_WAITLIST_SQL)
    requests, slots = read_requests(spark, sf001, "booking_requests"), scan_table(spark, sf001, "slots")
    short = {r["request_id"]: r["alternatives"] for r in av.slot_waitlist(requests, slots, 30).collect()}
    longer = {r["request_id"]: r["alternatives"] for r in av.slot_waitlist(requests, slots, 90).collect()}
    assert short.keys() == longer.keys()
    assert all(longer[i][:len(found)] == found for i, found in short.items())
