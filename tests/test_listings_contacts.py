import datetime as dt
import json

from slotwise.operators import contacts as c
from slotwise.operators import listings as ls
from tests.conftest import assert_same, rows_of


def test_listings_match_sql(spark, sf001, duck):
    assert_same(ls.scan_table_job(spark, sf001), duck, ls.SCAN_TABLE_SQL)
    assert_same(ls.dashboard_appointments_job(spark, sf001), duck, ls.DASHBOARD_APPOINTMENTS_SQL)
    assert_same(ls.due_reminders_job(spark, sf001), duck, ls.DUE_REMINDERS_SQL)
    assert_same(ls.approved_listing_job(spark, sf001), duck, ls.APPROVED_LISTING_SQL)
    assert_same(ls.lookup_appointments_job(spark, sf001), duck, ls.LOOKUP_APPOINTMENTS_SQL)


def test_ordered_listings(spark, sf001, duck):
    df = ls.appointments_by_date_job(spark, sf001)
    assert_same(df, duck, ls.APPOINTMENTS_BY_DATE_SQL)
    positions = [r["position"] for r in df.collect()]
    assert positions == list(range(1, len(positions) + 1))
    inbox = ls.chat_inbox_export_job(spark, sf001)
    assert_same(inbox, duck, ls.CHAT_INBOX_EXPORT_SQL)
    ids = [r["id"] for r in inbox.collect()]
    assert ids == sorted(ids, reverse=True)


def test_export_json_round_trip(spark, sf001, duck):
    df = ls.export_json_job(spark, sf001)
    assert_same(df, duck, ls.EXPORT_JSON_SQL)
    table = spark.read.parquet(f"{sf001}/approved_appointments.parquet")
    by_id = {r["id"]: r.asDict() for r in table.collect()}
    for r in df.collect():
        decoded = json.loads(r["line"])
        row = by_id[r["id"]]
        assert list(decoded) == list(row)
        assert decoded["remarks"] == row["remarks"]
        assert decoded["date"] == (row["date"].isoformat() if row["date"] else None)


def test_export_json_of_a_request_log_keeps_microseconds(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/session_events.parquet")
    times = {r["request_id"]: r["ts"] for r in table.select("request_id", "ts").collect()}
    for r in ls.export_json(table).collect():
        decoded = json.loads(r["line"])
        assert dt.datetime.fromisoformat(decoded["ts"]).timestamp() == times[r["request_id"]].timestamp()
    slots = spark.read.parquet(f"{sf0001}/slots.parquet")
    assert ls.export_json(slots).columns == ["line"]


def test_dashboard_day_variants(spark, sf001):
    appointments = spark.read.parquet(f"{sf001}/appointments.parquet")
    total = appointments.count()
    busiest = ls.busiest_date(appointments)
    chosen = ls.dashboard_appointments_job(spark, sf001, busiest.isoformat())
    assert rows_of(chosen) == rows_of(appointments.where(appointments["date"] == busiest))
    assert ls.dashboard_appointments(appointments, None).count() == total
    assert ls.dashboard_appointments(appointments, "").count() == total
    assert ls.dashboard_appointments(appointments, "2025-02-30").count() == 0
    due = ls.due_reminders(appointments, "2026-02-28T23:59:59+00:00")
    assert {r["date"].isoformat() for r in due.collect()} <= {"2026-03-01"}


def test_contacts_match_sql(spark, sf001, duck):
    assert_same(c.call_queue_job(spark, sf001), duck, c.CALL_QUEUE_SQL)
    assert_same(c.orphan_call_requests_job(spark, sf001), duck, c.ORPHAN_CALL_REQUESTS_SQL)
    assert_same(c.resolve_customers_job(spark, sf001), duck, c.RESOLVE_CUSTOMERS_SQL)
    assert_same(c.duplicate_customer_phones_job(spark, sf001), duck, c.DUPLICATE_CUSTOMER_PHONES_SQL)
    assert_same(c.call_requests_by_customer_job(spark, sf001), duck, c.CALL_REQUESTS_BY_CUSTOMER_SQL)
    assert_same(c.frequent_callback_phones_job(spark, sf001), duck, c.FREQUENT_CALLBACK_PHONES_SQL)


def test_identity_groups_match_recursive_sql(spark, sf0001):
    from tests.conftest import duck_for
    con = duck_for(sf0001)
    assert_same(c.customer_identity_groups_job(spark, sf0001), con, c.CUSTOMER_IDENTITY_GROUPS_SQL)


def test_identity_groups_chain(spark):
    # A chain linked alternately by phone and e-mail is one group.
    rows = [(1, "a", None, " X@ex.com", "+1 (0)1", None),
            (2, "b", None, "x@ex.com\t", "22", None),
            (3, "c", None, "y@ex.com", "2-2", None),
            (4, "d", None, "Y@EX.COM", "abc", None),
            (5, "e", None, "", "", None),
            (6, "f", None, None, "101", None)]
    customers = spark.createDataFrame(
        rows, "id bigint, name string, address string, email string, phone string, city string")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in c.customer_identity_groups(customers).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (5, 1), 6: (1, 5)}


def test_queue_and_orphans_cover_every_request(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/call_requests.parquet")
    customers = spark.read.parquet(f"{sf001}/customers.parquet")
    a = c.call_queue(calls, customers).select("id")
    b = c.orphan_call_requests(calls, customers).select("id")
    assert a.count() + b.count() == calls.count()
    assert a.union(b).distinct().count() == calls.count()


def test_repeated_questions_match_sql(spark, sf001, duck, odd):
    from tests.conftest import duck_for
    assert_same(c.repeated_chat_questions_job(spark, sf001), duck, c.REPEATED_CHAT_QUESTIONS_SQL)
    assert_same(c.repeated_chat_questions_job(spark, odd), duck_for(odd), c.REPEATED_CHAT_QUESTIONS_SQL)


def test_repeated_questions_normalise_white_space(spark):
    # Made-up inbox rows for the test.
    rows = [(1, "a", "x@e", "1", " How  are\tyou?\n"), (2, "b", "y@e", "2", "How are you?"),
            (3, "c", "x@e", "3", "how are you?"), (4, "d", "x@e", "4", "How\u00a0are you?")]
    inbox = spark.createDataFrame(rows, "id bigint, name string, email string, phone string, question string")
    got = c.repeated_chat_questions(inbox).collect()
    assert [(r["question"], r["copies"], r["ids"], r["emails"]) for r in got] == [
        ("How are you?", 3, [1, 2, 4], ["x@e", "y@e"])]


def test_inbox_files_keep_newest_first(spark, sf001):
    import glob
    import tempfile
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/inbox"
    ls.chat_inbox_export_job(spark, sf001, out_dir=out)
    ids = []
    for path in sorted(glob.glob(f"{out}/part-*")):
        with open(path, encoding="utf-8") as f:
            ids += [json.loads(line)["id"] for line in f]
    assert ids == sorted(ids, reverse=True)
    assert len(ids) == spark.read.parquet(f"{sf001}/chat_queries.parquet").count()
