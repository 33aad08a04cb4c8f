import datetime as dt
import json
import urllib.parse

from pyspark.sql import functions as F

from slotwise.operators import changes as ch
from slotwise.operators import messages as ms
from slotwise.session import new_run_dir
from tests.conftest import assert_same, rows_of


def test_change_outcomes_match_sql(spark, sf001, duck):
    assert_same(ch.approve_appointments_job(spark, sf001), duck, ch.APPROVE_APPOINTMENTS_SQL)
    assert_same(ch.cancel_appointments_job(spark, sf001), duck, ch.CANCEL_APPOINTMENTS_SQL)
    assert_same(ch.delete_call_requests_job(spark, sf001), duck, ch.DELETE_CALL_REQUESTS_SQL)
    assert_same(ch.admin_action_replay_job(spark, sf001), duck, ch.ADMIN_ACTION_REPLAY_SQL)


def test_intake_outcomes_match_sql(spark, sf001, duck):
    assert_same(ch.register_callbacks_job(spark, sf001), duck, ch.REGISTER_CALLBACKS_SQL)
    assert_same(ch.save_chat_queries_job(spark, sf001), duck, ch.SAVE_CHAT_QUERIES_SQL)
    assert_same(ch.append_with_ids_job(spark, sf001), duck, ch.APPEND_WITH_IDS_SQL)
    assert_same(ch.import_appointments_job(spark, sf001), duck, ch.IMPORT_APPOINTMENTS_SQL)


def test_messages_match_sql(spark, sf001, duck):
    assert_same(ms.booking_notifications_job(spark, sf001), duck, ms.BOOKING_NOTIFICATIONS_SQL)
    assert_same(ms.review_links_job(spark, sf001), duck, ms.REVIEW_LINKS_SQL)
    assert_same(ms.reminder_backfill_job(spark, sf001), duck, ms.REMINDER_BACKFILL_SQL)


def _appointments(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, address string, email string, "
                                       "phone string, city string, date date, slot string")


def test_approval_conserves_rows(spark, sf001):
    actions = spark.read.parquet(f"{sf001}/admin_actions.parquet").dropDuplicates(["request_id"])
    appointments = spark.read.parquet(f"{sf001}/appointments.parquet")
    approved = spark.read.parquet(f"{sf001}/approved_appointments.parquet")
    outcomes, remaining, added = ch.approve_appointments(actions, appointments, approved)
    assert remaining.count() + added.count() == appointments.count()
    new_ids = [r["id"] for r in added.collect()]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > approved.agg(F.max("id")).first()[0]


def test_repeated_approval_and_shared_slot_cancel(spark):
    d = dt.date(2030, 1, 1)
    ts = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up bookings and staff commands for the test.
    appointments = _appointments(spark, [(1, "a", "x", "e", "p", "c", d, "slot1"),
                                         (2, "b", "x", "e", "p", "c", d, "slot1")])
    approved = spark.createDataFrame([(10, "z", None, None, None, None, d, "slot2", None)],
                                     "id bigint, name string, address string, email string, phone string, "
                                     "city string, date date, slot string, remarks string")
    actions = spark.createDataFrame(
        [(1, ts, "approve", 1, None, "first"), (2, ts + dt.timedelta(seconds=1), "approve", 1, None, "again"),
         (3, ts, "approve", None, None, None), (4, ts, "cancel", 2, None, None),
         (5, ts, "cancel", 99, None, None)],
        "request_id bigint, ts timestamp, action string, appointment_id bigint, call_request_id bigint, "
        "remarks string")
    outcomes, remaining, added = ch.approve_appointments(actions, appointments, approved)
    got = {r["request_id"]: (r["outcome"], r["new_id"]) for r in outcomes.collect()}
    assert got == {1: ("approved", 11), 2: ("Appointment not found", None), 3: ("Appointment not found", None)}
    assert [r["remarks"] for r in added.collect()] == ["first"]
    slots = spark.createDataFrame([(d, "slot1"), (d, "slot1"), (d, "slot2")], "date date, slot string")
    outcomes, remaining, new_slots = ch.cancel_appointments(actions, appointments, slots)
    got = {r["request_id"]: r["outcome"] for r in outcomes.collect()}
    assert got == {4: "cancelled", 5: "Appointment not found"}
    assert [r["id"] for r in remaining.collect()] == [1]
    assert rows_of(new_slots) == [(("d", "2030-01-01"), "slot2")]


def test_callbacks_new_phone_reused(spark):
    ts = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up callback posts and customers for the test.
    posts = spark.createDataFrame(
        [(1, ts, "A", "+100"), (2, ts + dt.timedelta(seconds=1), "B", "+100"), (3, ts, "", "+100"),
         (4, ts, "C", "+7")], "request_id bigint, ts timestamp, name string, phone string")
    customers = spark.createDataFrame([(7, "x", None, None, "+7", None), (3, "y", None, None, "+7", None)],
                                      "id bigint, name string, address string, email string, phone string, city string")
    calls = spark.createDataFrame([(50, 3, "q")], "id bigint, customer_id bigint, name string")
    outcomes, new_customers, new_calls = ch.register_callbacks(posts, customers, calls)
    got = {r["request_id"]: (r["outcome"], r["customer_id"], r["new_customer"], r["call_request_id"])
           for r in outcomes.collect()}
    assert got == {1: ("queued", 8, True, 51), 2: ("queued", 8, False, 53),
                   3: ("Name and phone number are required", None, False, None),
                   4: ("queued", 3, False, 52)}
    assert [(r["id"], r["name"]) for r in new_customers.collect()] == [(8, "A")]
    assert sorted(r["name"] for r in new_calls.collect()) == ["A", "B", "C"]


def test_book_appointments_rules(spark):
    ts = dt.datetime(2030, 1, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up booking requests for the test.
    rows = [(1, ts, "2030-02-01", "slot1", "+1234567", "Town", " Ann ", "1/2 A&B", "nope"),
            (2, ts, "2030-02-01", "slot1", "+1234567", "Town", "Bob", "x", "e"),
            (3, ts, "2030-02-02", "slot1", "+1234567", None, "Cy", "x", "e"),
            (4, ts, "2030-02-03", "slot1", "+1234567", "Town", "Ann", "y", "e")]
    requests = spark.createDataFrame(rows, "request_id bigint, ts timestamp, date string, slot string, "
                                           "phone string, city string, name string, address string, email string")
    slots = spark.createDataFrame([(dt.date(2030, 2, 3), "slot1")], "date date, slot string")
    appointments = _appointments(spark, [(100, "z", None, None, None, None, None, None)])
    customers = spark.createDataFrame([(40, "z", None, None, "+1", None)],
                                      "id bigint, name string, address string, email string, phone string, city string")
    outcomes, appts, custs, new_slots, notes = ch.book_appointments(requests, slots, appointments, customers)
    got = {r["request_id"]: r for r in outcomes.collect()}
    assert got[1]["outcome"] == "booked" and got[1]["appointment_id"] == 101
    assert got[1]["name"] == "Ann" and got[1]["address"] == "1&#x2F;2 A&amp;B"
    assert got[2]["outcome"] == "Slot not available" and got[2]["name"] is None
    assert got[3]["outcome"] == "rejected"
    assert got[3]["messages"] == ["Session data is missing, please try again"]
    assert got[4]["outcome"] == "Slot not available"
    assert [r["id"] for r in custs.collect()] == [41]
    note = notes.first()
    assert json.loads(note["message"]) == {"title": "New Appointment Added",
                                           "body": "New appointment with Ann on 2030-02-01 during slot1."}


def test_reminders_rerun_adds_nothing(spark, sf001):
    appointments = spark.read.parquet(f"{sf001}/appointments.parquet")
    outbox = new_run_dir(spark, "test_outbox")
    as_of = ms._default_as_of(appointments)
    first = ms.reminder_outbox(appointments, outbox, as_of)
    n = first.count()
    assert n > 0
    assert ms.reminder_outbox(appointments, outbox, as_of).count() == 0
    assert ms.read_outbox(spark, outbox).count() == n
    assert all("Dear " in r["body"] and "scheduled on " in r["body"] for r in first.collect())


def test_mail_escape_and_links(spark):
    d = dt.date(2030, 1, 2)
    # Made-up stored bookings for the test.
    appointments = _appointments(spark, [(1, "O&#x27;Neil <b>", None, None, None, None, d, "slot\"1'"),
                                         (2, None, None, None, "+9 9", None, d, None)])
    bodies = {r["id"]: r["body"] for r in ms.render_reminders(appointments, "2030-01-01T10:00:00Z").collect()}
    assert "Dear O&amp;#x27;Neil &lt;b&gt;," in bodies[1]
    assert "scheduled on 2030-01-02 during the slot&#34;1&#39; slot." in bodies[1]
    assert "Dear ," in bodies[2]
    msg = "Thank you! How was your visit? Rate us 1-5 & reply ✓ (café)"
    links = {r["id"]: r["link"] for r in ms.review_links(appointments, "https://b/s", msg).collect()}
    assert links[2].startswith("https://b/s?phone=+9 9&text=Thank%20you!%20How")
    assert urllib.parse.unquote(links[1].split("&text=")[1]) == msg


def test_bookings_match_sql(spark, sf001, duck):
    assert_same(ch.book_appointments_job(spark, sf001), duck, ch.BOOK_APPOINTMENTS_SQL)


def test_reminder_rows_match_sql(spark, sf001, duck):
    assert_same(ms.render_reminders_job(spark, sf001), duck, ms.RENDER_REMINDERS_SQL)
    assert_same(ms.reminder_outbox_job(spark, sf001), duck, ms.REMINDER_OUTBOX_SQL)


def test_custom_reminder_template(spark):
    d = dt.date(2030, 1, 2)
    # A made-up booking for the test.
    appointments = _appointments(spark, [(1, "A&B", None, "a@e", None, None, d, "slot1")])
    body = ms.render_reminders(appointments, "2030-01-01T08:00:00Z",
                               template="Hi {name}: {date}/{slot} {unknown}").first()["body"]
    assert body == "Hi A&amp;B: 2030-01-02/slot1 {unknown}"


def test_unreachable_reminders(spark, sf001, duck, odd):
    from tests.conftest import duck_for
    assert_same(ms.unreachable_reminders_job(spark, sf001), duck, ms.UNREACHABLE_REMINDERS_SQL)
    assert_same(ms.unreachable_reminders_job(spark, odd), duck_for(odd), ms.UNREACHABLE_REMINDERS_SQL)
    d = dt.date(2030, 1, 2)
    # Made-up addresses for the test.
    rows = [(1, "a", None, None, None, None, d, "slot1"), (2, "b", None, "  ", None, None, d, "slot1"),
            (3, "c", None, "nope", None, None, d, "slot1"), (4, "d", None, "a@b.co", None, None, d, "slot1"),
            (5, "e", None, "a b@c.de", None, None, d, "slot1"), (6, "f", None, "x@y.z", None, None, None, None)]
    got = {r["id"]: r["reason"] for r in ms.unreachable_reminders(_appointments(spark, rows),
                                                                   "2030-01-01T08:00:00Z").collect()}
    assert got == {1: "missing", 2: "missing", 3: "malformed", 5: "malformed"}


def test_calendar_keys_in_changes(spark):
    # Made-up bookings, commands and per-city ledgers for the test.
    d = dt.date(2030, 1, 1)
    ts = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    appointments = _appointments(spark, [(1, "a", "x", "e", "p", "North", d, "slot1"),
                                         (2, "b", "x", "e", "p", "South", d, "slot1")])
    slots = spark.createDataFrame([("North", d, "slot1"), ("South", d, "slot1")],
                                  "city string, date date, slot string")
    actions = spark.createDataFrame([(1, ts, "cancel", 1, None, None)],
                                    "request_id bigint, ts timestamp, action string, appointment_id bigint, "
                                    "call_request_id bigint, remarks string")
    _, _, new_slots = ch.cancel_appointments(actions, appointments, slots, keys=("city",))
    assert [r["city"] for r in new_slots.collect()] == ["South"]
    rows = [(1, ts + dt.timedelta(hours=1), "2030-02-01", "slot1", "+1234567", "North", "n", "a", "e@x.io"),
            (2, ts + dt.timedelta(hours=1), "2030-02-01", "slot1", "+1234567", "South", "n", "a", "e@x.io")]
    requests = spark.createDataFrame(rows, "request_id bigint, ts timestamp, date string, slot string, "
                                           "phone string, city string, name string, address string, email string")
    outcomes, _, _, added_slots, _ = ch.book_appointments(requests, slots, appointments, appointments,
                                                          keys=("city",))
    assert {r["request_id"]: r["outcome"] for r in outcomes.collect()} == {1: "booked", 2: "booked"}
    assert sorted(r["city"] for r in added_slots.collect()) == ["North", "South"]


def test_new_ids_do_not_depend_on_partitioning(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/form_posts.parquet").distinct().where("form = 'chat'")
    inbox = spark.read.parquet(f"{sf001}/chat_queries.parquet")
    cols = ["request_id", "ts", "name", "email", "phone", "question"]
    a = rows_of(ch.append_with_ids(posts.select(*cols), inbox).select("request_id", "id"))
    b = rows_of(ch.append_with_ids(posts.select(*cols).repartition(7).sortWithinPartitions("name"), inbox)
                .select("request_id", "id"))
    assert a == b
    ids = sorted(r[1] for r in a)
    assert ids == list(range(ids[0], ids[0] + len(ids)))
