"""Property tests: bulk admission equals serving requests one at a time."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slotwise.operators import availability as av

BASE = dt.datetime(2030, 1, 1, 1, tzinfo=dt.timezone.utc)
DATES = ["2030-02-01", "2030-02-02", "2030-02-03"]
SLOTS = ["slot1", "slot2"]

# Made-up requests: (seconds after BASE, date, slot); ids follow list order.
requests_strategy = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(DATES), st.sampled_from(SLOTS)),
                             min_size=1, max_size=12)
ledger_strategy = st.lists(st.tuples(st.sampled_from(DATES), st.sampled_from(SLOTS)), max_size=4)


def serial_admission(requests, ledger):
    taken = set(ledger)
    out = {}
    for rid, (sec, date, slot) in sorted(enumerate(requests, 1), key=lambda x: (x[1][0], x[0])):
        if (date, slot) in taken:
            out[rid] = "Slot not available"
        else:
            taken.add((date, slot))
            out[rid] = "admitted"
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=requests_strategy, ledger=ledger_strategy)
def test_admission_equals_serial_model(spark, requests, ledger):
    rows = [(rid, BASE + dt.timedelta(seconds=sec), date, slot, "+1234567", "c", "n", "a", "e")
            for rid, (sec, date, slot) in enumerate(requests, 1)]
    df = spark.createDataFrame(rows, "request_id bigint, ts timestamp, date string, slot string, "
                                     "phone string, city string, name string, address string, email string")
    slots = spark.createDataFrame([(dt.date.fromisoformat(d), s) for d, s in ledger], "date date, slot string")
    got = {r["request_id"]: r["outcome"] for r in av.admit_bookings(df.repartition(3), slots).collect()}
    assert got == serial_admission(requests, ledger)


# Made-up approve commands: (seconds after BASE, appointment id or None).
commands_strategy = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(1, 6))),
                             min_size=1, max_size=12)


def serial_approvals(commands, pending, top_approved):
    pending, next_id, out = set(pending), top_approved, {}
    for rid, (sec, target) in sorted(enumerate(commands, 1), key=lambda x: (x[1][0], x[0])):
        if target is not None and target in pending:
            pending.discard(target)
            next_id += 1
            out[rid] = ("approved", next_id)
        else:
            out[rid] = ("Appointment not found", None)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(commands=commands_strategy)
def test_approvals_equal_serial_model(spark, commands):
    from slotwise.operators import changes
    d = dt.date(2030, 1, 1)
    appointments = spark.createDataFrame([(i, f"p{i}", None, None, None, None, d, "slot1") for i in (1, 2, 4, 5)],
                                         "id bigint, name string, address string, email string, phone string, "
                                         "city string, date date, slot string")
    approved = spark.createDataFrame([(40, "z", None, None, None, None, d, "slot1", None)],
                                     "id bigint, name string, address string, email string, phone string, "
                                     "city string, date date, slot string, remarks string")
    actions = spark.createDataFrame(
        [(rid, BASE + dt.timedelta(seconds=sec), "approve", target, None, "ok")
         for rid, (sec, target) in enumerate(commands, 1)],
        "request_id bigint, ts timestamp, action string, appointment_id bigint, call_request_id bigint, "
        "remarks string")
    outcomes, remaining, added = changes.approve_appointments(actions.repartition(3), appointments, approved)
    got = {r["request_id"]: (r["outcome"], r["new_id"]) for r in outcomes.collect()}
    assert got == serial_approvals(commands, {1, 2, 4, 5}, 40)
    assert remaining.count() + added.count() == 4


# Made-up callback posts: (seconds after BASE, name, phone).
posts_strategy = st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["Ann", "", " ", None]),
                                    st.sampled_from(["+1", "+2", "+3", "", None])), min_size=1, max_size=10)


def serial_callbacks(posts, known, top_customer, top_call):
    known, out = dict(known), {}
    for rid, (sec, name, phone) in sorted(enumerate(posts, 1), key=lambda x: (x[1][0], x[0])):
        if name in (None, "") or phone in (None, ""):
            out[rid] = ("Name and phone number are required", None, False, None)
            continue
        created = phone not in known
        if created:
            top_customer += 1
            known[phone] = top_customer
        top_call += 1
        out[rid] = ("queued", known[phone], created, top_call)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=posts_strategy)
def test_callbacks_equal_serial_model(spark, posts):
    from slotwise.operators import changes
    frame = spark.createDataFrame(
        [(rid, BASE + dt.timedelta(seconds=sec), name, phone) for rid, (sec, name, phone) in enumerate(posts, 1)],
        "request_id bigint, ts timestamp, name string, phone string")
    customers = spark.createDataFrame([(9, "x", None, None, "+1", None), (5, "y", None, None, "+1", None)],
                                      "id bigint, name string, address string, email string, phone string, city string")
    calls = spark.createDataFrame([(70, 5, "q")], "id bigint, customer_id bigint, name string")
    outcomes, _, _ = changes.register_callbacks(frame.repartition(3), customers, calls)
    got = {r["request_id"]: (r["outcome"], r["customer_id"], r["new_customer"], r["call_request_id"])
           for r in outcomes.collect()}
    assert got == serial_callbacks(posts, {"+1": 5}, 9, 70)


# Made-up cancel commands: (seconds after BASE, appointment id or None).
@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(commands=commands_strategy)
def test_cancellations_equal_serial_model(spark, commands):
    from slotwise.operators import changes
    d = dt.date(2030, 1, 1)
    booked = {1: "slot1", 2: "slot1", 4: "slot2", 5: None}
    appointments = spark.createDataFrame(
        [(i, f"p{i}", None, None, None, None, d if s else None, s or "slot3") for i, s in booked.items()],
        "id bigint, name string, address string, email string, phone string, city string, date date, slot string")
    ledger = [(d, "slot1"), (d, "slot1"), (d, "slot2"), (d, "slot3")]
    slots = spark.createDataFrame(ledger, "date date, slot string")
    actions = spark.createDataFrame(
        [(rid, BASE + dt.timedelta(seconds=sec), "cancel", target, None, None)
         for rid, (sec, target) in enumerate(commands, 1)],
        "request_id bigint, ts timestamp, action string, appointment_id bigint, call_request_id bigint, "
        "remarks string")
    outcomes, remaining, new_slots = changes.cancel_appointments(actions.repartition(3), appointments, slots)
    pending, freed, want = set(booked), set(), {}
    for rid, (sec, target) in sorted(enumerate(commands, 1), key=lambda x: (x[1][0], x[0])):
        if target is not None and target in pending:
            pending.discard(target)
            want[rid] = "cancelled"
            if booked[target]:
                freed.add(booked[target])
        else:
            want[rid] = "Appointment not found"
    assert {r["request_id"]: r["outcome"] for r in outcomes.collect()} == want
    assert sorted(r["id"] for r in remaining.collect()) == sorted(pending)
    assert sorted(r["slot"] for r in new_slots.collect()) == sorted(s for _, s in ledger if s not in freed)


# Made-up chat posts: (seconds after BASE, name, question).
chat_strategy = st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["Ann", " ", "", None]),
                                   st.sampled_from(["Hi?", "Hi?", "", None])), min_size=1, max_size=10)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(posts=chat_strategy)
def test_chat_saves_equal_serial_model(spark, posts):
    from slotwise.operators import changes
    frame = spark.createDataFrame(
        [(rid, BASE + dt.timedelta(seconds=sec), name, "a@e.io", "+1", q)
         for rid, (sec, name, q) in enumerate(posts, 1)],
        "request_id bigint, ts timestamp, name string, email string, phone string, question string")
    inbox = spark.createDataFrame([(30, "x", "x@e.io", "+9", "Old")],
                                  "id bigint, name string, email string, phone string, question string")
    outcomes, added = changes.save_chat_queries(frame.repartition(3), inbox)
    top, want = 30, {}
    for rid, (sec, name, q) in sorted(enumerate(posts, 1), key=lambda x: (x[1][0], x[0])):
        if name in (None, "") or q in (None, ""):
            want[rid] = ("Missing required fields", None)
        else:
            top += 1
            want[rid] = ("saved", top)
    assert {r["request_id"]: (r["outcome"], r["id"]) for r in outcomes.collect()} == want
    assert added.count() == sum(v[0] == "saved" for v in want.values())
