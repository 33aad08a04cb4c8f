"""Bulk changes: approvals, cancellations, call deletions, callbacks, chat
posts, imports and bookings.

A batch of commands gives the same result as applying them one at a time
in arrival order (ts, request_id):

* "the first command for an id wins" is a min aggregate over (ts,
  request_id) per id, combined map-side, joined back on the unique
  request_id;
* new ids continue above the table's largest id and rise with arrival,
  numbered by the skew-safe ``with_positions`` plan;
* every new table is computed from one snapshot of the inputs and all of
  them are published together; a job whose snapshot is outdated by then
  starts again from the newer tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import rules
from slotwise.functions.dates import parse_ymd
from slotwise.functions.text import is_blank
from slotwise.operators.availability import ADMITTED, admit
from slotwise.operators.contacts import first_customer_by_phone
from slotwise.operators.messages import booking_notifications
from slotwise.plans.ids import ARRIVAL, high_water_mark
from slotwise.plans.ordering import earliest_per_key, join_per_key, with_positions
from slotwise.sources.sinks import read_output
from slotwise.sources.stored import StoredTables, publish_change
from slotwise.sources.tables import read_requests

APPOINTMENT_FIELDS = ["name", "address", "email", "phone", "city", "date", "slot"]


def first_success(commands: DataFrame, present: DataFrame, target: str) -> DataFrame:
    """Add ``ok``: the earliest command naming each present ``target`` id.

    ``present`` is a one-column table of ids that exist in the snapshot.
    """
    ids = present.select(F.col(present.columns[0]).alias(target)).withColumn("_present", F.lit(True))
    flagged = commands.join(ids, target, "left")
    winners = earliest_per_key(flagged.where(F.col("_present")), [target], ARRIVAL,
                               out="request_id").withColumn("ok", F.lit(True))
    return (flagged.join(winners.select("request_id", "ok"), "request_id", "left")
            .withColumn("ok", F.coalesce(F.col("ok"), F.lit(False))).drop("_present"))


def approve_appointments(actions: DataFrame, appointments: DataFrame, approved: DataFrame,
                         id_base: int | None = None):
    """Returns (outcomes, new appointments, rows added to approved_appointments)."""
    commands = actions.where(F.col("action") == "approve").select(
        "request_id", "ts", "appointment_id", "remarks")
    flagged = first_success(commands, appointments.select("id"), "appointment_id")
    moved = with_positions(flagged.where("ok"), ARRIVAL, out="new_id",
                           start=(high_water_mark(approved) if id_base is None else id_base) + 1)
    outcomes = flagged.join(moved.select("request_id", "new_id"), "request_id", "left").select(
        "request_id", "appointment_id",
        F.when(F.col("ok"), F.lit("approved")).otherwise(F.lit(rules.MSG_NOT_FOUND)).alias("outcome"),
        "new_id")
    rows = appointments.withColumnRenamed("id", "appointment_id")
    added = moved.join(rows, "appointment_id").select(
        F.col("new_id").alias("id"), *APPOINTMENT_FIELDS, "remarks")
    remaining = appointments.join(moved.select(F.col("appointment_id").alias("id")), "id", "left_anti")
    return outcomes, remaining, added


def cancel_appointments(actions: DataFrame, appointments: DataFrame, slots: DataFrame,
                        keys: tuple[str, ...] = ()):
    """Returns (outcomes, new appointments, new slots).

    ``keys`` name extra calendar columns shared by bookings and ledger; a
    cancellation then frees the pair in its own calendar only.
    """
    commands = actions.where(F.col("action") == "cancel").select("request_id", "ts", "appointment_id")
    flagged = first_success(commands, appointments.select("id"), "appointment_id")
    rows = appointments.select(F.col("id").alias("appointment_id"), *keys, "date", "slot")
    done = flagged.where("ok").join(rows, "appointment_id")
    outcomes = flagged.join(done.select("request_id", "date", "slot"), "request_id", "left").select(
        "request_id", "appointment_id",
        F.when(F.col("ok"), F.lit("cancelled")).otherwise(F.lit(rules.MSG_NOT_FOUND)).alias("outcome"),
        "date", "slot")
    freed = done.select(*keys, "date", "slot").where(F.col("date").isNotNull()).distinct()
    remaining = appointments.join(done.select(F.col("appointment_id").alias("id")), "id", "left_anti")
    new_slots = slots.join(freed, [*keys, "date", "slot"], "left_anti")
    return outcomes, remaining, new_slots


def delete_call_requests(actions: DataFrame, call_requests: DataFrame) -> DataFrame:
    """The callback queue without the ids named by delete commands."""
    ids = (actions.where((F.col("action") == "delete_call") & F.col("call_request_id").isNotNull())
           .select(F.col("call_request_id").alias("id")).distinct())
    return call_requests.join(ids, "id", "left_anti").select("id", "customer_id", "name")


def admin_action_replay(actions: DataFrame, appointments: DataFrame, approved: DataFrame,
                        slots: DataFrame, call_requests: DataFrame, id_base: int | None = None):
    """Mixed staff commands in arrival order against one snapshot.

    Returns (outcomes, new appointments, rows added to approved, new slots,
    new call_requests).
    """
    booking_cmds = actions.where(F.col("action").isin("approve", "cancel")).select(
        "request_id", "ts", "action", "appointment_id", "remarks")
    flagged = first_success(booking_cmds, appointments.select("id"), "appointment_id")
    call_cmds = actions.where(F.col("action") == "delete_call").select(
        "request_id", "ts", "action", "call_request_id")
    calls = first_success(call_cmds, call_requests.select("id"), "call_request_id")
    booking_out = flagged.select(
        "request_id", "action", F.col("appointment_id").alias("target_id"),
        F.when(~F.col("ok"), F.lit(rules.MSG_NOT_FOUND))
        .when(F.col("action") == "approve", F.lit("approved")).otherwise(F.lit("cancelled")).alias("outcome"))
    call_out = calls.select(
        "request_id", "action", F.col("call_request_id").alias("target_id"),
        F.when(F.col("ok"), F.lit("deleted")).otherwise(F.lit("ignored")).alias("outcome"))
    outcomes = booking_out.unionByName(call_out)

    rows = appointments.withColumnRenamed("id", "appointment_id")
    approved_ok = with_positions(flagged.where(F.col("ok") & (F.col("action") == "approve")), ARRIVAL,
                                 out="new_id", start=(high_water_mark(approved) if id_base is None else id_base) + 1)
    added = approved_ok.join(rows, "appointment_id").select(
        F.col("new_id").alias("id"), *APPOINTMENT_FIELDS, "remarks")
    cancelled = flagged.where(F.col("ok") & (F.col("action") == "cancel")).join(rows, "appointment_id")
    freed = cancelled.select("date", "slot").where(F.col("date").isNotNull()).distinct()
    gone = flagged.where("ok").select(F.col("appointment_id").alias("id"))
    remaining = appointments.join(gone, "id", "left_anti")
    new_slots = slots.join(freed, ["date", "slot"], "left_anti")
    deleted = calls.where("ok").select(F.col("call_request_id").alias("id"))
    new_calls = call_requests.join(deleted, "id", "left_anti")
    return outcomes, remaining, added, new_slots, new_calls


def register_callbacks(posts: DataFrame, customers: DataFrame, call_requests: DataFrame | None,
                       call_id_base: int | None = None, customer_id_base: int | None = None):
    """Returns (outcomes, customers added, call requests added).

    The id bases (largest ids so far) spare scans of the two tables when the
    caller already knows them.
    """
    requests = posts.select("request_id", "ts", "name", "phone")
    rejected = is_blank(F.col("name")) | is_blank(F.col("phone"))
    asked = requests.where(~rejected).select("phone").distinct()
    known = first_customer_by_phone(customers.join(asked, "phone", "left_semi"))
    accepted = join_per_key(requests.where(~rejected), known, ["phone"], ARRIVAL)
    customer_base = customer_id_base if customer_id_base is not None else high_water_mark(customers)
    creators = with_positions(
        earliest_per_key(accepted.where(F.col("customer_id").isNull()), ["phone"], ARRIVAL,
                         out="request_id").join(requests.select("request_id", "ts", "name"), "request_id"),
        ARRIVAL, out="new_customer_id", start=customer_base + 1)
    by_phone = creators.select("phone", "new_customer_id", F.col("request_id").alias("_creator"))
    resolved = (join_per_key(accepted, by_phone, ["phone"], ARRIVAL)
                .select("request_id", "ts", "name",
                        F.coalesce("customer_id", "new_customer_id").alias("customer_id"),
                        F.coalesce(F.col("request_id") == F.col("_creator"), F.lit(False)).alias("new_customer")))
    call_base = call_id_base if call_id_base is not None else high_water_mark(call_requests)
    queued = with_positions(resolved, ARRIVAL, out="call_request_id", start=call_base + 1)
    outcomes = requests.join(queued.select("request_id", "customer_id", "new_customer", "call_request_id"),
                             "request_id", "left").select(
        "request_id",
        F.when(rejected, F.lit(rules.MSG_CALLBACK_MISSING)).otherwise(F.lit("queued")).alias("outcome"),
        "customer_id", F.coalesce("new_customer", F.lit(False)).alias("new_customer"),
        "call_request_id")
    new_customers = creators.select(
        F.col("new_customer_id").alias("id"), "name", F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("string").alias("email"), "phone", F.lit(None).cast("string").alias("city"))
    new_calls = queued.select(F.col("call_request_id").alias("id"), "customer_id", "name")
    return outcomes, new_customers, new_calls


CHAT_FIELDS = ["name", "email", "phone", "question"]


def append_with_ids(rows: DataFrame, table: DataFrame | None, order=ARRIVAL,
                    id_base: int | None = None) -> DataFrame:
    """Rows with consecutive ids above ``table``'s largest (or ``id_base``), in ``order``.

    A bag union: rows equal in content are appended again.
    """
    base = id_base if id_base is not None else high_water_mark(table)
    return with_positions(rows, order, out="id", start=base + 1)


def save_chat_queries(posts: DataFrame, chat_queries: DataFrame | None, id_base: int | None = None):
    """Returns (outcomes, chat rows added)."""
    missing = F.lit(False)
    for c in CHAT_FIELDS:
        missing = missing | is_blank(F.col(c))
    saved = append_with_ids(posts.where(~missing).select("request_id", "ts", *CHAT_FIELDS), chat_queries,
                            id_base=id_base)
    outcomes = posts.join(saved.select("request_id", "id"), "request_id", "left").select(
        "request_id",
        F.when(missing, F.lit(rules.MSG_CHAT_MISSING)).otherwise(F.lit("saved")).alias("outcome"), "id")
    return outcomes, saved.select("id", *CHAT_FIELDS)


def import_appointments(requests: DataFrame, appointments: DataFrame, id_base: int | None = None):
    """Returns (request_id, new_id, event) and the appointments rows added."""
    imported = append_with_ids(requests, appointments, id_base=id_base)
    event = F.to_json(F.struct(*[F.col(c) for c in ["name", "date", "slot", "phone", "email", "city"]]),
                      {"ignoreNullFields": "false"})
    events = imported.select("request_id", F.col("id").alias("new_id"), event.alias("event"))
    rows = imported.select("id", "name", "address", "email", "phone", "city",
                           parse_ymd(F.col("date")).alias("date"), "slot")
    return events, rows


def booking_messages(requests: DataFrame) -> DataFrame:
    """(request_id, ts, date, slot, messages) for complete booking requests."""
    slot_msgs = rules.messages_of(rules.slot_check_errors(
        F.col("date"), F.col("slot"), F.col("phone"), F.col("ts")))
    msgs = F.concat(slot_msgs, rules.detail_errors(F.col("name"), F.col("address"), F.col("email")),
                    rules.session_errors(F.col("date"), F.col("slot"), F.col("phone"), F.col("city")))
    return requests.select("*", msgs.alias("messages"))


def book_appointments(requests: DataFrame, slots: DataFrame, appointments: DataFrame | None,
                      customers: DataFrame | None, appointment_id_base: int | None = None,
                      customer_id_base: int | None = None, keys: tuple[str, ...] = ()):
    """Returns (outcomes, appointments added, customers added, slots added, notifications).

    The id bases (largest ids so far) spare scans of the two tables when
    the caller already knows them.  ``keys`` name request columns that
    select a calendar (the ledger carries them too); by default one
    calendar serves every city.
    """
    checked = booking_messages(requests)
    valid = checked.where(F.size("messages") == 0).select(
        "request_id", "ts", *[F.col(k).alias(f"_cal_{k}") for k in keys],
        parse_ymd(F.col("date")).alias("date"), "slot")
    ledger = slots.select(*[F.col(k).alias(f"_cal_{k}") for k in keys], "date", "slot")
    admitted = admit(valid, ledger, tuple(f"_cal_{k}" for k in keys))
    appt_base = appointment_id_base if appointment_id_base is not None else high_water_mark(appointments)
    cust_base = customer_id_base if customer_id_base is not None else high_water_mark(customers)
    booked = with_positions(admitted.where(F.col("outcome") == ADMITTED), ARRIVAL,
                            out="appointment_id", start=appt_base + 1)
    detail = checked.select("request_id", "phone", "city",
                            *[rules.cleaned(F.col(c)).alias(c) for c in ["name", "address", "email"]])
    booked = booked.join(detail, "request_id").withColumn(
        "customer_id", F.col("appointment_id") - F.lit(appt_base) + F.lit(cust_base))
    outcome = (F.when(F.size("messages") > 0, F.lit("rejected"))
               .when(F.col("appointment_id").isNull(), F.lit(rules.MSG_SLOT_TAKEN))
               .otherwise(F.lit("booked")))
    outcomes = checked.select("request_id", "messages").join(
        booked.select("request_id", "appointment_id", "name", "address", "email"), "request_id", "left"
    ).select("request_id", outcome.alias("outcome"), "messages", "appointment_id", "name", "address", "email")
    new_appointments = booked.select(F.col("appointment_id").alias("id"), "name", "address", "email",
                                     "phone", "city", "date", "slot")
    new_customers = booked.select(F.col("customer_id").alias("id"), "name", "address", "email",
                                  "phone", "city")
    new_slots = booked.select(*[F.col(f"_cal_{k}").alias(k) for k in keys], "date", "slot")
    return outcomes, new_appointments, new_customers, new_slots, booking_notifications(new_appointments)


# Jobs over a folder of tables: compute, publish together, return outcomes.
# ``published`` names a folder of earlier runs to go on from.

def _actions(spark, tables_dir):
    return read_requests(spark, tables_dir, "admin_actions")


def _done(outcome: str, key: str = "appointment_id"):
    """The keys that commands with this outcome touched, taken from the written outcomes."""
    return lambda written: written["outcomes"].where(F.col("outcome") == outcome).select(key)


def _approve(actions: DataFrame):
    def change(stored: StoredTables) -> dict:
        outcomes, remaining, added = approve_appointments(
            actions, stored.table("appointments"), stored.table("approved_appointments"),
            stored.last_id("approved_appointments"))
        return {"replaced": {"appointments": remaining}, "added": {"approved_appointments": added},
                "outputs": {"outcomes": outcomes}, "touched": {"appointments": _done("approved")}}
    return change


def _cancel(actions: DataFrame):
    def change(stored: StoredTables) -> dict:
        outcomes, remaining, new_slots = cancel_appointments(
            actions, stored.table("appointments"), stored.table("slots"))
        return {"replaced": {"appointments": remaining, "slots": new_slots}, "outputs": {"outcomes": outcomes},
                "touched": {"appointments": _done("cancelled"), "slots": _done("cancelled", "date")}}
    return change


def approve_appointments_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    paths = publish_change(StoredTables(spark, tables_dir, published), _approve(_actions(spark, tables_dir)))
    return read_output(spark, paths, "outcomes")


def cancel_appointments_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    paths = publish_change(StoredTables(spark, tables_dir, published), _cancel(_actions(spark, tables_dir)))
    return read_output(spark, paths, "outcomes")


def overlapping_staff_jobs_job(spark: SparkSession, tables_dir: str, published: str | None = None,
                               day: str | None = None) -> DataFrame:
    """Approvals and cancellations by two jobs that start from the same tables: request_id, action, appointment_id, outcome.

    The approvals are published while the other job is at work, so the
    cancellations start again from the tables without the approved bookings.
    ``day``, a UTC date, restricts both to its commands.
    """
    actions = _actions(spark, tables_dir)
    if day:
        actions = actions.where(F.to_date("ts") == F.lit(day).cast("date"))
    approving = StoredTables(spark, tables_dir, published)
    cancelling = approving.newest()
    results = [read_output(spark, publish_change(stored, change(actions)), "outcomes")
               .select("request_id", F.lit(action).alias("action"), "appointment_id", "outcome")
               for stored, change, action in ((approving, _approve, "approve"), (cancelling, _cancel, "cancel"))]
    return results[0].unionByName(results[1])


def delete_call_requests_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """The callback queue after all deletions."""
    stored, actions = StoredTables(spark, tables_dir, published), _actions(spark, tables_dir)
    named = actions.where("action = 'delete_call'").select("call_request_id")
    publish_change(stored, lambda stored: {
        "replaced": {"call_requests": delete_call_requests(actions, stored.table("call_requests"))},
        "touched": {"call_requests": lambda written: named}})
    return stored.newest().table("call_requests")


def admin_action_replay_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    actions = _actions(spark, tables_dir)

    def change(stored: StoredTables) -> dict:
        pending = stored.table("appointments")
        outcomes, remaining, added, new_slots, new_calls = admin_action_replay(
            actions, pending, stored.table("approved_appointments"), stored.table("slots"),
            stored.table("call_requests"), stored.last_id("approved_appointments"))

        def done(*names: str):
            return lambda written: written["outcomes"].where(F.col("outcome").isin(*names)).select("target_id")

        def freed(written: dict[str, DataFrame]) -> DataFrame:
            return pending.join(done("cancelled")(written), F.col("id") == F.col("target_id")).select("date")

        return {"replaced": {"appointments": remaining, "slots": new_slots, "call_requests": new_calls},
                "added": {"approved_appointments": added}, "outputs": {"outcomes": outcomes},
                "touched": {"appointments": done("approved", "cancelled"), "slots": freed, "call_requests": done("deleted")}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "outcomes")


def _posts(spark, tables_dir, form):
    return read_requests(spark, tables_dir, "form_posts").where(F.col("form") == form)


def register_callbacks_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    def change(stored: StoredTables) -> dict:
        outcomes, new_customers, new_calls = register_callbacks(
            _posts(spark, tables_dir, "callback"), stored.table("customers"),
            stored.table("call_requests"), stored.last_id("call_requests"), stored.last_id("customers"))
        return {"added": {"customers": new_customers, "call_requests": new_calls}, "outputs": {"outcomes": outcomes}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "outcomes")


def save_chat_queries_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    def change(stored: StoredTables) -> dict:
        outcomes, added = save_chat_queries(_posts(spark, tables_dir, "chat"), stored.table("chat_queries"),
                                            stored.last_id("chat_queries"))
        return {"added": {"chat_queries": added}, "outputs": {"outcomes": outcomes}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "outcomes")


def append_with_ids_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Append every chat post, unchecked, to the inbox with fresh ids."""
    def change(stored: StoredTables) -> dict:
        rows = append_with_ids(_posts(spark, tables_dir, "chat").select("request_id", "ts", *CHAT_FIELDS),
                               stored.table("chat_queries"), id_base=stored.last_id("chat_queries"))
        return {"added": {"chat_queries": rows.select("id", *CHAT_FIELDS)},
                "outputs": {"appended": rows.select("request_id", "id", *CHAT_FIELDS)}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "appended")


def import_appointments_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    def change(stored: StoredTables) -> dict:
        events, rows = import_appointments(read_requests(spark, tables_dir, "booking_requests"),
                                           stored.table("appointments"), stored.last_id("appointments"))
        return {"added": {"appointments": rows}, "outputs": {"events": events}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "events")


def book_appointments_job(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    def change(stored: StoredTables) -> dict:
        outcomes, appts, custs, new_slots, notes = book_appointments(
            read_requests(spark, tables_dir, "booking_requests"), stored.table("slots"),
            stored.table("appointments"), stored.table("customers"), stored.last_id("appointments"),
            stored.last_id("customers"))
        return {"added": {"appointments": appts, "customers": custs, "slots": new_slots},
                "outputs": {"outcomes": outcomes, "notifications": notes}}

    return read_output(spark, publish_change(StoredTables(spark, tables_dir, published), change), "outcomes")


# SQL statements of the same results, used to test the jobs.

def _first_wins_sql(action_filter: str, present: str, target: str) -> str:
    return f"""
    (SELECT c.*, p.id IS NOT NULL AND row_number() OVER (
        PARTITION BY c.{target}, p.id IS NOT NULL ORDER BY c.ts, c.request_id) = 1 AS ok
     FROM (SELECT DISTINCT * FROM admin_actions WHERE {action_filter}) c
     LEFT JOIN {present} p ON p.id = c.{target})"""


APPROVE_APPOINTMENTS_SQL = f"""
WITH f AS {_first_wins_sql("action = 'approve'", "appointments", "appointment_id")}
SELECT request_id, appointment_id,
       CASE WHEN ok THEN 'approved' ELSE 'Appointment not found' END AS outcome,
       CASE WHEN ok THEN (SELECT max(id) FROM approved_appointments)
            + row_number() OVER (PARTITION BY ok ORDER BY ts, request_id) END AS new_id
FROM f"""

CANCEL_APPOINTMENTS_SQL = f"""
WITH f AS {_first_wins_sql("action = 'cancel'", "appointments", "appointment_id")}
SELECT f.request_id, f.appointment_id,
       CASE WHEN ok THEN 'cancelled' ELSE 'Appointment not found' END AS outcome,
       CASE WHEN ok THEN a.date END AS date, CASE WHEN ok THEN a.slot END AS slot
FROM f LEFT JOIN appointments a ON a.id = f.appointment_id"""

OVERLAPPING_STAFF_JOBS_SQL = f"""
WITH a AS {_first_wins_sql("action = 'approve'", "appointments", "appointment_id")},
     left_over AS (SELECT * FROM appointments WHERE id NOT IN (SELECT appointment_id FROM a WHERE ok)),
     c AS {_first_wins_sql("action = 'cancel'", "left_over", "appointment_id")}
SELECT request_id, action, appointment_id,
       CASE WHEN NOT ok THEN 'Appointment not found' WHEN action = 'approve' THEN 'approved' ELSE 'cancelled' END AS outcome
FROM (SELECT * FROM a UNION ALL SELECT * FROM c)"""

DELETE_CALL_REQUESTS_SQL = """
SELECT id, customer_id, name FROM call_requests
WHERE id NOT IN (SELECT call_request_id FROM admin_actions
                 WHERE action = 'delete_call' AND call_request_id IS NOT NULL)"""

ADMIN_ACTION_REPLAY_SQL = f"""
WITH b AS {_first_wins_sql("action IN ('approve', 'cancel')", "appointments", "appointment_id")},
     c AS {_first_wins_sql("action = 'delete_call'", "call_requests", "call_request_id")}
SELECT request_id, action, appointment_id AS target_id,
       CASE WHEN NOT ok THEN 'Appointment not found' WHEN action = 'approve' THEN 'approved'
            ELSE 'cancelled' END AS outcome FROM b
UNION ALL
SELECT request_id, action, call_request_id,
       CASE WHEN ok THEN 'deleted' ELSE 'ignored' END FROM c"""

CALLBACKS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, name, phone FROM form_posts WHERE form = 'callback'),
     a AS (SELECT r.*, k.cid FROM r LEFT JOIN (SELECT phone, min(id) AS cid FROM customers GROUP BY phone) k
             USING (phone)
           WHERE coalesce(r.name, '') <> '' AND coalesce(r.phone, '') <> ''),
     n AS (SELECT phone, arg_min(request_id, (ts, request_id)) AS creator, min((ts, request_id)) AS first
           FROM a WHERE cid IS NULL GROUP BY phone),
     n2 AS (SELECT phone, creator, (SELECT max(id) FROM customers)
                   + row_number() OVER (ORDER BY first) AS new_id FROM n),
     q AS (SELECT a.request_id, coalesce(a.cid, n2.new_id) AS customer_id,
                  coalesce(a.request_id = n2.creator, false) AS new_customer,
                  (SELECT max(id) FROM call_requests)
                  + row_number() OVER (ORDER BY a.ts, a.request_id) AS call_request_id
           FROM a LEFT JOIN n2 USING (phone))
SELECT r.request_id,
       CASE WHEN coalesce(r.name, '') = '' OR coalesce(r.phone, '') = ''
            THEN 'Name and phone number are required' ELSE 'queued' END AS outcome,
       q.customer_id, coalesce(q.new_customer, false) AS new_customer, q.call_request_id
FROM r LEFT JOIN q USING (request_id)"""
REGISTER_CALLBACKS_SQL = CALLBACKS_SQL

SAVE_CHAT_QUERIES_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, name, email, phone, question FROM form_posts WHERE form = 'chat'),
     s AS (SELECT request_id, (SELECT max(id) FROM chat_queries)
                  + row_number() OVER (ORDER BY ts, request_id) AS id FROM r
           WHERE coalesce(name, '') <> '' AND coalesce(email, '') <> ''
             AND coalesce(phone, '') <> '' AND coalesce(question, '') <> '')
SELECT r.request_id, CASE WHEN s.id IS NULL THEN 'Missing required fields' ELSE 'saved' END AS outcome, s.id
FROM r LEFT JOIN s USING (request_id)"""

APPEND_WITH_IDS_SQL = """
SELECT request_id, (SELECT max(id) FROM chat_queries) + row_number() OVER (ORDER BY ts, request_id) AS id,
       name, email, phone, question
FROM (SELECT DISTINCT request_id, ts, name, email, phone, question FROM form_posts WHERE form = 'chat')"""

IMPORT_APPOINTMENTS_SQL = """
SELECT request_id, (SELECT max(id) FROM appointments) + row_number() OVER (ORDER BY ts, request_id) AS new_id,
       json_object('name', name, 'date', date, 'slot', slot, 'phone', phone, 'email', email,
                   'city', city)::VARCHAR AS event
FROM (SELECT DISTINCT * FROM booking_requests)"""


def _book_sql() -> str:
    from slotwise.operators.validation import MESSAGES_SQL, _escaped_sql
    return f"""
WITH m AS (SELECT v.*, r.phone, r.city, r.name, r.address, r.email,
                  v.messages || CASE WHEN coalesce(r.date, '') = '' OR coalesce(r.slot, '') = ''
                       OR coalesce(r.phone, '') = '' OR coalesce(r.city, '') = ''
                       THEN ['Session data is missing, please try again'] ELSE [] END AS msgs,
                  CASE WHEN regexp_full_match(r.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN TRY_CAST(r.date AS DATE) END AS d, r.slot AS s
           FROM ({MESSAGES_SQL}) v JOIN (SELECT DISTINCT * FROM booking_requests) r USING (request_id)),
     ok AS (SELECT request_id, ts, d, s,
                   EXISTS (SELECT 1 FROM slots l WHERE l.date = ok0.d AND l.slot = ok0.s) AS taken
            FROM m ok0 WHERE len(msgs) = 0),
     w AS (SELECT request_id, ts FROM ok
           WHERE NOT taken AND request_id = (SELECT arg_min(o2.request_id, (o2.ts, o2.request_id)) FROM ok o2
                                             WHERE o2.d = ok.d AND o2.s = ok.s)),
     b AS (SELECT request_id, (SELECT max(id) FROM appointments)
                  + row_number() OVER (ORDER BY ts, request_id) AS appointment_id FROM w)
SELECT m.request_id,
       CASE WHEN len(m.msgs) > 0 THEN 'rejected' WHEN b.appointment_id IS NULL THEN 'Slot not available'
            ELSE 'booked' END AS outcome,
       m.msgs AS messages, b.appointment_id,
       CASE WHEN b.appointment_id IS NOT NULL THEN {_escaped_sql("m.name")} END AS name,
       CASE WHEN b.appointment_id IS NOT NULL THEN {_escaped_sql("m.address")} END AS address,
       CASE WHEN b.appointment_id IS NOT NULL THEN {_escaped_sql("m.email")} END AS email
FROM m LEFT JOIN b USING (request_id)"""


BOOK_APPOINTMENTS_SQL = _book_sql()
