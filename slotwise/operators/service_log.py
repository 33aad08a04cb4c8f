"""Booking requests and staff commands replayed together, in time order.

New bookings get ids that no command names, so whether a command succeeds
does not depend on the requests around it.  Each cancellation then opens a
new turn of its (date, slot) pair, numbered by a running count, and the
earliest valid request of a turn takes the pair, if the ledger does not hold
it during the first turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import rules
from slotwise.functions.dates import parse_ymd
from slotwise.operators.availability import with_taken
from slotwise.operators.changes import APPOINTMENT_FIELDS, booking_messages, first_success
from slotwise.plans.ids import ARRIVAL, high_water_mark
from slotwise.plans.ordering import earliest_per_key, running_totals, with_positions
from slotwise.sources.sinks import read_output
from slotwise.sources.stored import StoredTables, publish_change
from slotwise.sources.tables import read_requests

PAIR = ["date", "slot"]


def replay_service_log(requests: DataFrame, actions: DataFrame, appointments: DataFrame, slots: DataFrame,
                       appointment_id_base: int, approved_id_base: int, customer_id_base: int):
    """Apply both logs to the tables, at equal times commands first.

    Returns (outcomes, new appointments, rows added to approved_appointments,
    new slots, rows added to customers).  ``appointment_id_base`` must be at
    least every id that the appointments or any command hold.
    """
    commands = first_success(
        actions.where(F.col("action").isin("approve", "cancel"))
        .select("request_id", "ts", "action", "appointment_id", "remarks"),
        appointments.select("id"), "appointment_id").checkpoint()
    done = commands.where("ok").join(appointments.withColumnRenamed("id", "appointment_id"), "appointment_id")
    cancelled = done.where("action = 'cancel' AND date IS NOT NULL AND slot IS NOT NULL")

    checked = booking_messages(requests)
    valid = checked.where(F.size("messages") == 0).select(
        "request_id", "ts", parse_ymd(F.col("date")).alias("date"), "slot", F.lit(1).alias("request"))
    steps = valid.unionByName(cancelled.select("request_id", "ts", *PAIR, F.lit(0).alias("request")))
    turns = running_totals(steps, PAIR, ["ts", "request", "request_id"], {"turn": 1 - F.col("request")})
    free = with_taken(turns.where("request = 1"), slots).where("turn > 0 OR NOT taken")
    winners = earliest_per_key(free, [*PAIR, "turn"], ARRIVAL, out="request_id")
    details = requests.select("request_id", "ts", "phone", "city",
                              *[rules.cleaned(F.col(c)).alias(c) for c in ["name", "address", "email"]])
    booked = with_positions(winners.join(details, "request_id"), ARRIVAL, out="id", start=appointment_id_base + 1)

    outcomes = checked.join(booked.select("request_id", "id"), "request_id", "left").select(
        F.lit("booking").alias("source"), "request_id",
        F.when(F.size("messages") > 0, F.lit("rejected")).when(F.col("id").isNull(), F.lit(rules.MSG_SLOT_TAKEN))
        .otherwise(F.lit("booked")).alias("outcome"))
    outcomes = outcomes.unionByName(commands.select(
        F.lit("staff").alias("source"), "request_id",
        F.when(~F.col("ok"), F.lit(rules.MSG_NOT_FOUND)).when(F.col("action") == "approve", F.lit("approved"))
        .otherwise(F.lit("cancelled")).alias("outcome")))

    gone = commands.where("ok").select(F.col("appointment_id").alias("id"))
    new_appointments = (appointments.join(gone, "id", "left_anti")
                        .unionByName(booked.select("id", *APPOINTMENT_FIELDS)))
    approved = with_positions(done.where("action = 'approve'"), ARRIVAL, out="id", start=approved_id_base + 1)
    # what the last cancellation of a pair left, and the booking after it
    freed = cancelled.groupBy(*PAIR).agg(F.count("*").alias("turn"))
    held = (booked.join(freed.withColumnRenamed("turn", "last_turn"), PAIR, "left")
            .where(F.col("turn") == F.coalesce("last_turn", F.lit(0))).select(*PAIR))
    new_slots = slots.join(freed, PAIR, "left_anti").unionByName(held)
    customers = booked.select((F.col("id") - appointment_id_base + customer_id_base).alias("id"),
                              "name", "address", "email", "phone", "city")
    return outcomes, new_appointments, approved.select("id", *APPOINTMENT_FIELDS, "remarks"), new_slots, customers


def service_log_replay_job(spark: SparkSession, tables_dir: str, published: str | None = None,
                           runs: int = 2) -> DataFrame:
    """Outcome of every booking request and staff command: source, request_id, outcome.

    The log is cut by time into ``runs`` parts.  Each starts from the tables
    that the one before published; how the log is cut changes no outcome.
    """
    requests = read_requests(spark, tables_dir, "booking_requests")
    actions = read_requests(spark, tables_dir, "admin_actions")
    named = high_water_mark(actions, "appointment_id")
    shares = [k / runs for k in range(1, runs)]
    cuts = (requests.select(F.percentile_approx("ts", shares)).first()[0] if shares else None) or []
    parts, results = list(zip([None, *cuts], [*cuts, None])), []
    for after, until in parts:
        within = F.lit(True)
        if after is not None:
            within = within & (F.col("ts") > F.lit(after))
        if until is not None:
            within = within & (F.col("ts") <= F.lit(until))

        def change(stored: StoredTables) -> dict:
            outcomes, appointments, approved, slots, customers = replay_service_log(
                requests.where(within), actions.where(within), stored.table("appointments"), stored.table("slots"),
                max(named, stored.last_id("appointments")), stored.last_id("approved_appointments"),
                stored.last_id("customers"))
            return {"replaced": {"appointments": appointments, "slots": slots},
                    "added": {"approved_appointments": approved, "customers": customers}, "outputs": {"outcomes": outcomes}}

        stored = StoredTables(spark, tables_dir, published)
        results.append(read_output(spark, publish_change(stored, change), "outcomes"))
        published = stored.published
    return reduce(DataFrame.unionByName, results)
