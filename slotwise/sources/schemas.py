"""Declared schemas of the six stored tables, the six request logs and the two histories."""

from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, T, B, I = (StringType(), LongType(), DateType(), TimestampType(),
                    BooleanType(), IntegerType())

APPOINTMENT_FIELDS = [("id", L), ("name", S), ("address", S), ("email", S),
                      ("phone", S), ("city", S), ("date", D), ("slot", S)]

SCHEMAS = {
    "appointments": _s(*APPOINTMENT_FIELDS),
    "approved_appointments": _s(*APPOINTMENT_FIELDS, ("remarks", S)),
    "slots": _s(("date", D), ("slot", S)),
    "customers": _s(("id", L), ("name", S), ("address", S), ("email", S),
                    ("phone", S), ("city", S)),
    "call_requests": _s(("id", L), ("customer_id", L), ("name", S)),
    "chat_queries": _s(("id", L), ("name", S), ("email", S), ("phone", S),
                       ("question", S)),
    "session_events": _s(("request_id", L), ("ts", T), ("client_id", L),
                         ("kind", S), ("ok", B), ("date", S), ("slot", S),
                         ("phone", S), ("city", S), ("name", S),
                         ("address", S), ("email", S)),
    "booking_requests": _s(("request_id", L), ("ts", T), ("date", S),
                           ("slot", S), ("phone", S), ("city", S),
                           ("name", S), ("address", S), ("email", S)),
    "otp_attempts": _s(("request_id", L), ("ts", T), ("client_id", L),
                       ("otp_length", I), ("otp_requested", B),
                       ("provider_status", S)),
    "admin_actions": _s(("request_id", L), ("ts", T), ("action", S),
                        ("appointment_id", L), ("call_request_id", L),
                        ("remarks", S)),
    "form_posts": _s(("request_id", L), ("ts", T), ("form", S), ("name", S),
                     ("email", S), ("phone", S), ("question", S)),
    "raw_requests": _s(("request_id", L), ("ts", T), ("route", S),
                       ("body", S)),
}

# What the models learn from: past steps of the booking flow, and bookings with the command that closed them.
HISTORIES = {
    "session_history": SCHEMAS["session_events"],
    "booking_history": _s(("id", L), ("booked_at", T), *APPOINTMENT_FIELDS[1:], ("action", S), ("acted_at", T)),
}

STORED_TABLES = ["appointments", "approved_appointments", "slots",
                 "customers", "call_requests", "chat_queries"]
REQUEST_LOGS = ["session_events", "booking_requests", "otp_attempts",
                "admin_actions", "form_posts", "raw_requests"]
