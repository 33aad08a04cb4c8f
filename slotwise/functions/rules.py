"""Request rules and their exact messages.

Each rule is a column expression so a whole request table is checked in one
projection; a bad row gets messages, it never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.dates import parse_ymd, utc_date, utc_hour
from slotwise.functions.text import form_escape, is_blank, unicode_trim

# An optional '+' then 7 to 15 ASCII digits and nothing else.
PHONE_PATTERN = r"^\+?[0-9]{7,15}\z"

# Messages of the slot-check step, in evaluation order.
MSG_BAD_DATE = "Invalid date format"
MSG_PAST_DATE = "Date cannot be in the past"
MSG_TOO_LATE = "Cannot register for today after 11 AM"
MSG_NO_SLOT = "Slot is required"
MSG_BAD_PHONE = "Invalid phone number"
# Messages of the details step.
MSG_NO_NAME = "Name is required"
MSG_NO_ADDRESS = "Address is required"
MSG_NO_EMAIL = "Email is required"
# Other outcomes.
MSG_SESSION_MISSING = "Session data is missing, please try again"
MSG_SLOT_TAKEN = "Slot not available"
MSG_NOT_FOUND = "Appointment not found"
MSG_CHAT_MISSING = "Missing required fields"
MSG_CALLBACK_MISSING = "Name and phone number are required"

DEFAULT_CUTOFF_HOUR = 3


def slot_check_errors(date: Column, slot: Column, phone: Column, ts: Column,
                      cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> Column:
    """ARRAY<STRUCT<field, msg>> of failed slot-check rules, in order."""
    d = parse_ymd(date)
    today = utc_date(ts)
    bad_date = d.isNull()
    checks = [
        (bad_date, "date", MSG_BAD_DATE),
        (~bad_date & (d < today), "date", MSG_PAST_DATE),
        (~bad_date & (d == today) & (utc_hour(ts) >= cutoff_hour), "date", MSG_TOO_LATE),
        (is_blank(slot), "slot", MSG_NO_SLOT),
        (~F.coalesce(phone.rlike(PHONE_PATTERN), F.lit(False)), "phone", MSG_BAD_PHONE),
    ]
    return F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(msg).alias("msg")))
        for cond, field, msg in checks]))


def messages_of(errors: Column) -> Column:
    return F.transform(errors, lambda e: e["msg"])


def cleaned(c: Column, escape: bool = True) -> Column:
    """Trimmed and (by default) HTML-escaped form text."""
    t = unicode_trim(c)
    return form_escape(t) if escape else t


def detail_errors(name: Column, address: Column, email: Column) -> Column:
    """ARRAY<STRING> of missing booking details, checked after trimming."""
    checks = [(name, MSG_NO_NAME), (address, MSG_NO_ADDRESS), (email, MSG_NO_EMAIL)]
    return F.array_compact(F.array(*[
        F.when(is_blank(unicode_trim(c)), F.lit(msg)) for c, msg in checks]))


def session_errors(date: Column, slot: Column, phone: Column, city: Column) -> Column:
    missing = is_blank(date) | is_blank(slot) | is_blank(phone) | is_blank(city)
    return F.array_compact(F.array(F.when(missing, F.lit(MSG_SESSION_MISSING))))
