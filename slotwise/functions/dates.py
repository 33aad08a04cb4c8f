"""Date expressions: strict parsing, UTC dates of timestamps, the slot menu.

UTC dates and hours are computed from epoch microseconds so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# The slot menu: these labels are offered every day ...
DAILY_SLOTS = ["slot1", "slot2", "slot3"]
# ... and these only on Sundays.
SUNDAY_SLOTS = ["slot4", "slot5", "slot6"]

# The ten service cities.
SERVICE_CITIES = ["Amberford", "Brisk Hollow", "Calloway", "Dunmere",
                  "Eastvale", "Fernwick", "Glenmarsh", "Harrowgate Vale",
                  "Ivel Crossing", "Juniper Bay"]


def parse_ymd(c: Column) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else null."""
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), 24)


def is_sunday(d: Column) -> Column:
    return F.dayofweek(d) == F.lit(1)


def iso_weekday(d: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def on_menu(d: Column, slot: Column) -> Column:
    """True when ``slot`` is offered on date ``d``; null inputs give false."""
    daily = slot.isin(*DAILY_SLOTS)
    sunday = is_sunday(d) & slot.isin(*SUNDAY_SLOTS)
    return F.coalesce(daily | sunday, F.lit(False)) & d.isNotNull()


def menu_for(d: Column) -> Column:
    """Array of slot labels offered on date ``d``."""
    return F.when(is_sunday(d), F.array(*[F.lit(s) for s in DAILY_SLOTS + SUNDAY_SLOTS])) \
        .otherwise(F.array(*[F.lit(s) for s in DAILY_SLOTS]))


def calendar(spark, start: str, end: str, column: str = "date"):
    """One row per date from ``start`` to ``end`` inclusive (none if end < start)."""
    return (spark.range(1)
            .select(F.explode(F.when(
                F.lit(end).cast("date") >= F.lit(start).cast("date"),
                F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))))
                .alias(column)))
