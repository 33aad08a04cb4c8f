"""Copies of stored tables laid out for looking up one patient or one day.

The stored tables grow in id order, so a search by name or by date would read
all of them.  Completed visits are copied in order of the lower-cased name,
which Parquet's statistics then narrow to a few row groups; pending bookings
are copied into one folder per month, of which a search opens one.

A copy belongs to one published run.  The first lookup after a run writes it,
later ones find it.  Two lookups at once may both write a copy; either serves.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from slotwise.sources.schemas import SCHEMAS
from slotwise.sources.stored import StoredTables, file_system
from slotwise.sources.tables import conform

# Bytes per row group: small ones let a search skip more.
ROW_GROUP = 16 << 20
NAME_KEY, MONTH = "name_key", "month"


def _copy(stored: StoredTables, name: str, write) -> str:
    """Folder of the run's copy of a table, written with ``write(rows, folder)`` if no finished one exists."""
    path, files = file_system(stored.spark, stored.published)
    copies = f"{stored.published}/_lookups/{stored.number:08d}"
    done = files.globStatus(path(f"{copies}-*/{name}/_SUCCESS")) or []
    if len(done):
        return done[0].getPath().getParent().toString()
    folder = f"{copies}-{uuid.uuid4().hex}/{name}"
    write(stored.table(name), folder)
    return folder


def _write_by_name(visits: DataFrame, folder: str) -> None:
    # the id spreads a name with very many visits over several tasks
    (visits.withColumn(NAME_KEY, F.lower("name")).repartitionByRange(NAME_KEY, "id")
     .sortWithinPartitions(NAME_KEY, "id").write.option("parquet.block.size", ROW_GROUP).parquet(folder))


def _write_by_month(bookings: DataFrame, folder: str) -> None:
    (bookings.withColumn(MONTH, F.year("date") * 100 + F.month("date")).repartitionByRange("date", "id")
     .sortWithinPartitions(MONTH, "date", "id").write.partitionBy(MONTH).parquet(folder))


def visits_named(stored: StoredTables, q: str) -> DataFrame:
    """Completed visits whose name equals ``q`` ignoring case (no trim, no wildcard)."""
    name = "approved_appointments"
    rows = stored.spark.read.parquet(_copy(stored, name, _write_by_name))
    return conform(rows.where(F.col(NAME_KEY) == F.lower(F.lit(q))), name)


def bookings_on(stored: StoredTables, day: dt.date) -> DataFrame:
    """Pending bookings dated ``day``."""
    name = "appointments"
    # an empty table leaves no file to take the columns from
    columns = StructType([*SCHEMAS[name], StructField(MONTH, IntegerType())])
    rows = stored.spark.read.schema(columns).parquet(_copy(stored, name, _write_by_month))
    return conform(rows.where((F.col(MONTH) == day.year * 100 + day.month) & (F.col("date") == day)), name)
