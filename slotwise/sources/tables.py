"""Scanning tables with their declared schema.

``scan_table`` is the entry point of every job: it reads one Parquet table,
keeps exactly the declared columns in declared order and types, and fails
when a declared column is missing (a silent all-null column would corrupt
every later result).  Column selection happens before any action, so only
the columns a job uses reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.schemas import HISTORIES, SCHEMAS

DECLARED = SCHEMAS | HISTORIES


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table`` from ``df``."""
    schema = DECLARED[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: declared columns missing: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def scan_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Every row of ``table`` with its declared columns; repeats and nulls kept."""
    if table not in DECLARED:
        raise ValueError(f"unknown table {table!r}")
    return conform(spark.read.parquet(table_path(tables_dir, table)), table)


def read_requests(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A request log with each request_id once.

    A repeated delivery repeats the whole row, so any row of a request_id
    stands for it, and columns that the job does not use are neither read
    nor shuffled.
    """
    return scan_table(spark, tables_dir, table).dropDuplicates(["request_id"])
