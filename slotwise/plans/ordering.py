"""Ordering plans that never put a whole table or a hot key in one task.

A global ``row_number()`` runs in a single partition and a window
partitioned by a hot key runs that key in one task.  The helpers here
range-partition on the full (unique) sort order instead, so every task gets
an even slice whatever the key skew, and stitch the slices together with a
small summary of one row per slice, or per slice and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import work_dir

SLICE = "_slice"
_ROW = "_row_tag"
# monotonically_increasing_id puts the partition index above bit 33.
_PART_SHIFT = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_positions(df: DataFrame, order: Sequence, out: str = "position",
                   start: int | Column = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique column).  Rows are
    range-partitioned on it, tagged with their slice and offset, and the
    tagged table is checkpointed so the numbering is computed once.  The
    offsets table has one row per slice and is broadcast.  The result is
    sorted by ``out`` within each slice, and slices follow each other, so
    collecting it returns rows in ``out`` order.
    """
    order_cols = _cols(order)
    n = _partitions(df, partitions)
    tagged = _checkpoint(df.repartitionByRange(n, *order_cols)
                         .sortWithinPartitions(*order_cols)
                         .withColumn(_ROW, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ROW), _PART_SHIFT)
    sizes = tagged.groupBy(part.alias(SLICE)).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        SLICE,
        F.coalesce(F.sum("_n").over(Window.orderBy(SLICE).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col(_ROW) - F.shiftleft(F.col(SLICE), _PART_SHIFT)
    return (tagged.withColumn(SLICE, part)
            .join(F.broadcast(offsets), SLICE)
            .withColumn(out, (start_col + F.col("_offset") + local).cast("long"))
            .drop(SLICE, _ROW, "_offset")
            .sortWithinPartitions(out))


def slices(df: DataFrame, key: Sequence[str], order: Sequence, partitions: int | None = None) -> DataFrame:
    """Checkpointed rows with ``_slice``: even ranges of (``key``, ``order``), so a hot key spans many."""
    return _checkpoint(df.repartitionByRange(_partitions(df, partitions), *_cols(key), *_cols(order))
                       .withColumn(SLICE, F.spark_partition_id()))


def running_totals(df: DataFrame, key: Sequence[str], order: Sequence,
                   sums: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Add, per ``key`` group, inclusive running sums following ``order``.

    Null keys form a group of their own.  Rows are summed within range
    slices.  What earlier slices of the same key add up to enters each slice
    as one more row ahead of the others, so no key is gathered in one task
    and no join is needed.
    """
    values = slices(df, key, order, partitions).select(
        "*", F.lit(1).alias("_body"),
        *[F.coalesce(e.cast("long"), F.lit(0)).alias(f"_v_{name}") for name, e in sums.items()])
    parts = values.groupBy(SLICE, *key).agg(*[F.sum(f"_v_{name}").alias(f"_v_{name}") for name in sums])
    earlier = Window.partitionBy(*key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(SLICE, *key, F.lit(0).alias("_body"),
                           *[F.sum(f"_v_{name}").over(earlier).alias(f"_v_{name}") for name in sums])
    carried = carried.where(F.col(f"_v_{next(iter(sums))}").isNotNull())
    so_far = (Window.partitionBy(SLICE, *key).orderBy("_body", *_cols(order))
              .rowsBetween(Window.unboundedPreceding, 0))
    return (values.unionByName(carried, allowMissingColumns=True)
            .select("*", *[F.sum(f"_v_{name}").over(so_far).alias(name) for name in sums])
            .where(F.col("_body") == 1)
            .drop(SLICE, "_body", *[f"_v_{name}" for name in sums]))


def number_within(df: DataFrame, key: Sequence[str], order: Sequence, out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``key`` group following ``order``; null keys are a group."""
    return running_totals(df, key, order, {out: F.lit(1)})


def join_per_key(df: DataFrame, per_key: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Left join of ``per_key``, which has one row per ``key``, without gathering a hot key.

    Each slice of ``df`` gets its own copy of the values of its keys, and the
    rows are joined by slice and key.  Null keys match nothing.
    """
    rows = slices(df, key, order)
    copies = rows.select(SLICE, *key).distinct().join(per_key, list(key))
    return rows.join(copies, [SLICE, *key], "left").drop(SLICE)


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                     out: str = "winner") -> DataFrame:
    """One row per ``key`` with the last column of ``order`` of its earliest row.

    A min over a struct is an ordinary aggregate, so a hot key is combined
    map-side before the shuffle instead of being sorted in one task.
    """
    return (df.groupBy(*key)
            .agg(F.min(F.struct(*order)).alias("_first"))
            .select(*key, F.col(f"_first.{order[-1]}").alias(out)))
