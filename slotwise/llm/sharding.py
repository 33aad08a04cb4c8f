"""Rendezvous hashing of records over weighted shards.

Every shard draws a score from the record's key and the shard's number, and
the highest score takes the record.  A new shard only adds one more score, so
it takes records into itself and moves no record between old shards.
Everything is a per-row expression; only slot numbers need a shuffle, of
rows without their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.common import read_table, utf8

SHARDS = 16


def _bid(key: Column, shard: int, weight: float) -> Column:
    """(score, shard): -weight / ln(u) for u in (0, 1) hashed from key and shard."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard of ``key`` among ``len(weights)`` shards; a shard gets keys in proportion to its weight.

    A null key is a key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shard weights must be positive")
    bids = [_bid(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, new_weight: float = 1.0,
                  id_col: str = "doc_id", text_col: str = "text", slices: int | None = None) -> DataFrame:
    """Shard, slot and size of every document, and its shard if one more shard is added.

    Slots number a shard's rows from 0 without gaps.  A shard is numbered in
    ``slices`` parts (by default the shuffle partitions), whose offsets come
    from a table of one row per shard and slice.  Null texts have size 1.
    """
    n = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(id_col)
    rows = docs.select(
        key, (F.octet_length(utf8(text_col)) + 1).cast("long").alias("size"),
        F.crc32(utf8(text_col)).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, new_weight]).alias("grown_shard"),
        F.pmod(F.xxhash64(key), F.lit(n)).cast("int").alias("_slice"))
    sizes = rows.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_slice").orderBy(id_col, "size", "text_crc32")
    return (rows.withColumn("_at", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "_slice"])
            .select(id_col, "size", "text_crc32", "law", "shard",
                    (F.col("_offset") + F.col("_at")).cast("long").alias("slot"), "grown_shard"))


def assign_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_shards(read_table(spark, tables_dir, "documents"))
