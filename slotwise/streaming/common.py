"""Sources and idempotent batch sinks for the streams.

Every stream reads Parquet files as they land, drops repeated deliveries of
a request_id, and writes each micro-batch into a folder named by its batch
id.  A retried batch rewrites its own folder, so nothing is written twice,
and the checkpoint lets a restarted query resume where it stopped.

What later batches look up is kept as a history: every eighth batch merges
the last eight folders, every 64th the last eight merged ones, and so on.  A
batch then opens a handful of folders, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.schemas import SCHEMAS

# Batches, and then merged folders, that are merged into one.
FANOUT = 8


def stream_table(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` found in ``folder``.

    By default the file ``<table>.parquet`` inside ``folder`` is read; pass
    ``pattern='*.parquet'`` when ``folder`` holds the table's own files.
    """
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", pattern or f"{table}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def first_deliveries(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The batch's requests that no earlier batch had, each once, however late they are.

    A repeated delivery repeats the whole row, so its copy has the same day.
    Handled ids are kept in order of their days under ``folder``, and only the
    batch's own days are read back.  The ids of the batch itself are ignored,
    so a retried batch gives the same rows.
    """
    fresh, day = df.dropDuplicates(["request_id"]), F.to_date("ts").alias("day")
    days = [r["day"] for r in df.select(day).distinct().collect()]
    seen = (read_history(df.sparkSession, folder, "request_id BIGINT, day DATE", before=batch_id)
            .where(F.col("day").isin(days)).select("request_id"))
    fresh = fresh.join(seen, "request_id", "left_anti").persist()
    write_history(fresh.select("request_id", day), folder, batch_id, ["day", "request_id"])
    return fresh


def run_batches(stream: DataFrame, handle, out: str) -> None:
    """Give every request of the files present to ``handle(rows, batch_id)`` once, and wait.

    ``out`` keeps the checkpoint and the ids, so a later run goes on where
    this one stopped.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, f"{out}/handled", batch_id)
        handle(fresh, batch_id)
        fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/checkpoint"))


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retry of the batch replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012d}")


def read_batch(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/batch={batch_id:012d}")


def pieces(before: int) -> Iterator[tuple[int, int]]:
    """(first batch, number of batches) of the folders that together hold the batches before ``before``."""
    first = 0
    while first < before:
        size = 1
        while first % (size * FANOUT) == 0 and first + size * FANOUT <= before:
            size *= FANOUT
        yield first, size
        first += size


def _piece(folder: str, first: int, size: int) -> str:
    return f"{folder}/batch={first:012d}" if size == 1 else f"{folder}_merged/{first:012d}-{size}"


def write_history(df: DataFrame, folder: str, batch_id: int, order: Sequence[str]) -> None:
    """Write one micro-batch's rows in ``order`` and merge the folders that it completes.

    Every batch of the stream must do so, also without rows.  Sorted files
    let a filter on the order's first column skip most of a merged folder.
    """
    def sort(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*order).sortWithinPartitions(*order)

    write_batch(sort(df), folder, batch_id)
    size = FANOUT
    while (batch_id + 1) % size == 0:
        first, part = batch_id + 1 - size, size // FANOUT
        parts = [_piece(folder, at, part) for at in range(first, batch_id + 1, part)]
        sort(df.sparkSession.read.schema(df.schema).parquet(*parts)).write.mode("overwrite").parquet(
            _piece(folder, first, size))
        size *= FANOUT


def read_history(spark: SparkSession, folder: str, schema: str, before: int) -> DataFrame:
    """Rows that the batches before ``before`` wrote with ``write_history``."""
    folders = [_piece(folder, *piece) for piece in pieces(before)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of committed batches (optionally only those before ``before``)."""
    try:
        df = spark.read.schema(schema + ", batch BIGINT").parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch BIGINT")
    return df if before is None else df.where(F.col("batch") < before)


def run_available(query_builder) -> None:
    """Start a query with the availableNow trigger and wait for it to finish."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class IdHighWaterMark:
    """Largest id of a table plus the ids earlier micro-batches appended to it.

    The value is kept on the Spark driver between consecutive batches, so a
    batch never scans the whole table for its maximum.  After a restart (or
    any batch out of sequence) it is rebuilt once from the table and the
    committed batch folders.
    """

    def __init__(self, spark: SparkSession, table: DataFrame, folder: str, column: str = "id"):
        self.spark, self.table, self.folder, self.column = spark, table, folder, column
        self._base: int | None = None
        self._last_batch: int | None = None
        self._value = 0

    def before(self, batch_id: int) -> int:
        if self._last_batch is None or batch_id != self._last_batch + 1:
            if self._base is None:
                self._base = int(self.table.agg(F.max(self.column)).first()[0] or 0)
            added = read_batches(self.spark, self.folder, f"{self.column} BIGINT", before=batch_id)
            self._value = max(self._base, int(added.agg(F.max(self.column)).first()[0] or 0))
        return self._value

    def after(self, batch_id: int, appended: DataFrame) -> None:
        top = appended.agg(F.max(self.column)).first()[0]
        self._value = max(self._value, int(top or 0))
        self._last_batch = batch_id
