"""Exact top-k search by distributed histogram selection.

Vectors become integers, so scores are exact.  For a block of queries every
task scores all its vectors and counts them in a histogram of score ranges.
The summed histogram tells which range holds each query's k-th score; that
range is divided again until it is a single value.  A last pass keeps the
scores above the k-th value, and of those equal to it the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.common import read_table
from slotwise.session import new_run_dir

K = 10
SCALE = 1024
# Queries answered together: their vectors are held by every task.
QUERY_BLOCK = 2048
BINS = 1024
_ROWS = 1024


def integer_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    scale: int = SCALE, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, v) and the columns named in ``keep``; v is floor(scale * x) of each component.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return (table.where(F.col(vector_col).isNotNull() & ~bad)
            .select(F.col(id_col).cast("long").alias("id"), *keep,
                    F.transform(x, lambda c: F.floor(c * F.lit(float(scale)))).alias("v")))


class _Scorer:
    """Scores of Arrow batches of vectors against a block of queries."""

    def __init__(self, rows: np.ndarray, queries: np.ndarray):
        self.rows, self.queries = rows, queries

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(candidate ids, scores, allowed) with one row per candidate and one column per query."""
        dim = self.queries.shape[1]
        for batch in batches:
            ids, rows = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "row"))
            flat = batch.column("v").flatten().to_numpy(zero_copy_only=False)
            vectors = flat.reshape(len(ids), dim).astype(self.queries.dtype)
            for at in range(0, len(ids), _ROWS):
                own = rows[at:at + _ROWS]
                scores = (vectors[at:at + _ROWS] @ self.queries.T).astype(np.int64)
                yield ids[at:at + _ROWS], scores, own[:, None] != self.rows


def _histogram(scorer: _Scorer, low: np.ndarray, high: np.ndarray, width: np.ndarray, k: int):
    """Count each query's scores in [low, high) by ranges of ``width``; only ranges that can hold the k-th."""
    def run(batches):
        counts = np.zeros((len(low), BINS), np.int64)
        base = np.arange(len(low)) * BINS
        for _, scores, allowed in scorer(batches):
            bins = (scores - low) // width
            allowed &= (scores >= low) & (scores < high)
            counts += np.bincount((bins + base)[allowed], minlength=counts.size).reshape(counts.shape)
        higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (higher < k))
        yield pa.RecordBatch.from_pydict({"q": query, "bin": bins, "n": counts[query, bins]})

    return run


def _best(scorer: _Scorer, kth: np.ndarray, k: int):
    """All scores above the k-th value and, of those equal to it, the k smallest ids of the task."""
    def smallest(query, ids):
        order = np.lexsort((ids, query))
        query, ids = query[order], ids[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[keep], ids[keep]

    def rows(query, ids, scores):
        return pa.RecordBatch.from_pydict({"query": scorer.rows[query], "vec_id": ids, "score": scores})

    def run(batches):
        tied = np.empty(0, np.int64), np.empty(0, np.int64)
        for ids, scores, allowed in scorer(batches):
            at, query = np.nonzero(allowed & (scores > kth))
            yield rows(query, ids[at], scores[at, query])
            at, query = np.nonzero(allowed & (scores == kth))
            tied = smallest(np.concatenate([tied[0], query]), np.concatenate([tied[1], ids[at]]))
        yield rows(*tied, kth[tied[0]])

    return run


def _search(vectors: DataFrame, rows: np.ndarray, queries: np.ndarray, limit: int, k: int) -> DataFrame:
    scorer = _Scorer(rows, queries)
    low, high = np.full(len(rows), -limit, np.int64), np.full(len(rows), limit + 1, np.int64)
    width = np.full(len(rows), -(-(2 * limit + 1) // BINS), np.int64)
    missing = np.full(len(rows), k, np.int64)
    down = Window.partitionBy("q").orderBy(F.desc("bin"))
    while True:
        counts = (vectors.mapInArrow(_histogram(scorer, low, high, width, k), "q long, bin long, n long")
                  .groupBy("q", "bin").agg(F.sum("n").alias("n"))
                  .withColumn("upto", F.sum("n").over(down)))
        need = vectors.sparkSession.createDataFrame(
            list(enumerate(missing.tolist())), "q long, missing long")
        found = (counts.join(F.broadcast(need), "q")
                 .where((F.col("upto") >= F.col("missing")) & (F.col("upto") - F.col("n") < F.col("missing")))
                 .select("q", "bin", (F.col("missing") - F.col("upto") + F.col("n")).alias("rest")).toPandas())
        q = found["q"].to_numpy(np.int64)
        few = np.setdiff1d(np.arange(len(rows)), q)  # fewer than k candidates: all of them count
        low[q] += found["bin"].to_numpy(np.int64) * width[q]
        high = np.minimum(high, low + width)
        missing[q] = found["rest"].to_numpy(np.int64)
        low[few] = high[few] = -limit - 1
        if width.max() == 1:
            return vectors.mapInArrow(_best(scorer, low, k), "query long, vec_id long, score long")
        width = -(-width // BINS)


def exact_top_k(table: DataFrame, is_query, k: int = K, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = SCALE, query_block: int = QUERY_BLOCK) -> DataFrame:
    """query_id, rank, vec_id, score: each query's k highest integer inner products.

    ``is_query`` is a condition on column ``id`` that picks the queries; all
    other rows are candidates for each of them.  Ties go to the smaller id,
    and a query with fewer candidates returns them all.  A vector shorter than
    the longest counts as padded with zeros.  Queries are answered in blocks
    of ``query_block``, each written before the next begins.  Rows without an
    id are left out; of rows with the same id each is a query and a candidate
    of its own.  Raises OverflowError if a score could exceed 64 bits.
    """
    spark, schema = table.sparkSession, "query_id long, rank int, vec_id long, score long"
    folder, written = new_run_dir(spark, "top_k"), []
    vectors = integer_vectors(table.where(F.col(id_col).isNotNull()), id_col, vector_col, scale)
    size = vectors.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    dim, largest = int(size[0] or 0), int(size[1] or 0)
    limit = max(1, dim * largest * largest)
    if limit >= 1 << 61:
        raise OverflowError("inner products exceed 64 bits")
    exact = np.float64 if limit < 1 << 53 else np.int64
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(dim) - F.size("v")))
    vectors = vectors.select(F.monotonically_increasing_id().alias("row"), "id", padded.alias("v")).checkpoint()
    queries, last = vectors.where(is_query), -1
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    while block := queries.where(F.col("row") > last).orderBy("row").limit(query_block).collect():
        rows, last = np.array([r["row"] for r in block], np.int64), block[-1]["row"]
        found = _search(vectors, rows, np.array([r["v"] for r in block], exact).reshape(len(rows), dim), limit, k)
        names = spark.createDataFrame([(r["row"], r["id"]) for r in block], "query long, query_id long")
        written.append(f"{folder}/{len(written)}")
        (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
         .select("query_id", "rank", "vec_id", "score").write.parquet(written[-1]))
        if len(block) < query_block:
            break
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)


def exact_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hundredth vector searched against all others."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0)
