"""Hard negatives by threshold joins over an inverted index of vectors.

For each anchor the most similar rows of its own label are its positives, and
the hard negatives of a positive are the most similar rows of other labels
whose score lies in a window below the positive's score.  Both searches join
the anchors with all rows at a threshold.  A task's index holds, dimension by
dimension, only the rows whose dimensions from there on could still lift a
score to the threshold; partial scores add up over it, pairs that the norms of
what remains cannot lift are dropped, and the rest get exact scores.  Windows
that found too few rows go on with lower thresholds until they are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.top_k import integer_vectors
from slotwise.session import new_run_dir

POSITIVES = 5
NEGATIVES = 10
LOW_PERCENT, HIGH_PERCENT = 30, 90
SCALE = 256
# Anchors searched together: every task holds their vectors.
ANCHOR_BLOCK = 1024
# How far a window reaches down from its upper end, search by search.
REACH = (0.25, 0.375, 0.5, 1.0)
_ROWS = 2048
_GROUP = 8
_ROUNDING = 1 + 1e-9

_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's dimensions from j on, for every j up to their number."""
    squares = np.zeros((len(vectors), vectors.shape[1] + 1))
    squares[:, :-1] = np.cumsum((vectors * vectors)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(squares) * _ROUNDING


class Windows:
    """Score windows [low, high] of anchors, each to be filled with its ``k`` best rows."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool,
                 number: np.ndarray | None = None):
        self.anchor, self.low, self.high, self.k, self.same_label = anchor, low, high, k, same_label
        self.number = np.arange(len(anchor)) if number is None else number


def _partial_scores(vectors: np.ndarray, tails: np.ndarray, anchors: np.ndarray, anchor_tails: np.ndarray,
                    needed: float) -> np.ndarray:
    """Upper bounds of all scores from the indexed dimensions; ``needed`` is the least tail norm worth an entry."""
    entries = (tails[:, :-1] >= needed).sum(axis=1)
    order = np.argsort(-entries, kind="stable")  # so that the rows indexed under a dimension come first
    upper, done = np.zeros((len(vectors), len(anchors))), np.zeros(len(vectors), int)
    for at in range(0, vectors.shape[1], _GROUP):
        rows = order[:np.count_nonzero(entries > at)]
        if not len(rows):
            break
        upper[rows] += vectors[rows, at:at + _GROUP] @ anchors[:, at:at + _GROUP].T
        done[rows] = min(at + _GROUP, vectors.shape[1])
    return upper + tails[np.arange(len(vectors)), done][:, None] * anchor_tails[:, done].T


def _join(anchors: np.ndarray, anchor_rows: np.ndarray, labels: np.ndarray, windows: Windows, dimensions: np.ndarray):
    """Each task's best rows of every window: window, row, id and score."""
    own = anchors[:, dimensions].astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, anchor_tails = windows.low.copy(), _tail_norms(own)
        by_anchor = np.argsort(windows.anchor, kind="stable")
        first = np.searchsorted(windows.anchor[by_anchor], np.arange(len(own) + 1))
        best = [np.empty(0, np.int64)] * 4

        def keep_best() -> None:
            nonlocal best
            window, score, ids, rows = best
            order = np.lexsort((rows, ids, -score, window))
            place = np.arange(len(order)) - np.searchsorted(window[order], window[order])
            best = [x[order[place < windows.k]] for x in best]
            last = order[place == windows.k - 1]  # a full window only takes rows as good as its last
            low[window[last]] = score[last]

        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                rows, ids, label = (part.column(c).to_numpy(zero_copy_only=False) for c in ("row", "id", "label"))
                vectors = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                vectors = vectors[:, dimensions].astype(float)
                least = np.full(len(own), np.inf)
                np.minimum.at(least, windows.anchor, low)
                asked = np.flatnonzero(least < np.inf)
                needed = (least[asked] / np.maximum(anchor_tails[asked, 0], 1e-9)).min()
                upper = _partial_scores(vectors, _tail_norms(vectors), own[asked], anchor_tails[asked], needed)
                row, anchor = np.nonzero(upper >= least[asked])
                anchor = asked[anchor]
                wanted = ((label[row] == labels[anchor]) == windows.same_label) & (rows[row] != anchor_rows[anchor])
                row, anchor = row[wanted], anchor[wanted]
                score = np.einsum("ij,ij->i", vectors[row], own[anchor]).astype(np.int64)
                for nth in range(int(np.diff(first).max())):  # the nth window of each anchor
                    has = np.flatnonzero(first[anchor] + nth < first[anchor + 1])
                    window = by_anchor[first[anchor[has]] + nth]
                    fits = (score[has] >= low[window]) & (score[has] <= windows.high[window])
                    has, window = has[fits], window[fits]
                    best = [np.concatenate(pair) for pair in zip(best, (window, score[has], ids[row[has]], rows[row[has]]))]
                keep_best()
        window, score, ids, rows = best
        yield pa.RecordBatch.from_pydict({"window": windows.number[window], "score": score, "id": ids, "row": rows})

    return run


def _fill(vectors: DataFrame, anchors: dict[str, np.ndarray], windows: Windows, longest: float,
          folder: str) -> DataFrame | None:
    """(window, rank, id, score) of the best rows of every window, written search by search.

    ``longest`` is the largest norm of any vector.
    """
    spark, dimensions = vectors.sparkSession, anchors["dimensions"]
    top = np.minimum(windows.high, np.sqrt((anchors["v"].astype(float) ** 2).sum(axis=1))[windows.anchor] * longest + 1)
    bottom, left, steps = np.maximum(windows.low, -top - 1), np.flatnonzero(windows.low <= windows.high), []
    order = Window.partitionBy("window")
    for reach in REACH:
        if not len(left):
            break
        low = windows.low if reach == 1 else np.ceil(top - reach * (top - bottom)).astype(np.int64)
        part = Windows(windows.anchor[left], low[left], windows.high[left], windows.k, windows.same_label, left)
        found = (vectors.mapInArrow(_join(anchors["v"], anchors["row"], anchors["label"], part, dimensions),
                                    "window long, score long, id long, row long")
                 .withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), "id", "row")))
                 .where(F.col("rank") <= windows.k)
                 .withColumn("n", F.count("*").over(order)))
        if reach < 1:
            found = found.where(F.col("n") == windows.k)
        steps.append(f"{folder}/{len(steps)}")
        found.select("window", "rank", "id", "score").write.parquet(steps[-1])
        full = spark.read.parquet(steps[-1]).select("window").distinct().collect()
        left = np.setdiff1d(left, [r["window"] for r in full])
    return spark.read.parquet(*steps) if steps else None


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, id_col: str = "vec_id",
                        label_col: str = "label", vector_col: str = "embedding", scale: int = SCALE,
                        anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``is_anchor`` is a condition on column ``id``.  Scores are integer inner
    products of floor(scale * x); ties go to the smaller id.  A negative's score
    is from ``low_percent`` to ``high_percent`` of the positive's, so a positive
    with a negative score has none.  All rows are returned where there are fewer
    than asked for.  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part; a shorter vector counts as padded with
    zeros; of rows with the same id each counts on its own.  Raises OverflowError
    if a score could exceed 52 bits.
    """
    spark = table.sparkSession
    folder = new_run_dir(spark, "hard_negatives")
    vectors = integer_vectors(table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
                              .withColumn("_label", F.col(label_col).cast("long")), id_col, vector_col, scale, ("_label",))
    size = vectors.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    dim, largest = int(size[0] or 0), int(size[1] or 0)
    if dim * largest * largest >= 1 << 52:
        raise OverflowError("inner products exceed 52 bits")
    nothing = spark.createDataFrame([], _RESULT)
    if not dim:
        return nothing
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(dim) - F.size("v")))
    (vectors.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
     .select(F.monotonically_increasing_id().alias("row"), "id", F.col("_label").alias("label"), padded.alias("v"))
     .write.parquet(f"{folder}/vectors"))
    rows = spark.read.parquet(f"{folder}/vectors")
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest, *energy = rows.agg(F.sqrt(F.max(square)), *[F.sum(F.col("v")[i] * F.col("v")[i].cast("double"))
                                                         for i in range(dim)]).first()
    dimensions = np.argsort(-np.array(energy, float))  # the weightiest first, so that the rest is soon small
    last, written = -1, []
    while block := (rows.where(is_anchor & (F.col("row") > last)).orderBy("row").limit(anchor_block).collect()):
        last, at = block[-1]["row"], f"{folder}/block-{len(written)}"
        anchors = {c: np.array([r[c] for r in block], np.int64) for c in ("row", "id", "label", "v")}
        anchors["dimensions"], n, far = dimensions, len(block), np.full(len(block), 1 << 52)
        found = _fill(rows, anchors, Windows(np.arange(n), -far, far, positives, True), longest, f"{at}/positives").toPandas()
        anchor, score = found["window"].to_numpy(np.int64), found["score"].to_numpy(np.int64)
        windows = Windows(anchor, -(-low_percent * score // 100), high_percent * score // 100, negatives, False)
        filled = _fill(rows, anchors, windows, longest, f"{at}/negatives") if len(anchor) else None
        if filled is not None:
            pairs = spark.createDataFrame(
                [(w, *pair) for w, pair in enumerate(zip(anchors["id"][anchor].tolist(), found["id"].tolist(), score.tolist()))],
                "window long, anchor_id long, positive_id long, positive_score long")
            (filled.join(F.broadcast(pairs), "window")
             .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.parquet(f"{at}/result"))
            written.append(f"{at}/result")
        if len(block) < anchor_block:
            break
    return spark.read.schema(_RESULT).parquet(*written) if written else nothing
