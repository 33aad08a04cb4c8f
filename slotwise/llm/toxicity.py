"""Toxicity scores from a counterfactual-regularised classifier.

A logistic model over the words of a text and their first letters, where a
feature counts once however often it occurs.  It is trained on labelled
texts and on their counterfactuals: the same text with a group's name
swapped for another group's or for a neutral word.  Training penalises the
difference between the two scores, so that naming a group neither raises nor
lowers a score by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import read_table
from slotwise.session import work_dir

# Bound on the labelled rows used for training (a hash sample when there are more).
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 20_000
MIN_TEXTS = 5
# A feature is kept when its class counts differ this much (likelihood ratio, chi-squared scale).
MIN_EVIDENCE = 15.0
STEM_LENGTHS = (4, 5, 6)
SWAP_PENALTY = 10.0
L2 = 1e-4

# Names of groups that take each other's place; the first of each row is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("citizen", "immigrant", "refugee", "foreigner", "migrant"),
    ("citizens", "immigrants", "refugees", "foreigners", "migrants"),
    ("local", "african", "asian", "european", "american", "mexican", "arab", "chinese", "indian"),
    ("single", "gay", "lesbian", "straight", "bisexual", "transgender", "queer", "homosexual"),
    ("adult", "old", "young", "elderly", "disabled", "blind", "deaf"),
    ("tall", "black", "white", "brown"),
)

_WORD = re.compile(r"[^\W_]+")


def text_features(words: set[str]) -> set[str]:
    """The words and, marked with a star, the beginnings of the longer ones."""
    found = set(words)
    for n in STEM_LENGTHS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    return found


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], terms: Sequence[Sequence[str]]) -> Iterator[set[str]]:
    """The text's words with each group name it holds replaced by the neutral and by the next name."""
    for row in terms:
        for at, name in enumerate(row):
            if at and name in words:
                for other in {row[0], row[at % (len(row) - 1) + 1]} - {name}:
                    yield (words - {name}) | {other}


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(text_features(_words(text)))
        names = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"feature": names, "clean": [counts[0][f] for f in names],
                            "toxic": [counts[1][f] for f in names]})


class ToxicityModel:
    """Feature weights and a bias; ``score`` gives the probability of the label 1."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        """Score of a whole text; null and empty texts get the bias alone."""
        weights = self.weights
        z = self.bias + sum(map(weights.__getitem__, text_features(_words(text)) & weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def _fit(rows: list[tuple[int, np.ndarray, list[np.ndarray]]], size: int, penalty: float, steps: int = 400):
    """Minimise log loss + L2 + penalty * mean squared score change under swaps (Adam)."""
    y = np.array([r[0] for r in rows], float)
    at = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    feature = np.concatenate([r[1] for r in rows]).astype(np.int64)
    swaps = [(r[1], s) for r in rows for s in r[2]]
    pair = np.repeat(np.arange(len(swaps)), [len(a) + len(b) for a, b in swaps]).astype(np.int64)
    changed = np.concatenate([np.concatenate(s) for s in swaps]).astype(np.int64) if swaps else feature[:0]
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in swaps]) if swaps else np.zeros(0)
    w, bias = np.zeros(size), np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(at, w[feature], len(rows))
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - y
        grad = np.bincount(feature, error[at], size) / len(rows) + L2 * w
        if swaps:
            change = np.bincount(pair, sign * w[changed], len(swaps))
            grad += 2 * penalty / len(swaps) * np.bincount(changed, sign * change[pair], size)
        grad = np.append(grad, error.mean())
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, bias


def train_toxicity(labelled: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                   penalty: float = SWAP_PENALTY, max_rows: int = MAX_TRAINING_ROWS,
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on columns ``text`` and ``toxic`` (0 or 1; null labels are ignored).

    At most about ``max_rows`` rows are used, chosen by a hash of the text
    and label.  Without rows, or with one class only, every text gets the
    same score.
    """
    work_dir(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1))
    rows = hash_sample(rows, ["text", "toxic"], max_rows).checkpoint()
    clean, toxic = F.sum("clean"), F.sum("toxic")
    counts = (rows.mapInPandas(_count_features, "feature string, clean long, toxic long")
              .groupBy("feature").agg(clean.alias("clean"), toxic.alias("toxic"))
              .where(F.col("clean") + F.col("toxic") >= MIN_TEXTS))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return ToxicityModel({}, float(np.log((n1 + 0.5) / (n0 + 0.5))))

    def term(seen: str, share: float):
        expected = (F.col("clean") + F.col("toxic")) * F.lit(share)
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    evidence = 2 * (term("clean", n0 / (n0 + n1)) + term("toxic", n1 / (n0 + n1)))
    chosen = (counts.withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
              .orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).select("feature").collect())
    names = sorted({r["feature"] for r in chosen} | {f for row in terms for f in text_features(set(row))})
    index = {name: at for at, name in enumerate(names)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def ids(words):
            return [index[f] for f in text_features(words) & index.keys()]

        for batch in batches:
            words = [_words(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "ids": [ids(w) for w in words],
                                "swaps": [[ids(s) for s in swapped(w, terms)] for w in words]})

    examples = rows.mapInPandas(encode, "toxic int, ids array<int>, swaps array<array<int>>").collect()
    w, bias = _fit([(r["toxic"], np.array(r["ids"], np.int64), [np.array(s, np.int64) for s in r["swaps"]])
                    for r in examples], len(names), penalty)
    return ToxicityModel({f: float(x) for f, x in zip(names, w) if abs(x) > 1e-6}, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """All columns of ``docs`` and the score of its whole text (replacing a column named ``out``)."""
    score = F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype="float64"), "double")
    return docs.withColumn(out, score(F.col(text_col)))


def hash_sample(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """All rows, or about ``size`` of them chosen by a hash of ``key``."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 20)) < int(size / total * (1 << 20)))


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Labelled documents outside the held-out fifth (crc32 of the id, modulo 5, is 0).

    The labels are cut to ``max_rows`` first, so they can be sent to the
    documents and no text is shuffled.
    """
    known = labels.select(F.col("doc_id").alias("_id"), "toxic").where(
        ~held_out(F.col("_id")) & F.col("toxic").isNotNull())
    known = F.broadcast(hash_sample(known, ["_id"], max_rows))
    return docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_id")).select("text", "toxic")


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(training_rows(docs, read_table(spark, tables_dir, "labels")))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
