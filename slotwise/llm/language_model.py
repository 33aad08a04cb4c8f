"""Log probabilities of texts from a hashed maximum-entropy language model.

A word's probability is factored by its class: P(class | words before) times
P(word | class).  The first factor is a softmax over all classes whose
weights are found by hashing n-gram and skip features of the words before.
The second is a softmax with one bias per word, whose best values are known
without iterating: the word's discounted share of its class, the discounts
going to words never seen.  The most frequent words are classes of their own;
the others share a class by their last letters, so an unseen word has one too.

Counts come from all training texts.  Weights are trained by gradient steps
over all training texts: in each round every task starts from the same
weights, learns from its own texts, and the changes are averaged.  Word counts
may outgrow any task, so only the most frequent words are held in memory; the
other words of each text are joined with the table of counts.

The table of weights grows with the square root of the training tokens, and so
does the number of tasks in a round.  What the tasks exchange is their number
times the table, which thus stays a fixed share of the texts at every size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import read_table, utf8
from slotwise.session import work_dir

END = b" "  # stands for the end of a text; no word holds a space
CLASSES = 64
OWN_CLASSES = 23
# Rows of weights: so many per square root of the training tokens, at least LEAST_ROWS, in whole slabs.
ROWS_PER_ROOT, LEAST_ROWS, SLAB_ROWS = 4, 1 << 14, 1 << 10
# The most frequent words, held in memory by every task.
KNOWN_WORDS = 1 << 17
# A quarter as many of these as there are rows count as themselves in features; other words count as their class.
ROWS_PER_FEATURE_WORD = 4
# Share of the training texts in each round of gradient steps.
ROUNDS = (0.1, 0.3, 0.6)
RATE = 0.3
# A task learns from at least this many tokens for each row of weights that it hands on: about eight times its bytes.
TOKENS_PER_ROW = 170
_BATCH, _GROUP, _TASK_GROUPS = 4096, 1 << 16, 64
_CHANGES = "slab int, seen binary, change binary"


def spelling_class(word: bytes) -> int:
    """Class, by its last two bytes, of a word without a class of its own."""
    return OWN_CLASSES + 1 + (word[-1] * 31 + word[-2:][0] * 7) % (CLASSES - OWN_CLASSES - 1)


def weight_rows(tokens: int) -> int:
    """Rows of weights for a corpus of so many tokens."""
    return -(-max(LEAST_ROWS, int(ROWS_PER_ROOT * tokens ** 0.5)) // SLAB_ROWS) * SLAB_ROWS


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter()
        for text in batch["_text"]:
            counts.update(text.lower().split())
        words = list(counts)
        yield pd.DataFrame({"word": [*words, END], "class": [*map(spelling_class, words), OWN_CLASSES],
                            "n": [*counts.values(), len(batch)]})


class _Codes(dict):
    """Word to code: a known word's place, or for any other word the places' end plus its class."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + spelling_class(word)


class Vocabulary:
    """Known words with their counts, and the totals of every class."""

    def __init__(self, known: list[tuple[bytes, int]], totals: dict[int, tuple[int, int]], discount: float,
                 tokens: int, types: int):
        """``known``: END first, then words by falling count; ``totals``: (tokens, types) by class."""
        self.tokens, self.types, self.rows = tokens, types, weight_rows(tokens)
        self.codes = _Codes({word: at for at, (word, _) in enumerate(known)})
        count = np.array([n for _, n in known] + [0] * CLASSES, float)
        self.words = len(known)
        own = min(OWN_CLASSES, self.words - 1)
        self.classes = np.array([OWN_CLASSES, *range(own), *(spelling_class(w) for w, _ in known[own + 1:]),
                                 *range(CLASSES)], np.int64)
        self.feature_words = min(self.rows // ROWS_PER_FEATURE_WORD, self.words)
        self.feature = np.where(np.arange(len(count)) < self.feature_words, np.arange(len(count)),
                                self.feature_words + self.classes)
        size, kinds = np.ones(CLASSES), np.zeros(CLASSES)
        for k, (n, t) in totals.items():
            size[k], kinds[k] = n, t
        self.bias = np.log(size / size.sum()).astype(np.float32)
        # log10 of what a class leaves to unseen words, before dividing by its size
        self.unseen = np.log10(np.where(kinds > 0, discount * kinds, 1.0))
        shared = self.classes > OWN_CLASSES
        with np.errstate(divide="ignore", invalid="ignore"):
            inside = np.where(count > 0, np.log10(count - discount), 0.0) - np.log10(size[self.classes])
        self.inside = np.where(shared, inside, 0.0)
        self.base = np.log10(count + 1)


class _Texts:
    """Tokens of a group of texts, each closed by END."""

    def __init__(self, rows: list[list[bytes]], vocabulary: Vocabulary):
        self.words = [w for words in rows for w in (*words, END)]
        self.starts = np.cumsum([0, *(len(words) + 1 for words in rows)])[:-1]
        self.lengths = np.array([len(words) + 1 for words in rows])
        self.codes = np.fromiter(map(vocabulary.codes.__getitem__, self.words), np.int64, len(self.words))
        self.target = vocabulary.classes[self.codes]
        self.features = self._features(vocabulary.feature[self.codes], vocabulary.feature_words + CLASSES, vocabulary.rows)

    def _features(self, own: np.ndarray, none: int, rows: int) -> np.ndarray:
        """Rows of weights of: the word before; the two before; the second and the third before alone."""
        place = np.arange(len(own)) - np.repeat(self.starts, self.lengths)
        back = [np.where(place >= k, np.roll(own, k), none) for k in (1, 2, 3)]
        mixed = [back[0], back[0] * (none + 1) + back[1] + (1 << 40), back[1] + (2 << 40), back[2] + (3 << 40)]
        hashed = [(m.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32) for m in mixed]
        return (np.column_stack(hashed) * np.uint64(rows) >> np.uint64(32)).astype(np.int64)


def _groups(texts, vocabulary: Vocabulary) -> Iterator[tuple[int, _Texts]]:
    """Texts in groups of about _GROUP tokens, each with the place of its first text."""
    rows, size, first = [], 0, 0
    for at, text in enumerate(texts):
        rows.append(text.lower().split())
        size += len(rows[-1]) + 1
        if size >= _GROUP:
            yield first, _Texts(rows, vocabulary)
            rows, size, first = [], 0, at + 1
    if rows:
        yield first, _Texts(rows, vocabulary)


def _class_scores(features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    scores = weights.take(features[:, 0], axis=0)
    scores += bias
    for k in range(1, features.shape[1]):
        scores += weights.take(features[:, k], axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def _sum_runs(values: np.ndarray, order: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Sum of ``values[order]`` over each run of ``times`` rows that starts at ``first``, longest run first."""
    sums = values.take(order[first], axis=0)
    longer = len(times) - np.cumsum(np.bincount(times))  # runs of more than k rows, by k
    for k in range(1, len(longer)):
        more = longer[k]
        if more <= 16:
            for run in range(more):
                sums[run] += values.take(order[first[run] + k:first[run] + times[run]], axis=0).sum(axis=0)
            break
        sums[:more] += values.take(order[first[:more] + k], axis=0)
    return sums


def _equal_together(values: np.ndarray) -> np.ndarray:
    """Order that puts equal numbers below 2**32 side by side; numpy sorts 16 bits at a time fastest."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    if values.max() >> 16:
        order = order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def gradient_steps(texts: _Texts, weights: np.ndarray, bias: np.ndarray, seen: np.ndarray,
                   squares: np.ndarray) -> None:
    """Lower the log loss of the texts' classes, changing ``weights`` in place."""
    for at in range(0, len(texts.target), _BATCH):
        features, target = texts.features[at:at + _BATCH], texts.target[at:at + _BATCH]
        error = np.exp(_class_scores(features, weights, bias))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        flat = features.ravel()
        order = _equal_together(flat)
        flat = flat[order]
        first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
        times = np.diff(first, append=len(flat))
        longest = np.argsort(-times, kind="stable")
        first, times = first[longest], times[longest]
        rows = flat[first]
        change = _sum_runs(error, order // features.shape[1], first, times)
        squares[rows] += np.einsum("ij,ij->i", change, change)
        seen[rows] += times
        change *= (RATE / np.sqrt(squares[rows]))[:, None]
        weights[rows] -= change


def _learn(vocabulary: Vocabulary, weights: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, seen = weights.copy(), np.zeros(len(weights), np.float32)
        squares = np.ones(len(weights), np.float32)
        for batch in batches:
            for _, texts in _groups(batch["_text"], vocabulary):
                gradient_steps(texts, own, vocabulary.bias, seen, squares)
        for slab, at in enumerate(range(0, len(weights), SLAB_ROWS)):
            part = slice(at, at + SLAB_ROWS)
            if seen[part].any():
                yield pd.DataFrame({"slab": [slab], "seen": [seen[part].tobytes()],
                                    "change": [(own[part] - weights[part]).astype(np.float16).tobytes()]})

    return run


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Average each weight's changes by how often its feature was seen; averages can be averaged again."""
    sums = {}
    for batch in batches:
        for slab, seen, change in batch[["slab", "seen", "change"]].itertuples(index=False):
            seen = np.frombuffer(seen, np.float32)
            change = np.frombuffer(change, np.float16).reshape(len(seen), -1).astype(np.float32)
            total = sums.setdefault(slab, [np.zeros_like(seen), np.zeros_like(change)])
            total[0] += seen
            total[1] += change * seen[:, None]
    yield pd.DataFrame({"slab": list(sums), "seen": [s.tobytes() for s, _ in sums.values()], "change": [
        (c / np.maximum(s, 1)[:, None]).astype(np.float16).tobytes() for s, c in sums.values()]})


class LanguageModel:
    """A vocabulary, the table of counts and the class weights; ``score`` applies them."""

    def __init__(self, vocabulary: Vocabulary, counts: DataFrame, weights: np.ndarray):
        self.vocabulary, self.counts, self.weights = vocabulary, counts, weights

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """id, n_tokens, n_known, train_tokens, base_score, score per document.

        ``score`` is the model's log10 probability of the whole text and its
        end, ``base_score`` that of add-one word frequencies.  A null text
        counts as empty.  Every row is scored on its own, also without an id.
        """
        vocabulary, weights = self.vocabulary, self.weights

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = batch["row"].to_numpy()
                for first, texts in _groups(batch["_text"], vocabulary):
                    own = slice(first, first + len(texts.starts))
                    yield from _score_texts(rows[own], batch["id"][own], texts, vocabulary, weights)

        # ids travel as strings: beside a null, pandas would round large numbers
        parts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").cast("string").alias("id"),
                             utf8(text_col).alias("_text"))
                 .mapInPandas(run, "row long, id string, word binary, n long, unseen double, n_tokens long, n_known long, "
                                   "base double, model double"))
        rare = self.counts.select(F.col("word").alias("_word"), F.col("n").alias("_count"))
        count = F.coalesce("_count", F.lit(0))
        inside = F.when(count > 0, F.log10(count - F.lit(self.discount))).otherwise(F.col("unseen"))
        per_token = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
        return (parts.join(rare, parts["word"] == rare["_word"], "left")
                .groupBy("row").agg(
                    F.max("id").cast("long").alias("id"),
                    F.sum("n_tokens").alias("n_tokens"),
                    F.sum(F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
                    F.sum(F.col("base") + F.col("n") * F.log10(count + 1)).alias("base"),
                    F.sum(F.col("model") + F.when(F.col("n") > 0, F.col("n") * inside).otherwise(0.0)).alias("score"))
                .select(F.col("id").alias(id_col), "n_tokens", "n_known",
                        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * per_token).alias("base_score"), "score"))

    discount = 0.75


def _score_texts(rows: np.ndarray, ids: pd.Series, texts: _Texts, vocabulary: Vocabulary,
                 weights: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row per text with what known words add, and one per text and other word."""
    logs = np.empty(len(texts.target))
    for at in range(0, len(logs), _BATCH):
        scores = _class_scores(texts.features[at:at + _BATCH], weights, vocabulary.bias)
        right = scores[np.arange(len(scores)), texts.target[at:at + _BATCH]]
        logs[at:at + _BATCH] = (right - np.log(np.exp(scores).sum(axis=1))) / np.log(10)
    known = texts.codes < vocabulary.words

    def total(values):
        return np.add.reduceat(values, texts.starts)

    # a text's own row needs a word that is no word: rows without one would all meet in one task
    yield pd.DataFrame({"row": rows, "id": ids.tolist(), "word": [b" %d" % i for i in rows.tolist()], "n": 0, "unseen": 0.0,
                        "n_tokens": texts.lengths, "n_known": total(known.astype(np.int64)),
                        "base": total(vocabulary.base[texts.codes]),
                        "model": total(logs + vocabulary.inside[texts.codes])})
    rare = np.flatnonzero(~known)
    text = np.searchsorted(texts.starts, rare, "right") - 1
    found = Counter(zip(text.tolist(), map(texts.words.__getitem__, rare.tolist())))
    if found:
        at, words = zip(*found)
        yield pd.DataFrame({"row": rows[list(at)], "id": None, "word": words, "n": list(found.values()),
                            "unseen": vocabulary.unseen[[spelling_class(w) for w in words]],
                            "n_tokens": 0, "n_known": 0, "base": 0.0, "model": 0.0})


def train_language_model(texts: DataFrame, text_col: str = "text", known_words: int = KNOWN_WORDS) -> LanguageModel:
    """Count the words of all ``texts`` and train the class weights on all of them.

    Null texts count as empty.  Without any text every word is unseen.
    """
    spark = texts.sparkSession
    work_dir(spark)
    rows = texts.select(utf8(text_col).alias("_text"))
    counts = (rows.mapInPandas(_count_words, "word binary, class int, n long")
              .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")).checkpoint())
    # the smallest count that leaves at most known_words words at or above it
    sizes = counts.groupBy("n").count().orderBy(F.desc("n"))
    least, held = 1, 0
    for row in sizes.toLocalIterator():
        held += row["count"]
        if held > known_words:
            least = row["n"] + 1
            break
    frequent = (F.col("n") >= least) | (F.col("word") == F.lit(END))
    known = sorted(((bytes(r["word"]), r["n"]) for r in counts.where(frequent).select("word", "n").collect()),
                   key=lambda r: (r[0] != END, -r[1], r[0])) or [(END, 0)]
    own = {word: at for at, (word, _) in enumerate(known[1:OWN_CLASSES + 1])}
    totals = {r["class"]: (r["n"], r["kinds"]) for r in
              counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    tokens, types = sum(n for n, _ in totals.values()), sum(t for _, t in totals.values())
    for word, n in known[1:OWN_CLASSES + 1]:
        spelled = spelling_class(word)
        totals[spelled] = (totals[spelled][0] - n, totals[spelled][1] - 1)
        totals[own[word]] = (n, 1)
    vocabulary = Vocabulary(known, {k: t for k, t in totals.items() if t[0] > 0}, LanguageModel.discount, tokens, types)
    weights, low = np.zeros((vocabulary.rows, CLASSES), np.float32), 0.0
    tasks = max(spark.sparkContext.defaultParallelism, tokens // (TOKENS_PER_ROW * vocabulary.rows))
    turn = F.pmod(F.xxhash64("_text"), F.lit(1 << 20)) / float(1 << 20)
    for share in ROUNDS:
        part = rows.where((turn >= low) & (turn < low + share + 1e-9))
        low += share
        learned = part.coalesce(tasks).mapInPandas(_learn(vocabulary, weights), _CHANGES)
        # first among groups of tasks, so that no task reads what all others learned
        averaged = learned.repartition("slab", F.spark_partition_id() % _TASK_GROUPS).mapInPandas(_average, _CHANGES)
        changes = averaged.repartition("slab").mapInPandas(_average, _CHANGES).select("slab", "change").collect()
        for r in changes:
            weights[r["slab"] * SLAB_ROWS:(r["slab"] + 1) * SLAB_ROWS] += np.frombuffer(r["change"], np.float16).reshape(-1, CLASSES)
    return LanguageModel(vocabulary, counts.where(~frequent), weights)


def held_out(doc_id):
    """The seventh of the documents that the model does not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = train_language_model(docs.where(~held_out(F.col("doc_id")))).score(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
