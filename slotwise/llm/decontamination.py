"""Documents that hold benchmark items, found by the items' rarest word shingles.

A document holds an item if some passage as long as the item is similar
enough to it, by the weighted similarity of their word shingles.  A passage
with similarity s has at least the share s of the item's shingles.  So of any
choice of slightly more than the share 1 - s of them it has at least one:
only these few are looked up, and no passage is missed.  Around each one
found, the similarities of all passages are running sums over the shingles
that the document and the item share.

Items wait in every task in blocks of bounded size; documents stream by, and
no text is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Items searched for in one pass over the documents.
ITEM_BLOCK = 20_000
# Texts are searched together until they have so many words; no text is cut.
_GROUP_WORDS = 1 << 16
# Bits of a shingle's hash that choose its mark.
_MARK_BITS = 22

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower().replace("_", " "))


def shingle_weights(words: list[str], width: int = SHINGLE_WORDS) -> Counter:
    """How often each shingle occurs; fewer words than ``width`` are one shingle."""
    if len(words) <= width:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*(words[k:] for k in range(width))))


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Sum of the smaller weights over the sum of the larger ones."""
    both = sum((a & b).values())
    every = sum(a.values()) + sum(b.values()) - both
    return both / every if every else 0.0


class _Hashes(dict):
    """Word to 64-bit hash, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text starts and the last one ends."""
        bounds = np.cumsum([0, *map(len, texts)])
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, bounds[-1]), bounds


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` word hashes in a row."""
    mixed = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += words[k:k + len(mixed)]
    return mixed


def best_passage(text: np.ndarray, near: np.ndarray, size: int, shingles: np.ndarray,
                 times: np.ndarray) -> tuple[float, int]:
    """Highest similarity of a passage of ``size`` shingles to an item, and its first place.

    ``text`` has the shingles of a whole text, ``near`` rising places in it:
    passages with one of them are compared.  A passage may reach over the
    text's ends and has only the shingles within.  The item has the sorted
    ``shingles``, each so many ``times``.
    """
    best = 0.0, 0
    for run in np.split(near, np.flatnonzero(np.diff(near) >= size) + 1):
        low, high = int(run[0]) - size + 1, int(run[-1])
        start = max(low, 0)
        part = text[start:high + size]
        kind = np.minimum(np.searchsorted(shingles, part), len(shingles) - 1)
        at = np.flatnonzero(shingles[kind] == part)
        at = at[np.argsort(kind[at], kind="stable")]
        kind, at = kind[at], at + start
        # a shingle counts in the passages that do not have it before as often as the item does
        back = np.arange(len(at)) - times[kind]
        often, back = back >= 0, np.maximum(back, 0)
        often &= kind[back] == kind
        since = np.maximum(np.maximum(at - size, np.where(often, at[back], low - 1)) + 1, low)
        until = np.maximum(np.minimum(at, high) + 1, since)
        length = high - low + 1
        both = np.cumsum(np.bincount(since - low, minlength=length)[:length]
                         - np.bincount(until - low, minlength=length)[:length])
        first = np.arange(low, high + 1)
        held = np.minimum(first + size, len(text)) - np.maximum(first, 0)
        similarity = both / (size + held - both)
        top = int(similarity.argmax())
        if similarity[top] > best[0]:
            best = float(similarity[top]), low + top
    return best


class _Index:
    """Items whose shingles have the same width, and the shingles that lead to them."""

    def __init__(self, items: list[int], texts: list[list[str]], width: int, min_similarity: float):
        self.items, self.width = np.array(items), width
        words, bounds = _Hashes().of(texts)
        lengths = np.diff(bounds)
        self.sizes = lengths - width + 1
        places = np.arange(self.sizes.sum()) + np.repeat(np.arange(len(texts)) * (width - 1), self.sizes)
        item, shingle = np.repeat(np.arange(len(texts)), self.sizes), shingle_hashes(words, width)[places]
        ends = np.cumsum([0, *map(len, chain.from_iterable(texts))])
        letters = (ends[width:] - ends[:-width])[places]
        order = np.lexsort((shingle, item))
        item, shingle, letters = item[order], shingle[order], letters[order]
        first = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (shingle[1:] != shingle[:-1])))
        self.times = np.diff(first, append=len(item))
        item, self.shingles, letters = item[first], shingle[first], letters[first]
        self.starts = np.searchsorted(item, np.arange(len(texts) + 1))
        # first those in few items, then long ones, until a similar passage cannot lack all of them
        _, which, sharing = np.unique(self.shingles, return_inverse=True, return_counts=True)
        order = np.lexsort((self.shingles, -letters, sharing[which], item))
        before = np.cumsum(self.times[order]) - self.times[order]
        before -= before[self.starts[:-1]][item]
        spare = self.sizes - np.ceil(min_similarity * self.sizes - 1e-9)
        chosen = order[before <= spare[item]]
        chosen = chosen[np.argsort(self.shingles[chosen], kind="stable")]
        self.telling, self.leads = self.shingles[chosen], item[chosen]

    def marks(self) -> np.ndarray:
        marks = np.zeros(1 << _MARK_BITS, bool)
        marks[self.telling >> np.uint64(64 - _MARK_BITS)] = True
        return marks

    def search(self, words: np.ndarray, bounds: np.ndarray, marks: np.ndarray,
               min_similarity: float) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) of the best passage of each item that a text holds."""
        places = shingle_hashes(words, self.width)
        at = np.flatnonzero(marks[places >> np.uint64(64 - _MARK_BITS)])
        low, high = (np.searchsorted(self.telling, places[at], side) for side in ("left", "right"))
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        lead = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        at, item = np.repeat(at, count), self.leads[lead]
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + self.width <= bounds[text + 1]
        at, item, text = at[inside], item[inside], text[inside]
        order = np.lexsort((at, item, text))
        at, item, text = at[order], item[order], text[order]
        if not len(at):
            return
        new = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (text[1:] != text[:-1])))
        for near, i, t in zip(np.split(at, new[1:]), item[new], text[new]):
            own = slice(self.starts[i], self.starts[i + 1])
            similarity, first = best_passage(places[bounds[t]:bounds[t + 1] - self.width + 1], near - bounds[t],
                                             int(self.sizes[i]), self.shingles[own], self.times[own])
            if similarity >= min_similarity:
                yield int(t), int(self.items[i]), first


def build_indexes(items: list[list[str]], min_similarity: float, width: int) -> list[_Index]:
    """An index for each shingle width; an item of fewer words than ``width`` is one shingle."""
    widths = {}
    for at, words in enumerate(items):
        widths.setdefault(min(width, len(words)), []).append(at)
    return [_Index(at, [items[k] for k in at], w, min_similarity) for w, at in widths.items()]


def _search(items: list[tuple[int, list[str]]], min_similarity: float, width: int):
    """Find items in batches of documents: (id, item, similarity, first word)."""
    indexes = build_indexes([words for _, words in items], min_similarity, width)
    known = [(item, " ".join(words)) for item, words in items]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, marks = _Hashes(), [index.marks() for index in indexes]
        for batch in batches:
            found = []
            for row, texts in _groups(batch["_text"]):
                words, bounds = hashes.of(texts)
                for index, marked in zip(indexes, marks):
                    for text, item, first in index.search(words, bounds, marked, min_similarity):
                        item_id, own = known[item][0], known[item][1].split(" ")
                        passage = texts[text][max(first, 0):first + len(own)]
                        similarity = weighted_similarity(shingle_weights(passage, width), shingle_weights(own, width))
                        if similarity >= min_similarity:
                            found.append((batch["id"].iat[row + text], item_id, similarity, max(first, 0)))
            yield pd.DataFrame(found, columns=["id", "item_id", "similarity", "first_word"], dtype=object)

    return run


def _groups(texts: pd.Series) -> Iterator[tuple[int, list[list[str]]]]:
    """Words of texts in groups of about _GROUP_WORDS words, each with the place of its first text."""
    group, size, first = [], 0, 0
    for at, text in enumerate(texts):
        group.append(words_of(text))
        size += len(group[-1])
        if size >= _GROUP_WORDS:
            yield first, group
            group, size, first = [], 0, at + 1
    if group:
        yield first, group


def _follows(item_id: int | None, text: str):
    """Whether an item comes after the given one in the order (item_id, text), nulls first."""
    own = F.col("item_id")
    later = own.isNotNull() if item_id is None else own > item_id
    return later | (own.eqNullSafe(F.lit(item_id)) & (F.col("text") > text))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                       width: int = SHINGLE_WORDS, item_block: int = ITEM_BLOCK, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds: id, item_id, similarity, first_word.

    ``similarity`` is that of the best passage, ``first_word`` its place in
    the document (from 0).  Case and punctuation don't count.  Null and empty
    texts and items match nothing.  A larger benchmark is searched for in
    blocks of ``item_block`` items, one pass over the documents each.
    """
    # ids travel as strings: beside a null, pandas would round large numbers
    rows = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.col(text_col).alias("_text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text")).where(
        F.col("text").isNotNull()).distinct()
    schema, found, last = "id string, item_id long, similarity double, first_word long", [], None
    while True:
        after = items if last is None else items.where(_follows(*last))
        block = after.orderBy("item_id", "text").limit(item_block).collect()
        known = [(r["item_id"], w) for r in block if (w := words_of(r["text"]))]
        if known:
            found.append(rows.mapInPandas(_search(known, min_similarity, width), schema))
        if len(block) < item_block:
            break
        last = tuple(block[-1])
    result = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    return result.select(F.col("id").cast("long").alias(id_col), "item_id", "similarity", "first_word")


def find_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
