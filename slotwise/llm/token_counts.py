"""Exact token counts of whole texts by rank-synchronous merging.

A text's pre-tokens are looked up among those counted before.  The new ones
of many texts are held together as one ragged numpy array of symbols, and in
each step every pre-token merges its own lowest-ranked pair, all at once.
What is left of a pre-token when no pair of it can merge is its token count.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from slotwise.llm.common import read_table, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Pre-tokens whose counts a task keeps, twice: those of late and those before.
REMEMBERED = 200_000
# Characters of text split at a time.
PART_CHARS = 1 << 20

_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_WORD_END = regex.compile(r"\S(?=\s)")
_NONE = np.iinfo(np.int32).max


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in printable else next(other)) for b in range(256)]


class Merges:
    """The merge rules of a byte-level BPE vocabulary file, applied to many pre-tokens together."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        kind, model, added = rules["pre_tokenizer"], rules["model"], rules["added_tokens"]
        if (kind["type"], kind["add_prefix_space"], kind["use_regex"], rules["normalizer"]) != ("ByteLevel", False, True, None) \
                or model["ignore_merges"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        names = sorted((regex.escape(t["content"]) for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(names)) if names else None
        vocabulary, pairs = model["vocab"], [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.first = np.array([vocabulary[c] for c in _byte_symbols()], np.int64)
        self.size = len(vocabulary)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], _NONE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word when nothing can merge any more."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        left, own = lengths.copy(), np.arange(len(words))
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[np.cumsum(lengths) - 1] = _NONE
        while len(own):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            live = lowest < _NONE
            if not live.all():
                left[own[~live]] = lengths[~live]
                stay = np.repeat(live, lengths)
                symbols, ranks, own, lengths, lowest = symbols[stay], ranks[stay], own[live], lengths[live], lowest[live]
                if not len(own):
                    break
                starts = np.cumsum(lengths) - lengths
            at = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            touching = np.diff(at, prepend=-2) == 1
            if touching.any():  # a pair of equal symbols overlaps the next one: every second one merges, from the left
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(touching, 0, place))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            lengths = np.add.reduceat(stay, starts, dtype=np.int64)
            symbols, ranks = symbols[stay], ranks[stay]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self._ranks(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            ranks[np.cumsum(lengths) - 1] = _NONE
        return left


class TokenCounter:
    """Counts the tokens of texts and remembers the pre-tokens met lately."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.merges, self.remembered = Merges(path), remembered
        self.known: dict[str, int] = {}
        self.before: dict[str, int] = {}

    def _words(self, text: str) -> list[str]:
        words = _SPLIT.findall(text)
        if not text.isascii() and any(not w.isprintable() and any(unicodedata.category(c) == "Cn" for c in w)
                                      for w in words):
            # what is a letter differs between Unicode versions: the tokenizer's own decides
            words = [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
        return words

    def _parts(self, text: str):
        """Pieces of at most about PART_CHARS; cut before white space, they split as the whole text does."""
        at = 0
        while len(text) - at > PART_CHARS and (end := _WORD_END.search(text, at + PART_CHARS)):
            yield text[at:end.end()]
            at = end.end()
        yield text[at:]

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.before, self.known, new = self.known, {}, words
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        new = [w for w in new if w not in self.before]
        if new:
            self.known.update(zip(new, self.merges.count([w.encode() for w in new]).tolist()))

    def count(self, texts: list[str]) -> np.ndarray:
        counts, held, size = np.zeros(len(texts), np.int64), [], 0

        def add_up():
            self._learn(set().union(*(words for _, words in held)))
            for at, words in held:
                counts[at] += sum(map(self.known.__getitem__, words))
            held.clear()

        for at, text in enumerate(texts):
            plain = self.merges.special.split(text) if self.merges.special else [text]
            counts[at] = len(plain) - 1
            for piece in plain:
                for part in self._parts(piece):
                    held.append((at, self._words(part)))
                    size += len(part)
                    if size > PART_CHARS:
                        add_up()
                        size = 0
        add_up()
        return counts


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row's whole text.

    Counts equal those of the tokenizer library for the vocabulary file at
    ``path``, without tokens added at the ends; a special token's string
    inside a text is that one token.  Null and empty texts have no tokens.
    Repeated rows and null ids stay as they are; other columns are left out.
    """
    path = path or tokenizer_file(VOCABULARY)
    tokens = F.pandas_udf(lambda texts: pd.Series(_counter(path).count(texts.tolist())), "long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_tokens(read_table(spark, tables_dir, "documents"))
