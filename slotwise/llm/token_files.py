"""Compressed files of token ids: interleaved range coding with shared frequencies.

One table of token frequencies, counted over the whole corpus, codes every
block.  A block holds whole documents and is coded by LANES asymmetric
numeral system states in turn, so numpy codes LANES tokens at a time.  The
states are saved every CHECKPOINT_STEPS steps, and decoding can start at any
of these points, in parallel.  A checksum guards each block.

The files are Parquet: ``frequencies`` and ``blocks``, one row per block, in
ascending order of document id within and across parts.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwise.llm.common import read_table, tokenizer_file, utf8
from slotwise.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SCALE_BITS = 20
LANES = 2048
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 256
REMEMBERED_WORDS = 200_000
# not the letters that normalizing ends with a mark, as that and the punctuation are one piece
LETTER_AND_PUNCTUATION = (r"([^\PL\x{130}\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}-\x{A5E}\x{B5C}\x{B5D}\x{F43}-\x{F69}"
                          r"\x{FB1D}-\x{FB4E}])([!-/:-@\[-`{-~])")

_SCALE, _LOW, _32 = np.uint64(SCALE_BITS), np.uint64(1 << 31), np.uint64(32)
_SLOT = np.uint64((1 << SCALE_BITS) - 1)


def id_type(tokenizer: Tokenizer) -> np.dtype:
    """Two bytes an id if the vocabulary allows it, else four."""
    return np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


class WordIds:
    """Ids of words.  Words not met for long are forgotten, those met again are kept."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.type = id_type(self.tokenizer)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as integers of ``type``; no word comes twice."""
        if len(self.known) > REMEMBERED_WORDS:
            self.before, self.known = self.known, {}
        new = []
        for word in words:
            if word not in self.known:
                if word in self.before:
                    self.known[word] = self.before[word]
                else:
                    new.append(word)
        self._learn(new)
        return list(map(self.known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        # the model takes one piece at a time; lower-case ASCII letters are one as they stand
        pieces = {w: w for w in words if w.isascii() and w.isalpha() and w.islower()}
        accented = [w for w in words if not w.isascii() and w.isalpha()]
        for at in range(0, len(accented), 1000):
            pieces.update(self._pieces(accented[at:at + 1000]))
        tokenize = self.tokenizer.model.tokenize
        for word, piece in pieces.items():
            self.known[word] = self._pack([token.id for token in tokenize(piece)])
        other = [w for w in words if w not in pieces]
        for at in range(0, len(other), 1000):
            part = other[at:at + 1000]
            coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((word, self._pack(c.ids)) for word, c in zip(part, coded))

    def _pieces(self, words: list[str]) -> dict[str, str]:
        """What the model gets for words of letters, without those that do not stay letters once normalized."""
        normal = self.tokenizer.normalizer.normalize_str(" ".join(words)).split(" ")
        whole = [(word, n) for word, n in zip(words, normal) if n.isalpha()]
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(n for _, n in whole))
        return {word: piece for (word, _), (piece, _) in zip(whole, pieces, strict=True)}

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.type.char, ids).tobytes()


@cache
def _known(path: str) -> WordIds:
    return WordIds(path)


def _words(texts: list[bytes]) -> pa.Array:
    """Each text's words.  Letters are parted from the punctuation after them, and A-Z lower-cased as the tokenizer
    does, except in texts where accents to be joined or special tokens may occur."""
    odd = [any(map(t.__contains__, (b"\xcc", b"\xcd", b"\xca\xbe", b"<|"))) for t in texts]
    whole = pa.array(texts, pa.large_binary()).cast(pa.large_string())
    parted = pc.replace_substring_regex(pc.ascii_lower(whole), LETTER_AND_PUNCTUATION, r"\1 \2")
    return pc.ascii_split_whitespace(pc.if_else(pa.array(odd, pa.bool_()), whole, parted))


def encode_texts(texts: list[bytes], path: str, end_id: int = END_ID) -> list[bytes]:
    """Ids of whole UTF-8 texts and the end id, as integers of the tokenizer's ``id_type``.

    The tokenizer drops white space and never looks across it, nor from
    letters to the punctuation after them.  So each distinct word is encoded
    once and remembered.
    """
    known, split = _known(path), _words(texts)
    words = split.flatten().dictionary_encode()
    ids = pa.array(known.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
    coded = type(split).from_arrays(split.offsets, ids.take(words.indices))
    end = np.array([end_id], known.type).tobytes()
    return [text + end for text in pc.binary_join(coded, pa.scalar(b"", ids.type)).to_pylist()]


class Frequencies:
    """Token frequencies scaled to sum to 2**SCALE_BITS, each at least 1."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.uint32), counts[order].astype(float)
        if len(ids) > 1 << (SCALE_BITS - 1):
            raise ValueError("too many distinct tokens for the frequency scale")
        spare = (1 << SCALE_BITS) - len(ids)
        scaled = 1 + np.floor(counts * (spare / counts.sum())).astype(np.int64)
        scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
        self.size, self.start = scaled.astype(np.uint64), (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.place = np.zeros(int(self.ids[-1]) + 1, np.int64)
        self.place[self.ids] = np.arange(len(ids))
        self.slots = np.repeat(np.arange(len(ids), dtype=np.int32), scaled)


def encode_block(ids: np.ndarray, table: Frequencies) -> dict:
    """Code the ids of one block; ``steps``, ``offsets`` and ``states`` are its checkpoints."""
    steps = -(-len(ids) // LANES)
    places = table.place[np.append(ids, np.repeat(ids[:1], steps * LANES - len(ids)))].reshape(steps, LANES)
    sizes, starts = table.size[places], table.start[places]
    state, words, written, saved = np.full(LANES, _LOW), [], 0, []
    for step in range(steps - 1, -1, -1):
        size = sizes[step]
        full = state >= size << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype(np.uint32))
        written += len(words[-1])
        state = np.where(full, state >> _32, state)
        whole = state // size
        state = (whole << _SCALE) + (state - whole * size) + starts[step]
        if step % CHECKPOINT_STEPS == 0:
            saved.append((step, written, state))
    saved.reverse()
    return {"steps": [s for s, _, _ in saved], "offsets": [written - w for _, w, _ in saved],
            "states": b"".join(x.astype("<u8").tobytes() for _, _, x in saved),
            "words": np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""}


def decode_from(block: dict, checkpoint: int, count: int, table: Frequencies) -> np.ndarray:
    """Ids from one checkpoint of a block up to the next; ``count`` is the block's number of ids."""
    steps, total = [*block["steps"], -(-count // LANES)], np.frombuffer(block["words"], "<u4")
    state = np.frombuffer(block["states"], "<u8").reshape(-1, LANES)[checkpoint].astype(np.uint64)
    at, out = block["offsets"][checkpoint], []
    for _ in range(steps[checkpoint], steps[checkpoint + 1]):
        slot = state & _SLOT
        place = table.slots[slot]
        out.append(place)
        state = table.size[place] * (state >> _SCALE) + slot - table.start[place]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _32) | total[at:at + len(low)]
        at += len(low)
    return table.ids[np.concatenate(out)][:count - steps[checkpoint] * LANES]


def _tokenize(path: str, bounds: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                number = np.array([-1 << 63 if i is None else int(i) for i in rows["id"]], np.int64)
                yield pd.DataFrame({"part": np.searchsorted(bounds, number).astype(np.int32), "id": rows["id"],
                                    "ids": encode_texts(rows["_text"].tolist(), path)})

    return run


def _place(kind: np.dtype):
    """Number the ids of a sorted part: ``at`` counts those before each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, total = None, 0
        for batch in batches:
            at = []
            for own, ids in zip(batch["part"], batch["ids"]):
                part, total = own, total if own == part else 0
                at.append(total)
                total += len(ids) // kind.itemsize
            yield batch.assign(at=at)

    return run


def _count(kind: np.dtype):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = np.bincount(np.frombuffer(b"".join(batch["ids"][at:at + 1000]), kind))
                counts = np.pad(counts, (0, max(0, len(found) - len(counts))))
                counts[:len(found)] += found
        ids = np.flatnonzero(counts)
        yield pd.DataFrame({"token": ids, "count": counts[ids]})

    return run


def _write_blocks(table: Frequencies, kind: np.dtype):
    def block(rows: list[tuple]) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(r[3] for r in rows), kind).astype("<u4")
        return pd.DataFrame({
            "part": [rows[0][0]], "at": [rows[0][2]], "n_tokens": [len(ids)], "crc32": [zlib.crc32(ids)],
            "doc_ids": [[r[1] for r in rows]], "lengths": [[len(r[3]) // kind.itemsize for r in rows]],
            **{name: [value] for name, value in encode_block(ids, table).items()}})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for row in batch[["part", "id", "at", "ids"]].itertuples(index=False, name=None):
                length = len(row[3]) // kind.itemsize
                if rows and (size + length > BLOCK_TOKENS or row[0] != rows[0][0]
                             or row[2] != rows[-1][2] + len(rows[-1][3]) // kind.itemsize):
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += length
        if rows:
            yield block(rows)

    return run


_BLOCK = ("part int, at long, n_tokens long, crc32 long, doc_ids array<string>, lengths array<long>, "
          "steps array<long>, offsets array<long>, states binary, words binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append the end id, and write the files under ``path``.

    Null texts count as empty; an empty table gives files without blocks.
    Rows without an id come first, and rows with the same id follow each other.  The tokens are written once
    beside the files, to be counted and then coded.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # ids travel as strings: beside a null, pandas would round large numbers
    rows = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), utf8(text_col).alias("_text"))
    shares = [k / parts for k in range(1, parts)]
    bounds = rows.select(F.percentile_approx(F.col("id").cast("long"), shares, 1_000)).first()[0] if shares else []
    tokens = f"{path}/tokens"
    tokenizer = tokenizer_path or tokenizer_file(TOKENIZER)
    kind = id_type(Tokenizer.from_file(tokenizer))
    (rows.mapInPandas(_tokenize(tokenizer, np.array(bounds or [], np.int64)),
                      "part int, id string, ids binary")
     .repartitionById(parts, "part").sortWithinPartitions("part", F.col("id").cast("long"), "ids")
     .mapInPandas(_place(kind), "part int, id string, at long, ids binary")
     .write.parquet(tokens))
    coded = spark.read.parquet(tokens)
    (coded.select("ids").mapInPandas(_count(kind), "token long, count long").groupBy("token")
     .agg(F.sum("count").alias("count")).write.parquet(f"{path}/frequencies"))
    counts = spark.read.parquet(f"{path}/frequencies").toPandas()
    table = Frequencies(counts["token"].to_numpy(), counts["count"].to_numpy()) if len(counts) else None
    (coded.mapInPandas(_write_blocks(table, kind), _BLOCK)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start and ids of every document; ``start`` counts the ids of all documents before it."""
    counts = spark.read.parquet(f"{path}/frequencies").toPandas()
    table = Frequencies(counts["token"].to_numpy(), counts["count"].to_numpy()) if len(counts) else None
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                ids = np.concatenate([decode_from(block, k, block["n_tokens"], table)
                                      for k in range(len(block["steps"]))]).astype("<u4")
                if zlib.crc32(ids) != block["crc32"]:
                    raise ValueError(f"damaged block at {block['at']} of part {block['part']}")
                lengths = np.asarray(block["lengths"])
                ends = np.cumsum(lengths)
                yield pd.DataFrame({"part": block["part"], "doc_id": block["doc_ids"],
                                    "at": block["at"] + ends - lengths,
                                    "ids": [ids[e - n:e].tobytes() for n, e in zip(lengths, ends)]})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
               .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (blocks.mapInPandas(run, "part int, doc_id string, at long, ids binary")
            .join(F.broadcast(offsets), "part")
            .select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("_offset") + F.col("at")).alias("start"), "ids"))


def token_file_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the files, read them back, and describe each document's ids."""
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def token_file_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_file_index(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "token_files"))
