"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel.

A text longer than a chunk is cut into overlapping chunks that go to
different tasks.  Each chunk is split into pre-tokens from its own start; a
pre-token depends only on where it begins and on what follows, so as soon as
a chunk and its predecessor share a boundary in their overlap they agree from
there on.  The text is cut at the first shared boundary, and the pieces are
encoded in parallel and joined.  A text whose chunks share no boundary (one
endless word) is encoded in one piece.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.common import read_table, tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
# The library gives up on longer runs of white space; they are cut out before.
_LONG_SPACE = regex.compile(r"\s{50000,}")
# Characters beyond a pre-token's end that can decide where it ends.
LOOKAHEAD = 3


@cache
def encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _token_bytes(ranks_path: str) -> list[bytes]:
    ranks = encoding(ranks_path)
    return [ranks.decode_single_token_bytes(i) for i in range(ranks.n_vocab)]


def encode_text(text: str, ranks_path: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    ranks, at, parts = encoding(ranks_path), 0, []
    for space in _LONG_SPACE.finditer(text) if len(text) > CHUNK_CHARS + OVERLAP_CHARS else ():
        # before more text, the last character of a run belongs to what follows
        end = space.end() - (space.end() < len(text))
        parts += [ranks.encode_to_numpy(text[at:space.start()], disallowed_special=()),
                  ranks._encode_single_piece(text[space.start():end])]
        at = end
    parts.append(ranks.encode_to_numpy(text[at:], disallowed_special=()))
    return b"".join(np.asarray(p, "<u4").tobytes() for p in parts)


def decode_ids(ids: bytes, ranks_path: str) -> bytes:
    return b"".join(map(_token_bytes(ranks_path).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def boundaries(text: str) -> np.ndarray:
    """Ends of the text's pre-tokens where it can be cut without changing any pre-token.

    A cut after white space could join that space to more space, and what
    lies near the text's end may change with the text that follows.
    """
    ends = (m.end() for m in regex.finditer(SPLIT_PATTERN, text))
    return np.array([e for e in ends if e <= len(text) - LOOKAHEAD and not text[e - 1].isspace()], np.int64)


def _encode_rows(ranks_path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="_text").assign(ids=[encode_text(t, ranks_path) for t in batch["_text"]])

    return run


def _cut(chunk: int, overlap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for at in range(0, len(row[2]), chunk):
                    yield pd.DataFrame({"id": [row[0]], "key": [row[1]], "start": [at],
                                        "_text": [row[2][at:at + chunk + overlap]]})

    return run


def _split(chunk: int, overlap: int):
    """Boundaries of each chunk in its overlaps with the chunk before and after it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [boundaries(t) for t in batch["_text"]]
            yield batch.assign(head=[(e[e <= overlap] + s).tolist() for e, s in zip(ends, batch["start"])],
                               tail=[(e[e > chunk] + s).tolist() for e, s in zip(ends, batch["start"])])

    return run


def _encode_long(long: DataFrame, ranks_path: str, chunk: int, overlap: int) -> DataFrame:
    """(id, key, ids) for distinct (id, key, text) rows longer than a chunk."""
    chunks = (long.mapInPandas(_cut(chunk, overlap), "id string, key string, start long, _text string")
              .repartition("id", "key", "start")
              .mapInPandas(_split(chunk, overlap),
                           "id string, key string, start long, _text string, head array<long>, tail array<long>"))
    order = Window.partitionBy("id", "key").orderBy("start")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    cuts = (chunks.withColumn("_from", F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(shared))
            .withColumn("_to", F.lead("_from").over(order))
            .withColumn("_lost", F.max(F.col("_from").isNull()).over(Window.partitionBy("id", "key"))))
    pieces = (cuts.where(~F.col("_lost"))
              .select("id", "key", "start", F.expr(
                  "substring(_text, int(_from - start + 1), int(coalesce(_to, start + length(_text)) - _from))")
                  .alias("_text"))
              .repartition("id", "key", "start"))
    lost = cuts.where("_lost and start = 0").select(F.col("id").alias("_id"), F.col("key").alias("_key"))
    whole = (long.join(lost, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_semi")
             .select("id", "key", F.lit(0).cast("long").alias("start"), "_text"))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start")
        return pd.DataFrame({"id": rows["id"][:1], "key": rows["key"][:1], "ids": [b"".join(rows["ids"])]})

    return (pieces.unionByName(whole)
            .mapInPandas(_encode_rows(ranks_path), "id string, key string, start long, ids binary")
            .groupBy("id", "key").applyInPandas(join, "id string, key string, ids binary"))


def encode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(id, ids): every whole text's token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Special tokens are plain text.
    Repeated rows stay repeated.
    """
    path = ranks_path or tokenizer_file(RANKS)
    # ids travel as strings: beside a null, pandas would round large numbers
    rows = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    short = rows.where(F.length("_text") <= chunk).mapInPandas(_encode_rows(path), "id string, ids binary")
    long = rows.where(F.length("_text") > chunk).withColumn("key", F.sha2("_text", 256))
    encoded = _encode_long(long.select("id", "key", "_text").dropDuplicates(["id", "key"]), path, chunk, overlap)
    copies = long.groupBy(F.col("id").alias("_id"), F.col("key").alias("_key")).count()
    again = (encoded.join(copies, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")))
             .select("id", "ids", F.explode(F.sequence(F.lit(1), F.col("count")))).select("id", "ids"))
    return short.unionByName(again).select(F.col("id").cast("long").alias(id_col), "ids")


def decode(encoded: DataFrame, ranks_path: str | None = None, ids_col: str = "ids",
           out: str = "text_bytes") -> DataFrame:
    """All columns and the bytes that the ids stand for; null ids give no bytes."""
    path = ranks_path or tokenizer_file(RANKS)
    decoded = F.pandas_udf(lambda ids: ids.map(lambda x: decode_ids(x or b"", path)), "binary")
    return encoded.withColumn(out, decoded(F.col(ids_col)))


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of each document."""
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_digests(read_table(spark, tables_dir, "documents"))
