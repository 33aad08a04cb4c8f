"""SimHash near-duplicate groups by a self-join of the fingerprints' binary trie.

Each text becomes a 64-bit fingerprint: a bit is set when more than half of
the hashes of its word shingles have it set.  Fingerprints link when at most
``distance`` bits differ, and linked documents form groups.

Equal fingerprints collapse to one row first, so a text copied a million
times costs the join nothing.  The distinct fingerprints, in sorted order,
are a binary trie; they are cut into blocks of neighbours, each under one
trie node.  Two blocks meet only if their nodes' prefixes are close enough,
and each meeting walks the two tries together in one task: a pair of nodes
carries the bits that differ so far and is dropped once they exceed the
distance.  A meeting reports a spanning set of links, not all pairs, so a
dense group of near copies adds one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.common import read_table, utf8
from slotwise.plans.components import connected_components
from slotwise.session import work_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Fingerprints are cut into at least BLOCKS blocks of at most BLOCK_ROWS (8 bytes each).
BLOCKS = 32
BLOCK_ROWS = 1_000_000
# Node pairs with at most so many fingerprint pairs are compared directly.
DIRECT_PAIRS = 128
_CHUNK = 8192

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
_BYTE_AT = np.arange(8) * 256


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of UTF-8 text; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space.  Repeated
    shingles count each time; a text of fewer words is one shingle.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    spans = map(slice, (ends - lengths)[:1 - words or None].tolist(), ends[words - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)),
                         np.uint64, len(tokens) - words + 1)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((octets + _BYTE_AT).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fp): one signed 64-bit fingerprint per row; a null text counts as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t, words) for t in batch["_text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "fp": fps.view(np.int64)})

    # ids travel as strings: beside a null, pandas would round large numbers
    return (docs.select(F.col(id_col).cast("long").cast("string").alias("id"), utf8(text_col).alias("_text"))
            .mapInPandas(run, "id string, fp long").select(F.col("id").cast("long").alias("id"), "fp"))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for each start, ``sizes`` of them, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def trie_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), in chunks, where sorted uint64 a[i] and b[j] differ in at most ``distance`` bits.

    A trie node is a range of a sorted array.  A node pair splits at the
    next bit into up to four child pairs; crossing children add one to the
    bits that differ, and a pair beyond the distance is dropped.
    """
    zero = np.zeros(1, np.int64)
    work = [(63, zero, zero + len(a), zero, zero + len(b), zero)]
    while work:
        bit, la, ra, lb, rb, off = work.pop()
        na, nb = ra - la, rb - lb
        direct = (na * nb <= DIRECT_PAIRS) if bit >= 0 else np.ones(len(la), bool)
        if direct.any():
            rows = _ranges(la[direct], na[direct])
            width = np.repeat(nb[direct], na[direct])
            i = np.repeat(rows, width)
            j = _ranges(np.repeat(lb[direct], na[direct]), width)
            near = np.bitwise_count(a[i] ^ b[j]) <= distance
            yield i[near], j[near]
        la, ra, lb, rb, off = (x[~direct] for x in (la, ra, lb, rb, off))
        if not len(la):
            continue
        shift, one = np.uint64(bit), np.uint64(1)
        ma = np.clip(np.searchsorted(a, ((a[la] >> shift) | one) << shift), la, ra)
        mb = np.clip(np.searchsorted(b, ((b[lb] >> shift) | one) << shift), lb, rb)
        children = [np.concatenate(x) for x in zip(
            (la, ma, lb, mb, off), (ma, ra, mb, rb, off), (la, ma, mb, rb, off + 1), (ma, ra, lb, mb, off + 1))]
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        children = [x[keep] for x in children]
        for at in range(0, len(children[0]), _CHUNK):
            work.append((bit - 1, *(x[at:at + _CHUNK] for x in children)))


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Group labels after linking positions i and j; a label is its group's smallest position."""
    i, j = labels[i], labels[j]
    while True:
        apart = i != j
        i, j = i[apart], j[apart]
        if not len(i):
            return labels
        hook = np.arange(len(labels))
        np.minimum.at(hook, np.maximum(i, j), np.minimum(i, j))
        while (hook[hook] != hook).any():
            hook = hook[hook]
        labels, i, j = hook[labels], hook[i], hook[j]


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block: its first and last fingerprint and its sorted members."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    members = np.sort(pd.concat(parts)["fp"].to_numpy(np.int64).view(np.uint64))
    for at in range(0, len(members), BLOCK_ROWS):
        block = members[at:at + BLOCK_ROWS]
        ends = block[[0, -1]].view(np.int64)
        yield pd.DataFrame({"first": ends[:1], "last": ends[1:], "members": [block.astype("<u8").tobytes()]})


def _meetings(ends: np.ndarray, distance: int):
    """Send each block to its meetings with blocks whose trie node is within ``distance`` bits."""
    first, last = ends[:, 0].view(np.uint64), ends[:, 1].view(np.uint64)

    def free_bits(x):  # bits below the common prefix
        for s in (1, 2, 4, 8, 16, 32):
            x = x | (x >> np.uint64(s))
        return x

    below = free_bits(first ^ last)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for f, l, members in zip(batch["first"], batch["last"], batch["members"]):
                own = np.array([f, l], np.int64).view(np.uint64)
                fixed = ~(below | free_bits(own[:1] ^ own[1:]))
                near = first[np.bitwise_count((first ^ own[0]) & fixed) <= distance].view(np.int64)
                for other in near.tolist():
                    yield pd.DataFrame({"a": [min(f, other)], "b": [max(f, other)], "first": [f],
                                        "members": [members]})

    return run


def _meet(distance: int):
    def run(blocks: pd.DataFrame) -> pd.DataFrame:
        sides = [np.frombuffer(m, "<u8").astype(np.uint64) for m in blocks.sort_values("first")["members"]]
        shift = 0 if len(sides) == 1 else len(sides[0])
        fps = np.concatenate(sides).view(np.int64)
        labels = np.arange(len(fps))
        for i, j in trie_pairs(sides[0], sides[-1], distance):
            labels = merge_labels(labels, i, j + shift)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"a": fps[labels[linked]], "b": fps[linked]})

    return run


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between fingerprints that connect all within ``distance``.

    ``distinct`` has one row (fp) per fingerprint.  Only the ends of each
    block reach the driver: 16 bytes per million fingerprints.
    """
    count = distinct.count()
    blocks = (distinct.repartitionByRange(max(BLOCKS, -(-count // BLOCK_ROWS)), "fp")
              .mapInPandas(_pack, "first long, last long, members binary").checkpoint())
    ends = np.array([tuple(r) for r in blocks.select("first", "last").collect()], np.int64).reshape(-1, 2)
    return (blocks.mapInPandas(_meetings(ends, distance), "a long, b long, first long, members binary")
            .groupBy("a", "b").applyInPandas(_meet(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id reachable through fingerprints that
    differ in at most ``distance`` bits, null if no document of the group has
    an id.  Null and empty texts have fingerprint zero and link like any
    other.  Repeated ids keep their rows.  An empty table gives an empty
    result.
    """
    work_dir(docs.sparkSession)
    fps = fingerprints(docs, words, id_col, text_col).checkpoint()
    distinct = fps.groupBy("fp").agg(F.min("id").alias("least")).checkpoint()
    components = connected_components(fingerprint_links(distinct.select("fp"), distance))
    members = (distinct.join(components, distinct["fp"] == components["node"], "left")
               .select(F.col("fp").alias("_fp"), "least", F.coalesce("component", "fp").alias("_group")).checkpoint())
    smallest = members.groupBy("_group").agg(F.min("least").alias("component_id")).checkpoint()
    groups = members.join(smallest, "_group").select("_fp", "component_id").checkpoint()
    return fps.join(groups, fps["fp"] == groups["_fp"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
