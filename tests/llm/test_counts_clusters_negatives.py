"""Token counts, clusters and hard negatives against plain recomputation; all rows are invented."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwise.llm import hard_negatives, pivot_clusters, token_counts
from slotwise.llm.common import tokenizer_file

TEXTS = [None, "", "a", " \n\n x", "aaaaaaa" * 50, "a<|endoftext|><|endoftext|> b'll", "x" * 5000, "  " * 900 + "end",
         "é 한국어 😀 \U0001df1fx", "\x1c\x85\xa0 a", "-" * 777 + "=" * 100, "<|endoftext|", "word, word. " * 3000]


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer_file(token_counts.VOCABULARY))
    chance = random.Random(1)
    texts = TEXTS + ["".join(chance.choice("abcdeé  \n.,'sdtl1-=#") for _ in range(chance.randrange(300))) for _ in range(500)]
    rows = [(i if i else None, t, 0) for i, t in enumerate(texts)] + [(4, texts[4], 0)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), limit=40).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)), n > 40) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_token_counts_with_forgetting_and_parts(monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 50)
    path = tokenizer_file(token_counts.VOCABULARY)
    library, counter = Tokenizer.from_file(path), token_counts.TokenCounter(path, remembered=20)
    texts = [t or "" for t in TEXTS] * 2
    assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False)) for t in texts]


def _clusters(rows, clusters, rounds):
    """Plain k-means on Python integers."""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: (p[0] is None, hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in order[:clusters]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in points:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in points]
    inertia = [sum(d for _, d, k in found if k == c) for c in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, inertia[k], sum(inertia), names[k]) for i, d, k in found]


def test_clusters_equal_plain_k_means(spark):
    chance = np.random.default_rng(5)
    vectors = chance.normal(size=(250, 4)).round(2)
    vectors[60:160] = vectors[60]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[3].tolist()), (7, vectors[8].tolist())]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [math.inf] * 4), (903, [1.0]), (904, [])]
    table = spark.createDataFrame([(*r, 9) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    for clusters, rounds in ((8, 10), (3, 1)):
        got = pivot_clusters.cluster_vectors(table, clusters, rounds, dimensions=4, pivots=3).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(_clusters(rows, clusters, rounds), key=repr)
    few = pivot_clusters.cluster_vectors(table.where("vec_id < 3"), dimensions=4).collect()
    assert sorted(r["distance"] for r in few) == [0, 0, 0]
    assert pivot_clusters.cluster_vectors(table.limit(0), dimensions=4).count() == 0
    with pytest.raises(OverflowError):
        pivot_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>"), dimensions=1)


def _negatives(rows, positives, negatives):
    """Scores of all pairs, sorted for each anchor."""
    points, out = [(n, i, lab, np.floor(256 * np.array(v)).astype(int)) for n, (i, lab, v) in enumerate(rows)], []
    for n, i, lab, v in points:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, m, other) for m, j, other, w in points if m != n)
        for s, j, _, _ in [x for x in scored if x[3] == lab][:positives]:
            fits = [x for x in scored if x[3] != lab and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            out += [(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(fits, 1)]
    return out


@pytest.mark.parametrize("block", [25, 1000])
def test_hard_negatives_equal_sorting_all_scores(spark, block):
    chance = np.random.default_rng(8)
    vectors = chance.normal(size=(400, 11)).round(1) * np.linspace(2, 0.1, 11)
    vectors[50:120] = vectors[50]  # copies, so many ties
    vectors[130] = 0
    rows = [(i, i * 7 % 3, v.tolist()) for i, v in enumerate(vectors)] + [(20, 1, vectors[21].tolist())]
    odd = [(None, 1, [1.0] * 11), (500, None, [1.0] * 11), (510, 1, None), (520, 1, [math.nan] * 11)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, rank int")
    got = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0, anchor_block=block).collect()
    assert sorted(map(tuple, got)) == sorted(_negatives(rows, 5, 10))


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label int, embedding array<double>"
    mine = lambda rows: hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 0).collect()
    assert mine([]) == mine([(0, 1, [1.0])]) == mine([(0, 1, [0.0]), (1, 1, [-1.0])]) == []
    assert [tuple(r) for r in mine([(0, 1, [1.0]), (1, 1, [1.0]), (2, 0, [0.5]), (3, 0, [1.0])])] == [
        (0, 1, 1, 2, 65536, 32768)]
