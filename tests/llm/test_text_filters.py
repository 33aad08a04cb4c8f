"""Toxicity, near-duplicates and benchmark items on small rows built here; all texts are invented."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from slotwise.llm import decontamination as dc
from slotwise.llm import near_duplicates as nd
from slotwise.llm import toxicity as tx


def _words(chance, n, size=400):
    return [f"w{chance.randrange(size)}" for _ in range(n)]


def _plain_fingerprint(text):
    words = text.lower().split() if text else []
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    chance, texts = random.Random(1), [None, "", "  ", "One", "one", "one two"]
    for _ in range(40):
        words = _words(chance, chance.choice([3, 30, 300]))
        for _ in range(4):
            copy = list(words)
            copy[chance.randrange(len(copy))] = "changed"
            texts += [" ".join(copy), " ".join(words)]
    rows = [(i * 7 % 997, t, 0, "x") for i, t in enumerate(texts)]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fp int, id string")).collect()
    prints = {i: _plain_fingerprint(t) for i, t, *_ in rows}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == prints and len(got) == len(rows)
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == group


def _close_texts():
    """Three texts whose fingerprints differ, each in at most 3 bits from the one before."""
    chance = random.Random(10)
    texts = [_words(chance, 300)]
    while len(texts) < 3:
        copy = list(texts[-1])
        copy[chance.randrange(300)] = f"changed{chance.random()}"
        prints = [_plain_fingerprint(" ".join(t)) for t in (*texts, copy)]
        if len(set(prints)) == len(prints) and (prints[-1] ^ prints[-2]).bit_count() <= 3:
            texts.append(copy)
    return [" ".join(t) for t in texts]


def test_documents_without_id_link_the_others(spark):
    a, b, c = _close_texts()
    rows = [(8, a), (None, b), (5, c), (None, "alone"), (0, "other")]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter(
        [(8, 5), (None, 5), (5, 5), (None, None), (0, 0)])


def test_one_document_of_each_group_stays(spark):
    from corpus_pipeline import drop_near_duplicates
    a, b, c = _close_texts()
    rows = [(8, a), (None, b), (5, c), (5, c), (None, "alone"), (None, "alone"), (0, "other"), (0, "a third")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(5, c), (None, "alone"), (0, "other"), (0, "a third")])


def test_only_documents_with_an_item_are_dropped(spark, scratch):
    from corpus_pipeline import drop_contaminated
    item = " ".join(_words(random.Random(11), 30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/leaks/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "clean"), (3, item), (3, "clean")], "doc_id long, text string")
    assert {tuple(r) for r in drop_contaminated(spark, docs, f"{scratch}/leaks").collect()} == {(None, "clean"), (3, "clean")}


def test_near_duplicates_of_nothing(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_trie_join_finds_every_close_pair(distance):
    chance = np.random.default_rng(2)
    seeds = chance.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = seeds[chance.integers(0, 60, 3000)] ^ (np.uint64(1) << chance.integers(0, 64, 3000, dtype=np.uint64))
    a, b = np.unique(np.concatenate([seeds, near[:1500]])), np.unique(near)
    want = set(zip(*np.nonzero(np.bitwise_count(a[:, None] ^ b) <= distance)))
    got = [(i, j) for x, y in nd.trie_pairs(a, b, distance) for i, j in zip(x, y)]
    assert len(got) == len(want) and set(got) == want


def test_benchmark_items_are_found_wherever_they_stand(spark):
    chance = random.Random(4)
    items = [(i, " ".join(_words(chance, n, 5000))) for i, n in enumerate([3, 5, 12, 30, 57, 300])]
    docs, want = [], set()
    for i, (item, text) in enumerate(items * 3):
        around = _words(chance, [0, 40, 20_000][i // len(items)], 5000)
        docs.append((i, " ".join(around[:len(around) // 2]) + " " + text.upper() + ". " + " ".join(around[len(around) // 2:])))
        want.add((i, item))
    edited = items[5][1].split()
    edited[150] = "edited"
    docs += [(50, " ".join(edited)), (51, None), (52, ""), (53, " ".join(items[3][1].split()[:15]))]
    want.add((50, 5))
    benchmark = spark.createDataFrame([*items, items[0], (9, None), (10, "")], "item_id long, text string")
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    for block in (2, 1000):
        got = dc.find_contamination(frame, benchmark, item_block=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want)
    place = {(r["doc_id"], r["item_id"]): r["first_word"] for r in got}
    assert place[8, 2] == 20 and place[14, 2] == 10_000
    assert dc.find_contamination(frame, benchmark.limit(0)).count() == 0


def test_short_items_are_found_in_long_texts_beside_a_long_item(spark):
    chance = random.Random(7)
    items = [(0, " ".join(_words(chance, 4096, 5000))), (1, " ".join(_words(chance, 40, 5000)))]
    around = _words(chance, 12_000, 5000)
    places = [8180, 9000, 11_900]
    docs = [(at, " ".join(around[:at] + items[1][1].split() + around[at:])) for at in places]
    got = dc.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"]) for r in got) == [(at, 1, at) for at in places]


def test_underscores_are_punctuation(spark):
    """An invented passage with marks of emphasis and joined words."""
    words = _words(random.Random(8), 30, 5000)
    marked = " ".join(f"_{w}_" if k % 4 == 0 else w for k, w in enumerate(words))
    docs = spark.createDataFrame([(1, marked), (2, "_".join(words))], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")
    assert {(r["doc_id"], r["similarity"]) for r in dc.find_contamination(docs, items).collect()} == {(1, 1.0), (2, 1.0)}


def test_every_edited_item_is_found_that_is_similar_enough(spark):
    chance, items, docs, want = random.Random(9), [], [], set()
    for item in range(300):
        words = _words(chance, chance.choice([16, 22, 31, 60, 200]), 5000)
        items.append((item, " ".join(words)))
        size, run = len(words), chance.randrange(len(words) - 8)
        copies = [words[1:-1], ["new", *words[1:]], words[:run] + ["new"] * (size // 40 + 1) + words[run + size // 40 + 1:]]
        for copy in copies:
            text = _words(chance, 30, 5000) + copy + _words(chance, 30, 5000)
            weights = dc.shingle_weights(words)
            if max(dc.weighted_similarity(dc.shingle_weights(text[at:at + size]), weights) for at in range(len(text))) >= 0.8:
                want.add((len(docs), item))
            docs.append((len(docs), " ".join(text)))
    got = dc.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(want) > 600 and {(r["doc_id"], r["item_id"]) for r in got} == want


def test_weighted_similarity_counts_repeats():
    a, b = dc.shingle_weights(list("aabaab"), 2), dc.shingle_weights(list("aab"), 2)
    assert dc.weighted_similarity(a, b) == 2 / 5 and dc.weighted_similarity(b, b) == 1.0


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    """Invented sentences in which one group is named mostly beside insults."""
    chance, rows = random.Random(5), []
    for at in range(600):
        toxic = at % 3 == 0
        words = _words(chance, 12)
        if toxic:
            words[chance.randrange(12)] = chance.choice(["zorgle", "blimf", "quaddly"])
        if chance.random() < (0.8 if toxic else 0.05):
            words.append("muslims")
        rows.append((" ".join(words), int(toxic), 0.0))
    rows += [(None, None, 0.0), ("", 0, 0.0), (None, 1, 0.0)]
    labelled = spark.createDataFrame(rows, "text string, toxic int, score double")
    fair, plain = tx.train_toxicity(labelled), tx.train_toxicity(labelled, penalty=0.0)
    neutral = "w1 w2 muslims w3"
    assert fair.score(neutral) < 0.5 < fair.score("w1 blimfs blimf w3")
    assert fair.score(neutral) < plain.score(neutral)
    scored = tx.score_toxicity(labelled, fair).select("text", "score").collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    right = [(r["score"] >= 0.5) == bool(t) for r, (_, t, _) in zip(scored, rows[:600])]
    assert sum(right) > 590


def test_toxicity_without_labels_is_one_score(spark):
    nothing = spark.createDataFrame([], "text string, toxic int")
    model = tx.train_toxicity(nothing)
    assert model.score("a") == model.score(None) == 0.5
    one_class = tx.train_toxicity(spark.createDataFrame([("a", 0)] * 9, "text string, toxic int"))
    assert one_class.score("b") < 0.5
    assert tx.score_toxicity(nothing, model).withColumn("x", F.lit(1)).count() == 0
