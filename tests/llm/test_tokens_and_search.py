"""Token ids, files, sharding, search, language model, pages and chats on small rows built here; all invented."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwise.llm import byte_bpe as bpe
from slotwise.llm import language_model as lm
from slotwise.llm import main_text, preferences, sharding, token_files, top_k
from slotwise.llm.common import tokenizer_file
from slotwise.llm.page_samples import sample_pages

ODD = [None, "", " ", "\n\n  x", "It's 12,5% of ÉTÉ. J̌ 한국어 你好 😀\t.,", "a\x1cb\x0bc d", "<|endoftext|> <|ENDOFTEXT|>.",
       "x" * 3000, "word, word. " * 400, " \n" * 900 + "end", "don't we'll 's ''' -- !?"]


def test_chunked_encoding_equals_whole_encoding(spark):
    path = tokenizer_file(bpe.RANKS)
    rows = [(i, t, b"y") for i, t in enumerate(ODD)] + [(8, ODD[8], b"y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    got = bpe.decode(bpe.encode(docs, chunk=200, overlap=40)).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    for r in got:
        text = ODD[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == bpe.encoding(path).encode_ordinary(text)
        assert bytes(r["text_bytes"]) == text.encode()


def test_long_texts_without_id_are_encoded(spark):
    large = (1 << 60) + 1
    rows = [(None, "word, word. " * 400), (None, "x" * 3000), (None, "x" * 3000), (large, "word " * 400), (None, "short")]
    got = bpe.decode(bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), chunk=200, overlap=40)).collect()
    assert Counter((r["doc_id"], bytes(r["text_bytes"]).decode()) for r in got) == Counter(rows)


def test_very_long_white_space_is_encoded():
    ranks = bpe.encoding(tokenizer_file(bpe.RANKS))
    ids = lambda text: np.frombuffer(bpe.encode_text(text, tokenizer_file(bpe.RANKS)), "<u4").tolist()
    for gap, after in ((" " * 60_000, "b c"), (" \n" * 30_000, ""), (" " * 60_000, "\n.")):
        assert ids(f"a,{gap}{after}") == ranks.encode_ordinary(f"a,{gap}{after}")
    text = "a" + " " * 3_000_000 + "b"
    assert bpe.decode_ids(bpe.encode_text(text, tokenizer_file(bpe.RANKS)), tokenizer_file(bpe.RANKS)) == text.encode()


def test_top_k_of_rows_without_or_with_repeated_ids(spark):
    rows = [(0, [1.0]), (0, [2.0]), (5, [3.0]), (None, [9.0])]
    got = top_k.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0, scale=1).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 5, 3), (0, 1, 5, 6), (0, 2, 0, 2), (0, 2, 0, 2)]


def test_language_model_scores_every_row_on_its_own(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a"), (3, "a zz zz"), ((1 << 60) + 1, "a")], "doc_id long, text string")
    got = lm.train_language_model(docs).score(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in got) == [(str((1 << 60) + 1), 2), ("3", 2), ("3", 4), ("None", 3)]


def test_token_files_hold_the_tokenizer_ids(spark, scratch):
    tokenizer, at = Tokenizer.from_file(tokenizer_file(token_files.TOKENIZER)), 0
    docs = spark.createDataFrame([(9 * i % 11, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in token_files.token_file_index(docs, f"{scratch}/token_files").collect()}
    for doc_id, text in sorted((9 * i % 11, t) for i, t in enumerate(ODD)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"]) == (at, len(ids))
        assert got[doc_id]["ids_crc32"] == zlib.crc32(ids.tobytes())
        at += len(ids)
    assert token_files.token_file_index(docs.limit(0), f"{scratch}/no_tokens").count() == 0


def test_words_before_punctuation_have_the_tokenizer_ids():
    path = tokenizer_file(token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0x3400 <= c < 0xD7A4 and c < 0x10000]
    texts = ["İ. İSTANBUL'S क़, שּׁ! ÉTÉ's, ß; x's. <|endoftext|>.", "b c。d ª º. 한국어, Ⅳ. x²,", *(f"a{x}. {x}'s" for x in letters)]
    got = token_files.encode_texts([t.encode() for t in texts], path)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    path = tokenizer_file(token_files.TOKENIZER)
    token_files.encode_texts([b"qzorvex, Qzorvex. qzorvex!", "qzorvex? QZORVEXÉ; qzorvexÉ:".encode()], path)
    assert sorted(w for w in token_files._known(path).known if "qzorvex" in str(w).lower()) == ["qzorvex", "qzorvexÉ"]


def test_token_files_keep_large_and_missing_ids(spark, scratch):
    large = 1152921504606846977
    docs = spark.createDataFrame([(large, "a."), (None, "b"), (-4, "İ. don't"), (None, "b")], "doc_id long, text string")
    got = token_files.token_file_index(docs, f"{scratch}/missing_ids").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, None, -4, large]


def test_blocks_decode_from_every_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 1_300_001) % 50_000
    table = token_files.Frequencies(*np.unique(ids, return_counts=True))
    block = token_files.encode_block(ids, table)
    assert len(block["steps"]) == 3
    parts = [token_files.decode_from(block, k, len(ids), table) for k in (2, 0, 1)]
    assert np.array_equal(np.concatenate([parts[1], parts[2], parts[0]]), ids)


def test_top_k_matches_sorting_all_scores(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(300, 5)).round(1)
    vectors[100:180] = vectors[100]  # many ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(300, None, 0), (400, [1.0, None, 0.0, 0.0, 0.0], 0), (500, [math.nan] * 5, 0), (600, [2.5], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    ids = np.array([*range(300), 600])
    whole = np.floor(1024 * np.vstack([vectors, [2.5, 0, 0, 0, 0]])).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        best = [x for x in np.lexsort((ids, -scores)) if x != q][:10]
        want |= {(ids[q], rank, ids[x], scores[x]) for rank, x in enumerate(best, 1)}
    for block in (3, 100):
        got = top_k.exact_top_k(table, F.col("id") % 100 == 0, query_block=block).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    few = top_k.exact_top_k(table.where("vec_id < 4"), F.col("id") == 0).collect()
    assert sorted(r["rank"] for r in few) == [1, 2, 3]
    assert top_k.exact_top_k(table.limit(0), F.col("id") == 0).count() == 0


def test_shards_move_rows_only_into_a_new_shard(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 2, F.lit("é")).alias("text"),
                                    F.lit(1).alias("size"))
    rows = sharding.assign_shards(docs, weights=(1, 1, 2)).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert 2700 < sizes[2] < 3300 and len(rows) == 6000
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows) and any(r["grown_shard"] == 3 for r in rows)
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert {r["size"] for r in rows} == {1, 3}
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("doc_id"), [1, 0])


def test_language_model_beats_word_frequencies(spark):
    chance, texts = random.Random(6), [None, "", "A"]
    for at in range(400):  # two invented languages
        texts.append(" ".join(f"{'ka' if at % 2 else 'lo'}{chance.randrange(60)}{'um' if at % 2 else 'ix'}" for _ in range(60)))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    train, held = docs.where("doc_id % 5 > 0"), [i for i in range(len(texts)) if i % 5 == 0]
    got = {r["doc_id"]: r for r in lm.train_language_model(train, known_words=50).score(docs).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws)
        assert abs(got[i]["base_score"] - base) < 1e-6 and got[i]["score"] < 0
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(ws), sum(w in counts for w in ws))
    assert sum(got[i]["score"] for i in held) > 0.95 * sum(got[i]["base_score"] for i in held)
    nothing = lm.train_language_model(docs.limit(0)).score(docs)
    assert nothing.count() == len(texts)


def test_main_text_of_layouts_not_trained_on(spark):
    pages = sample_pages(80, seed=11)
    trees = [main_text.PageTree(p) for p in pages]
    want = [t.text(np.array(t.labels)) for t in trees]
    got = main_text.default_model().extract(pages)
    assert sum(a == b for a, b in zip(got, want)) >= 70
    page = ("<header>Site</header><div class='sidebar'><p>Side.</p></div><article><h1>A &amp; B</h1><p>One<b>two</b>\n three"
            "<br>four<p>Five<script>x='<p>'</script></article><div id='cookie-notice'>We use cookies.</div><footer>End")
    rows = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "", ""), (4, "<p>", "")], "page_id int, html string, text string")
    texts = {r["page_id"]: r["text"] for r in main_text.extract_main_text(rows).collect()}
    assert texts == {1: "A & B\nOnetwo three four\nFive", 2: "", 3: "", 4: ""}


def test_preferences_share_the_prompt_and_mask_the_rest(spark):
    schema = "conv_id long, turn long, role string, text string, prompt string"
    start = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "hello", "")]
    chosen = spark.createDataFrame([*start, (1, 2, "user", "q", ""), (1, 3, "assistant", "good", ""), (2, 0, None, None, ""),
                                    (3, None, "user", "alone", "")], schema)
    rejected = spark.createDataFrame([*start, (1, 2, "user", "q", ""), (1, 3, "assistant", "bad", ""),
                                      (1, 4, "user", "?", ""), (2, 0, None, None, "")], schema)
    got = {r["conv_id"]: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nq<|end|>\n"
    assert [tuple(s) for s in got[1]["chosen"]] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [s["trained"] for s in got[1]["rejected"]] == [False, True, False, False]
    assert got[2]["prompt"] == "<|unknown|>\n<|end|>\n" and got[2]["chosen"] == got[2]["rejected"] == []
    assert got[3]["prompt"] == "" and len(got[3]["chosen"]) == 2 and got[3]["rejected"] == []
    assert {r["conv_id"]: r for r in preferences.format_preferences(chosen, rejected, slice_turns=2).collect()} == got
    long = spark.range(200).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "string(id) text")
    pair = preferences.format_preferences(long, long.where("turn < 199")).collect()
    assert len(pair) == 1 and pair[0]["prompt"].count("<|end|>") == 199 and len(pair[0]["chosen"]) == 2 and not pair[0]["rejected"]


def test_pipeline_on_tables_with_nulls(spark):
    import corpus_pipeline
    odd = f"{os.environ['TEST_DATA_DIR']}/odd"
    rows = corpus_pipeline.run(spark, odd)
    kept = {r["doc_id"] for r in rows.collect()}
    assert 0 < len(kept) < spark.read.parquet(f"{odd}/documents.parquet").count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "byte_bpe"]


def test_language_model_score_recomputed_by_hand(spark):
    texts = ["the cat sat", "the dog sat on the cat", "", "a dog ran"]
    model = lm.train_language_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    vocabulary, weights = model.vocabulary, model.weights
    counts = Counter(w for t in texts for w in [*t.encode().split(), lm.END])
    known = [lm.END, *sorted(set(counts) - {lm.END}, key=lambda w: (-counts[w], w))]
    none, rows = len(known) + lm.CLASSES, len(weights)

    def row(kind, value):
        return (((value + (kind << 40) + 1) * 0x9E3779B97F4A7C15 % 2**64 >> 32) * rows) >> 32

    def by_hand(text):
        total, past = 0.0, [none] * 3
        for word in [*text.encode().split(), lm.END]:
            one, two, three = past[-1], past[-2], past[-3]
            scores = vocabulary.bias.astype(float) + sum(weights[r].astype(float) for r in (
                row(0, one), row(1, one * (none + 1) + two), row(2, two), row(3, three)))
            # every word of this small corpus is a class of its own
            target = lm.OWN_CLASSES if word == lm.END else known.index(word) - 1
            total += (scores[target] - np.log(np.exp(scores).sum())) / np.log(10)
            past.append(known.index(word))
        return total

    assert np.abs(weights).max() > 0
    asked = ["the cat ran", "", "sat on a dog"]
    got = model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["score"] for r in got} == pytest.approx({at: by_hand(t) for at, t in enumerate(asked)}, abs=1e-4)


def test_language_model_weights_grow_with_the_corpus():
    rows = [lm.weight_rows(tokens) for tokens in (0, 10**6, 10**8, 10**10, 10**12)]
    assert rows == sorted(rows) and rows[1] < rows[2] < rows[3] < rows[4]
    # what all tasks of a round hand on stays a fixed share of the tokens
    assert all(10**at // (lm.TOKENS_PER_ROW * lm.weight_rows(10**at)) * lm.weight_rows(10**at) <= 10**at / lm.TOKENS_PER_ROW
               for at in (8, 10, 12))
