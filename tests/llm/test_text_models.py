import os
import time
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from patmill.llm import class_model, language_id, quality
from tests.llm.tables import documents, prose

WORDS = {"en": "the of and to in that with which from this have", "fr": "le la des une dans pour que avec sur est vous"}


def sentence(lang, seed):
    """Made-up text of common words."""
    words = WORDS[lang].split()
    return " ".join(np.random.default_rng(seed).choice(words, 30))


def test_language_of_unseen_and_odd_texts(spark):
    rows = [(i, sentence(lang, i), lang, "s", 1) for i in range(120) for lang in [("en", "fr")[i % 2]]]
    rows += [(200, None, "en", "s", 0), (201, "12 %% 3 ½²①", None, "s", 0), (202, "", "fr", "s", 0), (203, sentence("fr", 9) * 40_000, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    names, weights = language_id.train(docs.where("doc_id < 80 or doc_id >= 200"))
    found = docs.select("doc_id", "lang", language_id.language_of(F.col("text"), names, weights).alias("f")).collect()
    assert all(r.f.lang == r.lang for r in found if 80 <= r.doc_id < 200)
    assert [r.f.lang for r in found if r.doc_id >= 200] == ["und", "und", "und", "fr"]
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = language_id.language_of(F.col("text"), *language_id.train(docs.limit(0)))
    assert {r[0].lang for r in docs.select(nothing).collect()} == {"und"}


def test_kneser_ney_probabilities_sum_to_one():
    texts = [quality.word_hashes(prose(300, i, 30).encode()) for i in range(4)]
    model, known = quality.fit(texts), np.unique(np.concatenate(texts))
    for context in (texts[0][:2], texts[1][5:7], known[:2][::-1], quality.word_hashes(b"never seen")):
        total = sum(np.exp(-model.surprise(np.append(context, word))[-1]) for word in known)
        total += np.exp(-model.surprise(np.append(context, quality.word_hashes(b"unknown")))[-1])
        assert abs(total - 1) < 1e-9


def test_every_text_is_learned_from_wherever_it_is_counted(spark, monkeypatch):
    """Made-up texts of a few very frequent words and many others, against the model of all of them in one place."""
    monkeypatch.setattr(quality, "CHUNK", 3000)
    monkeypatch.setattr(quality, "SLICE", 1000)
    texts = [prose(150, i, 60 + 300 * (i % 2)) + " the end" * (i % 5 * 20) for i in range(300)] + [None, "", "new words", "the " * 500]
    docs = documents(spark, texts)
    hashes = [quality.word_hashes((x or "").encode()) for x in texts]
    model = quality.fit([x for i, x in enumerate(hashes) if i < 250])
    learned = quality.learn(docs.where("doc_id < 250"))
    assert max(learned.words.value.spread) > 1
    found = {r.doc_id: r for r in quality.surprises(docs, learned).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(hashes):
        assert found[i].words == len(words) and abs(found[i].total - model.surprise(words).sum()) < 1e-3
    few = [r[0] for r in quality.passing(docs, quality.train(docs, docs.selectExpr("doc_id", "1 as quality", "0 as toxic"))).select("doc_id").collect()]
    assert len(few) == len(set(few)) > 290 and not {300, 301} & set(few)


def test_rows_are_judged_by_their_own_text(spark):
    """Made-up texts; some rows repeat, share an ID with another text or have none."""
    good, bad = [(i, prose(60, i, 80)) for i in range(200)], "zz yy " * 50
    docs = documents(spark, [*good, good[3], (5, bad), (None, bad), (None, good[7][1])])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150) if i != 5], "doc_id long, quality int, toxic int")
    kept = Counter((r.doc_id, r.text) for r in quality.passing(docs, quality.train(docs, labels)).collect())
    assert kept[good[3]] == 2 and kept[(None, good[7][1])] == kept[good[5]] == 1
    assert not kept[(5, bad)] and not kept[(None, bad)]


def test_shuffled_words_leave_the_disk_once_texts_are_scored(spark):
    """Made-up texts."""
    folder = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp"))
    docs = documents(spark, [prose(60, i, 80) for i in range(200)])
    before = set(folder.glob("blockmgr-*/*/shuffle_*.data"))
    found = quality.surprises(docs, quality.learn(docs))
    deadline = time.monotonic() + 10
    while (left := {x for x in folder.glob("blockmgr-*/*/shuffle_*.data") if x not in before}) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert sum(x.stat().st_size for x in left) < 20_000 and found.count() == 200


def test_trusted_ids_are_all_marked(spark):
    ids = spark.range(-3000, 90_000, 7).withColumnRenamed("id", "doc_id")
    marked = spark.range(-3000, 90_000).withColumnRenamed("id", "doc_id").where(quality._maybe_among(ids))
    assert marked.join(ids, "doc_id", "left_semi").count() == ids.count() <= marked.count() < 1.1 * ids.count()


def test_quality_keeps_text_like_the_trusted(spark):
    texts = [prose(60, i, 80) for i in range(200)] + [f"zz{i} " * 50 for i in range(20)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] * 2 + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.scored(docs, quality.train(docs, labels)).collect()}
    assert len(kept) == 222 and sum(kept[i] for i in range(200)) >= 198 and not any(kept[i] for i in range(200, 222))
    unlearned = quality.scored(docs, quality.train(docs, labels.limit(0))).collect()
    assert sum(r.kept for r in unlearned) == 220


def test_rare_languages_have_their_own_limit(spark):
    """Made-up texts; one in 20 is French, and far more are trusted than train the model."""
    rows = [(i, sentence("en" if i % 20 else "fr", i), "en" if i % 20 else "fr") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    assert set(quality.train(docs, labels).limits) == {"en", "fr"}


def test_class_model_counts_and_scores(spark, monkeypatch):
    texts = [sentence(("en", "fr")[i % 2], i) + f" w{i % 7} W{i}" for i in range(60)] + [None, "", "new words", "x " * 9000]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")
    monkeypatch.setattr(class_model, "LEAST", 6)  # the other words are joined
    rows = class_model.score(docs, *class_model.train(docs.where("not held_out"))).collect()
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    size = sum(counts.values()) + len(counts) + 1
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), sum(counts.values()))
        assert abs(r.base_score - sum(np.log10((counts[w] + 1) / size) for w in words)) < 1e-6 * len(words)
        assert np.isfinite(r.score) and r.score < 0
    held = [r for r in rows if r.held_out and r.doc_id < 60]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_every_word_is_clustered_by_its_direct_neighbours(spark, monkeypatch):
    """Made-up texts in which ordinary words of two kinds take turns."""
    monkeypatch.setattr(class_model, "CLASSES", 2)
    rng, texts = np.random.default_rng(5), []
    for i in range(600):
        pairs = rng.integers(0, 1500, (40, 2))
        texts.append(" ".join(f"a{x} b{y}" for x, y in pairs))
    docs = documents(spark, texts)
    model, counts = class_model.train(docs)
    assert len(model.held) > 2900
    rows = spark.createDataFrame([(0, "a7 b8 a9 b10", True), (1, "a7 a9 b8 b10", True)], "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in class_model.score(rows, model, counts).collect()}
    assert score[0] > score[1] + 2


def test_words_that_are_not_held_have_classes(spark, monkeypatch):
    """Made-up texts in which ordinary words of two kinds take turns; only the frequent ones are held."""
    monkeypatch.setattr(class_model, "CLASSES", 2)
    monkeypatch.setattr(class_model, "SHARE", 1e-3)
    rng, texts = np.random.default_rng(6), []
    for i in range(600):
        pairs = (300 * rng.random((40, 2)) ** 3).astype(int)
        texts.append(" ".join(f"a{x} b{y}" for x, y in pairs))
    model, others = class_model.train(documents(spark, texts))
    counts = Counter(w for t in texts for w in t.split())
    assert len(model.held) == sum(n >= 1e-3 * model.tokens for n in counts.values()) < 300
    classes = len(model.transition) - 2
    placed = others.where(F.col("group") < classes).groupBy("group").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    assert sum(r.words for r in placed) == sum(3 <= n < 1e-3 * model.tokens for n in counts.values()) > 100
    rows = spark.createDataFrame([(0, "a1 b290 a2 b280", True), (1, "a1 a290 a2 a280", True)], "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in class_model.score(rows, model, others).collect()}
    assert score[0] > score[1] + 2
    assert np.allclose((10 ** model.transition).sum(axis=1), 1)
    known = np.bincount(model.group[:-2], 10 ** model.emission[:-2], classes)
    for r in placed:
        known[r.group] += r.n / model.mass[r.group]
    assert np.allclose(known, 1)


def test_neighbours_of_frequent_words_are_counted_in_parts(spark, monkeypatch):
    texts = [prose(200, i, 12) for i in range(30)] + [None, ""]
    docs = documents(spark, texts)
    hashed = F.udf(lambda text: class_model.word_keys((text or "").encode()).tolist(), "array<long>")
    keys = [np.array(r[0]) for r in docs.select(hashed("text")).collect()]
    known = np.setdiff1d(np.concatenate(keys), [class_model.END])
    found = [class_model.numbered(np.append(class_model.END, x), known) for x in keys]
    size = len(known) + 2
    expected, frequency = np.zeros((size, size)), np.bincount(np.concatenate([x[1:] for x in found]), minlength=size)
    for x in found:
        np.add.at(expected, (x[:-1], x[1:]), 1)
    group, best = np.append(np.arange(len(known)) % 3, [3, 4]), []
    for share in (100, 400, 1 << 30):  # all words in parts, some, none
        monkeypatch.setattr(class_model, "SHARE_OF_TASK", share)
        near = class_model.Neighbours.count(docs, known, frequency)
        assert (near.joint(np.arange(size), size) == expected).all()
        best.append(near.best(group, near.joint(group, 5)).tolist())
    assert best[0] == best[1] == best[2]


def test_no_single_move_improves_the_classes():
    rng = np.random.default_rng(2)
    pairs = rng.poisson(rng.gamma(0.3, 8, (16, 16))).astype(float)

    def likelihood(group):
        member = np.eye(3)[group]
        joint = member.T @ pairs @ member
        weight = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return weight(joint) - weight(joint.sum(axis=0)) - weight(joint.sum(axis=1))

    group = class_model.exchange(pairs, 3, sweeps=100)
    assert likelihood(group) > likelihood(np.arange(16) % 3)
    for word in range(16):
        for other in range(3):
            moved = group.copy()
            moved[word] = other
            assert likelihood(moved) <= likelihood(group) + 1e-6


def test_folds_use_the_checksum_of_the_written_id(spark):
    row = spark.range(50).select("id", F.crc32(F.col("id").cast("string")).alias("c")).collect()
    assert all(r.c == crc32(str(r.id).encode()) for r in row)
