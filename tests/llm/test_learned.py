"""Near-duplicates against brute force; classifiers on held-out rows that the tests make up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import WORDS
from tracelens.llm.components import components
from tracelens.llm import language, near_duplicates, toxicity, weak_quality
from tracelens.llm.storage import spread_join


def shingle_set(text):
    found = text.split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}


def test_near_duplicate_classes(spark):
    random, texts = np.random.default_rng(1), []
    for group in range(12):
        base = list(random.choice(WORDS, 150))
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 3, 5, 12, 40):
            copy = list(base)
            for i in random.choice(150, edits, replace=False):
                copy[i] = "edited"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, parent = [shingle_set(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    classes = {r["doc"]: r["class"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    pairs = {(root(i), classes[i]) for i in range(len(texts))}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_every_pair_of_a_large_bucket_is_compared(spark):
    """Made-up texts from three templates: all differ too much, except for the first two of each."""
    texts = []
    for name in "abc":
        template = " ".join(f"{name}{i}" for i in range(150))
        texts += [template + "".join(f" {name}own{i}x{j}" for j in range(16 if i < 2 else 40)) for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc"]: r["class"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert all(classes[i] == classes[i + 1] for i in (0, 1200, 2400))
    assert len(set(classes.values())) == len(texts) - 3


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    """Made-up texts whose copies repeat one more line many times, which adds little to their set of shingles."""
    random, texts = np.random.default_rng(2), []
    for _ in range(12):
        base = " ".join(random.choice(WORDS, 200))
        texts += [base, base + "\n" + "\n".join([" ".join(random.choice(WORDS, 40))] * 50)]
    assert all(len(a & b) >= 0.8 * len(a | b) for a, b in zip(map(shingle_set, texts[::2]), map(shingle_set, texts[1::2]), strict=True))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc"]: r["class"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert all(classes[i] == classes[i + 1] for i in range(0, len(texts), 2))
    assert len(set(classes.values())) == 12


def test_one_of_each_keeps_rows_without_words(odd_docs, no_docs):
    kept = near_duplicates.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert sum(1 for t in texts if t and t.startswith("w0x") or t and t.startswith("other")) == 2  # the long text and one copy of the short one
    assert texts.count("A") == 1 and "" in texts and None in texts
    assert near_duplicates.one_of_each(no_docs).count() == 0


def test_signatures_estimate_similarity():
    shared, own = np.arange(1, 801, dtype=np.uint64), np.arange(1000, 1200, dtype=np.uint64)
    a = near_duplicates.signature(shared, np.ones(800), 2000)
    b = near_duplicates.signature(np.concatenate([shared, own]), np.ones(1000), 2000)
    assert abs((a == b).mean() - 0.8) < 0.05


def brute_weighted(a, b):
    return sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a | b) for i in a.keys() & b.keys())


def test_weighted_signatures_estimate_weighted_similarity():
    random = np.random.default_rng(3)
    for overlap in (0, 1, 150, 200):
        a = {int(i): int(w) for i, w in zip(range(200), random.geometric(0.2, 200), strict=True)}
        b = {i + 200 - overlap: a.get(i + 200 - overlap, 3) + i % 2 for i in range(200)}
        pair = [(np.array(list(s), np.uint64), np.array(list(s.values()))) for s in (a, b)]
        exact = near_duplicates.weighted_similarity(*pair[0], *pair[1])
        assert abs(exact - brute_weighted(a, b)) < 1e-9
        first, second = (near_duplicates.signature(elements, weights.astype(float), 4000) for elements, weights in pair)
        assert abs((first == second).mean() - exact) < 0.05


def test_texts_of_the_same_repeated_lines_are_alike(spark):
    """Made-up texts, nearly all of which is one line repeated, with different words at the end."""
    random, texts = np.random.default_rng(4), []
    for group in range(8):
        line = " ".join(random.choice(WORDS, 30)) + "\n"
        texts += [line * 100 + " ".join(f"end{group}x{i}x{j}" for j in range(40)) for i in range(3)]
    assert len(shingle_set(texts[0]) & shingle_set(texts[1])) < 0.5 * len(shingle_set(texts[0]) | shingle_set(texts[1]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc"]: r["class"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert all(classes[i] == classes[i - i % 3] for i in range(len(texts))) and len(set(classes.values())) == 8


def test_hot_keys_are_joined_in_parts(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.lit(7)).when(F.col("id") % 2 > 0, F.col("id")).alias("key"), "id")
    values = spark.range(4000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    got = {(r["id"], r["key"], r["value"]) for r in spread_join(rows, values, "key").collect()}
    expected = {(i, key, 2 * key if key is not None and key < 4000 else None) for i in range(5000) for key in [7 if i % 3 else i if i % 2 else None]}
    assert got == expected and spread_join(rows, values, "key").count() == 5000
    assert spread_join(rows.limit(0), values, "key").count() == 0


def test_languages(spark, odd_docs, no_docs):
    random = np.random.default_rng(2)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ei"]}
    rows = [(i, " ".join("".join(random.choice(sounds[lang], 3)) for _ in range(20)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.learn_languages(docs, F.col("doc_id") < 150)
    assert language.identify_languages(docs, models).filter("doc_id >= 150 and language <> lang").count() == 0
    odd = {r["text"]: r for r in language.identify_languages(odd_docs, models).collect()}
    assert odd[None]["language"] == odd[""]["language"] == "und" and odd["ÉTÉ été ß"]["rejected"]
    alphabet = np.append(np.arange(ord("a"), ord("z") + 1), 0).astype(np.uint64)
    after = np.uint64(ord("k") << 16) | alphabet
    assert np.isclose(models.shards[0].value.models[0].probability(after).sum(), 1, atol=0.05)
    assert language.learn_languages(no_docs, F.lit(True)) is None
    assert language.identify_languages(odd_docs, None).filter("language <> 'und'").count() == 0


def test_rare_languages_can_reject(spark):
    """Made-up texts: one of a rare language among very many of another."""
    text = F.when(F.col("id") == 7, "zyx wvu tsr qpo").otherwise(F.concat(F.lit("alpha beta gamma "), F.col("id").cast("string")))
    docs = spark.range(20_000).select(text.alias("text"), F.when(F.col("id") == 7, "rare").otherwise("common").alias("lang"))
    models = language.learn_languages(docs, F.lit(True))
    assert set(models.limits) == {"rare", "common"} and np.isfinite(list(models.limits.values())).all()


def test_rare_languages_survive_common_ones(spark, monkeypatch):
    """Made-up texts: one language has many thousand n-grams, and the other one occurs once."""
    letters = [F.chr(F.lit(97) + F.pmod(F.xxhash64("id", F.lit(i)), F.lit(26))) for i in range(40)]
    docs = spark.range(3000).select(F.when(F.col("id") == 7, "zyx wvu tsr qpo").otherwise(F.concat(*letters)).alias("text"), F.when(F.col("id") == 7, "rare").otherwise("common").alias("lang"))
    new = spark.createDataFrame([("wvu zyx qpo",), ("jkhgbnmqqwertplkjhasdf",), ("",)], "text string")
    found = []
    for grams in (10**9, 5_000):
        monkeypatch.setattr(language, "SHARD_GRAMS", grams)
        models = language.learn_languages(docs, F.lit(True))
        assert (len(models.shards) > 1) == (grams < 10**9)
        found.append(sorted(tuple(r) for r in language.identify_languages(new, models).collect()))
    assert [r[1] for r in found[0]] == ["und", "common", "rare"]
    assert all(a[1] == b[1] and a[3] == b[3] and np.isclose(a[2], b[2]) for a, b in zip(*found))


def test_toxicity(spark, odd_docs, no_docs):
    random, rows = np.random.default_rng(3), []
    for i in range(600):
        text = list(random.choice(WORDS[:500], 40))
        if i % 4 == 0:
            text[int(random.integers(40))] = "grobian" + random.choice(["s", "ish", "o", "ette"])  # a made-up slur with endings
        rows.append((i, " ".join(text), "en", int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") < 450)
    held = toxicity.score_toxicity(table, model).filter("doc_id >= 450")
    assert held.filter((F.col("toxicity") >= 0.5).cast("int") != F.col("toxic")).count() <= 5
    assert toxicity.score_toxicity(odd_docs, model).filter("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.train_toxicity(no_docs, table.select("doc_id", "toxic"), F.lit(True)) is None


def test_toxicity_sends_only_texts_to_python(spark, odd_docs):
    """Other columns would take memory in both the executor and its Python workers. Filters don't score again."""
    scored = toxicity.score_toxicity(odd_docs, None).filter("toxicity < 0.5 and toxicity >= 0")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1
    assert sorted(map(str, scored.drop("toxicity").collect())) == sorted(map(str, odd_docs.collect()))


def test_toxicity_sums_vectors_of_all_tasks(spark):
    vectors = spark.range(40).repartition(11).select(F.when(F.col("id") < 30, F.lit(b"\x01\x00\x02\x00")).otherwise(F.lit(b"\x00\x00\x01\x00")).alias("v"))
    assert toxicity._summed(vectors, np.int16).tolist() == [30, 70]


def test_weak_labels(spark, odd_docs, no_docs):
    random, rows = np.random.default_rng(4), []
    for i in range(300):
        text = " ".join(random.choice(WORDS, 80)) + "."
        rows.append((i, text if i % 3 else " ".join(f"{w.upper()}!! ***" for w in text.split()), i % 3 > 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scorer = weak_quality.learn_quality(table)
    assert weak_quality.score_quality(table, scorer).filter((F.col("quality") >= 0.5) != F.col("good")).count() == 0
    assert weak_quality.score_quality(odd_docs, scorer).filter("quality between 0 and 1").count() == odd_docs.count()
    assert weak_quality.score_quality(no_docs, weak_quality.learn_quality(no_docs)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 120)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame(chain + star + ring + [(7, 7), (3, 2)], "a long, b long")
    found = {tuple(r) for r in components(links).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 120)} | {(i, 200) for i in range(200, 209)}
    assert components(links.limit(0)).isEmpty()
