"""Url rules, hard negatives and the conversation tree against plain Python, on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm import conversation_tree, hard_negatives, url_rules
from tracelens.llm.url_rules import Rule

RULES = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/"), Rule("allow", "bad.com", "/ok/")]


def test_given_rules_come_first(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "HTTPS://WWW.Bad.com/OK/?q=1": ("www.bad.com", "/OK/", "bad.com/", "block"),
        "https://bad.com/ok/1#top": ("bad.com", "/ok/1", "bad.com/ok/", "allow"),
        "http://notbad.com/ok/": ("notbad.com", "/ok/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.org?x=http://b.com/": ("a.org", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, 1, "kept") for url in urls] * 2, "url string, rule int, tokens string")
    got = url_rules.judge_urls(pages, RULES).collect()
    assert len(got) == 2 * len(urls) and all(tuple(r[c] for c in ("host", "path", "rule", "verdict")) == urls[r["url"]] for r in got)
    assert {r["tokens"] for r in got} == {"kept"}
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_decide_other_urls(spark):
    urls = [f"http://s{i}.bad.com/shop/{i}?cart=1" for i in range(50)] + [f"https://s{i}.com/blog/{i}" for i in range(50)]
    new = {"http://new.org/shop/7?cart=1": "block", "https://new.org/blog/7": "allow"}
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in [*urls, *new]], "url string"), RULES).collect()
    assert {r["url"]: r["verdict"] for r in got if r["rule"] is None} == new
    assert all((r["mined"] is None) == (r["rule"] is not None) for r in got)


def test_mined_rules_are_sure_and_needed(spark):
    chance = random.Random(5)
    rows = [([t for t in "abcde" if chance.random() < 0.5], "block" if chance.random() < 0.3 else "allow") for _ in range(400)]
    rows = [(tokens, "block" if {"a", "b"} <= set(tokens) else verdict) for tokens, verdict in rows]
    got = {(frozenset(r["tokens"]), r["verdict"]): r for r in url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()}
    sure = {}
    for size in range(1, 32):
        tokens = frozenset(t for i, t in enumerate("abcde") if size >> i & 1)
        having = [verdict for of, verdict in rows if tokens <= set(of)]
        sure |= {(tokens, v): having.count(v) / len(having) for v in ("allow", "block") if having.count(v) >= max(4, 0.8 * len(having))}
    want = {k for k, share in sure.items() if not any(sure.get((k[0] - {t}, k[1]), -1) >= share for t in k[0])}
    assert set(got) == want and (frozenset("ab"), "block") in want
    assert all(got[k]["confidence"] == sure[k] and got[k]["rarest"] in k[0] for k in want)


@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 64, 131), (33, 67, 40), (200, 129, 70)])
def test_integer_products(shape):
    chance = np.random.default_rng(3)
    for most in (300, 2**62):
        a, b = chance.integers(-most, most, shape[:2]), chance.integers(-most, most, shape[1:])
        assert (hard_negatives._strassen(a, b) == a @ b).all()


def test_hard_negatives_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", 40)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    chance = np.random.default_rng(4)
    rows = [(i, int(chance.integers(3)), [float(x) for x in chance.integers(-3, 9, 5) / 8][: 5 - i % 2], 0) for i in range(300)]
    rows += [(i, 1, [0.5] * 5, 0) for i in range(300, 400)]
    odd = [(900, None, [1.0], 0), (None, 1, [1.0], 0), (901, 1, None, 0), (902, 1, [None, 1.0], 0), (903, 1, [float("nan")], 0), (904, 1, [float("-inf")], 0), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, rank int")
    want = set()
    for anchor, label, vector, _ in rows[::10]:
        scored = [(-sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(vector, v)), i, of) for i, of, v, _ in rows if i != anchor]
        for best, positive, _ in sorted(s for s in scored if s[2] == label)[:3]:
            near = sorted(s for s in scored if s[2] != label and 80 * -best <= 100 * -s[0] <= 100 * -best)[:4]
            want |= {(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(near, 1)}
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 4).collect()]
    assert len(got) == len(want) and set(got) == want
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("shard_turns", [3, 40, 10**6])
def test_prefix_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_tree, "SHARD_TURNS", shard_turns)
    chance = random.Random(6)
    talks = {c * 1000 - 5000: [chance.choice(["hi", "how are you", "", None]) for _ in range(chance.choice([1, 2, 3, 5]))] for c in range(60)}
    talks |= {c: ["hi", "a b"] for c in range(40)} | {99: ["hi"] * 200, 100: []}
    rows = [(c, i or None, "user" if i % 2 else None, text, "x") for c, of in talks.items() for i, text in enumerate(of)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, n_convs string")
    members = defaultdict(list)
    for c, of in talks.items():
        for depth in range(len(of) + 1):
            members[tuple(text or "" for text in of[:depth])].append(c)
    want = set()
    for node, of in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = sum(len(other) == len(node) + 1 for other in below)
        leaves = sum(not any(longer[:-1] == other for longer in below if longer) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1].split()) for other in below if other)
        want.add((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), children, leaves, saved))
    no_turns = spark.createDataFrame([(100,)], "conv_id long")
    got = [tuple(r)[:7] for r in conversation_tree.prefix_tree(turns, no_turns).collect()]
    assert len(got) == len(members) and set(got) == want
    assert conversation_tree.prefix_tree(turns.limit(0), no_turns.limit(0)).count() == 0
    assert conversation_tree.prefix_tree(turns.limit(0), no_turns).count() == 1
