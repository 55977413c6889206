"""Line cleaning, licences and benchmark passages against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import BASE, WORDS
from tracelens.llm import decontamination, licences, line_cleaning

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def line_measures(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    repeated = {i + k for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for k in range(5)}
    lines = Counter(line for line in (text or "").split("\n") if line.strip())
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(n - 1 for n in lines.values()), len(repeated)


def test_line_measures(spark, odd_docs, no_docs):
    more = spark.createDataFrame([(1, "a b c d e f a b c d e g | #\n" * 3, "en", 1), (2, "z " * 3000, "en", 1)], odd_docs.schema)
    docs = odd_docs.union(more)
    got = line_cleaning.measure_lines(docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == docs.count() and all(tuple(r)[1:] == line_measures(r["text"]) for r in got)
    assert line_cleaning.measure_lines(no_docs).count() == 0


def test_repeated_words_of_a_very_long_text(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: i.cast("string"))
    text = F.array_join(F.concat(numbers, F.slice(numbers, 1, 5)), " ")
    got = line_cleaning.measure_lines(spark.range(1).select(text.alias("text"))).select("n_words", "n_repeat_words").first()
    assert tuple(got) == (1_000_005, 10)


def test_bad_lines_go_and_clean_texts_stay(spark):
    good = "\n".join(" ".join(WORDS[i : i + 12]) + "." for i in range(0, 120, 12))
    navigation = "\n".join("home | news | " + " | ".join(WORDS[i : i + 8]) for i in range(0, 80, 8))
    rows = spark.createDataFrame([(good,), (f"{good}\nnews | sport | home | more",), (navigation,)], "text string")
    got = line_cleaning.measure_lines(rows).collect()
    assert [r["kept"] for r in got] == [True, True, False] and got[1]["clean_text"] == good


def test_licence_places(spark, odd_docs, no_docs):
    text = "All rights reserved. cc, BY all rights reserved! Licensed under the Apache License, Version 2.0"
    docs = odd_docs.union(spark.createDataFrame([(1, text, "en", 1), (2, "reserved rights all by cc", "en", 1)], odd_docs.schema))
    found = {r["text"]: r for r in licences.scan_licences(docs, licences.word_rarity(docs)).collect()}
    places = {(p["label"], p["start"]) for p in found[text]["notices"]}
    assert places == {("reserved", 0), ("cc-by", 3), ("reserved", 5), ("apache-2.0", 11)}
    assert all(r["n_words"] == len(words(t)) and (t == text or not r["notices"]) for t, r in found.items())
    assert licences.scan_licences(no_docs, licences.word_rarity(no_docs)).count() == 0


def test_passages(spark, odd_docs, no_docs):
    items = [(1, " ".join(WORDS[5:40])), (2, "hello world"), (3, None), (4, "..."), (2, " ".join(WORDS[300:312])), (None, "a"), (5, " ".join(WORDS[60:65] + ["no"] + WORDS[66:72]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)

    def expected(text):
        found, hit, ids = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= owners - {None}
        return len(found), len(hit), tuple(sorted(ids))

    got = decontamination.mark_documents(odd_docs, benchmark).collect()
    assert Counter((r["doc"], r["n_words"], r["n_hit"], tuple(sorted(r["found"]))) for r in got) == Counter((r["doc_id"], *expected(r["text"])) for r in odd_docs.collect())
    assert any(5 in r["near"] for r in got)
    left = decontamination.without_passages(odd_docs, benchmark)
    assert left.columns == odd_docs.columns and BASE not in {r["text"] for r in left.collect()} and left.count() == sum(expected(r["text"])[1] == 0 for r in odd_docs.collect())
    assert decontamination.mark_documents(no_docs, benchmark).count() == 0
    assert decontamination.mark_documents(odd_docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
