"""Licence notices found through their rarest words.

An index holds the positions of each notice's rarest words. A text's words are looked up in it;
each hit proposes a place where the notice would begin, and a place counts only if the notice's
mandatory key phrase stands there word for word. How rare a word is, is counted over the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.words import words

ANCHORS = 2


@dataclass(frozen=True)
class Notice:
    """Lower-case words of a notice; ``key`` is the part that has to stand there exactly."""

    label: str
    text: str
    key: str
    base: bool = False


# Common notices, in the words that their texts share.
NOTICES = (
    Notice("cc-by", "cc by", "cc by", base=True),
    Notice("gpl", "general public license", "general public license", base=True),
    Notice("reserved", "all rights reserved", "all rights reserved", base=True),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc-by", "creative commons attribution license", "creative commons attribution"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every word of the notices, counted over all documents.

    The result has one entry for each word of the notices, so its size doesn't depend on the corpus.
    """
    lexicon = sorted({word for notice in notices for word in notice.text.split()})
    found = F.array_intersect(words(F.col(f"`{text}`")), F.array(*map(F.lit, lexicon)))
    # One more entry in each row counts the documents.
    counts = docs.select(F.explode(F.array_append(found, "")).alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counts.collect()}
    return {word: math.log((1 + seen.get("", 0)) / (1 + seen.get(word, 0))) for word in lexicon}


def _postings(notices: tuple[Notice, ...], rarity: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """For each anchor word, its notices and positions. Anchors are the rarest words of a key phrase."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        key = notice.key.split()
        rarest = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:ANCHORS]
        for place in rarest:
            index.setdefault(key[place], []).append((number, place))
    return index


def scan_licences(docs: DataFrame, rarity: dict[str, float], notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices`` to every row.

    ``notices`` lists the places found: ``label``, ``base``, ``start`` (word of the text at which the
    key phrase begins, from 0) and ``share`` (part of the notice's words around it that agree).
    It is empty for a null or empty text. Columns of these two names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_words", "notices")]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), words(F.col(f"`{text}`")).alias("w"))
    index = _postings(notices, rarity)
    anchors = F.array(*map(F.lit, sorted(index)))
    # Positions of anchor words; most texts have none and skip what follows.
    hits = F.filter(F.transform("w", lambda word, i: F.when(word.isin(*index), i)), lambda i: i.isNotNull())
    row = row.withColumn("hits", F.when(F.arrays_overlap("w", anchors), hits))
    found = F.concat(*[_places(number, notice, index) for number, notice in enumerate(notices)])
    nothing = F.expr("array()").cast("array<struct<label:string,base:boolean,start:bigint,share:double>>")
    row = row.withColumn("found", F.when(F.size("hits") > 0, found))
    return row.select(*[F.col("row")[c].alias(c) for c in own], F.size("w").cast("long").alias("n_words"), F.coalesce("found", nothing).alias("notices"))


def _places(number: int, notice: Notice, index: dict[str, list[tuple[int, int]]]) -> Column:
    """Places of one notice: where its anchors' hits, shifted by their positions, meet."""
    key, whole = notice.key.split(), notice.text.split()
    lead = next(i for i in range(len(whole)) if whole[i : i + len(key)] == key)

    def starts(word: str, place: int) -> Column:
        at = F.filter("hits", lambda i: F.get("w", i) == word)
        return F.transform(at, lambda i: i - place)

    lists = [starts(word, place) for word, postings in index.items() for n, place in postings if n == number]
    meet = lists[0]
    for other in lists[1:]:
        meet = F.array_intersect(meet, other)
    exact = F.filter(F.array_distinct(meet), lambda s: (s >= 0) & (F.slice("w", F.greatest(s, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))))

    def place(s: Column) -> Column:
        agree = sum(F.when(F.get("w", s + i - lead) == word, 1).otherwise(0) for i, word in enumerate(whole))
        return F.struct(
            F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"), s.cast("long").alias("start"), (agree / len(whole)).alias("share")
        )

    return F.transform(exact, place)
