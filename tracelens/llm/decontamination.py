"""Benchmark passages in training texts, found through a positional inverted index.

A passage is any ten consecutive words of a benchmark item; an item of fewer words is one passage.
For every passage, the lists of its two rarest terms are looked up in the index, shifted by the
terms' places in the item, and intersected. Where they meet, the passage may stand: the words there
are compared one by one. Exact runs are phrase matches; the rest are proximity matches, in which the
rare terms stand at the right distance but other words differ.

Texts are known by a 64-bit fingerprint, so that copies of a text share their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.storage import broadcast_if_small, spread_join, stored
from tracelens.llm.words import words

PASSAGE = 10
RAREST = 2
LENGTH = ""  # stands after the last word of every text; its position is the number of words


def text_key(text: Column) -> Column:
    """Fingerprint of a text; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def item_words(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Benchmark items with at least one word, as ``item``, ``phrase`` (its words) and ``item_key``."""
    item = items.select(F.col(f"`{item_id}`").alias("item"), words(F.col(f"`{text}`")).alias("phrase"))
    return item.filter(F.size("phrase") > 0).distinct().withColumn("item_key", F.xxhash64(F.col("item").cast("string"), "phrase"))


def rare_terms(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``item_key``, ``place`` and ``term`` of the terms by which the passages are looked up.

    Terms are ranked by the number of their places in all documents.
    """
    places = items.select("item_key", F.posexplode("phrase").alias("place", "word")).withColumn("term", F.xxhash64("word"))
    known = places.select("term").distinct()
    corpus = docs.select(F.explode(words(F.col(f"`{text}`"))).alias("word")).select(F.xxhash64("word").alias("term"))
    counts = corpus.join(broadcast_if_small(known), "term").groupBy("term").count()
    ranked = places.join(counts, "term", "left").groupBy("item_key").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("n"), "term"))).alias("terms")
    )
    by_count = F.transform("terms", lambda t: F.struct(t["n"].alias("n"), t["place"].alias("place"), t["term"].alias("term")))
    first = F.sequence(F.lit(1), F.greatest(F.size("terms") - PASSAGE + 1, F.lit(1)))
    ranked = ranked.select("item_key", by_count.alias("terms"), first.alias("first"))
    rarest = F.flatten(F.transform("first", lambda i: F.slice(F.array_sort(F.slice("terms", i, PASSAGE)), 1, RAREST)))
    return ranked.select("item_key", F.explode(F.array_distinct(rarest)).alias("t")).select("item_key", "t.place", "t.term")


def positional_index(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings ``text_key``, ``position`` and ``term`` of the given terms, stored in the shared folder.

    One more posting for each document, with a null term, has its ``doc`` and as its position the number of words.
    """
    body = F.col(f"`{text}`")
    token = docs.select(F.col(f"`{doc_id}`").alias("doc"), text_key(body).alias("text_key"), F.posexplode(F.array_append(words(body), LENGTH)).alias("position", "word"))
    ends = terms.sparkSession.range(1).select(F.xxhash64(F.lit(LENGTH)).alias("term"))
    wanted = terms.select("term").distinct().union(ends)
    token = token.withColumn("term", F.xxhash64("word")).join(broadcast_if_small(wanted), "term")
    last = F.col("word") == LENGTH
    return stored(token.select("text_key", "position", F.when(~last, F.col("term")).alias("term"), F.when(last, F.col("doc")).alias("doc"), last.alias("is_length")))


def find_passages(docs: DataFrame, items: DataFrame, terms: DataFrame, index: DataFrame, text: str = "text") -> DataFrame:
    """One row for each text in which a passage may stand.

    ``n_hit`` counts the words inside exact matches, ``found`` lists the items matched exactly and
    ``near`` those with proximity matches alone.
    """
    posting = index.filter(~F.col("is_length")).select("text_key", "position", "term")
    aligned = posting.join(broadcast_if_small(terms), "term").groupBy("text_key", "item_key", (F.col("position") - F.col("place")).alias("start"))
    aligned = aligned.agg(F.min("place").alias("low"), F.max("place").alias("high")).join(items, "item_key")
    # Every passage of two words or more was looked up by two terms, and both have to be there.
    meeting = aligned.filter((F.col("low") < F.col("high")) | (F.size("phrase") == 1))
    places = meeting.groupBy("text_key").agg(F.collect_list(F.struct("item", "phrase", "start")).alias("places"))
    body = docs.select(text_key(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("body")).dropDuplicates(["text_key"])
    row = body.join(places.hint("shuffle_hash"), "text_key").select("text_key", "places", words(F.col("body")).alias("w"))
    row = row.select("text_key", F.transform("places", _matches).alias("places"))
    exact = F.filter("places", lambda p: F.size(p["runs"]) > 0)
    row = row.select("text_key", "places", exact.alias("exact"))
    items_of = lambda places: F.array_distinct(F.transform(places, lambda p: p["item"]))
    return row.select(
        "text_key",
        _union_length(F.flatten(F.transform("exact", lambda p: p["runs"]))).alias("n_hit"),
        items_of(F.col("exact")).alias("found"),
        F.array_except(items_of(F.col("places")), items_of(F.col("exact"))).alias("near"),
    )


def _matches(place: Column) -> Column:
    """The item and its exact passages at one place, as runs from ``a`` to before ``b``."""
    size = F.size(place["phrase"])
    span = F.least(F.lit(PASSAGE), size)

    def stands(i: Column) -> Column:
        at = place["start"] + i
        return (at >= 0) & (F.slice("w", F.greatest(at, F.lit(0)) + 1, span) == F.slice(place["phrase"], i + 1, span))

    begins = F.filter(F.sequence(F.lit(0), size - span), stands)
    runs = F.transform(begins, lambda i: F.struct((place["start"] + i).alias("a"), (place["start"] + i + span).alias("b")))
    return F.struct(place["item"].alias("item"), runs.alias("runs"))


def _union_length(runs: Column) -> Column:
    """Words covered by runs that may overlap."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def add(acc: Column, run: Column) -> Column:
        more = F.greatest(run["b"] - F.greatest(run["a"], acc["end"]), F.lit(0))
        return F.struct((acc["words"] + more).cast("long").alias("words"), F.greatest(acc["end"], run["b"]).cast("long").alias("end"))

    return F.aggregate(F.array_sort(runs), begin, add, lambda acc: acc["words"])


def mark_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``text_key``, ``n_words``, ``n_hit``, ``found`` and ``near`` for every document.

    Null and empty texts have no words and match nothing; repeated rows and ids stay separate rows.
    Items without words are ignored, and items without an id are left out of the lists.
    """
    items = stored(item_words(benchmark))
    terms = stored(rare_terms(docs, items, text))
    index = positional_index(docs, terms, doc_id, text)
    matched = find_passages(docs, items, terms, index, text)
    lengths = index.filter("is_length").select("doc", "text_key", F.col("position").cast("long").alias("n_words"))
    nothing = F.array().cast(matched.schema["found"].dataType)
    marked = spread_join(lengths, matched, "text_key")
    ids = lambda name: F.array_compact(F.coalesce(F.col(name), nothing)).alias(name)
    return marked.select("doc", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), ids("found"), ids("near"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any exact passage of the benchmark, with their own columns."""
    marked = mark_documents(docs, benchmark)
    # Stored, since its size is looked at before it is joined.
    leaks = stored(marked.filter("n_hit > 0").select("text_key").distinct())
    return docs.join(broadcast_if_small(leaks), text_key(docs["text"]) == leaks["text_key"], "left_anti")
