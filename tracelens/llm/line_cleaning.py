"""Line-first cleaning: judge every line, drop the failures, reject texts that lose too much.

Rules look at one line at a time: navigation bars and tables (many separators), lines of
decorated or shouted words, lines without sentence punctuation, and known boilerplate. A text is
kept if enough of its words stand in lines that pass. Repetition inside the text is measured on
windows of five words. Everything runs as Spark expressions on the row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
MIN_KEPT_SHARE = 0.5

# Phrases of page furniture; a short line that holds one is dropped.
BOILERPLATE = (
    r"(?i)\b(accept cookies|cookie policy|privacy policy|terms of use|terms of service|all rights reserved|sign in|log in"
    r"|subscribe|share this|read more|click here|skip to content|enable javascript|lorem ipsum)\b"
)


def line_words(line: Column) -> Column:
    return F.array_remove(F.split(line, SPACE), "")


def line_fails(line: Column) -> Column:
    """Whether one line breaks a rule; blank lines pass.

    Navigation: a separator for every third word or more. Decoration: a symbol or an
    exclamation mark for every second word or more. Punctuation: 60 words or more without any
    sentence mark. Boilerplate: at most 12 words with a phrase of page furniture.
    """
    n = F.regexp_count(line, F.lit(WORD))
    separators = F.regexp_count(line, F.lit("[|>•·»]"))
    marks = F.regexp_count(line, F.lit("[#*$%&<!{}]"))
    navigation = (separators >= 3) & (3 * separators >= n)
    decorated = (marks >= 3) & (2 * marks >= n)
    # Each rule begins with a condition that is cheap and false for most lines.
    marked = line.rlike("[#*$%&<!{}|>•·»]") & (navigation | decorated)
    endless = (F.length(line) >= 120) & ~line.rlike("[.!?:;,。！？؟।…]") & (n >= 60)
    furniture = (F.length(line) < 200) & line.rlike(BOILERPLATE) & (n <= 12)
    return marked | endless | furniture


def _pair(first: Column, second: Column, skip: int) -> Column:
    """Hash every element with the one ``skip`` places on in ``second``; beyond its end, with null."""
    return F.zip_with(first, F.slice(second, F.lit(1 + skip), F.size(second)), lambda a, b: F.xxhash64(a, b))


def _repeated_starts(windows: Column) -> Column:
    """Sorted positions of the windows whose hash occurs twice or more."""
    return F.sort_array(F.transform(F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i + 1)["hash"]) | (w["hash"] == F.get(windows, i - 1)["hash"])), lambda w: w["start"]))


def _covered(starts: Column) -> Column:
    """Words covered by windows at these sorted starts."""
    begin = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        starts,
        begin,
        lambda acc, s: F.struct((acc["words"] + s + WINDOW - F.greatest(s, acc["end"])).alias("words"), (s + WINDOW).alias("end")),
        lambda acc: acc["words"],
    )


def measure_lines(docs: DataFrame, text: str = "text", min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Add the measures, the cleaned text and the verdict to every row.

    New columns, which replace columns of the same names: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier line), ``n_repeat_words`` (words in
    windows found twice or more), ``clean_text`` (the lines that pass), ``n_clean_words``,
    ``base_failed`` and ``kept``. A null or empty text has no words, fails and is not kept. Repeated rows
    are measured alike and all stay.
    """
    own = docs.columns
    # The caller's row travels in one struct, so that none of its columns clashes with a working one.
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    row = row.withColumn("w", line_words(F.col("body")))
    row = row.withColumn("n", F.size("w")).withColumn("h1", F.transform("w", lambda word: F.xxhash64(word)))
    row = row.withColumn("h2", _pair(F.col("h1"), F.col("h1"), 1))
    row = row.withColumn("h4", _pair(F.col("h2"), F.col("h2"), 2))
    # Texts without equal runs of four words, which are most, need no look at five.
    row = row.withColumn("h5", F.when(F.size(F.array_distinct("h4")) < F.col("n"), _pair(F.col("h4"), F.col("h1"), 4)))
    # Equal hashes stand together once sorted.
    placed = F.sort_array(F.transform("h5", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("start"))))
    row = row.withColumn("placed", F.when(F.size(F.array_distinct("h5")) < F.col("n"), placed))
    row = row.withColumn("repeated", F.coalesce(_covered(_repeated_starts(F.col("placed"))), F.lit(0)).cast("long"))
    row = row.withColumn("lines", F.split("body", "\n"))
    row = row.withColumn("clean", F.filter("lines", lambda line: ~line_fails(line)))
    row = row.withColumn("full", F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    row = row.withColumn("clean_text", F.array_join("clean", "\n"))
    row = row.withColumn("n_clean", F.when(F.size("clean") == F.size("lines"), F.col("n")).otherwise(F.size(line_words(F.col("clean_text")))))
    n = F.col("n").cast("long")
    failed = (n < MIN_WORDS) | (100 * F.col("repeated") > 100 * MAX_REPEATED_SHARE * n)
    made = {
        "n_words": n,
        "word_chars": F.length(F.array_join("w", "")).cast("long"),
        "n_symbols": F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("full") - F.size(F.array_distinct("full"))).cast("long"),
        "n_repeat_words": F.col("repeated"),
        "clean_text": F.col("clean_text"),
        "n_clean_words": F.col("n_clean").cast("long"),
        "base_failed": failed,
        "kept": ~failed & (F.col("n_clean") >= min_kept_share * n),
    }
    kept = [F.col("row")[c].alias(c) for c in own if c not in made]
    return row.select(*kept, *[value.alias(name) for name, value in made.items()])
