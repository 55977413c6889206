"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over runs of four characters, counted over all labelled
documents that may be learned from. The models share sorted arrays of n-gram codes, 16 bits for each
character, so that a text is scored by binary search. The language with the lowest cross-entropy for each
character wins; a text that is less like its language than nearly all known ones is marked as rejected.

All n-grams count, however many there are. They stay in a stored table and are cut into shards by the character
before the last one, which all lookups for an n-gram share. Each shard adds its characters to the cost of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.storage import stored

ORDER = 4
SHARD_GRAMS = 2_000_000
REJECTED_SHARE = 0.002
CHUNK = 1 << 20
BOUNDARY = "\0" * (ORDER - 1)


@lru_cache(maxsize=1)
def symbols() -> np.ndarray:
    """Code of every character: lower-case letters keep theirs in 16 bits, all others are 0."""
    table = np.zeros(0x110000, np.uint64)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            table[ord(c)] = (ord(c.lower()[0]) & 0xFFFF) or 2
    table[0] = 1
    return table


def mask(order: int) -> np.uint64:
    return np.uint64((1 << (16 * order)) - 1)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the runs of four characters that end in each character, and the text each belongs to.

    Other characters than letters count as one space. Boundaries keep texts apart.
    """
    joined = BOUNDARY + BOUNDARY.join(text.replace("\0", " ") for text in texts) + BOUNDARY
    code = symbols()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    ends = np.cumsum(np.array([len(text) + len(BOUNDARY) for text in texts]))
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 0) | (code[:-1] != 0)
    owner = np.searchsorted(ends, np.flatnonzero(keep) - len(BOUNDARY), "right")
    code = code[keep]
    run = code.copy()
    for i in range(1, ORDER):
        run[i:] |= code[:-i] << np.uint64(16 * i)
    scored = code != 1
    return run[scored], owner[scored]


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about a million characters, with the row where each begins."""
    first, held, size = 0, [], 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= CHUNK:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams by language, summed within a task."""
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for row, texts in chunks(batch.column(1)):
            run, owner = grams(texts)
            own = names[row : row + len(texts)]
            for name in set(own):
                found, n = np.unique(run[(own == name)[owner]], return_counts=True)
                if name in sums:
                    found, at = np.unique(np.concatenate([sums[name][0], found]), return_inverse=True)
                    n = np.bincount(at, np.concatenate([sums[name][1], n]), len(found)).astype(np.int64)
                sums[name] = found, n
    for name, (found, n) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


class KneserNey:
    """One language: for each order, sorted n-grams with counts, and sorted contexts with totals and types.

    ``letters`` and ``discounts`` come from all n-grams of the language, the others from those of one shard.
    """

    def __init__(self, run: np.ndarray, counts: np.ndarray, letters: tuple[np.ndarray, np.ndarray], discounts: dict[int, float], alphabet: int):
        self.levels, self.alphabet = [], alphabet
        for order in range(ORDER, 0, -1):
            if order == 1:
                run, counts = letters
            at = np.argsort(run)
            run, counts = run[at], counts[at].astype(np.float64)
            context, first = np.unique(run >> np.uint64(16), return_index=True)
            totals = np.add.reduceat(counts, first) if len(run) else counts
            self.levels.append((run, counts, discounts[order], context, totals, np.diff(np.append(first, len(run)))))
            # Lower orders count in how many different n-grams a run ends.
            run, counts = np.unique(run & mask(order - 1), return_counts=True)
        self.levels.reverse()

    def probability(self, run: np.ndarray, order: int = ORDER) -> np.ndarray:
        if order == 0:
            return np.full(len(run), 1 / self.alphabet)
        known, counts, discount, contexts, totals, types = self.levels[order - 1]
        lower = self.probability(run & mask(order - 1), order - 1)
        if not len(known):
            return lower
        at = np.minimum(np.searchsorted(known, run), len(known) - 1)
        n = np.where(known[at] == run, np.maximum(counts[at] - discount, 0), 0)
        context = run >> np.uint64(16)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        seen = contexts[at] == context
        return np.where(seen, (n + discount * types[at] * lower) / totals[at], lower)


class Shard:
    """All languages' models for the n-grams whose last character but one is among ``own``."""

    def __init__(self, models: list[KneserNey], known: np.ndarray, own: np.ndarray):
        self.models, self.known, self.own = models, known, own
        self.cost = self._cost(known)

    def _cost(self, run: np.ndarray) -> np.ndarray:
        return np.stack([-np.log(model.probability(run)) for model in self.models], axis=1).astype(np.float32)

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What this shard's characters of every text cost under each language, and the text's number of characters."""
        run, owner = grams(texts)
        length = np.bincount(owner, minlength=len(texts))
        mine = self.own[(run >> np.uint64(16)) & mask(1)]
        run, owner = run[mine], owner[mine]
        if not len(run):
            return np.zeros((len(texts), len(self.models))), length
        at = np.minimum(np.searchsorted(self.known, run), len(self.known) - 1)
        cost = self.cost[at]
        new = self.known[at] != run
        if new.any():
            cost[new] = self._cost(run[new])
        return np.stack([np.bincount(owner, column, len(texts)) for column in cost.T], axis=1), length


class LanguageModels(NamedTuple):
    """Languages, the cross-entropy above which each rejects a text, and the shards of their models."""

    names: list[str]
    limits: dict[str, float]
    shards: list[Broadcast]


def _costs(rows: DataFrame, shards: list[Broadcast]) -> DataFrame:
    """Replace ``body`` by ``costs``, the cost of the whole text under each language, and ``length``.

    A text without letters has length 0. With several shards, the sums so far are stored beside the texts, so that a
    task holds one shard at a time.
    """
    def adding(shard: Broadcast, names: list[str]):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, texts in chunks(batch.column("body")):
                    part = batch.slice(row, len(texts))
                    costs, length = shard.value.costs(texts)
                    if "costs" in part.schema.names:
                        costs += part.column("costs").flatten().to_numpy().reshape(costs.shape)
                    lettered = np.array([any(map(str.isalpha, text)) for text in texts])
                    ends = np.arange(len(texts) + 1, dtype=np.int32) * costs.shape[1]
                    made = {"costs": pa.ListArray.from_arrays(pa.array(ends), pa.array(costs.ravel())), "length": pa.array(np.where(lettered, length, 0))}
                    yield pa.RecordBatch.from_arrays([made[name] if name in made else part.column(name) for name in names], names)

        return add

    for i, shard in enumerate(shards):
        last = i == len(shards) - 1
        kept = [f"{name} {kind}" for name, kind in rows.dtypes if name not in ("costs", "length") and not (last and name == "body")]
        schema = ", ".join([*kept, "costs array<double>", "length long"])
        rows = rows.mapInArrow(adding(shard, [*(field.split(" ", 1)[0] for field in kept), "costs", "length"]), schema)
        rows = rows if last else stored(rows)
    return rows


def _statistics(counts: DataFrame) -> tuple[dict[str, dict[int, float]], pa.Table]:
    """Discounts by language and order, and in how many pairs each language's letters end, from all n-grams."""
    level, seen = counts, None
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            level = level.groupBy("lang", F.col("gram").bitwiseAND(F.lit(int(mask(order)))).alias("gram")).agg(F.count("*").alias("n"))
        few = level.groupBy("lang").agg(F.lit(order).alias("order"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
        seen = few if seen is None else seen.union(few)
    discounts: dict[str, dict[int, float]] = {}
    for name, order, once, twice in seen.collect():
        discounts.setdefault(name, {})[order] = once / (once + 2 * twice) if once and twice else 0.5
    return discounts, level.toArrow()


def _shards(counts: DataFrame, names: list[str], discounts: dict[str, dict[int, float]], letters: pa.Table) -> list[Broadcast]:
    """Models of about ``SHARD_GRAMS`` n-grams each; the driver holds one at a time."""
    spark = counts.sparkSession
    counts = counts.withColumn("before", F.shiftrightunsigned("gram", 16).bitwiseAND(F.lit(0xFFFF)))
    place, filled = np.zeros(1 << 16, np.int64), 0
    for before, n in sorted(counts.groupBy("before").count().collect()):
        place[before] = filled // SHARD_GRAMS
        filled += n
    place = np.unique(place, return_inverse=True)[1]

    def of(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        own = table.filter(pc.equal(table["lang"], name))
        return own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy()

    ends = {name: of(letters, name) for name in names}
    alphabet = max(2, len(np.unique(np.concatenate([chars for chars, _ in ends.values()]))))
    shards = []
    for number in range(place.max() + 1):
        own = spark.createDataFrame([(int(before),) for before in np.flatnonzero(place == number)], "before long")
        rows = counts.join(F.broadcast(own), "before").select("lang", "gram", "n").toArrow()
        models = [KneserNey(*of(rows, name), ends[name], discounts[name], alphabet) for name in names]
        shards.append(spark.sparkContext.broadcast(Shard(models, np.unique(rows["gram"].to_numpy().view(np.uint64)), place == number)))
    return shards


def learn_languages(docs: DataFrame, may_learn: Column, lang: str = "lang", text: str = "text") -> LanguageModels | None:
    """Models from all documents with a language for which ``may_learn`` holds; none if there are no such texts.

    Repeated rows count each time. Each language rejects the few known texts that fit it worst.
    """
    known = docs.filter(may_learn & F.col(f"`{lang}`").isNotNull() & F.col(f"`{text}`").isNotNull()).select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("body"))
    counts = stored(known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    discounts, letters = _statistics(counts)
    names = sorted(discounts)
    if not names:
        return None
    shards = _shards(counts, names, discounts, letters)
    own = F.get("costs", F.array_position(F.array(*map(F.lit, names)), F.col("lang")).cast("int") - 1)
    fits = _costs(known, shards).filter("length > 0").select("lang", (own / F.col("length")).alias("entropy"))
    limit = F.percentile_approx("entropy", 1 - REJECTED_SHARE, 100_000) + F.stddev_pop("entropy")
    return LanguageModels(names, dict(fits.groupBy("lang").agg(limit).collect()), shards)


def identify_languages(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Add ``language``, ``confidence`` (0 to 1) and ``rejected`` to every row.

    ``language`` is ``und`` for a null text, for one without letters, and without models. Columns of
    these names are replaced. Repeated rows get the same answer and all stay.
    """
    own = [field.name for field in docs.schema if field.name not in ("language", "confidence", "rejected")]
    if models is None:
        found = [F.lit("und").alias("language"), F.lit(0.0).alias("confidence"), F.lit(True).alias("rejected")]
        return docs.select(*[F.col(f"`{name}`") for name in own], *found)
    # Columns travel under numbers, so that repeated names do no harm.
    rows = docs.select(F.col(f"`{text}`").alias("body"), *[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(own)])
    rows = _costs(rows, models.shards).withColumn("least", F.array_min("costs"))
    place = F.array_position("costs", F.col("least")).cast("int") - 1
    lettered = F.col("length") > 0
    limits = F.array(*[F.lit(float(models.limits.get(name, "inf"))) for name in models.names])
    others = F.aggregate("costs", F.lit(0.0), lambda total, cost: total + F.exp(F.greatest(F.col("least") - cost, F.lit(-700.0))))
    return rows.select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(own)],
        F.when(lettered, F.get(F.array(*map(F.lit, models.names)), place)).otherwise("und").alias("language"),
        F.when(lettered, 1 / others).otherwise(0.0).alias("confidence"),
        F.when(lettered, F.col("least") / F.col("length") > F.get(limits, place)).otherwise(True).alias("rejected"),
    )
