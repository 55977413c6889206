"""Quality scores learned without labels, from heuristics that vote.

Several rough labellers vote good, bad or nothing on every text. How often texts get each combination of
votes is all that expectation-maximisation needs to estimate how accurate each labeller is. The posterior
of a combination then labels texts for a linear scorer on hashed byte trigrams and coarse measures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.batches import blocks, mix, span_hashes, word_spans

BUCKETS = 1 << 16
TRAINING_DOCUMENTS = 8_000
EPOCHS, RATE = 4, 0.5

# Each labeller: its measure, the value from which it votes bad, and the value below which it votes good
# (both the other way round if the first is smaller). Between the two it doesn't vote.
LABELLERS = (
    ("n_words", 10, 40),
    ("symbols", 0.05, 0.01),
    ("capitals", 0.4, 0.15),
    ("exclamations", 0.02, 0.004),
    ("separators", 0.02, 0.004),
    ("distinct", 0.25, 0.4),
    ("repeats", 0.3, 0.1),
)


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars.encode())] = 1
    return table


COUNTED = {"symbols": _bytes("#*$%&<>{}"), "capitals": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "exclamations": _bytes("!"), "separators": _bytes("|")}


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text, a column for each labeller."""
    low, begin, end, first = word_spans(data, offsets)
    hashes, size = span_hashes(low, begin, end), np.maximum(np.diff(offsets), 1)
    columns = {"n_words": np.diff(first).astype(float)}
    for name, table in COUNTED.items():
        total = np.concatenate([[0], np.cumsum(table[data])])
        columns[name] = (total[offsets[1:]] - total[offsets[:-1]]) / size
    pairs = mix(hashes[:-1] + np.uint64(3) * hashes[1:]) if len(hashes) else hashes
    distinct, repeats = np.ones(len(size)), np.zeros(len(size))
    for i in range(len(size)):
        a, b = first[i], first[i + 1]
        if b - a > 1:
            # Longer texts reuse more words; the root makes lengths comparable.
            distinct[i] = min(1, len(np.unique(hashes[a:b])) / (b - a) * max(1, (b - a) / 200) ** 0.5)
            repeats[i] = 1 - len(np.unique(mix(pairs[a : b - 2] + np.uint64(5) * pairs[a + 1 : b - 1]))) / max(1, b - a - 2) if b - a > 3 else 0
    columns |= {"distinct": distinct, "repeats": repeats}
    return np.stack([columns[name] for name, _, _ in LABELLERS], axis=1)


def votes(measured: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad, 2 for no vote."""
    out = np.full(measured.shape, 2)
    for i, (_, bad, good) in enumerate(LABELLERS):
        sign = 1 if bad > good else -1
        out[:, i] = np.where(sign * measured[:, i] >= sign * bad, 0, np.where(sign * measured[:, i] < sign * good, 1, 2))
    return out


def codes(voted: np.ndarray) -> np.ndarray:
    return voted @ 3 ** np.arange(len(LABELLERS))


def estimate_accuracies(counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Share of good texts by combination of votes, and each labeller's vote shares among bad and good texts.

    ``counts`` has the number of texts for every combination. Labellers count as independent given the class.
    """
    voted = np.arange(len(counts))[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    known = (voted != 2).sum(axis=1)
    good = ((voted == 1).sum(axis=1) + 1) / (known + 2)
    good = np.where((voted == 0).any(axis=1), np.minimum(good, 0.4), good)  # one objection outweighs silence at first
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        shares = np.stack([[(weight * (voted[:, i] == vote)).sum(axis=1) + 1 for vote in range(3)] for i in range(len(LABELLERS))])
        shares /= shares.sum(axis=1, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        logs = np.log(prior) + sum(np.log(shares[i])[voted[:, i]] for i in range(len(LABELLERS)))
        good = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
    return good, shares


def _features(data: np.ndarray, offsets: np.ndarray, measured: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every byte trigram and where each text begins; buckets of the coarse measures."""
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    grams = ((wide[:-2] * np.uint32(0x9E3779B1)) ^ (wide[1:-1] * np.uint32(0x85EBCA77)) ^ (wide[2:] * np.uint32(0xC2B2AE3D))) >> np.uint32(16)
    steps = np.minimum(np.log2(1 + measured * np.where(np.arange(measured.shape[1]) == 0, 1, 256)).astype(np.uint64), np.uint64(31))
    coarse = mix(steps + np.uint64(64) * np.arange(1, measured.shape[1] + 1, dtype=np.uint64)) % np.uint64(BUCKETS)
    return grams, offsets, coarse.astype(np.int64)


class QualityScorer:
    def __init__(self, posterior: np.ndarray):
        self.posterior = posterior
        self.gram, self.coarse, self.bias = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray, measured: np.ndarray) -> np.ndarray:
        grams, _, coarse = _features(data, offsets, measured)
        sums = np.concatenate([[0], np.cumsum(self.gram[grams])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1) + self.coarse[coarse].sum(axis=1) + self.bias

    def train(self, texts: pa.Array) -> None:
        random = np.random.default_rng(5)
        prepared = []
        for _, data, offsets in blocks(texts):
            measured = measures(data, offsets)
            prepared.append((self.posterior[codes(votes(measured))], *_features(data, offsets, measured)))
        for epoch in range(EPOCHS):
            for target, grams, offsets, coarse in prepared:
                for i in random.permutation(len(target)):
                    own = grams[offsets[i] : offsets[i + 1]]
                    n = max(1, len(own))
                    logit = self.gram[own].sum() / n + self.coarse[coarse[i]].sum() + self.bias
                    step = RATE / (1 + epoch) * (target[i] - 1 / (1 + np.exp(-np.clip(logit, -500, 500))))
                    np.add.at(self.gram, own, 20 * step / n)
                    np.add.at(self.coarse, coarse[i], 0.2 * step)
                    self.bias += 0.2 * step


def _ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(3 ** len(LABELLERS), np.int64)
    for batch in batches:
        for _, data, offsets in blocks(batch.column(0)):
            total += np.bincount(codes(votes(measures(data, offsets))), minlength=len(total))
    cast = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cast), pa.array(total[cast])], ["code", "n"])


def learn_quality(docs: DataFrame, text: str = "text") -> QualityScorer:
    """Labeller accuracies from the votes on all documents, and a scorer fitted to at most 8,000 of them."""
    bodies = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    counts = np.zeros(3 ** len(LABELLERS))
    # At most one row for each combination of votes.
    for code, n in bodies.mapInArrow(_ballots, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        counts[code] = n
    scorer = QualityScorer(estimate_accuracies(counts)[0])
    chosen = bodies.select(F.xxhash64("body").alias("k")).distinct().orderBy("k").limit(TRAINING_DOCUMENTS)
    sample = bodies.withColumn("k", F.xxhash64("body")).join(F.broadcast(chosen), "k", "left_semi").dropDuplicates(["k"])
    texts = sample.toArrow().sort_by([("k", "ascending")])["body"].combine_chunks()
    scorer.train(texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks))
    return scorer


def score_quality(docs: DataFrame, scorer: QualityScorer, text: str = "text") -> DataFrame:
    """Add ``votes_good``, ``votes_bad``, ``posterior`` and ``quality`` (0 to 1) to every row.

    Columns of these names are replaced. A null text counts as empty, which most labellers can't judge.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    made = ("votes_good", "votes_bad", "posterior", "quality")
    own = [field for field in docs.schema if field.name not in made]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, data, offsets in blocks(batch.column(0)):
                measured = measures(data, offsets)
                voted = votes(measured)
                logit = np.clip(known.logits(data, offsets, measured), -500, 500)
                values = [(voted == 1).sum(axis=1), (voted == 0).sum(axis=1), known.posterior[codes(voted)], 1 / (1 + np.exp(-logit))]
                columns = [batch.column(i).slice(row, len(logit)) for i in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values)], names=[*(f"c{i}" for i in range(len(columns))), *made])

    row = docs.select(F.col(f"`{text}`").alias("body"), *[F.col(f"`{field.name}`").alias(f"c{i}") for i, field in enumerate(own)])
    schema = ", ".join([*(f"c{i} {field.dataType.simpleString()}" for i, field in enumerate(own)), "votes_good long, votes_bad long, posterior double, quality double"])
    return row.mapInArrow(score, schema).select(*[F.col(f"c{i}").alias(field.name) for i, field in enumerate(own)], *made)
