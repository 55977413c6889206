"""A convolutional text classifier for toxicity, trained on all labelled documents.

A word is the sum of the hashed embeddings of itself and its first letters, so that inflected and new forms
of a word are known by their stem. Filters over one to three words slide over the whole text, and the
strongest response of each decides. Thresholds are calibrated by language, which is told from the words.

Words are counted over all documents first. Then every task fits the filters and embeddings to its own part of
them, beginning from those counts, and the changes are averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.batches import blocks, mix, span_hashes, word_spans
from tracelens.llm.storage import broadcast_if_small, stored

BUCKETS = 1 << 16
STEMS = (4, 5, 6, 7)  # bytes
SIZE, FILTERS, WIDTHS = 12, 8, (1, 2, 3)
TRAINING_DOCUMENTS = 6_000  # that one task fits to, on average
SUMMING_TASKS = 8
STEPS = 1024  # of thresholds, in one unit of the logit
EPOCHS, BATCH, RATE = 3, 64, 0.1


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and its stems, and the first word of every text."""
    low, begin, end, first = word_spans(data, offsets)
    keys = [span_hashes(low, begin, end)]
    keys += [mix(span_hashes(low, begin, np.minimum(end, begin + n)) + np.uint64(n)) for n in STEMS]
    return (np.stack(keys, axis=1) % np.uint64(BUCKETS)).astype(np.int32), first


class ToxicityModel:
    def __init__(self, languages: list[str]):
        random = np.random.default_rng(7)
        self.languages = languages
        self.embedding = random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = [random.normal(0, 0.2, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.output = random.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32)
        self.bias = np.float32(0)
        self.profile = np.zeros((BUCKETS, max(1, len(languages))), np.float32)
        self.cut = np.zeros(max(1, len(languages)))
        self.fitted = self.checked = 0  # documents that set the weights and the thresholds

    def respond(self, buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of every filter in every text, where it is, and the word vectors."""
        words = self.embedding[buckets[:, 0]]
        for column in buckets.T[1:]:
            words += self.embedding[column]
        texts = len(first) - 1
        top = np.zeros((texts, len(self.output)), np.float32)
        where = np.full(top.shape, -1)
        full = np.flatnonzero(np.diff(first))
        last = np.repeat(first[1:], np.diff(first))
        for k, kernel in enumerate(self.filters):
            at = slice(k * FILTERS, (k + 1) * FILTERS)
            out = words @ kernel[0]
            for i in range(1, len(kernel)):
                more = words[i:] @ kernel[i]
                more[np.arange(i, len(words)) >= last[: len(words) - i]] = 0  # beyond the text's end
                out[: len(words) - i] += more
            if len(full):
                top[full, at] = np.maximum(np.maximum.reduceat(out, first[full]), 0)
                where[:, at] = self._places(out, first, top[:, at]) if texts <= BATCH else -1
        return top, where, words

    @staticmethod
    def _places(out: np.ndarray, first: np.ndarray, top: np.ndarray) -> np.ndarray:
        where = np.full(top.shape, -1)
        for i in range(len(first) - 1):
            if first[i + 1] > first[i]:
                where[i] = np.where(top[i] > 0, first[i] + out[first[i] : first[i + 1]].argmax(axis=0), -1)
        return where

    def begin(self, seen: np.ndarray, sizes: np.ndarray) -> None:
        """Embeddings begin with the class log-odds of their bucket.

        ``seen`` counts the documents with each bucket: clean ones, toxic ones, then those of every language.
        """
        both = seen[:2] + 1
        odds = np.log(both[1] / (sizes[1] + 2)) - np.log(both[0] / (sizes[0] + 2))
        self.embedding[:, 0] = np.clip(odds, -1, 4) * (both.sum(axis=0) > 4)
        self.filters[0][0, 0, :] = 0.5
        self.output[:FILTERS] = 0.3
        profile = seen[2:].T if self.languages else self.profile
        self.profile = np.log((profile + 0.1) / (profile.sum(axis=0) + 0.1 * BUCKETS)).astype(np.float32)

    def train(self, texts: pa.Array, toxic: np.ndarray, sizes: np.ndarray) -> None:
        """Fit to labelled texts; ``sizes`` has the documents of both classes in all parts."""
        rows = [buckets[first[i] : first[i + 1]] for _, data, offsets in blocks(texts) for buckets, first in [features(data, offsets)] for i in range(len(offsets) - 1)]
        weight = 0.5 * sizes.sum() / np.maximum(1, sizes)[toxic]
        random = np.random.default_rng(11)
        for epoch in range(EPOCHS):
            order = random.permutation(len(rows))
            for begin in range(0, len(order), BATCH):
                self._step([rows[i] for i in order[begin : begin + BATCH]], toxic[order[begin : begin + BATCH]], weight[order[begin : begin + BATCH]], RATE / (1 + epoch))

    def weights(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in (self.embedding, *self.filters, self.output, self.bias)])

    def move(self, change: np.ndarray) -> None:
        """Add a change of all ``weights``."""
        parts = [self.embedding, *self.filters, self.output]
        for part, step in zip(parts, np.split(change[:-1], np.cumsum([part.size for part in parts])[:-1]), strict=True):
            part += step.reshape(part.shape)
        self.bias += change[-1]

    def _step(self, rows: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, rate: float) -> None:
        buckets = np.concatenate(rows)
        first = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
        top, where, words = self.respond(buckets, first)
        error = ((1 / (1 + np.exp(-(top @ self.output + self.bias))) - labels) * weight / len(rows)).astype(np.float32)
        back = error[:, None] * self.output
        self.output -= rate * (error @ top)
        self.bias -= rate * error.sum()
        ends = np.repeat(first[1:, None], top.shape[1], axis=1)
        for k, kernel in enumerate(self.filters):
            for i in range(len(kernel)):
                text, unit = np.nonzero((where[:, k * FILTERS : (k + 1) * FILTERS] >= 0) & (where[:, k * FILTERS : (k + 1) * FILTERS] + i < ends[:, :FILTERS]))
                at = where[text, k * FILTERS + unit] + i
                strength = back[text, k * FILTERS + unit][:, None]
                change = strength * kernel[i][:, unit].T
                np.subtract.at(kernel[i].T, unit, rate * strength * words[at])
                for column in buckets[at].T:
                    np.subtract.at(self.embedding, column, rate * change)

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of every text before calibration, and the language its words belong to."""
        buckets, first = features(data, offsets)
        full = np.flatnonzero(np.diff(first))
        tongue = np.zeros(len(first) - 1, int)
        if len(full):
            tongue[full] = np.add.reduceat(self.profile[buckets[:, 0]], first[full]).argmax(axis=1)
        return self.respond(buckets, first)[0] @ self.output + self.bias, tongue

    def calibrate(self, found: pa.Table) -> None:
        """Move each language's threshold to where fewest texts are judged wrongly.

        ``found`` has the numbers of clean and toxic texts for each language and step of the logit.
        """
        tongue, step, clean, toxic = (found[name].to_numpy() for name in ("tongue", "step", "clean", "toxic"))
        for i in range(len(self.cut)):
            own = tongue == i
            if not (clean[own].any() and toxic[own].any()):
                own = np.ones(len(tongue), bool)
            steps, place = np.unique(step[own], return_inverse=True)
            # Wrong if the cut lies before each place: toxic ones below it, others above.
            missed = np.concatenate([[0], np.cumsum(np.bincount(place, toxic[own]))])
            false = np.concatenate([np.cumsum(np.bincount(place, clean[own])[::-1])[::-1], [0]])
            best = np.flatnonzero(missed + false == (missed + false).min())
            middle = best[len(best) // 2]
            edge = np.concatenate([[steps[0] - STEPS], steps, [steps[-1] + STEPS]])
            self.cut[i] = (edge[middle] + edge[middle + 1]) / 2 / STEPS


def _summed(parts: DataFrame, dtype: type) -> np.ndarray:
    """Sum of the vectors in a table's only column.

    Tasks of their own add them up, so that no executor runs two Python workers for one task.
    """
    name = parts.columns[0]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                vector = np.frombuffer(value.as_buffer(), dtype)
                total = vector.copy() if total is None else np.add(total, vector, out=total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({name: [total.tobytes()]})

    for tasks in (SUMMING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(add, parts.schema)
    return np.frombuffer(parts.first()[0], dtype)


def _count_words(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Documents with each bucket: clean ones, toxic ones, then those of every language."""
    place = {name: 2 + i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2 + len(place), BUCKETS))
        for batch in batches:
            toxic, langs = batch.column("toxic").to_pylist(), batch.column("lang").to_pylist()
            for row, data, offsets in blocks(batch.column("body")):
                buckets, first = features(data, offsets)
                for i in range(len(first) - 1):
                    own = buckets[first[i] : first[i + 1]]
                    seen[toxic[row + i], np.unique(own)] += 1
                    if langs[row + i] is not None:
                        seen[place[langs[row + i]], np.unique(own[:, 0])] += 1
        yield pa.RecordBatch.from_pydict({"seen": [seen.tobytes()]})

    return _summed(docs.select("toxic", "lang", "body").mapInArrow(count, "seen binary"), np.float64).reshape(-1, BUCKETS)


def _fit(docs: DataFrame, parts: int, model: ToxicityModel, sizes: np.ndarray) -> None:
    """Fit to every ``part`` of the documents by itself and average the changes, each embedding's over the parts that have it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def fit(part: pa.Table) -> pa.Table:
        own, part = copy.deepcopy(shared.value), part.sort_by("place").combine_chunks()
        before = own.weights()
        own.train(pa.concat_arrays(part["body"].chunks), part["toxic"].to_numpy().astype(int), sizes)
        change = own.weights() - before
        moved = change[: own.embedding.size].reshape(own.embedding.shape).any(axis=1)
        return pa.table({"change": [np.concatenate([change, moved, [1, len(part)]]).astype(np.float32).tobytes()]})

    total = _summed(docs.select("part", "place", "toxic", "body").repartition(parts, "part").groupBy("part").applyInArrow(fit, "change binary"), np.float32)
    change, moved, (fits, documents) = np.split(total, [-2 - BUCKETS, -2])
    times = np.full(len(change), fits)
    times[: model.embedding.size] = np.repeat(np.maximum(1, moved), SIZE)
    model.move(change / times)
    model.fitted = int(documents)


def _calibrate(docs: DataFrame, model: ToxicityModel) -> None:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column("body")):
                logit, tongue = shared.value.logits(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(tongue), pa.array(np.rint(logit * STEPS).astype(np.int64)), batch.column("toxic").slice(row, len(logit))], ["tongue", "step", "toxic"])

    judged = docs.select("toxic", "body").mapInArrow(judge, "tongue long, step long, toxic int")
    found = judged.groupBy("tongue", "step").agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toArrow()
    model.calibrate(found)
    model.checked = int(found["clean"].to_numpy().sum() + found["toxic"].to_numpy().sum())


def train_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", label: str = "toxic") -> ToxicityModel | None:
    """A model from all labelled documents for which ``may_learn`` holds; none unless both classes occur.

    From a thousand documents on, a fifth of them sets the thresholds and the others the weights. Rows that repeat an
    id with another text are documents of their own, and exact repeats count as one.
    """
    marks = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("toxic"))
    rows = docs.filter(may_learn).select(F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"), F.col(f"`{lang}`").alias("lang"))
    rows = rows.withColumn("k", F.xxhash64("body"))
    known = stored(marks.join(rows.select("id", "k"), "id").distinct())
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    total = sum(sizes.values())
    place = F.xxhash64("id", "k")
    held = (F.pmod(place, F.lit(5)) == 0) if total >= 1000 else F.lit(None).cast("boolean")
    parts = -(-total // TRAINING_DOCUMENTS)
    known = known.select("*", place.alias("place"), held.alias("held"), F.pmod(F.xxhash64("k", "id"), F.lit(parts)).alias("part"))
    learned = stored(rows.join(broadcast_if_small(known), ["id", "k"]).dropDuplicates(["id", "k"]).drop("id", "k"))
    fitted, checked = learned.filter("held is null or not held"), learned.filter("held is null or held")
    model = ToxicityModel(sorted(row["lang"] for row in fitted.select("lang").distinct().collect() if row["lang"] is not None))
    counts = {row["toxic"]: row["count"] for row in fitted.groupBy("toxic").count().collect()}
    sizes = np.array([counts.get(value, 0) for value in (0, 1)])
    model.begin(_count_words(fitted, model.languages), sizes)
    _fit(fitted, parts, model, sizes)
    _calibrate(checked, model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``toxicity`` to every row, from 0 to 1; 0.5 is the threshold of the text's language.

    It replaces a column of that name. Null and empty texts have the score of a text without any sign of
    toxicity, and without a model all texts score 0. Only the texts go to Python, and only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            scores = np.zeros(len(texts))
            for row, data, offsets in blocks(texts) if known is not None else ():
                logit, tongue = known.logits(data, offsets)
                scores[row : row + len(logit)] = 1 / (1 + np.exp(-np.clip(logit - known.cut[tongue], -500, 500)))
            yield pa.array(scores)

    # Otherwise Spark would score once more for every filter on the result.
    toxicity = F.arrow_udf(score, "double").asNondeterministic()
    own = [F.col(f"`{name}`") for name in docs.columns if name != "toxicity"]
    return docs.select(*own, toxicity(F.col(f"`{text}`")).alias("toxicity"))
