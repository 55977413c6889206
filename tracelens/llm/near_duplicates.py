"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A text is a set of word shingles, each weighted by how often it occurs. Each shingle sends arrivals of a Poisson
process whose rate is its weight to random registers; a register keeps the shingle that arrives first. Registers of two
texts agree with a probability that is their probability Jaccard similarity. No arrival after the latest of the registers
matters, so most shingles stop after one. Texts that agree on a whole band of registers are candidates.

A few lines repeated many times can outweigh the rest of a text, so texts with repeats have a second signature with equal
weights, whose registers agree as often as the shingle sets overlap. A candidate pair counts if either exact
similarity, weighted or of the sets, reaches the threshold. For texts without repeats the two are the same.

Copies of a text are one node. In a bucket, every text is first compared with the smallest one, which ties most
large groups together. Then all pairs of a bucket that are still in different classes are compared, in cells of
two blocks of texts each: sketches first, and then the shingle sets of the texts whose sketches are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.batches import blocks, mix, word_hashes
from tracelens.llm.components import components
from tracelens.llm.decontamination import text_key
from tracelens.llm.storage import spread_join, stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
# Texts, and shingles, in a block of a large bucket on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
# A pair at the threshold falls below this estimate once in about ten million.
LEAST_ESTIMATE = SIMILARITY - 0.2

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle, a text without words none."""
    n = len(hashes) - SHINGLE + 1
    if n < 1:
        return mix(np.array([np.bitwise_xor.reduce(hashes * (np.arange(len(hashes), dtype=np.uint64) * np.uint64(2) + np.uint64(1)))], np.uint64)) if len(hashes) else hashes
    out = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        out = (out + hashes[i : i + n]) * _GOLDEN
    return mix(out)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The element that reaches each register first."""
    first = np.full(registers, np.inf)
    owner = np.zeros(registers, np.uint64)
    time = np.zeros(len(elements))
    step = 0
    while len(elements):
        # Few elements need many arrivals each, many elements few.
        count = max(1, 4 * registers // len(elements))
        arrival = np.arange(step + 1, step + 1 + count, dtype=np.uint64) * _GOLDEN
        random = mix(elements[:, None] + arrival)
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        row, column = np.nonzero(times < first.max())
        at, register = times[row, column], (mix(random[row, column]) % np.uint64(registers)).astype(np.int64)
        order = np.argsort(-at, kind="stable")  # of several arrivals at a register, the earliest is written last
        order = order[at[order] < first[register[order]]]
        first[register[order]] = at[order]
        owner[register[order]] = elements[row[order]]
        time = times[:, -1]
        going = time < first.max()
        elements, weights, time = elements[going], weights[going], time[going]
        step += count
    return owner


def weighted_similarity(a: np.ndarray, weights_a: np.ndarray, b: np.ndarray, weights_b: np.ndarray) -> float:
    """Probability Jaccard similarity of two weighted sets, each given by its sorted elements and their weights.

    A shared element counts by its share of all weight once both sets are scaled to give it the weight 1, where
    every element has the larger of its two weights. Ordered by the ratio of their weights, the elements that are
    larger in ``b`` come after those that are larger in ``a``, so running sums give all shares at once.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    x, y = weights_a[in_a].astype(np.float64), weights_b[in_b].astype(np.float64)
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    larger_in_a = weights_a.sum() - x.sum() + np.cumsum(x)
    larger_in_b = weights_b.sum() - np.cumsum(y)
    return float((1 / (larger_in_a / x + larger_in_b / y)).sum())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        keys = batch.column(0)
        rows, buckets, ends, sketches, sizes = [], [], [0], [], []
        for row, data, offsets in blocks(batch.column(1)):
            hashes, first = word_hashes(data, offsets)
            for i in range(len(offsets) - 1):
                parts, counts = np.unique(shingles(hashes[first[i] : first[i + 1]]), return_counts=True)
                if not len(parts):
                    continue
                # One byte of each register is enough for both the bands and the sketch.
                owners = [mix(signature(parts, np.ones(len(parts)))).astype(np.uint8)]
                if counts.max() > 1:
                    owners.append(mix(signature(parts, counts.astype(np.float64))).astype(np.uint8))
                for owner in owners:
                    band = np.zeros(BANDS, np.uint64)
                    for column in owner.astype(np.uint64).reshape(BANDS, ROWS).T:
                        band = mix(band * _GOLDEN + column)
                    buckets.append(mix(band + bands).view(np.int64))
                rows.append(row + i)
                ends.append(BANDS * len(buckets))
                sketches.append(owners[0].tobytes() + owners[-1].tobytes())
                sizes.append(len(parts))
        flat = pa.array(np.concatenate(buckets) if buckets else np.zeros(0, np.int64))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        columns = [keys.take(pa.array(rows, pa.int64())), lists, pa.array(sketches, pa.binary()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["node", "buckets", "sketch", "size"])


def _registers(sketches: pa.Array) -> np.ndarray:
    """Registers of each text, first with equal weights and then weighted."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, 2, REGISTERS)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sketches agree in enough registers."""
    for batch in batches:
        if batch.num_rows:
            estimate = (_registers(batch.column(2)) == _registers(batch.column(3))).mean(axis=2).max(axis=1)
            batch = batch.filter(pa.array(estimate >= LEAST_ESTIMATE))
        yield batch.select([0, 1])


def _sets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The shingles of each text and how often they occur."""
    out = []
    for _, data, offsets in blocks(texts):
        hashes, first = word_hashes(data, offsets)
        out += [np.unique(shingles(hashes[first[i] : first[i + 1]]), return_counts=True) for i in range(len(offsets) - 1)]
    return out


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact similarity of each pair of texts: that of the shingle sets or the weighted one, whichever is higher."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            share = []
            for (a, counts_a), (b, counts_b) in zip(_sets(part.column(2)), _sets(part.column(3)), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                of_sets = common / max(1, len(a) + len(b) - common)
                repeats = counts_a.max(initial=1) > 1 or counts_b.max(initial=1) > 1
                share.append(max(of_sets, weighted_similarity(a, counts_a, b, counts_b)) if repeats else of_sets)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(share, pa.float64())], ["a", "b", "similarity"])


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` that reach the threshold. One ``a`` may have very many ``b``, so it is joined last and in parts."""
    side = lambda frame, name, value: frame.select(F.col("node").alias(name), F.col(value).alias(f"{value}_{name}"))
    likely = spread_join(pairs.join(side(sketches, "b", "sketch"), "b"), side(sketches, "a", "sketch"), "a", F.xxhash64("b"), pairs)
    likely = stored(likely.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_likely, "a long, b long"))
    needed = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    bodies = stored(texts.dropDuplicates(["node"]).join(needed.hint("shuffle_hash"), "node"))
    both = spread_join(likely.join(side(bodies, "b", "body"), "b"), side(bodies, "a", "body"), "a", F.xxhash64("b"), likely).select("a", "b", "body_a", "body_b")
    return stored(both.mapInArrow(_similar, "a long, b long, similarity double").filter(F.col("similarity") >= threshold))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of one cell at a time; rows come sorted by their cell, the first column."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        edges = np.append(0, np.flatnonzero(np.diff(rows.column(0).to_numpy())) + 1)
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            yield rows.slice(begin, end - begin)
        rest = rows.slice(edges[-1])
    if rest is not None:
        yield rest


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each cell whose sketch is like that of one of another class.

    A pair that shares several buckets counts only in that of the lowest band.
    """
    for cell in _cells(batches):
        node_class, side, band = cell.column(2).to_numpy(), cell.column(3).to_numpy(), cell.column(4)[0].as_py()
        sketches = _registers(cell.column(5))
        across = side.min() != side.max()
        found = np.zeros(len(side), bool)
        for i in np.flatnonzero(side == side.min()):
            others = np.flatnonzero((node_class != node_class[i]) & ((side != side[i]) if across else (np.arange(len(side)) > i)))
            others = others[(sketches[others] == sketches[i]).mean(axis=2).max(axis=1) >= LEAST_ESTIMATE]
            # Either signature of one text may share a bucket with either of the other.
            lower = sketches[others, :, None, : band * ROWS] == sketches[i, None, :, : band * ROWS]
            others = others[~lower.reshape(len(others), 4, band, ROWS).all(axis=3).any(axis=(1, 2))]
            found[others] = True
            found[i] |= len(others) > 0
        if found.any():
            yield cell.select([0, 1, 2, 3]).filter(pa.array(found))


def _new_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links that join the classes of each cell wherever two texts reach the threshold."""
    for cell in _cells(batches):
        node, node_class, side = (cell.column(i).to_numpy() for i in (1, 2, 3))
        node_class, across = node_class.copy(), side.min() != side.max()
        sets = _sets(cell.column(4))
        size, total = np.array([len(s) for s, _ in sets]), np.array([counts.sum() for _, counts in sets])
        begin, repeats = np.cumsum(size) - size, total > size
        distinct, number = np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True)
        counts = np.concatenate([counts for _, counts in sets])
        inside, links = np.zeros(len(distinct), np.int64), []
        for i in np.flatnonzero(side == side.min()):
            others = (node_class != node_class[i]) & ((side != side[i]) if across else (np.arange(len(side)) > i))
            if not others.any():
                continue
            own = number[begin[i] : begin[i] + size[i]]
            inside[own] = 1
            shared = inside[number]
            inside[own] = 0
            common = np.add.reduceat(shared, begin)
            similar = common / (size + size[i] - common) >= threshold
            # The weighted similarity is at most the share of a text's weight that lies on common shingles.
            maybe = others & ~similar & (repeats | repeats[i])
            if maybe.any():
                for j in np.flatnonzero(maybe & (np.add.reduceat(shared * counts, begin) >= threshold * total)):
                    similar[j] = weighted_similarity(*sets[i], *sets[j]) >= threshold
            for j in np.flatnonzero(others & similar):
                if node_class[j] != node_class[i]:
                    links.append((node[i], node[j]))
                    node_class[node_class == node_class[j]] = node_class[i]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*links, strict=True)], ["a", "b"])


def _remaining_links(member: DataFrame, classes: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between texts that share a bucket but not yet a class.

    The largest class of a bucket is not compared with itself, so its blocks only meet those of the others.
    """
    own = member.join(classes, "node", "left").select("bucket", "band", "node", "size", F.coalesce("component", "node").alias("class"))
    sizes = own.groupBy("bucket", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sizes = sizes.groupBy("bucket").agg(F.max(F.struct("n", "size", "class")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    count = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_SHINGLES)).cast("long")
    mixed = sizes.filter(F.col("n") > F.col("main.n")).select(
        "bucket", F.col("main.class").alias("main"), count(F.col("main.n"), F.col("main.size")).alias("large"),
        count(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("small"))
    is_main, order = F.col("class") == F.col("main"), F.xxhash64("node", "bucket")
    block = F.when(is_main, F.pmod(order, "large")).otherwise(F.col("large") + F.pmod(order, "small"))
    placed = own.join(mixed, "bucket").select(
        "bucket", "band", "node", "class", block.alias("block"), F.when(is_main, F.col("large")).otherwise(F.lit(0)).alias("first"), (F.col("large") + F.col("small") - 1).alias("last"))
    met = placed.join(sketches, "node").withColumn("other", F.explode(F.sequence("first", "last")))
    cell = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    met = met.select(cell.alias("cell"), "node", "class", (F.col("block") > F.col("other")).cast("int").alias("side"), "band", "sketch")
    alike = stored(met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_alike, "cell long, node long, class long, side int"))
    bodies = texts.dropDuplicates(["node"]).join(alike.select("node").distinct().hint("shuffle_hash"), "node")
    full = alike.join(bodies, "node").select("cell", "node", "class", "side", "body")
    return full.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: _new_links(batches, threshold), "a long, b long")


def duplicate_classes(docs: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``node`` (fingerprint of a text) and ``component`` for every text that has a near-duplicate.

    Texts without words have none. Classes are the connected components of similar pairs.
    """
    texts = docs.select(text_key(F.col(f"`{text}`")).alias("node"), F.col(f"`{text}`").alias("body"))
    signed = stored(texts.mapInArrow(_signatures, "node long, buckets array<long>, sketch binary, size long"))
    sketches = signed.select("node", "sketch").dropDuplicates(["node"])
    member = signed.select("node", "size", F.posexplode("buckets").alias("band", "bucket")).withColumn("band", F.col("band") % BANDS).distinct()
    shared = member.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    member = stored(member.join(shared, "bucket").select("bucket", "band", "node", "size", "hub"))
    first = stored(member.filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    links = _verified(first, sketches, texts, threshold).select("a", "b")
    classes = stored(components(links))
    more = stored(_remaining_links(member, classes, sketches, texts, threshold))
    # The classes so far stand for the links that made them.
    return components(classes.select("node", "component").toDF("a", "b").union(more))


WORDED = "[0-9A-Za-z\\x{80}-\\x{10FFFF}]"


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``doc``, ``text_key``, ``row_key`` and ``class`` for every document; copies and near-duplicates share a class.

    A class is known by one of its fingerprints. It is null for documents without words.
    """
    classes = duplicate_classes(docs, text, threshold)
    body, doc = F.col(f"`{text}`"), F.col(f"`{doc_id}`")
    worded = F.coalesce(body, F.lit("")).rlike(WORDED)
    rows = docs.select(doc.alias("doc"), text_key(body).alias("text_key"), F.xxhash64(doc, text_key(body)).alias("row_key"), worded.alias("worded"))
    joined = spread_join(rows, classes.withColumnRenamed("node", "text_key"), "text_key")
    return joined.select("doc", "text_key", "row_key", F.when(F.col("worded"), F.coalesce("component", "text_key")).alias("class"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each class, with all its columns.

    Documents without words all stay. Rows that repeat both id and text count as one document.
    """
    groups = near_duplicate_groups(docs, doc_id, text)
    # Documents without words are classes of their own.
    classes = groups.groupBy(F.coalesce("class", "row_key").alias("class"), F.col("class").isNull())
    keep = classes.agg(F.min(F.struct("doc", "row_key")).alias("first")).select("first.row_key").distinct()
    key = F.xxhash64(F.col(f"`{doc_id}`"), text_key(F.col(f"`{text}`")))
    rows = docs.select(key.alias("row_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(keep.hint("shuffle_hash"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
