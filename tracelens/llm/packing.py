"""Training sequences of related documents, found by BM25 and packed without gaps.

Documents are tokenized once and stored. Each block of stored documents forms a shard with an inverted
index of its own; document frequencies are counted over all documents. A sequence begins with a document
that is not yet used, then takes its best unused neighbours until it is full. The last of them is cut,
and its rest begins the next sequence. What is left at the end of a shard is cut into sequences whose
lengths are powers of two, so that nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.storage import stored
from tracelens.llm.tokens import word_tokens

WINDOW = 4096
END_OF_DOCUMENT = 2
SHARD_DOCUMENTS = 4096
SHARD_TOKENS = 1 << 23
QUERY_TERMS = 24
K1, B = 1.2, 0.75

PIECES = "doc {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Shard:
    """A BM25 index of some documents' tokens, which gives up the documents that are taken."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.left = np.ones(len(documents), bool)
        self.terms: list[np.ndarray] = []
        weights, owners, index = [], [], []
        for number, ids in enumerate(documents):
            terms, counts = np.unique(ids, return_counts=True)
            weight = rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(ids) / mean_length))
            self.terms.append(terms[np.argsort(-weight, kind="stable")[:QUERY_TERMS]])
            weights.append(weight.astype(np.float32))
            owners.append(np.full(len(terms), number, np.int32))
            index.append(terms)
        terms = np.concatenate(index)
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self.begin = np.searchsorted(terms[order], np.arange(len(rarity) + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents from the best match to the worst; those without a common term come last."""
        spans = [slice(self.begin[t], self.begin[t + 1]) for t in self.terms[seed]]
        scores = np.bincount(np.concatenate([self.owner[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), len(self.left))
        unused = np.flatnonzero(self.left)
        return unused[np.argsort(-scores[unused], kind="stable")]


def pack_shard(documents: list[np.ndarray], rarity: np.ndarray, mean_length: float, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces as document, start, length, sequence and offset. Every token is in exactly one."""
    shard = Shard(documents, rarity, mean_length)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = offset = waiting = 0
    queue, search = np.zeros(1, np.int64), True
    total = sum(map(len, documents))
    size = window if total >= window else 1 << (total.bit_length() - 1)
    for _ in documents:
        document, waiting = int(queue[waiting]), waiting + 1
        shard.left[document] = False
        start, length = 0, len(documents[document])
        while start < length:
            taken = min(length - start, size - offset)
            pieces.append((document, start, taken, sequence, offset))
            start, offset, total = start + taken, offset + taken, total - taken
            if offset == size:
                sequence, offset = sequence + 1, 0
                size = window if total >= window else 1 << max(0, total.bit_length() - 1)
                search = True
        if search:
            # This document begins the open sequence or ended the last one: all others follow, the best match first.
            queue, waiting, search = shard.neighbours(document), 0, False
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row for each piece of a document: where it comes from, its ids, and its place in a sequence.

    A document's tokens end with an end mark, so that a null or empty text has one token. Rows that
    repeat an id are packed as documents of their own.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(tokenizer_path), END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            ids = [np.frombuffer(tokens(text.as_py() or "") + end, "<u4") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([i.astype("<u2").tobytes() for i in ids], pa.binary())], ["doc", "ids"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                seen[np.unique(np.frombuffer(ids.as_py(), "<u2"))] += 1
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "n"])

    encoded = stored(docs.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").alias("body")).mapInArrow(encode, f"doc {kind}, ids binary"))
    count, length = encoded.agg(F.count("*"), F.sum(F.octet_length("ids") / 2)).first()
    rarity = np.zeros(1 << 16)
    # At most one row for each id of the vocabulary.
    for term, n in encoded.select("ids").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        rarity[term] = np.log1p((count - n + 0.5) / (n + 0.5))
    mean_length = (length or 0) / max(count, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 33
        keys, documents, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequences, keys, documents, held
            pieces = pack_shard(documents, rarity, mean_length, window)
            rows = [
                (keys[d], start, size, documents[d][start : start + size].astype("<u4").tobytes(), len(documents[d]), sequences + sequence, offset)
                for d, start, size, sequence, offset in pieces
            ]
            sequences += 1 + max(piece[3] for piece in pieces)
            kinds = [schema_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            keys, documents, held = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            schema_type = batch.column(0).type
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                documents.append(np.frombuffer(ids.as_py(), "<u2"))
                keys.append(key)
                held += len(documents[-1])
                if len(documents) >= SHARD_DOCUMENTS or held >= SHARD_TOKENS:
                    yield flush()
        if documents:
            yield flush()

    return encoded.mapInArrow(pack, PIECES.format(id=kind))
