"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

Scores are exact: components become whole numbers, and tiles of anchors and candidates are multiplied with
Strassen's scheme on 64-bit integers. Best lists of single tiles merge into those of the whole table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.storage import stored

SCALE = 256
TILE_ANCHORS, TILE_CANDIDATES = 1024, 8192
SMALLEST_SIDE = 32

POSITIVES = "anchor_id bigint, vec_id bigint, score bigint"
NEGATIVES = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def _strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two integer matrices by seven half-sized products at each level.

    Odd sides get a row or column of zeros. Sums wrap around at 64 bits, so a product that fits is exact even
    where an intermediate sum is not.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALLEST_SIDE:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b.T, ((0, columns % 2), (0, inner % 2))).T
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    out = np.empty((2 * r, 2 * c), np.int64)
    upper_left, upper_right, lower_left, lower_right = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    upper_left[:] = lower_right[:] = _strassen(a11 + a22, b11 + b22)
    lower_left[:] = product = _strassen(a21 + a22, b11)
    lower_right -= product
    upper_right[:] = product = _strassen(a11, b12 - b22)
    lower_right += product
    product = _strassen(a22, b21 - b11)
    upper_left += product
    lower_left += product
    product = _strassen(a11 + a12, b22)
    upper_left -= product
    upper_right += product
    lower_right += _strassen(a21 - a11, b11 + b12)
    upper_left += _strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    sizes = pc.list_value_length(vectors).to_numpy()
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _scores(candidates: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each anchor (row) with each candidate (column), and whether their labels are equal."""
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (candidates, anchors))
    scores = _strassen(_matrix(anchors["vector"], width), _matrix(candidates["vector"], width).T)
    return scores, anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first n allowed scores of every row, higher ones and then smaller ids first."""
    least = np.where(allowed, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > n:
        least = np.partition(least, -n, axis=1)[:, -n]
    else:
        least = least.min(axis=1)
    rows, columns = np.nonzero(allowed & (scores >= least[:, None]))
    order = np.lexsort((ids[columns], ~scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
    return rows[first], columns[first]


def _positives(n: int):
    def find(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        if not candidates.num_rows or not anchors.num_rows:
            return pa.table([[]] * 3, schema=pa.schema([(name, pa.int64()) for name in ("anchor_id", "vec_id", "score")]))
        scores, same = _scores(candidates, anchors)
        ids, own = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        rows, columns = _best(scores, same & (ids != own[:, None]), ids, n)
        return pa.table({"anchor_id": own[rows], "vec_id": ids[columns], "score": scores[rows, columns]})

    return find


def _negatives(n: int):
    names = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")

    def find(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [pa.table([[]] * 5, schema=pa.schema([(name, pa.int64()) for name in names]))]
        if candidates.num_rows and anchors.num_rows:
            scores, same = _scores(candidates, anchors)
            ids, own = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for place in range(max(map(len, positives))):
                having = np.array([i for i, of in enumerate(positives) if place < len(of)])
                positive = np.array([(positives[i][place]["vec_id"], positives[i][place]["score"]) for i in having], np.int64)
                most, part = positive[:, 1:], scores[having]
                # four fifths of a score, rounded up
                rows, columns = _best(part, ~same[having] & (part <= most) & (part >= most - most // 5), ids, n)
                found.append(pa.table([own[having][rows], *positive[rows].T, ids[columns], part[rows, columns]], names=names))
        return pa.concat_tables(found)

    return find


def _first(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Merge the best lists of all tiles; Spark cuts them to n before and after it brings them together."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """The best negatives of every anchor and positive.

    ``vectors`` has vec_id, label and embedding, and ``is_anchor`` picks the anchors. A component x counts as
    floor(256 x), and a score is the inner product of two vectors; ties go to the smaller vec_id. The positives
    of an anchor are the best other rows of its label. Negatives have another label and a score from 80 to 100
    percent of the positive's. ``rank`` counts them from 1.

    Rows with a null vec_id, label or vector, or a component that is null or not finite, take no part. Shorter
    vectors count as ending in zeros. Of rows with the same vec_id, the one with the smallest label and vector
    counts. An anchor without positives or negatives has no rows. Scores have to fit into 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "anchor", "row.*"))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("long")

    def each_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    tiles, groups = n_rows // TILE_CANDIDATES + 1, n_anchors // TILE_ANCHORS + 1
    candidates = rows.drop("anchor").withColumn("tile", one_of(tiles)).withColumn("group", each_of(groups)).groupBy("tile", "group")

    def meet_candidates(anchors: DataFrame, find, schema: str) -> DataFrame:
        spread = anchors.withColumn("tile", each_of(tiles)).withColumn("group", one_of(groups))
        return candidates.cogroup(spread.groupBy("tile", "group")).applyInArrow(find, schema)

    anchors = stored(rows.where("anchor").drop("anchor"))
    best = _first(meet_candidates(anchors, _positives(positives), POSITIVES), ["anchor_id"], positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = meet_candidates(stored(anchors.join(best, "vec_id")), _negatives(negatives), NEGATIVES)
    ranked = _first(found, ["anchor_id", "positive_id", "positive_score"], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
