"""Hard negatives for contrastive training: vectors nearly, but not quite, as close to an anchor as its positives.

Anchors and candidates are dealt to tiles.  A tile is one product of two integer matrices, by Strassen's recursion, and keeps a short
sorted list for each anchor.  Such lists are merged a few at a time.  Positives come first, from tiles that need only rows of like labels;
their scores set the windows in which a second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import stored
from gridcast.llm.topk import matrix

LEAF = 32  # sides up to this are multiplied directly
VALUES = 1 << 20  # numbers in one side of a tile
STRIP = 256  # anchors multiplied at once
MERGE = 16  # lists merged at once
LABEL_GROUPS = 16
HEAP = "array<struct<down:long,vec_id:long>>"  # scores with their sign turned, so that the best come first


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of 64-bit integers, exact if it fits 64 bits; odd sides get a row or column of zeros."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        # Sums within a double's 53 bits are exact there, and much faster.
        if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner < 2**53:
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
        return a @ b
    a, b = (np.pad(m, [(0, side % 2) for side in m.shape]) for m in (a, b))
    a11, a12, a21, a22 = quarters(a)
    b11, b12, b21, b22 = quarters(b)
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def quarters(m: np.ndarray) -> list[np.ndarray]:
    i, j = m.shape[0] // 2, m.shape[1] // 2
    return [m[:i, :j], m[:i, j:], m[i:, :j], m[i:, j:]]


def first_of(ids: np.ndarray, scores: np.ndarray, fit: np.ndarray, k: int) -> list[dict]:
    """The ``k`` best of the candidates that ``fit``, in order; ``ids`` ascend, so ties go to smaller ones."""
    at = np.flatnonzero(fit)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    at = at[np.argsort(-scores[at], kind="stable")[:k]]
    return [{"down": -int(s), "vec_id": int(i)} for s, i in zip(scores[at], ids[at], strict=True)]


def over_tiles(anchors: DataFrame, candidates: DataFrame, group: Column, values: int, choose: Callable, columns: str) -> DataFrame:
    """The rows that ``choose(anchor, ids, labels, scores)`` gives for every anchor in every tile, with the number of the tile as ``list``.

    Only rows of the same ``group`` meet.
    """
    def shape(df: DataFrame) -> tuple[int, int]:
        n, width = df.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        return n, max(1, width or 0)

    (many, width), (more, wide) = shape(anchors), shape(candidates)
    side = max(1, values // max(width, wide))
    across, down = -(-more // side) or 1, -(-many // side) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn("g", group).withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("g", "r", "c"))

    def tile(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(a) and len(b):
            b = b.sort_values("vec_id", kind="stable")
            ids, labels = b["vec_id"].to_numpy(), b["label"].to_numpy()
            left, right = matrix(a["vector"]), matrix(b["vector"])
            width = max(left.shape[1], right.shape[1])
            left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
            for i in range(0, len(a), STRIP):
                scores = strassen(left[i:i + STRIP], right.T)
                for anchor, row in zip(a.iloc[i:i + STRIP].itertuples(), scores, strict=True):
                    out += choose(anchor, ids, labels, row)
        found = pd.DataFrame(out, columns=names)
        return found.assign(list=int(b["c"].iloc[0]) if len(b) else 0)

    names = [c.split()[0] for c in columns.split(", ")]
    return dealt(anchors, "r", down, "c", across).cogroup(dealt(candidates, "c", across, "r", down)).applyInPandas(tile, f"{columns}, list int")


def merged(heaps: DataFrame, keys: list[str], k: int) -> DataFrame:
    """One sorted list of the ``k`` best for each key, from its lists of all tiles."""
    most = heaps.agg(F.max("list")).first()[0] or 0
    while True:
        most //= MERGE
        heaps = (heaps.groupBy(*keys, F.floor(F.col("list") / MERGE).cast("int").alias("list"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("heap"))), 1, k).alias("heap")))
        if not most:
            return heaps.drop("list")


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, values: int = VALUES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: hard negatives among ``vectors(vec_id, label, vector)``.

    Vectors are arrays of longs; shorter ones count as if zeros followed.  Scores are inner products, ties go to smaller ids.  An
    anchor's positives are its best matches of the same label.  For each of them, negatives are the best matches of other labels whose
    score is from ``low`` to ``high`` percent of the positive's.  Rows without an id, label or vector take no part.  A row is
    never paired with its own id; if an anchor's id repeats, its smallest row is the anchor.
    """
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    vectors = stored(vectors.filter(sound).select("vec_id", "label", "vector"), "candidates")
    anchors = stored(anchors.filter(sound).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")

    def same(anchor, ids, labels, scores):
        found = first_of(ids, scores, (labels == anchor.label) & (ids != anchor.vec_id), positives)
        return [(anchor.vec_id, found)] if found else []

    by_label = F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)).cast("int")
    best = stored(over_tiles(anchors, vectors, by_label, values, same, f"anchor_id long, heap {HEAP}"), "positive-lists")
    known = merged(best, ["anchor_id"], positives).withColumnRenamed("heap", "positives")

    def others(anchor, ids, labels, scores):
        other, out = (labels != anchor.label) & (ids != anchor.vec_id), []
        for p in anchor.positives:
            score = -p["down"]
            found = first_of(ids, scores, other & (100 * scores >= low * score) & (100 * scores <= high * score), negatives)
            if found:
                out.append((anchor.vec_id, p["vec_id"], score, found))
        return out

    with_positives = stored(anchors.join(known, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")
    columns = f"anchor_id long, positive_id long, positive_score long, heap {HEAP}"
    found = stored(over_tiles(with_positives, vectors, F.lit(0), values, others, columns), "negative-lists")
    return (merged(found, ["anchor_id", "positive_id", "positive_score"], negatives)
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("heap").alias("n", "negative"))
            .select("anchor_id", "positive_id", (F.col("n") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score",
                    (-F.col("negative.down")).alias("negative_score")))


def in_units(embeddings: DataFrame, units: int) -> DataFrame:
    """``vec_id, label, vector`` with components in whole ``1/units``; vectors that are null or hold null or non-finite components are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(sound).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * units)).alias("vector"))
