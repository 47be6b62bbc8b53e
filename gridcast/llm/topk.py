"""Exact nearest vectors by inner product: tiles of a matrix product, the best few of each tile, and a tree of merges."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import read, stored

QUERIES, VECTORS = 4096, 32768  # rows of one tile's sides
STEP = 64  # queries multiplied at once
MERGE = 16  # lists merged in one step of the tree


def matrix(rows: pd.Series) -> np.ndarray:
    """Integer vectors as rows; shorter ones count as if zeros followed."""
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """``query, vector, score`` of the ``k`` best vectors of each query but those with its own id; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    # Sums that fit a double's 53 bits are exact there, and much faster.
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < 2**53
    if exact:
        queries, vectors = queries.astype(float), vectors.astype(float)
    out = []
    for first in range(0, len(queries), STEP):
        scores = queries[first:first + STEP] @ vectors.T
        for query, row in zip(query_ids[first:first + STEP], scores, strict=True):
            own = slice(*np.searchsorted(ids, [query, query + 1]))
            left = np.ones(len(ids), bool)
            left[own] = False
            if left.sum() > k:
                left &= row >= np.partition(row[left], -k)[-k]
            at = np.flatnonzero(left)
            at = at[np.argsort(-row[at], kind="stable")[:k]]
            out.append((np.full(len(at), query), ids[at], row[at].astype(np.int64)))
    return [np.concatenate(c) for c in zip(*out, strict=True)]


def search(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries(vec_id, vector)`` its ``k`` best of ``vectors(vec_id, vector)``.

    Vectors are arrays of longs and scores their inner products as 64-bit numbers.  A query never finds its own id.  Rows
    without an id or vector take no part.  If an id repeats, each of its rows can be found, and its smallest vector is the query.
    """
    queries = stored(queries.filter("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    vectors = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
    rows, columns = -(-queries.count() // QUERIES) or 1, -(-vectors.count() // VECTORS) or 1

    def side(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Rows dealt evenly to their own tile number, once for every tile across."""
        return (df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int").alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def multiply(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "list": []})
        found = best(q["vec_id"].to_numpy(), matrix(q["vector"]), v["vec_id"].to_numpy(), matrix(v["vector"]), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True))).assign(list=v["c"].iloc[0])

    lists = (side(queries, "r", rows, "c", columns).groupBy("r", "c")
             .cogroup(side(vectors, "c", columns, "r", rows).groupBy("r", "c"))
             .applyInPandas(multiply, "query_id long, vec_id long, score long, list int"))
    order = [F.desc("score"), F.asc("vec_id")]
    while columns > MERGE:
        columns = -(-columns // MERGE)
        lists = lists.withColumn("list", F.floor(F.col("list") / MERGE).cast("int"))
        lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*order))).filter(F.col("rank") <= k).drop("rank")
    return (lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, components in units of 1/1024.

    Vectors that are null or hold null or non-finite components take no part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read(spark, sf_dir, "embeddings").filter(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return search(vectors.filter("vec_id % 100 = 0"), vectors)
