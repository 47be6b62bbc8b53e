"""Mixing sources to target shares of words by choosing whole documents.

Each source's words are counted by exact document size.  A target is met by taking every document the same whole number
of times, an even share of the documents of each size, and, for the words still missing, a set of sizes that a bounded
knapsack finds.  Which documents of a size are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.llm.common import WORD, fresh, read, spread_rank, stored

# The knapsack fills at most so many missing words; larger gaps are first narrowed with large documents.
KNAPSACK = 1 << 16


def targets(sources: DataFrame, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """``sources(key, source, source_size)`` with ``target``.

    Sources in order of their names, null last, have the ``weights`` in turn and split ``share`` of all words by them.  No
    target exceeds ``cap`` times its source's words; the excess goes to the others by weight.  One row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.array(*map(F.lit, weights))
    rows = (sources.withColumn("w", F.element_at(turn, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * cap))
    # Sources reach their caps in order of cap / weight as the level of words per weight rises.
    order = Window.orderBy(F.col("cap") / F.col("w"), "key")
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("w").over(rest)
    rows = rows.withColumn("level", level).withColumn("open", F.col("w") * F.col("level") < F.col("cap"))
    first = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("w") * first, F.col("cap")))).select("key", "source_size", "target")


def choose(sizes: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """How often to take every document, and how many of each size to take once more, to come nearest to the rounded ``target`` without exceeding it.

    ``sizes`` are distinct and positive.
    """
    total = int((sizes * counts).sum())
    goal = round(target)
    every, missing = divmod(goal, total)
    take = counts * missing // total if missing * int(counts.max()) < 2**62 else (counts * (missing / total)).astype(np.int64)
    missing -= int((take * sizes).sum())
    left = counts - take
    for i in np.argsort(-sizes):
        if missing <= KNAPSACK:
            break
        more = min(int(left[i]), (missing - KNAPSACK) // int(sizes[i]))
        take[i] += more
        left[i] -= more
        missing -= more * int(sizes[i])
    return int(every), take + knapsack(sizes, left, missing)


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size, at most ``counts``, sum to the largest total within ``budget``.

    Sums that can be reached are bits of one number; a size's count is added in powers of two.
    """
    steps, reached, full = [], 1, (1 << budget + 1) - 1
    for i in np.argsort(-sizes):
        size, left, part = int(sizes[i]), min(int(counts[i]), budget // int(sizes[i])), 1
        while left > 0 and not reached >> budget & 1:
            part = min(part, left)
            steps.append((i, part, size * part, reached))
            reached |= reached << size * part & full
            left, part = left - part, part * 2
    at, take = reached.bit_length() - 1, np.zeros(len(sizes), np.int64)
    for i, part, size, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= size
    return take


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for each row of ``docs(doc_id, text, source)``.

    ``size`` counts words and ``copies`` says how often the mix takes the document, at most ``cap`` rounded up.  Null and blank
    texts have size 0 and are never taken.  Rows without a source form a source of their own.  Rows that repeat are taken
    one by one.  Reruns choose the same documents.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), key.alias("key"), size.alias("size")), "sizes")
    counts = sized.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    goals = stored(targets(counts.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share, cap), "targets")

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        every, more = choose(rows["size"].to_numpy(), rows["n"].to_numpy(), rows["target"].iloc[0])
        return pd.DataFrame({"k": rows["key"], "s": rows["size"], "every": every, "more": more})

    # One group has one row per distinct size of a source.
    chosen = counts.filter("size > 0").join(goals, "key").select("key", "size", "n", "target").groupBy("key").applyInPandas(
        plan, "k string, s long, every long, more long")
    ranked = spread_rank(sized.drop("source"), ["key", "size"], [F.col("doc_id"), F.lit(seed)], "rank")
    picked = ranked.join(chosen, (F.col("key") == F.col("k")) & (F.col("size") == F.col("s")), "left").join(goals, "key")
    copies = F.coalesce(F.col("every") + (F.col("rank") < F.col("more")).cast("long"), F.lit(0).cast("long"))
    return picked.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Rows without words carry no weight in the mix and stay once.  Rows that share an id are taken equally often.
    """
    id_, copies = fresh(docs, "mix_id"), fresh(docs, "mix_copies")
    times = F.when(F.col("size") == 0, 1).otherwise(F.col("copies"))
    taken = mix(docs).groupBy(F.col("doc_id").alias(id_)).agg(F.max(times).cast("int").alias(copies)).filter(F.col(copies) > 0)
    found = docs.join(bounded_broadcast(stored(taken, "taken")), F.col("doc_id").eqNullSafe(F.col(id_)))
    return found.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of half as many words again as there are, with source weights 3, 1, 2 in turn and no document taken over twice."""
    return mix(read(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
