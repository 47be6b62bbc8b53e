"""Toxicity of documents, judged on their text after disguised words are read as the plain words they stand for."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.llm.common import fresh, read, stored
from gridcast.llm.restore import LONGEST, Restorer, code_points, costs, count_trigrams, symbols

# Shortest and longest beginning of a word that is weighed, in characters.
STEM = (4, 9)
SLOTS = 1 << 22
# Likelihood ratio (chi-squared, one degree of freedom) that about one in a million beginnings reaches by chance.
CHANCE = 24.0
# Most frequent words by which spelled-out ones are told apart.
WORDS = 50_000


def character_costs(docs: DataFrame) -> np.ndarray:
    """The character model of all texts; every task sends one row per three symbols that it saw."""
    def count(batches):
        total = 0
        for batch in batches:
            total = total + count_trigrams(t or "" for t in batch.column(0).to_pylist())
        if np.any(total):
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(29**3, np.int64)
    for r in rows:
        counts[r.gram] = r.n
    return costs(counts)


def word_counts(texts: DataFrame) -> dict[str, int]:
    """How often the most frequent words of ``texts(text)`` occur that are seen more than once."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter(F.length("word").between(1, LONGEST))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return {r.word: r.n for r in counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()}


def stems(text: str) -> np.ndarray:
    """A slot for every beginning of every word, one row per word: its first STEM characters, and so on to all of it.

    A beginning counts the character after the word, so a short word has a slot of its own; where a word has no
    further beginning the last one is repeated.
    """
    codes = code_points(f" {text} ").astype(np.uint64)
    inside = symbols(codes) > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    codes[~inside] = 32
    total, out = np.zeros(len(starts), np.uint64), np.empty((len(starts), STEM[1] - STEM[0] + 1), np.int64)
    for i in range(STEM[1]):
        at = starts + i
        more = at <= ends
        total = np.where(more, total * np.uint64(0x9E3779B97F4A7C15) + codes[np.minimum(at, ends)] + np.uint64(1), total)
        if i + 1 >= STEM[0]:
            out[:, i + 1 - STEM[0]] = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(42)
    return out


class Scorer:
    """Scores a text by its most telling word; a sum would let long texts gather weak evidence from common words."""

    def __init__(self, cost, words, slots, weights, scale=1.0, shift=0.0):
        self.reader = Restorer(cost, words)
        self.weight = np.zeros(SLOTS, np.float32)
        self.weight[slots] = weights
        self.scale, self.shift = scale, shift

    def evidence(self, text: str | None) -> float:
        slots = stems(self.reader.restore(text or ""))
        return float(self.weight[slots].max(initial=0))

    def score(self, text: str | None) -> float:
        x = self.scale * self.evidence(text) + self.shift
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def fit(docs: DataFrame, labels: DataFrame) -> tuple:
    """Arguments of a ``Scorer`` for ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Counts in how many toxic and other labelled documents each beginning of a word occurs, and keeps those that toxic
    ones hold more often than chance explains (likelihood ratio).  Their evidence is then scaled to
    probabilities on the same rows.  Labels that are null or not 0/1, and rows without text, are left out.  With only
    one kind of label every text gets that kind's share.
    """
    cost = character_costs(docs)
    rows = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = stored(docs.select("doc_id", "text").filter("text IS NOT NULL").join(bounded_broadcast(rows), "doc_id").select("text", "toxic"), "labelled")

    words = word_counts(texts)

    def occurrences(batches):
        reader, seen = Restorer(cost, words), np.zeros((2, SLOTS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic][np.unique(stems(reader.restore(text)))] += 1
        at = np.flatnonzero(seen.any(0))
        for i in range(0, len(at), 100_000):
            part = at[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), *(pa.array(seen[k][part], pa.int64()) for k in (0, 1))], ["slot", "clean", "toxic"])

    n = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    share = math.log((toxic + 0.5) / (clean + 0.5))
    if not clean or not toxic:
        return cost, words, np.empty(0, np.int64), np.empty(0), 0.0, share
    seen = texts.mapInArrow(occurrences, "slot long, clean long, toxic long").groupBy("slot").agg(
        F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    rate = (F.col("c") + F.col("t")) / (clean + toxic)
    ratio = 2 * sum(_surplus(F.col(k), F.lit(n) * rate) + _surplus(n - F.col(k), n * (1 - rate))
                    for k, n in (("c", clean), ("t", toxic)))
    told = seen.filter((ratio > CHANCE) & (F.col("t") / toxic > F.col("c") / clean)).select("slot", "c", "t").collect()  # at most one row per slot
    slots = np.array([r.slot for r in told], np.int64)
    weights = np.array([math.log((r.t + 0.5) / (toxic + 1)) - math.log((r.c + 0.5) / (clean + 1)) for r in told])

    def measure(batches):
        scorer = Scorer(cost, words, slots, weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([scorer.evidence(t) for t in batch.column(0).to_pylist()], pa.float64()), batch.column(1)], ["x", "toxic"])

    # Evidence is the weight of one slot, so there are no more pairs than slots and kinds, however many rows.
    pairs = texts.mapInArrow(measure, "x double, toxic int").groupBy("x", "toxic").agg(F.count(F.lit(1)).alias("n")).orderBy("x", "toxic")
    return cost, words, slots, weights, *logistic(*np.array([tuple(r) for r in pairs.collect()], float).T, share)


def _surplus(seen, expected):
    """One cell's share of a likelihood ratio."""
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression of pairs seen ``n`` times each, by Newton's method."""
    a, b = 0.0, share
    spread = np.sqrt(np.average((x - np.average(x, weights=n))**2, weights=n)) or 1.0
    z = np.stack([x / spread, np.ones(len(x))], 1)
    w = np.array([a, b])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (n * (p - y)) + np.array([0.01, 0.01]) * w
        curve = (z * (n * p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -5, 5)
        if abs(step).max() < 1e-9:
            break
    return float(w[0] / spread), float(w[1])


def with_scores(docs: DataFrame, model: tuple, name: str = "score") -> DataFrame:
    """``docs`` with one more column: the probability that a row's text is toxic; null and empty texts are scored as empty."""
    def score(batches):
        scorer = Scorer(*model)
        for batch in batches:
            found = [scorer.score(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], names)

    kept = [c for c in docs.columns if c != name]
    names = [*kept, name]
    schema = docs.select(*kept).schema.add(name, "double")
    return docs.select(*kept, F.col("text").cast("string").alias(name)).mapInArrow(score, schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labelled ones.

    A row is held out of learning when the CRC-32 of its id as text leaves no remainder by five.
    """
    docs, labels = read(spark, sf_dir, "documents").select("doc_id", "text"), read(spark, sf_dir, "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = with_scores(docs, fit(docs, labels.filter(~held)))
    return scored.select("doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``; rows without text stay."""
    name = fresh(docs, "toxicity")
    scored = with_scores(docs, fit(docs, labels), name)
    return scored.filter(F.col("text").isNull() | (F.col(name) < limit)).select(docs.columns)
