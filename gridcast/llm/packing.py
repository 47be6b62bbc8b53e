"""Packing token sequences into fixed windows with next to no padding.

Full windows of long documents stand alone.  What is left of every document is shorter than a window, so a histogram of
at most one count per length describes it all.  Combinations of two or three lengths that fill a window exactly are
enumerated, non-negative least squares finds how often to use each so that they use up the histogram, and the counts are
rounded.  The few leftovers are laid end to end and cut where a window is full.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import read, spread_rank, stored
from gridcast.llm.tokens import Encoder, vocabulary

COMMON = 96


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths that sum to ``window``; pairs have a zero.  Triples take two of the COMMON most frequent lengths."""
    a = np.arange(1, window // 2 + 1)
    pairs = np.stack([a * 0, a, window - a], 1)
    common = np.sort(np.argsort(-histogram, kind="stable")[:COMMON])
    x, y = (g.ravel() for g in np.meshgrid(common, common))
    z = window - x - y
    triples = np.unique(np.sort(np.stack([x, y, z], 1)[(x > 0) & (y > 0) & (z > 0)], axis=1), axis=0)
    found = np.concatenate([pairs, triples])
    return found[((histogram[found] > 0) | (found == 0)).all(axis=1)]


def repeats(combos: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative counts of each combination whose lengths come nearest to ``histogram`` in the least-squares sense.

    Multiplicative updates: all coefficients are non-negative, so the counts stay so.
    """
    have = histogram.astype(float)
    have[0] = 0
    used = combos > 0
    pull = (have[combos] * used).sum(1)
    x = np.full(len(combos), have.sum() / max(1, 2 * len(combos)))
    for _ in range(rounds):
        now = np.bincount(combos.ravel(), (x[:, None] * used).ravel(), len(have))
        x *= pull / np.maximum((now[combos] * used).sum(1), 1e-9)
    return x


class Plan:
    """Where the remainder of length ``l`` and rank ``r`` among its equals goes."""

    def __init__(self, histogram: np.ndarray, window: int):
        self.window = window
        left, given, slots = histogram.copy(), np.zeros(window, np.int64), []
        self.sequences = 0
        combos = combinations(histogram, window)
        wanted = np.rint(repeats(combos, histogram)).astype(np.int64)
        for i in np.argsort(-wanted, kind="stable"):
            lengths = [int(v) for v in combos[i] if v]
            times = min([int(wanted[i]), *(int(left[v]) // lengths.count(v) for v in lengths)])
            if times < 1:
                continue
            offset = 0
            for v in lengths:
                slots.append((v, int(given[v]), self.sequences, 0, offset))
                given[v] += times
                left[v] -= times
                offset += v
            self.sequences += times
        at = 0
        for v in np.flatnonzero(left[1:]) + 1:  # laid end to end
            slots.append((int(v), int(given[v]), self.sequences, 1, at))
            at += int(v) * int(left[v])
        self.sequences += -(-at // window)
        self.slots = np.array(sorted(slots) or [(0, 0, 0, 0, 0)], np.int64)
        self.starts = np.stack([self.slots[:, 0], self.slots[:, 1]], 1)
        self.by_length = np.searchsorted(self.slots[:, 0], np.arange(window + 1))

    def place(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """``sequence, offset, length`` of the one or two pieces of a remainder."""
        a, b = self.by_length[length], self.by_length[length + 1]
        _, first, sequence, laid, offset = self.slots[a + np.searchsorted(self.slots[a:b, 1], rank, "right") - 1].tolist()
        if not laid:
            return [(sequence + rank - first, offset, length)]
        sequence, offset = sequence + (offset + length * (rank - first)) // self.window, (offset + length * (rank - first)) % self.window
        fits = min(length, self.window - offset)
        return [(sequence, offset, fits), (sequence + 1, 0, length - fits)][:1 + (fits < length)]


PIECE = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, window: int = 2048, end: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` in sequences of at most ``window`` ids.

    A document's ids are those of its text and then ``end``; null and empty texts have only that one.  Each id lies in
    exactly one piece: ``start`` counts the document's ids before it, ``offset`` the sequence's.  Rows that repeat are packed as
    often as they occur.  ``ids`` are the piece's own ids.
    """
    ranks = vocabulary(tokenizer_dir)
    stop = np.array([end], "<u2").tobytes()

    def encode(batches):
        encoder = Encoder(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = [x + stop for x in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                tokens = [len(x) // 2 for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(tokens, pa.int64()), pa.array([n % window for n in tokens], pa.int64())],
                    ["doc_id", "ids", "tokens", "left"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stored(rows.mapInArrow(encode, "doc_id long, ids binary, tokens long, left long"), "ids")
    counts = encoded.groupBy("left").agg(F.count(F.lit(1)).alias("n"), F.max("tokens").alias("most")).collect()  # at most one row per length
    histogram = np.zeros(window + 1, np.int64)
    for r in counts:
        histogram[r.left] = r.n
    histogram[0] = 0
    plan = Plan(histogram, window)
    span = max((r.most for r in counts), default=0) // window + 1

    def pieces(batches):
        names = [c.split()[0] for c in PIECE.split(", ")]
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                out, tokens = [], []
                for doc, ids, n, left, rank in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns), strict=True):
                    whole = plan.sequences + (rank * window + left) * span
                    parts = [(whole + k, 0, window) for k in range(n // window)] + (plan.place(left, rank) if left else [])
                    start = 0
                    for sequence, offset, length in parts:
                        out.append((doc, start, length, n, sequence, offset))
                        start += length
                    tokens.append(ids)  # the pieces follow one another without gaps
                doc, start, length, n, sequence, offset = (pa.array(c, pa.int64()) for c in zip(*out, strict=True))
                ends = np.concatenate([[0], np.cumsum(length.to_numpy())]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(tokens), "<u2").astype(np.int32)))
                yield pa.RecordBatch.from_arrays([doc, start, length, lists, n, sequence, offset], names)

    ranked = spread_rank(encoded, ["left"], [F.col("doc_id"), F.col("tokens")], "rank")
    return ranked.select("doc_id", "ids", "tokens", "left", "rank").mapInArrow(pieces, PIECE)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the checksum of a piece's ids as 32-bit numbers, in place of ``ids``."""
    def check(batches):
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            ids = batch.column(at)
            ends, wide = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(wide[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(sums, pa.int64()), *batch.columns[at + 1:]], names)

    names = ["ids_crc32" if c == "ids" else c for c in pieces.columns]
    return pieces.mapInArrow(check, PIECE.replace("ids array<int>", "ids_crc32 long"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as training sequences of 2048 tokens, each piece with the checksum of its ids."""
    return with_checksums(pack(read(spark, sf_dir, "documents")))
