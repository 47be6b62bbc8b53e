"""Document fingerprints by winnowing, and how alike neighbouring and edited documents are by them.

Hashes of all runs of GRAM characters are taken, and of every WINDOW successive ones the smallest is kept, the rightmost
of equals, with its position.  Any passage of GRAM + WINDOW - 1 characters that two texts share leaves a common hash in both.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridcast.context import bounded_broadcast
from gridcast.llm.common import read
from gridcast.llm.restore import code_points

GRAM, WINDOW = 8, 24
ROWS = 5_000  # documents of one range of ids
_FACTOR = 0x9E3779B97F4A7C15


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the fingerprint of ``text``; a text shorter than a run or window has one, an empty text none."""
    h = code_points(text).astype(np.uint64)
    if not len(h):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    h = (h + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    size = 1
    while size < GRAM and len(h) > size:  # runs of twice the size from two neighbours
        h = h[:-size] * np.uint64(pow(_FACTOR, size, 2**64)) + h[size:]
        size *= 2
    if size < GRAM:
        h = h[:1] * np.uint64(_FACTOR) + np.uint64(len(text))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    # Hash above, distance from the end below: the minimum is the smallest hash and of equals the rightmost.
    key = h << np.uint64(32) | np.arange(len(h) - 1, -1, -1, dtype=np.uint64)
    low, width = key, 1
    while width < WINDOW and len(low) > 1:
        step = min(width, WINDOW - width, len(low) - 1)
        low = np.minimum(low[:-step], low[step:])
        width += step
    low = low[np.concatenate([[True], low[1:] != low[:-1]])]
    return len(h) - 1 - (low & np.uint64(0xFFFFFFFF)).astype(np.int64), (low >> np.uint64(32)).astype(np.uint32)


def written(at: np.ndarray, hashes: np.ndarray) -> str:
    """Ten hexadecimal digits per entry: two for the distance from the entry before, which is at most WINDOW, eight for the hash."""
    rows = np.empty(len(at), [("gap", "u1"), ("hash", ">u4")])
    rows["gap"], rows["hash"] = np.diff(at, prepend=0), hashes
    return rows.tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the common hashes over all hashes of two fingerprints; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def with_next(docs: DataFrame, rows: int = ROWS) -> DataFrame:
    """``docs(doc_id, text)`` by descending id within ranges of ids, each range followed by the next document below it.

    ``part`` numbers the ranges and ``extra`` marks that last row; below the smallest id comes the largest.  A row without an id
    counts as below all others.
    """
    low, n = docs.agg(F.min("doc_id"), F.count(F.lit(1))).first()
    key = F.coalesce(F.col("doc_id"), F.lit((low or 0) - 1))
    parts = -(-n // rows) or 1
    # Quantiles of the ids, so that ranges hold as many documents wherever ids lie close or far apart.
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.agg(F.percentile_approx(key, shares, max(10_000, 10 * parts))).first()[0] if shares else []
    starts = np.unique(np.array(cuts or [], np.int64))

    @pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(np.int64), side="left"))

    part = range_of(key)
    ids = docs.select("doc_id", "text", key.alias("key"), part.alias("part"))
    # One row per range: its largest id is also sent to the range above, and the largest of all to the lowest range.
    tops = docs.select(key.alias("key"), part.alias("part")).groupBy("part").agg(F.max("key").alias("top"))
    up = F.lead("part").over(Window.orderBy("part"))
    ends = tops.select("top", F.coalesce(up, F.min("part").over(Window.partitionBy())).alias("above"))
    placed = ids.join(bounded_broadcast(ends), F.col("key") == F.col("top"), "left")
    own = F.struct(F.col("part"), F.lit(False).alias("extra"))
    both = F.array(own, F.struct(F.col("above").alias("part"), F.lit(True).alias("extra")))
    spread = placed.select("doc_id", "text", "key", F.explode(F.when(F.col("above").isNull(), F.array(own)).otherwise(both)).alias("p"))
    return (spread.select("doc_id", "text", "key", "p.part", "p.extra").repartitionById(parts, F.col("part").cast("int"))
            .sortWithinPartitions("part", "extra", F.desc("key"), "text"))


def compare(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs(doc_id, text)`` and of their edited texts, and their likeness to each other and the next document.

    The next document has the next smaller id; after the smallest comes the largest.  Null texts count as empty.  Rows that share
    an id follow one another by text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def rows(batches):
        last = None
        for batch in batches:
            out = []
            for doc, text, part, extra in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "extra")), strict=True):
                prints = winnow(text)
                if last and last[2] == part and not last[4]:
                    new = edited(last[1], text)
                    changed = winnow(new)
                    out.append((last[0], len(last[1]), hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest(), written(*last[3]),
                                written(*changed), likeness(last[3][1], changed[1]), likeness(last[3][1], prints[1])))
                last = (doc, text, part, prints, extra)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 7, types, strict=True)], names)

    return with_next(docs).mapInArrow(rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")


def compare_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well fingerprints tell an edited document from an unrelated one, over all documents."""
    return compare(read(spark, sf_dir, "documents"))
