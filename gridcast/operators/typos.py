"""Likely typos in whole texts: characters far rarer between their neighbours than what usually stands there.

White space is skipped, so a character at the start or end of a word has the nearest character of the next word as a
neighbour.  All occurrences of all documents are counted, without a limit on fillers or characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast, shared_dir
from gridcast.operators.corpus import merge_runs

MIN_SUPPORT = 20
RARITY = 100
CANDIDATES = 5
BITS = 21  # of one code point


def triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the characters that are not white space, and each packed with its two neighbours; 0 stands for an end.

    Digits count as one character.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    at = np.flatnonzero((codes > 32) & (codes != 0x3000) & (codes != 0xA0) & (codes != 0x7F))
    codes = codes[at]
    codes[(codes >= 48) & (codes <= 57)] = 48
    full = np.concatenate([[0], codes, [0]])
    return at, (full[:-2] << 2 * BITS) | (full[1:-1] << BITS) | full[2:]


def rare_triples(documents: DataFrame, min_support: int = MIN_SUPPORT, rarity: int = RARITY) -> DataFrame:
    """``triple, cands``: characters that fill their context ``rarity`` times less often than its best filler, which is
    seen ``min_support`` times or more; ``cands`` are the usual fillers."""
    def count(batches):
        for batch in batches:
            found = [triples(t)[1] for t in batch.column(0).to_pylist() if t]
            if found:
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], ["triple", "n"])

    counts = documents.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    middle = F.lit((1 << BITS) - 1)
    filler = F.shiftright("triple", BITS).bitwiseAND(middle)
    context = F.col("triple") - F.shiftleft(filler, BITS)
    # One row per distinct filler of a context: bounded by the alphabet.
    fillers = counts.groupBy(context.alias("context")).agg(
        F.sort_array(F.collect_list(F.struct("n", "triple")), asc=False).alias("f"))
    best = F.col("f")[0]["n"]
    rare = F.filter("f", lambda x: x["n"] * rarity <= best)
    usual = F.transform(F.slice("f", 1, CANDIDATES), lambda x: F.decode(
        F.unhex(F.lpad(F.hex(F.shiftright(x["triple"], BITS).bitwiseAND(middle)), 8, "0")), "UTF-32"))
    return fillers.where(best >= min_support).select(F.explode(rare).alias("r"), usual.alias("cands")).select("r.triple", "cands")


def detect_typos(documents: DataFrame, min_support: int = MIN_SUPPORT, rarity: int = RARITY) -> DataFrame:
    """Documents with likely typos: their number, and start, end, text and usual fillers of each run of them."""
    shared_dir(documents.sparkSession)
    rare = rare_triples(documents, min_support, rarity).checkpoint()

    def positions(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                ids, texts = (batch.column(c).slice(i, 200) for c in (0, 1))
                found = [triples(t or "") for t in texts.to_pylist()]
                ends = pa.array(np.cumsum([0, *(len(at) for at, _ in found)]), pa.int32())
                flat = [np.concatenate([f[k] for f in found]).astype(np.int64) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([ids, *(pa.ListArray.from_arrays(ends, pa.array(v)) for v in flat)], ["doc_id", "at", "triples"])

    coded = documents.select("doc_id", "text").mapInArrow(positions, "doc_id long, at array<long>, triples array<long>")
    hits = (coded.select("doc_id", F.explode(F.arrays_zip("at", "triples")).alias("x"))
            .select("doc_id", F.col("x.at").alias("pos"), F.col("x.triples").alias("triple")).join(bounded_broadcast(rare), "triple"))
    letters = hits.groupBy("doc_id").agg(F.collect_list(F.struct("pos", "cands")).alias("hits")).join(documents.select("doc_id", "text"), "doc_id")
    flags = letters.select("doc_id", F.explode(F.transform("hits", lambda h: F.struct(
        h["pos"].alias("pos"), F.substring("text", h["pos"].cast("int") + 1, F.lit(1)).alias("ch"), h["cands"].alias("cands")))).alias("h")).select(
        "doc_id", F.lit(0).alias("span_start"), "h.*")
    return merge_runs(flags).groupBy("doc_id").agg(
        F.count("*").cast("int").alias("n_errors"),
        F.array_sort(F.collect_list(F.struct("start", "end", "word", "candidates"))).alias("errors"))
