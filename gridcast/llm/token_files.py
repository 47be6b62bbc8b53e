"""Token ids of a corpus in compressed files that can be decoded in parallel.

A store is a folder with two tables: ``shares``, the frequency table of all ids, and ``segments``, whose rows hold some million ids of
whole documents each.  Documents ascend within a part and from part to part.  The files are Parquet, so that Spark writes and
commits them on any file system and a lost executor costs only its own tasks; the ids in them are coded as ``coding`` describes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast, work_dir
from gridcast.llm.coding import Coded, Table, decode, encode
from gridcast.llm.common import read, stored
from gridcast.llm.word_tokens import tokenizer_file, word_encoder

SEGMENT = 1 << 22  # ids after which a segment ends
SEGMENTS = ("part int, segment int, doc_ids array<long>, lengths array<long>, n long, steps long, words array<long>, checks array<long>, "
            "states binary, data binary")


def token_ids(docs: DataFrame, end: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, ids`` for ``docs(doc_id, text)``: 16-bit ids of the whole text and then ``end``; null texts count as empty."""
    file = tokenizer_file(tokenizer_dir)
    stop = np.array([end], "<u2").tobytes()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(file)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = [x + stop for x in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tokens, "doc_id long, ids binary")


def shares(ids: DataFrame) -> DataFrame:
    """``id, share`` of the ids that occur in ``ids(doc_id, ids)``; there are at most 65,536."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    share = Table.fit(counts).share.tolist()
    return ids.sparkSession.createDataFrame([(i, s) for i, s in enumerate(share) if s], "id long, share long")


def load_table(spark: SparkSession, path: str) -> Table:
    rows = spark.read.parquet(f"{path}/shares").collect()
    out = np.zeros(max(r.id for r in rows) + 1, np.int64)
    for r in rows:
        out[r.id] = r.share
    return Table(out)


def write_ids(ids: DataFrame, path: str, size: int = SEGMENT) -> None:
    """Writes ``ids(doc_id, ids)`` to a new store at ``path``, in ascending order of ``doc_id``.

    A document lies whole in one segment, which ends with the document that brings it to ``size`` ids.  Rows without a ``doc_id`` come
    first, and repeated ones follow one another.
    """
    spark = ids.sparkSession
    shares(ids).coalesce(1).write.parquet(f"{path}/shares")
    table = load_table(spark, path)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, docs, held = TaskContext.get().partitionId(), 0, [], []

        def segment() -> pa.RecordBatch:
            lengths = [len(x) // 2 for x in held]
            c = encode(np.frombuffer(b"".join(held), "<u2"), table)
            row = [part, n, list(docs), lengths, c.n, c.steps, c.words, c.checks, c.states, c.data]
            docs.clear(), held.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        waiting = 0
        for batch in batches:
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs.append(doc)
                held.append(data)
                waiting += len(data) // 2
                if waiting >= size:
                    yield segment()
                    n, waiting = n + 1, 0
        if docs:
            yield segment()

    kinds = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}
    names, types = zip(*((c.split()[0], kinds[c.split()[1]]) for c in SEGMENTS.split(", ")), strict=True)
    in_order = ids.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    # The data is as dense as can be, so nothing else is to compress it.
    in_order.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(f"{path}/segments")


def _documents(spark: SparkSession, path: str, name: str, kind: str, value: Callable[[np.ndarray, list[int]], pa.Array]) -> DataFrame:
    """``doc_id, start, n_tokens`` of all documents of a store and a column made of each segment's ids and the places where its documents end."""
    table, rows = load_table(spark, path), spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    sizes = rows.select("part", "segment", "n")
    start, before = 0, []
    for r in sizes.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():  # as many as the tasks that wrote them
        before.append((r.part, start))
        start += r.n
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(F.broadcast(spark.createDataFrame(before, "part int, before long")), "part")
              .select("part", "segment", (F.col("before") + F.col("inside")).alias("first")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = decode(Coded(r["n"], r["steps"], r["words"], r["checks"], r["states"], r["data"]), table)
                lengths = np.array(r["lengths"], np.int64)
                ends = np.cumsum(lengths)
                columns = [pa.array(r["doc_ids"], pa.int64()), pa.array(r["first"] + ends - lengths), pa.array(lengths), value(ids, ends.tolist())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", name])

    return rows.join(bounded_broadcast(starts), ["part", "segment"]).mapInArrow(documents, f"doc_id long, start long, n_tokens long, {name} {kind}")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents of a store; ``start`` counts the ids of all documents before."""
    def lists(ids: np.ndarray, ends: list[int]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids.astype(np.int32)))

    return _documents(spark, path, "ids", "array<int>", lists)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of all documents of a store: the checksum of a document's ids as 32-bit numbers."""
    def sums(ids: np.ndarray, ends: list[int]) -> pa.Array:
        wide = ids.astype("<u4")
        return pa.array([zlib.crc32(wide[a:b]) for a, b in zip([0, *ends], ends, strict=False)], pa.int64())

    return _documents(spark, path, "ids_crc32", "long", sums)


def store_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents to a store in the shared folder, and lists what reading it back gives."""
    path = f"{work_dir(spark, 'token-files')}/store"
    write_ids(stored(token_ids(read(spark, sf_dir, "documents")), "token-ids"), path)
    return read_checksums(spark, path)
