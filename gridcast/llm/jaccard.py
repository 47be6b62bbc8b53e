"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

The overlap of two shingle sets is an entry of the product of the document-by-shingle
incidence matrix with its transpose.  That product is computed in blocks, and only where a
link is possible:

1. Equal sets become one node.
2. If two sets of similar size reach the similarity, they differ in at most ``d`` shingles.
   Cut the hash space into more than ``d`` segments, and the two agree on a whole segment.
   So every node gets one key per segment; nodes that share a key form a candidate cluster.
   Shingles that very many texts share are left out of the keys, so common passages seldom make
   candidates of unrelated texts.
3. A cluster is cut by set size into blocks.  Each pair of blocks whose sizes allow a link is
   a tile of the product; a tile accumulates overlap counts column block by column block,
   drops pairs below the bound that their sizes set, and reports which nodes hang together.

No candidate is capped, and no tile grows with the largest group of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.llm.common import components, read, stored
from gridcast.llm.shingles import mix, shingle_set

BLOCK_NODES = 1024
GROUP_NODES = 4096
COLUMNS = 4096
PART = 4_000_000  # shingles counted at once
NONE = np.empty(0, np.uint64)


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Upper ends of size classes; the partners of a set lie in its own class or the next one."""
    ends = [0]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
    return np.array(ends)


def signatures(hashes: np.ndarray, segments: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for what a sorted set holds in each equal segment of the hash space, and which segments hold something."""
    cuts = np.searchsorted(hashes, (np.arange(segments, dtype=np.uint64) * np.uint64(2**64 // segments)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
    stops = np.append(cuts[1:], len(hashes))
    return mix((sums[stops] - sums[cuts]) + np.uint64(seed << 32) + np.arange(segments, dtype=np.uint64)), stops > cuts


def segment_keys(hashes: np.ndarray, percent: int, ends: np.ndarray, common: np.ndarray = NONE) -> np.ndarray:
    """Keys of a sorted set; sets that reach ``percent`` similarity but differ share at least one.

    Sets of a class with upper end ``r`` differ from partners no smaller than themselves in at most
    ``r * (100 - percent) / percent`` shingles, and in no more once the sorted ``common`` ones are taken out of both.  Spare
    segments make sure that an agreeing segment is not empty.  A set with more empty segments than spares also has keys for
    all its shingles, and if these leave as many empty, for the empty segments too.
    """
    n, keys = len(hashes), []
    own = int(np.searchsorted(ends, n))
    rare = hashes[common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] != hashes] if len(common) else hashes
    for k in (own - 1, own):
        differ = int(ends[k]) * (100 - percent) // percent
        if k < 1 or differ < 1:
            continue
        spare = 2 + differ // 6
        segments = differ + 1 + spare
        found, filled = signatures(rare, segments, 2 * k)
        keys.append(found[filled])
        if segments - filled.sum() > spare:
            found, filled = signatures(hashes, segments, 2 * k + 1)
            keys.append(found if segments - filled.sum() > spare else found[filled])
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def common_shingles(docs: DataFrame, words: int, least: int = 100, most: int = 100_000) -> np.ndarray:
    """Sorted hashes of the shingles that at least ``least`` different texts of ``docs(text)`` share, at most the ``most`` commonest.

    Only those that repeat within one part of a task are counted, so few leave it.  Links do not depend on this list: it keeps
    passages that many texts share from making candidates of them.
    """
    def count(batches):
        seen, held, size = set(), [], 0
        for batch in batches:
            for text in batch.column(0):
                found = shingle_set(text.as_buffer() if text.is_valid else b"", words)
                node = set_id(found)
                if node not in seen:
                    seen.add(node)
                    held.append(found)
                    size += len(found)
                if size > PART:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(most).collect()
    return np.sort(np.array([r.shingle for r in rows], np.int64).view(np.uint64))


def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    """The hashes that several of the sets hold, with their number."""
    values, n = np.unique(np.concatenate(sets), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values[n > 1].view(np.int64)), pa.array(n[n > 1], pa.int64())], ["shingle", "n"])


def link_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs(doc_id, text)``.

    Two documents link when the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``percent`` / 100; A-Z are lower-cased.  ``component_id`` is the smallest id reachable by links and
    ``n_links`` the number of linked documents.  A text with fewer words is one shingle.  Null, empty and blank
    texts have no shingle and link with nothing.  Repeated rows link with each other.  A row without an id gets
    its component and counts as a link if its text also occurs under an id; else it stands alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    common = common_shingles(docs, words)

    def describe(batches):
        ends, emitted = size_classes(percent, 1 << 12), set()
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_buffer() if text.is_valid else b"", words)
                if len(found) > ends[-1]:
                    ends = size_classes(percent, 2 * len(found))
                node = set_id(found)
                # One row of each set in a task carries the keys: copies do not pile up on them.
                keys.append(segment_keys(found, percent, ends, common) if len(found) and node not in emitted else [])
                emitted.add(node)
                nodes.append(node)
                sizes.append(len(found))
            lengths = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate([np.empty(0, np.int64), *[k for k in keys if len(k)]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat, pa.int64()))],
                ["doc_id", "node", "n", "keys"])

    sets = stored(docs.mapInArrow(describe, "doc_id long, node long, n long, keys array<long>"), "sets")
    shared = Window.partitionBy("key")
    edges = (sets.select(F.explode("keys").alias("key"), "node").withColumn("first", F.min("node").over(shared))
             .filter("node != first").select("node", "first"))
    links = stored(_links(docs, sets, components(edges, "clusters"), words, percent), "links")
    found = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), "components")

    degree = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    copies = sets.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
    nodes = (copies.join(found, "node", "left").join(degree, "node", "left")
             .select("node", "copies", "first_id", F.coalesce("root", "node").alias("root"), F.coalesce("others", F.lit(0)).alias("others")))
    smallest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(smallest, "root").select("node", "component_id", (F.col("copies") - 1 + F.col("others")).alias("n_links"))
    some = F.col("n") > 0
    return (sets.select("doc_id", "n", F.when(some, F.col("node")).alias("node")).join(nodes, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(some, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.when(some, F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links")))


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit name of a set of hashes."""
    return int(mix(np.array([mix(hashes ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) + np.uint64(len(hashes))])).view(np.int64)[0])


def _links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, root, n_links``: what hangs together within each tile, and how many documents each node links to."""
    listed = clusters.select("node", F.col("root").alias("cluster")).union(
        clusters.select("root", F.col("root").alias("cluster"))).distinct()
    nodes = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies"))
    by_size = Window.partitionBy("cluster").orderBy("n", "node")
    members = stored(listed.join(nodes, "node").filter("doc_id IS NOT NULL")
                     .withColumn("block", ((F.row_number().over(by_size) - 1) / BLOCK_NODES).cast("int")), "members")
    blocks = members.groupBy("cluster", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = blocks.select(F.col("cluster").alias("c"), F.col("block").alias("right"), F.col("low").alias("right_low"))
    tiles = (blocks.join(other, (F.col("cluster") == F.col("c")) & (F.col("right") >= F.col("block"))
                         & (100 * F.col("high") >= percent * F.col("right_low")))
             .select("cluster", F.col("block").alias("left"), "right"))
    sides = tiles.select("cluster", F.col("left").alias("block"), "left", "right").union(
        tiles.filter("left != right").select("cluster", F.col("right").alias("block"), "left", "right"))
    placed = (members.join(sides, ["cluster", "block"]).groupBy("node", "doc_id", "copies", "block")
              .agg(F.collect_list(F.struct("cluster", "left", "right")).alias("tiles")))
    # A set goes to every tile of its block, so groups are counted by what they receive.
    held = members.groupBy("cluster", "block").agg(F.count(F.lit(1)).alias("n")).join(sides, ["cluster", "block"])
    groups = max(1, -(-(held.agg(F.sum("n")).first()[0] or 0) // GROUP_NODES))

    def sets_again(batches):
        for batch in batches:
            found = [shingle_set(t.as_buffer() if t.is_valid else b"", words) for t in batch.column("text")]
            same = pa.array([set_id(f) == n for f, n in zip(found, batch.column("node").to_pylist(), strict=True)], pa.bool_())
            whole = pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), batch.column("block"), batch.column("tiles"),
                 pa.array([f.tobytes() for f in found], pa.binary())], ["node", "copies", "block", "tiles", "shingles"])
            yield whole.filter(same)

    tile_type = "array<struct<cluster:long,left:int,right:int>>"
    texts = docs.join(placed.hint("shuffle_hash"), "doc_id").select("node", "copies", "block", "tiles", "text")
    rows = (texts.mapInArrow(sets_again, f"node long, copies long, block int, tiles {tile_type}, shingles binary")
            .select("node", "copies", "block", "shingles", F.explode("tiles").alias("tile"))
            .select("node", "copies", "block", "shingles", "tile.*")
            .withColumn("bucket", F.pmod(F.xxhash64("cluster", "left", "right"), F.lit(groups))))

    def multiply(table: pa.Table) -> pa.Table:
        rows = table.to_pandas().sort_values(["cluster", "left", "right", "node"]).drop_duplicates(["cluster", "left", "right", "node"])
        out = [link_tile(t["node"].to_numpy(), t["copies"].to_numpy(), t["block"].to_numpy(),
                         [np.frombuffer(s, np.uint64) for s in t["shingles"]], percent)
               for _, t in rows.groupby(["cluster", "left", "right"], sort=False)]
        return pa.table({k: np.concatenate([o[i] for o in out]) for i, k in enumerate(("node", "root", "n_links"))})

    return rows.groupBy("bucket").applyInArrow(multiply, "node long, root long, n_links long")


def link_tile(nodes, copies, block, sets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of one tile: for every linked node the smallest node it hangs together with, and its linked documents."""
    sizes = np.array([len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    use = often[column] > 1
    row, column = row[use], (np.cumsum(often > 1) - 1)[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        overlap += part @ part.T
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = 100.0 * overlap >= percent * union
    np.fill_diagonal(linked, False)
    if block.min() != block.max():  # pairs within a block belong to the block's own tile
        linked &= block[:, None] != block[None, :]
    label = np.arange(len(sets))
    while True:
        near = np.minimum(label, np.where(linked, label[None, :], len(sets)).min(axis=1))
        if (near == label).all():
            break
        label = near
    some = linked.any(axis=1)
    return nodes[some], nodes[label[some]], (linked @ copies.astype(np.float64)).astype(np.int64)[some]


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    The longer shingles and lower bound than in ``link_documents`` also catch short texts with one changed word.  Rows that
    share an id stay or go together; rows without an id stay.
    """
    copies = link_documents(docs, words, percent).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(bounded_broadcast(stored(copies, "copies")), "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90% the same."""
    return link_documents(read(spark, sf_dir, "documents"))
