"""Shared steps of the corpus operators: stored intermediates, exact ranks, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.context import work_dir

# White space as the corpus operators count words: blank, tab and the line breaks up to \r.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage at a place every executor can read, so a lost executor costs a
    re-read and not a recomputation.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def spread_rank(df: DataFrame, keys: list[str], order: list[Column], out: str, group: int = 50_000) -> DataFrame:
    """Adds the 0-based rank of each row within ``keys`` as ``out``, also for groups of any size.

    A large group is cut into hash buckets of about ``group`` rows, each ranked on its own
    and shifted by the sizes of the buckets before it, so no task holds a whole hot group.
    ``order`` must tell the rows of a group apart for the rank to be repeatable; the ranks
    follow the hash of these columns.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    largest = sizes.agg(F.max("_rows")).first()[0] or 0
    buckets = -(-largest // group) or 1
    hashed = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    own = Window.partitionBy(*keys, "_bucket").orderBy("_hash", *order)
    if buckets == 1:
        return hashed.withColumn(out, F.row_number().over(own).cast("long") - 1).drop("_hash", "_bucket")
    counts = hashed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shift = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_bucket").alias("_b"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    same = F.col("_bucket") == F.col("_b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    ranked = hashed.withColumn("_own", F.row_number().over(own).cast("long") - 1).join(shift, same)
    return (ranked.withColumn(out, F.col("_own") + F.col("_before"))
            .drop("_hash", "_bucket", "_own", "_before", "_b", *[f"_k{i}" for i in range(len(keys))]))


def components(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of the undirected ``edges(a, b)`` of longs, as ``(node, root)``.

    ``root`` is the smallest node of the component; nodes without an edge are not listed.
    Alternates the two star contractions (link larger neighbours to the smallest one, then
    smaller ones) until nothing moves; every round is stored in the shared folder.
    """
    edges = stored(_down(edges), name)
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = _down(both.filter("b > a").join(low, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        small = large.join(low, F.col("a") == F.col("u"))
        edges = stored(_down(small.select("b", "m").union(small.select("a", "m")).toDF("a", "b")), name)
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node, without loops."""
    a, b = edges.columns
    return (edges.filter(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
