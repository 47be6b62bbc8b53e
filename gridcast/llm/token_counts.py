"""Exact token counts of a corpus for every context limit, from a histogram of document lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import read
from gridcast.llm.tokens import Encoder, vocabulary


def lengths(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``tokens`` for each row of ``docs(text)``; null and empty texts have none."""
    ranks = vocabulary(tokenizer_dir)

    def count(batches):
        encoder = Encoder(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                ids = encoder.encode([t or "" for t in batch.column(0).slice(i, 500).to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array([len(x) // 2 for x in ids], pa.int64())], ["tokens"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "tokens long")


def limits(tokens: DataFrame) -> DataFrame:
    """What each context limit keeps of documents with ``tokens`` tokens; one row per distinct length.

    ``documents`` have exactly ``context_limit`` tokens and ``longer`` more; ``share_within`` are no longer, so the first row with
    at least ``q`` there is the q-quantile.  ``tokens_within`` sums the documents that fit, and ``tokens_kept`` all of them, cut
    to the limit.  Any limit between two rows keeps as many documents as the lower one.
    """
    histogram = tokens.groupBy("tokens").agg(F.count(F.lit(1)).alias("documents"))
    # The histogram has a row per distinct length, however many documents there are.
    after = Window.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    longer = F.coalesce(F.sum("documents").over(after), F.lit(0))
    beyond = F.coalesce(F.sum(F.col("documents") * F.col("tokens")).over(after), F.lit(0))
    return (histogram.withColumn("longer", longer)
            .withColumn("tokens_within", F.sum(F.col("documents") * F.col("tokens")).over(everything) - beyond)
            .withColumn("share_within", 1 - F.col("longer") / F.sum("documents").over(everything))
            .select(F.col("tokens").alias("context_limit"), "documents", "longer", "share_within", "tokens_within",
                    (F.col("tokens_within") + F.col("longer") * F.col("tokens")).alias("tokens_kept")))


def count_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the tokens of all documents."""
    return limits(lengths(read(spark, sf_dir, "documents")))
