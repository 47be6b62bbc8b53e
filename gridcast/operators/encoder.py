"""The fitted feature encoder shared by training and scoring.

Features of an area day are ``[year, 12 month flags, one flag per vocabulary slot,
t_max scaled, t_min scaled]``.  The vocabulary is the set of condition words seen in
training plus a seeded thunderstorm word; slots follow the words' romanised reading.
Temperatures are min-max scaled with the area's bounds over its whole history.  The
fitted state (slots and bounds) is saved with the model so scoring uses the same layout.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.functions.conditions import SEED_TOKEN, score_tokens, train_tokens
from gridcast.functions.features import min_max, month_flags, token_flags, year_feature


def condition_vocabulary(training: DataFrame, seed: str = SEED_TOKEN) -> DataFrame:
    """Distinct training condition words (split at '转' and '~') plus the seed, with row counts."""
    words = (training.where(F.col("condition").isNotNull())
             .select(F.explode(F.array_distinct(train_tokens(F.col("condition")))).alias("token"))
             .groupBy("token").agg(F.count("*").alias("n")))
    seeded = training.sparkSession.createDataFrame([(seed, 0)], "token string, n bigint")
    return words.unionByName(seeded).groupBy("token").agg(F.max("n").alias("n"))


def pinyin_order(vocabulary: DataFrame, terms: DataFrame) -> DataFrame:
    """Slot per word: by romanised reading, then code points; words without reading last.

    The vocabulary holds distinct condition words only, so the global ordering runs
    over a small table.
    """
    r = vocabulary.select("token").join(
        F.broadcast(terms.select(F.col("term").alias("token"), "reading")), "token", "left")
    w = Window.orderBy(F.col("reading").isNull(), "reading", "token")
    return r.select("token", "reading", (F.row_number().over(w) - 1).cast("int").alias("slot"))


def min_max_scale(area_series: DataFrame, bounds: DataFrame) -> DataFrame:
    """Area temperatures scaled to the area's fitted range, unclamped."""
    j = area_series.join(bounded_broadcast(bounds), "area_code", "left")
    return j.select(
        "area_code", "day",
        min_max(F.col("t_max"), F.col("t_max_lo"), F.col("t_max_hi")).alias("t_max_s"),
        min_max(F.col("t_min"), F.col("t_min_lo"), F.col("t_min_hi")).alias("t_min_s"),
    )


@dataclass
class Encoder:
    """Fitted encoder state: vocabulary words in slot order and per-area bounds."""

    tokens: list[str]
    bounds: DataFrame

    @property
    def width(self) -> int:
        return 15 + len(self.tokens)

    def names(self) -> list[str]:
        return ["year"] + [f"month_{m}" for m in range(1, 13)] + list(self.tokens) + ["t_max", "t_min"]

    def vocabulary(self):
        return F.array(*[F.lit(t) for t in self.tokens]) if self.tokens else F.array().cast("array<string>")

    def save(self, path: str) -> None:
        spark = self.bounds.sparkSession
        spark.createDataFrame([(t, i) for i, t in enumerate(self.tokens)], "token string, slot int") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/slots")
        self.bounds.write.mode("overwrite").parquet(f"{path}/bounds")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoder":
        slots = spark.read.parquet(f"{path}/slots").orderBy("slot").collect()
        return Encoder([r.token for r in slots], spark.read.parquet(f"{path}/bounds"))


def fit_encoder(training: DataFrame, area_series: DataFrame, terms: DataFrame) -> Encoder:
    """Fit slots from the training table's conditions and bounds from the whole area series."""
    from gridcast.operators.rollup import feature_bounds

    slots = pinyin_order(condition_vocabulary(training), terms).orderBy("slot").collect()
    return Encoder([r.token for r in slots], feature_bounds(area_series))


def _vector(rows: DataFrame, enc: Encoder, flags) -> F.Column:
    scaled_max = min_max(F.col("t_max"), F.col("t_max_lo"), F.col("t_max_hi"))
    scaled_min = min_max(F.col("t_min"), F.col("t_min_lo"), F.col("t_min_hi"))
    return F.concat(
        F.array(year_feature(F.col("day"))), month_flags(F.col("day")), flags,
        F.array(scaled_max, scaled_min),
    )


def training_features(training: DataFrame, enc: Encoder) -> DataFrame:
    """Feature vector and label per training row; a null condition gives all-zero flags."""
    j = training.join(bounded_broadcast(enc.bounds), "area_code", "left")
    j = j.withColumn("tokens", F.coalesce(train_tokens(F.col("condition")), F.array().cast("array<string>")))
    return j.select("area_code", "day", _vector(j, enc, token_flags(F.col("tokens"), enc.vocabulary()))
                    .alias("features"), "label")


def encoded(rows: DataFrame, enc: Encoder, split: Callable[[F.Column], F.Column], *more: str) -> DataFrame:
    """``area_code, day``, ``more`` columns and the feature vector of any area days; words that the encoder lacks set no flag."""
    j = rows.join(bounded_broadcast(enc.bounds), "area_code", "left")
    j = j.withColumn("tokens", F.coalesce(split(F.col("condition")), F.array().cast("array<string>")))
    return j.select("area_code", "day", *more, _vector(j, enc, token_flags(F.col("tokens"), enc.vocabulary())).alias("features"))


def _unseen(tokens: F.Column, vocab: F.Column) -> F.Column:
    return F.filter(tokens, lambda t: ~F.array_contains(vocab, t))


def known_words(training: DataFrame, enc: Encoder) -> tuple[DataFrame, DataFrame]:
    """The training rows that an encoder fitted earlier can encode, and the others with the words it lacks."""
    words = F.coalesce(_unseen(train_tokens(F.col("condition")), enc.vocabulary()), F.array().cast("array<string>"))
    rows = training.withColumn("words", words)
    return rows.where(F.size("words") == 0).drop("words"), rows.where(F.size("words") > 0).select("area_code", "day", "condition", "words")


def condition_multi_hot(forecast: DataFrame, enc: Encoder) -> tuple[DataFrame, DataFrame]:
    """Flags of forecast conditions over the vocabulary, and the rows rejected for unseen words."""
    vocab = enc.vocabulary()
    t = forecast.where(F.col("condition").isNotNull()).withColumn("tokens", score_tokens(F.col("condition")))
    t = t.withColumn("unseen", _unseen(F.col("tokens"), vocab))
    good = t.where(F.size("unseen") == 0).select(
        "area_code", "run_hour", "day", token_flags(F.col("tokens"), vocab).alias("flags"))
    bad = t.where(F.size("unseen") > 0).select("area_code", "run_hour", "day", "condition",
                                               F.col("unseen").alias("words"))
    return good, bad


def scoring_features(forecast: DataFrame, enc: Encoder) -> tuple[DataFrame, DataFrame]:
    """Forecast area days encoded with the training encoder, and rows rejected for unseen words."""
    vocab = enc.vocabulary()
    j = forecast.join(bounded_broadcast(enc.bounds), "area_code", "left")
    j = j.withColumn("tokens", F.coalesce(score_tokens(F.col("condition")), F.array().cast("array<string>")))
    j = j.withColumn("unseen", _unseen(F.col("tokens"), vocab))
    good = j.where(F.size("unseen") == 0).select(
        "area_code", "day", "run_hour", _vector(j, enc, token_flags(F.col("tokens"), vocab)).alias("features"))
    bad = j.where(F.size("unseen") > 0).select("area_code", "run_hour", "day", "condition",
                                               F.col("unseen").alias("words"))
    return good, bad
