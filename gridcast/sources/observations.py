"""Typed station history from raw daily lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.conditions import clean_condition
from gridcast.functions.dates import CJK, SLASH, newest_first, parse_day

# How history files write a day.
FORMS = (SLASH, CJK)


def _typed_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "station_id",
        parse_day(F.col("day_text"), FORMS).alias("day"),
        clean_condition(F.col("condition")).alias("condition"),
        "t_min",
        "t_max",
        "loaded_at",
        "day_text",
    )


def _winner_key() -> F.Column:
    """Latest load first, then the smallest t_max, t_min and condition, nulls last."""
    return F.struct(
        newest_first(F.col("loaded_at")),
        F.col("t_max").isNull(), F.col("t_max"),
        F.col("t_min").isNull(), F.col("t_min"),
        F.col("condition").isNull(), F.col("condition"),
    )


def clean_observations(lines: DataFrame) -> DataFrame:
    """One typed row per (station_id, day): the latest-loaded valid line wins.

    Lines whose day text is not a real date are left out (see ``observation_rejects``).
    A grouped ``min_by`` is used instead of a window so the choice is pre-aggregated
    map-side; a station holding many rows still spreads over its days.
    """
    typed = _typed_lines(lines).where(F.col("day").isNotNull())
    best = typed.groupBy("station_id", "day").agg(
        F.min_by(F.struct("condition", "t_min", "t_max", "loaded_at"), _winner_key()).alias("w")
    )
    return best.select(
        "station_id", "day",
        F.col("w.condition").alias("condition"),
        F.col("w.t_min").alias("t_min"),
        F.col("w.t_max").alias("t_max"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def observation_rejects(lines: DataFrame) -> DataFrame:
    """Lines set apart because their day text names no calendar date, with the reason."""
    typed = lines.withColumn("day", parse_day(F.col("day_text"), FORMS))
    return typed.where(F.col("day").isNull()).select(
        *lines.columns,
        F.when(F.col("day_text").isNull() | (F.trim("day_text") == ""), F.lit("missing day_text"))
        .otherwise(F.lit("unparsable day_text")).alias("reason"),
    )

