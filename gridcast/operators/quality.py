"""Checks over raw inputs: date texts, station names and condition words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.functions.conditions import score_tokens, train_tokens
from gridcast.functions.dates import parse_day


def parse_dates(*texts: DataFrame) -> DataFrame:
    """Every distinct day text (single-column frames) mapped to its date or null."""
    u = texts[0].toDF("text")
    for t in texts[1:]:
        u = u.unionByName(t.toDF("text"))
    return u.where(F.col("text").isNotNull()).distinct().select("text", parse_day(F.col("text")).alias("day"))


def station_name_check(named_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (station_id, line_station): does the written name match the station's name or alias?"""
    dim = bounded_broadcast(stations.select("station_id", "station", "alias", "region_code"))
    counts = (named_lines.where(F.col("line_station").isNotNull())
              .groupBy("station_id", "line_station").agg(F.count("*").alias("n_lines")))
    name = F.lower(F.trim("line_station"))
    j = counts.join(dim, "station_id", "left")
    resolved = (name == F.lower(F.trim("station"))) | F.coalesce(name == F.lower(F.trim("alias")), F.lit(False))
    return j.select(
        "station_id", "line_station",
        F.coalesce(resolved, F.lit(False)).alias("resolved"),
        "station", "region_code", "n_lines",
    )


def tokenize_condition(conditions: DataFrame) -> DataFrame:
    """Per distinct trimmed condition: its words as training and as scoring split them."""
    c = conditions.select(F.trim("condition").alias("condition")).where(F.col("condition").isNotNull()).distinct()
    return c.select("condition", train_tokens(F.col("condition")).alias("train_tokens"),
                    score_tokens(F.col("condition")).alias("score_tokens"))
