"""Forecast snapshots: typed, deduplicated, flagged complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.functions.conditions import clean_condition
from gridcast.functions.dates import PADDED_SLASH, newest_first, parse_day


# Snapshots (one area and run hour each) whose flags are broadcast to their lines: narrow rows, half a gigabyte at most.
SNAPSHOTS_MAX = 5_000_000


def forecast_rows(lines: DataFrame, together: tuple[str, ...] = ("run_hour", "day")) -> DataFrame:
    """``run_hour, area_code, station_id, day, lead, condition, t_min, t_max``, one row per run hour, station and day.

    Lines are shuffled once, as narrow rows, by the columns ``together`` out of ``run_hour, station_id, day``.  Grouping or joining the
    result by these needs no further shuffle, nor does grouping by more columns.
    """
    typed = lines.select(
        "run_hour", "area_code", "station_id",
        parse_day(F.col("day_text"), (PADDED_SLASH,)).alias("day"),
        clean_condition(F.col("condition")).alias("condition"),
        "t_min", "t_max", "loaded_at",
    ).where(F.col("day").isNotNull()).repartition(*together)
    key = F.struct(
        newest_first(F.col("loaded_at")),
        F.col("t_max").isNull(), F.col("t_max"),
        F.col("t_min").isNull(), F.col("t_min"),
        F.col("condition").isNull(), F.col("condition"),
    )
    best = typed.groupBy("run_hour", "station_id", "day").agg(
        F.min_by(F.struct("area_code", "condition", "t_min", "t_max"), key).alias("w"))
    return best.select("run_hour", "w.area_code", "station_id", "day", F.datediff("day", F.to_date("run_hour")).alias("lead"),
                       "w.condition", "w.t_min", "w.t_max")


def snapshot_forecasts(lines: DataFrame, stations: DataFrame, together: tuple[str, ...] = ("run_hour", "day")) -> DataFrame:
    """``forecast_rows`` with the completeness and arrival of their snapshot.

    A snapshot is an (area_code, run_hour) file.  It is complete when it holds a line
    for every station of the area; its loaded_at is the earliest arrival of its lines.
    """
    dim = bounded_broadcast(stations.select("station_id", F.col("area_code").alias("home_area")))
    sizes = bounded_broadcast(stations.groupBy("area_code").agg(F.count("*").alias("n_stations")))
    snap = (
        lines.join(dim, "station_id", "left")
        .groupBy("area_code", "run_hour")
        .agg(
            F.count_distinct(F.when(F.col("home_area") == F.col("area_code"), F.col("station_id"))).alias("n_held"),
            F.min("loaded_at").alias("loaded_at"),
        )
        .join(sizes, "area_code", "left")
        .select("area_code", "run_hour", "loaded_at",
                (F.col("n_held") >= F.coalesce("n_stations", F.lit(0))) .alias("complete"))
    )
    return forecast_rows(lines, together).join(bounded_broadcast(snap, SNAPSHOTS_MAX), ["area_code", "run_hour"]).select(
        "run_hour", "area_code", "station_id", "day", "lead", "condition", "t_min", "t_max", "complete", "loaded_at")
