"""How published values compare with what was measured afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.operators.indicators import CODE_COLUMNS
from gridcast.operators.rollup import rollup_history


def published_values(table: DataFrame, measure_codes: DataFrame) -> DataFrame:
    """``measure, place_code, day, published``: per key the value modified last."""
    codes = F.broadcast(measure_codes.select("measure", *CODE_COLUMNS))
    newest = F.max_by("param_value", F.struct("last_modified", "event_id"))
    return (table.join(codes, CODE_COLUMNS)
            .groupBy("measure", F.col("rd_id2").alias("place_code"), F.to_date("data_datetime").alias("day"))
            .agg(newest.alias("published")))


def places(stations: DataFrame) -> DataFrame:
    """``place_code, station_id, area_code`` of every code that names one place: a station or an area."""
    named = stations.select(F.col("region_code").alias("place_code"), "station_id", F.lit(None).cast("string").alias("area_code")).union(
        stations.select("area_code", F.lit(None).cast("long"), "area_code")).distinct()
    return (named.groupBy("place_code")
            .agg(F.count(F.lit(1)).alias("n"), F.first("station_id").alias("station_id"), F.first("area_code").alias("area_code"))
            .where("n = 1").drop("n"))


def audit_published(published: DataFrame, history: DataFrame, labels: DataFrame, stations: DataFrame) -> DataFrame:
    """Per measure and place: published days, days also measured, mean absolute error and mean error over these.

    Only days with a published value are cleaned and rolled up.
    """
    published = published.join(bounded_broadcast(places(stations)), "place_code")
    days = bounded_broadcast(published.select("day").distinct())
    history = history.join(days, "day", "left_semi")
    none = F.lit(None)
    temperatures = history.select("station_id", none.cast("string").alias("area_code"), "day", "t_min", "t_max").union(
        rollup_history(history, stations).select(none.cast("long"), "area_code", "day", "t_min", "t_max"))
    measured = temperatures.select("station_id", "area_code", "day", F.explode(F.create_map(
        F.lit("t_min"), F.col("t_min").cast("double"), F.lit("t_max"), F.col("t_max").cast("double"))).alias("measure", "measured"))
    loads = labels.select(none.cast("long").alias("station_id"), "area_code", "day", "measure", F.col("value").alias("measured"))
    one = F.coalesce(F.col("station_id").cast("string"), F.lit("")), F.coalesce("area_code", F.lit(""))
    measured = measured.unionByName(loads).select(*(c.alias(n) for c, n in zip(one, "sa", strict=True)), "day", "measure", "measured")
    gap = F.col("published") - F.col("measured")
    return (published.select("measure", "place_code", "day", "published", *(c.alias(n) for c, n in zip(one, "sa", strict=True)))
            .join(measured, ["s", "a", "day", "measure"], "left")
            .groupBy("measure", "place_code")
            .agg(F.count(F.lit(1)).alias("days"), F.count(gap).alias("n"),
                 F.round(F.avg(F.abs(gap)), 6).alias("mae"), F.round(F.avg(gap), 6).alias("bias")))
