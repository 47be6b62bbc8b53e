"""Choosing and combining forecasts: latest arrived run, future days, area plus stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast, ts
from gridcast.functions.dates import PADDED_SLASH, midnight, parse_day, sunday_zero_weekday
from gridcast.operators.rollup import rollup_forecast

DEFAULT_AS_OF = "2021-12-31 21:00:00"


def arrived(snapshots: DataFrame, as_of: str) -> DataFrame:
    """Snapshot rows whose run and arrival are both not after ``as_of``."""
    t = ts(as_of)
    return snapshots.where((F.col("run_hour") <= t) & (F.col("loaded_at") <= t))


def latest_forecast(snapshots: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per (station_id, day): values of the newest run that had arrived by ``as_of``.

    A grouped ``max_by`` on run_hour, so a late file of an older run never wins.
    """
    return (
        arrived(snapshots, as_of)
        .groupBy("station_id", "day")
        .agg(F.max_by(F.struct("run_hour", "lead", "condition", "t_min", "t_max"), "run_hour").alias("w"))
        .select("station_id", "day", "w.run_hour", "w.lead", "w.condition", "w.t_min", "w.t_max")
    )


def not_begun(day_col: str, as_of: str) -> F.Column:
    """True for days whose midnight is not before ``as_of``, so today is dropped unless as_of is midnight."""
    return midnight(F.col(day_col)) >= ts(as_of)


def future_only(forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keep only forecast days that have not begun at ``as_of``."""
    return forecast.where(not_begun("day", as_of))


def newest_filed_runs(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``latest_area_runs`` read off the raw lines, without cleaning them."""
    real = parse_day(F.col("day_text"), (PADDED_SLASH,)).isNotNull()
    runs = lines.groupBy("area_code", "run_hour").agg(F.min("loaded_at").alias("loaded_at"), F.max(real).alias("real"))
    return arrived(runs, as_of).where("real").groupBy("area_code").agg(F.max("run_hour").alias("run_hour"))


def latest_area_runs(snapshots: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per area, the newest run_hour not after ``as_of`` among snapshots arrived by then."""
    return arrived(snapshots, as_of).groupBy("area_code").agg(F.max("run_hour").alias("run_hour"))


def latest_area_snapshot(snapshots: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The rows of each area's latest arrived run.

    The result holds one run per area (stations x leads rows), and several branches of a
    publish read it, so it is checkpointed once to the shared folder instead of being
    recomputed from the raw lines by every branch.
    """
    from gridcast.context import shared_dir

    shared_dir(snapshots.sparkSession)
    runs = latest_area_runs(snapshots, as_of).checkpoint()
    # Most areas share their latest run hour, so the lines of all others need not be shuffled again.
    hours = [r.run_hour for r in runs.select("run_hour").distinct().collect()]
    return arrived(snapshots, as_of).where(F.col("run_hour").isin(hours)).join(F.broadcast(runs), ["area_code", "run_hour"]).checkpoint()


def area_plus_stations(snapshots: DataFrame, stations: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Station rows coded by region_code and area rows coded by area_code, in one table."""
    snap = latest_area_snapshot(snapshots, as_of)
    codes = bounded_broadcast(stations.select("station_id", "region_code"))
    st = snap.join(codes, "station_id").select(
        F.col("region_code").alias("place_code"), F.lit("station").alias("level"), "day",
        F.col("t_min").cast("double").alias("t_min"), F.col("t_max").cast("double").alias("t_max"),
    )
    ar = rollup_forecast(snap, stations).select(
        F.col("area_code").alias("place_code"), F.lit("area").alias("level"), "day",
        F.col("t_min").cast("double").alias("t_min"), F.col("t_max").cast("double").alias("t_max"),
    )
    return st.unionByName(ar)


def history_plus_forecast(history: DataFrame, snapshots: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per station: this month's observed days before ``as_of``, then its latest arrived forecast."""
    t = ts(as_of)
    obs = history.where(
        (F.trunc("day", "month") == F.trunc(F.to_date(t), "month")) & (F.col("day") < F.to_date(t))
    ).select("station_id", "day", F.lit("obs").alias("source"), "condition", "t_min", "t_max")
    newest = F.max("run_hour").over(Window.partitionBy("station_id"))  # a station's runs are few next to the stations
    fc = arrived(snapshots, as_of).withColumn("newest", newest).where("run_hour = newest").select(
        "station_id", "day", F.lit("forecast").alias("source"), "condition", "t_min", "t_max")
    return obs.unionByName(fc)


def horizon_dates(lines: DataFrame) -> DataFrame:
    """Per distinct (run_hour, day_text): target day, lead in days, Sunday-0 weekday and label."""
    d = lines.select("run_hour", "day_text").distinct().withColumn(
        "day", parse_day(F.col("day_text"), (PADDED_SLASH,)))
    return d.where(F.col("day").isNotNull()).select(
        "run_hour", "day_text", "day",
        F.datediff("day", F.to_date("run_hour")).alias("lead"),
        sunday_zero_weekday(F.col("day")).alias("weekday"),
        F.date_format("day", "yyyy/MM/dd").alias("label"),
    )


def forecast_error_by_lead(snapshots: DataFrame, history: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean absolute error of station forecasts against observations, per area and lead."""
    areas = bounded_broadcast(stations.select("station_id", F.col("area_code").alias("home")))
    obs = history.select("station_id", "day", F.col("condition").alias("o_cond"),
                         F.col("t_min").alias("o_min"), F.col("t_max").alias("o_max"))
    pairs = snapshots.join(obs, ["station_id", "day"]).join(areas, "station_id")
    both_max = F.col("t_max").isNotNull() & F.col("o_max").isNotNull()
    both_min = F.col("t_min").isNotNull() & F.col("o_min").isNotNull()
    both_cond = F.col("condition").isNotNull() & F.col("o_cond").isNotNull()
    return pairs.groupBy(F.col("home").alias("area_code"), "lead").agg(
        F.count(F.when(both_max, 1)).alias("n"),
        F.avg(F.when(both_max, F.abs(F.col("t_max") - F.col("o_max")))).alias("mae_max"),
        F.avg(F.when(both_min, F.abs(F.col("t_min") - F.col("o_min")))).alias("mae_min"),
        F.avg(F.when(both_cond, F.when(F.col("condition") == F.col("o_cond"), 1.0).otherwise(0.0))).alias("cond_hit"),
    )


def forecast_skill_by_month(snapshots: DataFrame, history: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean absolute error of station temperature forecasts per area, lead and target month."""
    areas = bounded_broadcast(stations.select("station_id", F.col("area_code").alias("home")))
    obs = history.select("station_id", "day", F.col("t_min").alias("o_min"), F.col("t_max").alias("o_max"))
    pairs = snapshots.join(obs, ["station_id", "day"]).join(areas, "station_id")
    both_max = F.col("t_max").isNotNull() & F.col("o_max").isNotNull()
    both_min = F.col("t_min").isNotNull() & F.col("o_min").isNotNull()
    return pairs.groupBy(F.col("home").alias("area_code"), "lead", F.trunc("day", "month").alias("month")).agg(
        F.count(F.when(both_max, 1)).alias("n"),
        F.avg(F.when(both_max, F.abs(F.col("t_max") - F.col("o_max")))).alias("mae_max"),
        F.avg(F.when(both_min, F.abs(F.col("t_min") - F.col("o_min")))).alias("mae_min"),
    )
