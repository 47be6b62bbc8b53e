"""Rolling station weather up to weighted area series.

Each area's daily temperature is the weighted sum of its stations' values; weights are
used as given (not normalised) and one missing station voids the day.  The condition is
the most common whole condition text among the stations, ties going to the lowest
station ordinal.  Sums are exact decimals rounded half up to 2 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast

TEMP = "decimal(10,2)"


def station_dim(stations: DataFrame) -> DataFrame:
    """The station columns the rollups need, broadcast when proven small."""
    return bounded_broadcast(stations.select("station_id", "area_code", "ord", "weight"))


def area_dim(stations: DataFrame) -> DataFrame:
    """Per area: station count and lead station (lowest ord, then station_id)."""
    return bounded_broadcast(
        stations.groupBy("area_code").agg(
            F.count("*").cast("int").alias("n_stations"),
            F.min_by("station_id", F.struct("ord", "station_id")).alias("lead_id"),
        )
    )


def _condition_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Partial aggregate per (keys, condition): counts, weighted sums, tie-break rank."""
    return rows.groupBy(*keys, "condition").agg(
        F.count("*").alias("holders"),
        F.min(F.struct("ord", "station_id")).alias("first"),
        F.sum(F.col("weight") * F.col("t_min")).alias("s_min"),
        F.sum(F.col("weight") * F.col("t_max")).alias("s_max"),
        F.count("t_min").alias("c_min"),
        F.count("t_max").alias("c_max"),
        F.max(F.col("station_id") == F.col("lead_id")).alias("has_lead"),
    )


def _day_rollup(groups: DataFrame, keys: list[str]) -> DataFrame:
    chosen = F.min_by(
        F.struct("condition", "holders"),
        F.struct(F.col("condition").isNull(), -F.col("holders"), "first"),
    )
    return groups.groupBy(*keys).agg(
        chosen.alias("mode"),
        F.sum("holders").cast("int").alias("n_present"),
        F.sum("s_min").alias("s_min"),
        F.sum("s_max").alias("s_max"),
        F.sum("c_min").alias("c_min"),
        F.sum("c_max").alias("c_max"),
        F.max("has_lead").alias("has_lead"),
    )


def _rolled(rows: DataFrame, stations: DataFrame, keys: list[str]) -> DataFrame:
    """Station rows (station_id, *keys-but-area, condition, t_min, t_max) rolled up per keys."""
    areas = area_dim(stations)
    joined = rows.join(station_dim(stations), "station_id").join(areas, "area_code")
    days = _day_rollup(_condition_groups(joined, keys), keys).join(areas, "area_code")
    n = F.col("n_stations")
    return days.select(
        *keys,
        F.col("mode.condition").alias("condition"),
        F.when(F.col("mode.condition").isNotNull(), F.col("mode.holders").cast("int")).alias("n"),
        F.when(F.col("c_min") == n, F.round("s_min", 2)).cast(TEMP).alias("t_min"),
        F.when(F.col("c_max") == n, F.round("s_max", 2)).cast(TEMP).alias("t_max"),
        n.alias("n_stations"),
        "n_present",
        "has_lead",
    )


def weighted_temperature(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (area_code, day): weighted t_min and t_max, void when any station lacks a value."""
    return _rolled(history, stations, ["area_code", "day"]).select(
        "area_code", "day", "t_min", "t_max", "n_stations", "n_present")


def modal_condition(history: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (area_code, day): the most frequent whole condition and how many stations hold it."""
    return _rolled(history, stations, ["area_code", "day"]).select("area_code", "day", "condition", "n")


def rollup_history(history: DataFrame, stations: DataFrame) -> DataFrame:
    """The area series, on the days the area's lead station reported."""
    return (_rolled(history, stations, ["area_code", "day"])
            .where("has_lead")
            .select("area_code", "day", "condition", "t_min", "t_max"))


def rollup_forecast(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (area_code, run_hour, day) of a snapshot: weighted temperatures and modal condition."""
    rows = snapshots.select("run_hour", "station_id", "day", "condition", "t_min", "t_max")
    return _rolled(rows, stations, ["area_code", "run_hour", "day"]).select(
        "area_code", "run_hour", "day", "condition", "t_min", "t_max")


def align_stations(history: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per lead-station day with every station of the area side by side, by ord."""
    dim = station_dim(stations)
    areas = area_dim(stations)
    lead_days = (history.join(areas.select("area_code", F.col("lead_id").alias("station_id")), "station_id")
                 .select("area_code", "day"))
    grid = lead_days.join(dim, "area_code")
    cells = grid.join(history.select("station_id", "day", "condition", "t_min", "t_max"),
                      ["station_id", "day"], "left")
    return cells.groupBy("area_code", "day").agg(
        F.array_sort(F.collect_list(F.struct("ord", "station_id", "condition", "t_min", "t_max"))).alias("r")
    ).select(
        "area_code", "day",
        F.transform("r", lambda e: F.struct(
            e["station_id"].alias("station_id"), e["condition"].alias("condition"),
            e["t_min"].alias("t_min"), e["t_max"].alias("t_max"))).alias("readings"),
    )


def feature_bounds(area_series: DataFrame) -> DataFrame:
    """Per area: smallest and largest non-null t_min and t_max of the series."""
    return area_series.groupBy("area_code").agg(
        F.min("t_min").alias("t_min_lo"), F.max("t_min").alias("t_min_hi"),
        F.min("t_max").alias("t_max_lo"), F.max("t_max").alias("t_max_hi"),
    )


def station_coverage(lines: DataFrame, history: DataFrame, stations: DataFrame,
                     first_month: str = "2016-01-01", last_month: str = "2021-12-01") -> DataFrame:
    """Per area and month: expected and present station-days, usable area days, repeated lines."""
    from gridcast.functions.dates import parse_day

    areas = area_dim(stations)
    dim = station_dim(stations)
    months = areas.select(
        "area_code", "n_stations",
        F.explode(F.sequence(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)),
                             F.expr("interval 1 month"))).alias("month"),
    )
    h = history.join(dim, "station_id").withColumn("month", F.trunc("day", "month"))
    per_day = h.groupBy("area_code", "month", "day").agg(
        F.count("*").alias("present"),
        F.count(F.when(F.col("t_min").isNotNull() & F.col("t_max").isNotNull(), 1)).alias("full"),
    ).join(areas.select("area_code", "n_stations"), "area_code")
    per_month = per_day.groupBy("area_code", "month").agg(
        F.sum("present").alias("present"),
        F.count(F.when(F.col("full") == F.col("n_stations"), 1)).cast("int").alias("complete_days"),
    )
    raw = (lines.select("station_id", parse_day(F.col("day_text")).alias("day"))
           .where(F.col("day").isNotNull())
           .join(dim.select("station_id", "area_code"), "station_id")
           .groupBy("area_code", F.trunc("day", "month").alias("month"))
           .agg(F.count("*").alias("raw_lines")))
    out = months.join(per_month, ["area_code", "month"], "left").join(raw, ["area_code", "month"], "left")
    return out.select(
        "area_code", "month",
        (F.col("n_stations") * F.dayofmonth(F.last_day("month"))).cast("bigint").alias("expected"),
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("complete_days", F.lit(0)).cast("int").alias("complete_days"),
        (F.coalesce("raw_lines", F.lit(0)) - F.coalesce("present", F.lit(0))).cast("bigint").alias("repeats"),
    )
