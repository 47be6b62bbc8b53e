"""Jobs that clean station weather and roll it up to area series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import forecasts as fc
from gridcast.operators import gaps, quality, rollup
from gridcast.plans.inputs import Inputs
from gridcast.sources import tables as tb
from gridcast.sources.labels import label_rejects
from gridcast.sources.labels import parse_labels as _parse_labels
from gridcast.sources.observations import clean_observations as _clean
from gridcast.sources.observations import observation_rejects
from gridcast.sources.store import keep, keep_snapshots, table_root


def clean_observations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed history, one row per station and day, latest load winning; kept by station.

    Lines without a real day are kept apart, with the reason.
    """
    lines, root = Inputs(spark, data_dir).observation_lines, table_root(spark, data_dir, root)
    keep(observation_rejects(lines), root, "observation_rejects")
    return keep(_clean(lines), root, "history", by="station_id")


def parse_labels(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed load labels, one value per area, measure and day; lines that do not parse are kept apart, with the reason."""
    rows = Inputs(spark, data_dir).table(tb.LOAD_HISTORY)
    keep(label_rejects(rows), table_root(spark, data_dir, root), "label_rejects")
    return _parse_labels(rows)


def snapshot_forecasts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed forecast snapshots with lead and completeness, each stored once under its run hour."""
    return keep_snapshots(Inputs(spark, data_dir).snapshots, table_root(spark, data_dir, root))


def complete_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Station history with gaps filled from the nearest station, so that one gap no longer voids an area's day.

    Keeps the filled history by station and the area series rolled up from it by area.
    """
    i, root = Inputs(spark, data_dir), table_root(spark, data_dir, root)
    filled = keep(gaps.complete_history(i.history, i.stations), root, "complete_history", by="station_id")
    keep(rollup.rollup_history(filled, i.stations), root, "complete_area_series", by="area_code")
    return filled.drop("condition")


def weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rollup.weighted_temperature(i.history, i.stations)


def modal_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rollup.modal_condition(i.history, i.stations)


def rollup_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each area's daily weighted temperature and prevailing condition, kept by area."""
    return keep(Inputs(spark, data_dir).area_series, table_root(spark, data_dir, root), "area_series", by="area_code")


def rollup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rollup.rollup_forecast(i.forecast_rows(), i.stations)


def align_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rollup.align_stations(i.history, i.stations)


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.feature_bounds(Inputs(spark, data_dir).area_series)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rollup.station_coverage(i.observation_lines, i.history, i.stations)


def latest_forecast(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF) -> DataFrame:
    return fc.latest_forecast(Inputs(spark, data_dir).station_snapshots, as_of)


def future_only(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF) -> DataFrame:
    return fc.future_only(fc.latest_forecast(Inputs(spark, data_dir).station_snapshots, as_of), as_of)


def history_plus_forecast(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir)
    return fc.history_plus_forecast(i.history, i.station_snapshots, as_of)


def area_plus_stations(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, data_dir)
    return fc.area_plus_stations(i.snapshots, i.stations, as_of)


def horizon_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.horizon_dates(Inputs(spark, data_dir).forecast_lines)


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return fc.forecast_error_by_lead(i.forecast_rows("station_id", "day"), i.history, i.stations)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality.parse_dates(
        i.observation_lines.select("day_text"),
        i.forecast_lines.select("day_text"),
        i.table(tb.LOAD_HISTORY).select("data_datetime"),
    )


def station_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    named = i.observation_lines.select("station_id", "line_station").unionByName(
        i.forecast_lines.select("station_id", "line_station"))
    return quality.station_name_check(named, i.stations)


def tokenize_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality.tokenize_condition(
        i.observation_lines.select("condition").unionByName(i.forecast_lines.select("condition")))


def forecast_skill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperature error per area, lead and target month."""
    i = Inputs(spark, data_dir)
    return fc.forecast_skill_by_month(i.forecast_rows("station_id", "day"), i.history, i.stations)
