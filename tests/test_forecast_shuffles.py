"""Forecast jobs send the forecast lines through one shuffle, however many groupings follow."""

import re

import pytest

from gridcast.operators import forecasts, rollup
from gridcast.sources.forecasts import forecast_rows, snapshot_forecasts
from gridcast.sources.tables import FORECAST_SCHEMA


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame([], FORECAST_SCHEMA)
    stations = spark.createDataFrame([], "station_id long, area_code string, ord int, weight decimal(6,4)")
    history = spark.createDataFrame([], "station_id long, day date, condition string, t_min int, t_max int")
    return lines, stations, history


def by_day_or_station(df):
    """The keys of each shuffle of station rows; those by area are of snapshots or sums."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    keys = [re.findall(r"(\w+)#", k) for k in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]
    return sorted(k for k in keys if {"day", "station_id"} & set(k) and ("day" in k or "area_code" not in k))


def test_rollup(tables):
    lines, stations, _ = tables
    assert by_day_or_station(rollup.rollup_forecast(forecast_rows(lines), stations)) == [["run_hour", "day"]]


def test_latest_forecast(tables):
    lines, stations, _ = tables
    assert by_day_or_station(forecasts.latest_forecast(snapshot_forecasts(lines, stations, ("station_id",)))) == [["station_id"]]


def test_history_plus_forecast(tables):
    lines, stations, history = tables
    found = forecasts.history_plus_forecast(history, snapshot_forecasts(lines, stations, ("station_id",)))
    assert by_day_or_station(found) == [["station_id"]]


def test_errors_by_lead_and_month(tables):
    lines, stations, history = tables
    rows = forecast_rows(lines, ("station_id", "day"))
    for errors in (forecasts.forecast_error_by_lead, forecasts.forecast_skill_by_month):
        found = by_day_or_station(errors(rows, history, stations))
        assert ["station_id", "day"] in found and len(found) <= 2  # forecasts and history, each once
