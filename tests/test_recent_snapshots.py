"""Jobs that publish the newest forecasts clean only the lines of the newest runs."""

import datetime as dt
from decimal import Decimal

import pytest

from gridcast.operators.forecasts import latest_area_snapshot
from gridcast.plans.inputs import Inputs
from gridcast.sources import tables as tb

AS_OF = "2021-12-31 21:00:00"
EARLY, LATE = dt.datetime(2021, 12, 31, 8), dt.datetime(2021, 12, 31, 20)


def inputs(spark, path, lines):
    """Two areas of one station each, with forecast lines (run hour, area, station, arrival) made up for the test."""
    spark.createDataFrame([(1, "a", 0, Decimal(1)), (2, "b", 0, Decimal(1))], "station_id long, area_code string, ord int, weight decimal(6,4)") \
        .write.parquet(f"{path}/{tb.STATIONS}.parquet")
    rows = [(run, area, station, "s", "2022/01/01", "晴", 1, 9, "f", came) for run, area, station, came in lines]
    spark.createDataFrame(rows, tb.FORECAST_SCHEMA).write.parquet(f"{path}/{tb.FORECASTS}.parquet")
    return Inputs(spark, str(path))


def test_older_runs_are_left_out(spark, tmp_path):
    i = inputs(spark, tmp_path, [(run, area, station, run) for run in (EARLY, LATE) for area, station in (("a", 1), ("b", 2))])
    assert {(r.area_code, r.run_hour) for r in i.recent_snapshots(AS_OF).collect()} == {("a", LATE), ("b", LATE)}


@pytest.mark.parametrize("station", [2, 1])
def test_latest_runs_are_those_of_all_snapshots(spark, tmp_path, station):
    """Also where the later lines of area b are of a station that area a's newer file holds too."""
    later = LATE + dt.timedelta(minutes=5)
    i = inputs(spark, tmp_path, [(EARLY, "a", 1, EARLY), (EARLY, "b", 2, EARLY), (LATE, "b", station, LATE), (LATE, "a", 1, later)])
    found, wanted = (latest_area_snapshot(s, AS_OF).select("area_code", "run_hour", "station_id").collect() for s in (i.recent_snapshots(AS_OF), i.snapshots))
    assert sorted(found) == sorted(wanted) and len(found) == 2
