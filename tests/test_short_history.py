"""Load model jobs where an area has no day left to fit: its few labelled days are all held out."""

import datetime as dt
from decimal import Decimal

import pytest

from gridcast.plans import models as pm
from gridcast.sources import tables as tb

JULY = [dt.date(2021, 7, 1) + dt.timedelta(k) for k in range(30)]
RUN = dt.datetime(2021, 12, 31, 20)


@pytest.fixture(scope="module")
def short(spark, sf001, tmp_path_factory):
    """One station with thirty labelled July days and a forecast of two days, all made up for the test."""
    root = str(tmp_path_factory.mktemp("short"))
    station = spark.createDataFrame([(1, "180000", 0, Decimal(1), "r1", 1.0, 1.0)],
                                    "station_id long, area_code string, ord int, weight decimal(6,4), region_code string, lat double, lon double")
    seen = [(1, "s", f"{d:%Y/%m/%d}", "晴", 20, 30 + k % 5, "f", RUN) for k, d in enumerate(JULY)]
    ahead = [(RUN, "180000", 1, "s", day, "晴", 1, 9, "f", RUN) for day in ("2022/01/01", "2022/01/02")]
    loads = [("180000", m, f"{d:%Y/%m/%d}", "300000", "f", k) for m in pm.MEASURES for k, d in enumerate(JULY)]
    for name, rows in {
        tb.STATIONS: station,
        tb.OBSERVATIONS: spark.createDataFrame(seen, tb.OBSERVATION_SCHEMA),
        tb.FORECASTS: spark.createDataFrame(ahead, tb.FORECAST_SCHEMA),
        tb.LOAD_HISTORY: spark.createDataFrame(loads, tb.LOAD_SCHEMA),
        **{t: tb.read_table(spark, sf001, t) for t in (tb.CONDITION_TERMS, tb.MEASURE_CODES, tb.INDICATOR_VALUES)},
    }.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_boosted_trees_report_no_error_figures(spark, short):
    for _ in range(2):  # fitted, then loaded
        assert [tuple(r) for r in pm.train_boosted_trees(spark, short).collect()] == [("180000", 0, 30, None, None)]


def test_load_models_report_both_measures(spark, short):
    assert [tuple(r) for r in pm.train_load_model(spark, short).collect()] == [("180000", m, 0, 30, None, None) for m in pm.MEASURES]


def test_saved_model_scores_no_day(spark, short):
    assert pm.score_saved_model(spark, short).collect() == []


def test_no_feature_is_important(spark, short):
    assert pm.feature_importance(spark, short).collect() == []


def test_learning_curve_has_no_round(spark, short):
    assert pm.learning_curve(spark, short).collect() == []


def test_no_number_of_rounds_is_chosen(spark, short):
    assert pm.select_rounds_cv(spark, short).collect() == []


def test_sequence_model_without_fitting_windows(spark, short):
    assert [tuple(r) for r in pm.train_sequence_model(spark, short, "none").collect()] == [("none", 0, 0, None, None)]


def test_sequence_forecast_without_fitting_windows(spark, short, tmp_path):
    assert pm.forecast_consumption_sequence(spark, short, area_code="none", root=str(tmp_path)).collect() == []
