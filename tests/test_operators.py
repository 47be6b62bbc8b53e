"""Hand-worked cases for the operators, on small rows built here (made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridcast.functions import conditions as cond
from gridcast.functions import dates, features
from gridcast.operators import encoder, forecasts, geometry, labels, rollup, splits
from gridcast.sources.tables import INDICATOR_SCHEMA, KEY_COLUMNS

D = dt.date(2020, 8, 1)


def stations(spark, n=14, weights=None):
    w = weights or [0.11, 0.09, 0.04, 0.12, 0.03, 0.08, 0.06, 0.10, 0.05, 0.07, 0.02, 0.13, 0.08, 0.04]
    rows = [(100 + i, "A", i, Decimal(str(w[i])), f"r{i}", float(i), 0.0) for i in range(n)]
    return spark.createDataFrame(rows, "station_id long, area_code string, ord int, weight decimal(6,4), "
                                       "region_code string, lat double, lon double")


def history(spark, rows):
    return spark.createDataFrame(rows, "station_id long, day date, condition string, t_min int, t_max int")


def test_weighted_sums_are_exact_and_not_normalised(spark):
    st = stations(spark)
    h = history(spark, [(100 + i, D, "晴", 10, 20) for i in range(14)])
    r = rollup.weighted_temperature(h, st).first()
    assert (r.t_min, r.t_max) == (Decimal("10.20"), Decimal("20.40"))
    h = history(spark, [(100 + i, D, "晴", i, i + 10) for i in range(14)])
    r = rollup.weighted_temperature(h, st).first()
    assert (r.t_min, r.t_max) == (Decimal("6.25"), Decimal("16.45"))


def test_missing_station_voids_day_and_missing_lead_drops_it(spark):
    st = stations(spark)
    h = history(spark, [(100 + i, D, "晴", 10, 20) for i in range(14) if i != 5])
    r = rollup.rollup_history(h, st).first()
    assert r.t_min is None and r.t_max is None and r.condition == "晴"
    assert labels.drop_missing(rollup.rollup_history(h, st)).count() == 0
    h = history(spark, [(100 + i, D, "晴", 10, 20) for i in range(1, 14)])
    assert rollup.rollup_history(h, st).count() == 0
    assert rollup.weighted_temperature(h, st).first().n_present == 13


def test_modal_condition_ties_go_to_lowest_ord(spark):
    st = stations(spark)
    h = history(spark, [(100 + i, D, "阴" if i < 7 else "晴", 1, 2) for i in range(14)])
    assert rollup.modal_condition(h, st).first()["condition"] == "阴"
    h = history(spark, [(100 + i, D, None, 1, 2) for i in range(14)])
    r = rollup.modal_condition(h, st).first()
    assert r["condition"] is None and r["n"] is None


def test_day_parsing(spark):
    df = spark.createDataFrame([(" 2020/8/1 ",), ("2020/08/01",), ("2020年08月01日",), ("2020-8-1",),
                                ("2021/2/30",), ("#NAME?",), ("",), ("20/8/1",)], "t string")
    got = [r.d for r in df.select(dates.parse_day(F.col("t")).alias("d")).collect()]
    assert got == [D, D, D, D, None, None, None, None]


def test_condition_text(spark):
    df = spark.createDataFrame([("晴 /晴",), ("晴 / 多云",)], "t string")
    assert [r.c for r in df.select(cond.merge_day_night(F.col("t")).alias("c")).collect()] == ["晴", "晴转多云"]
    df = spark.createDataFrame([("小雨到中雨转阴",), ("雨",), ("晴~多云转晴",)], "t string")
    rows = df.select(cond.train_tokens(F.col("t")).alias("a"), cond.score_tokens(F.col("t")).alias("b")).collect()
    assert [r.b for r in rows] == [["小雨", "中雨", "阴"], ["小雨"], ["晴", "多云", "晴"]]
    assert [r.a for r in rows] == [["小雨到中雨", "阴"], ["雨"], ["晴", "多云", "晴"]]


def test_slots_follow_readings_and_flags(spark):
    vocab = spark.createDataFrame([(t, 1) for t in ["晴", "阴", "多云", "小雨", "雷阵雨"]], "token string, n long")
    terms = spark.createDataFrame([("晴", "qing"), ("阴", "yin"), ("多云", "duo yun"), ("小雨", "xiao yu"),
                                   ("雷阵雨", "lei zhen yu")], "term string, reading string")
    order = [r.token for r in encoder.pinyin_order(vocab, terms).orderBy("slot").collect()]
    assert order == ["多云", "雷阵雨", "晴", "小雨", "阴"]
    df = spark.createDataFrame([(["晴", "多云"],)], "t array<string>")
    v = F.array(*[F.lit(x) for x in order])
    assert df.select(features.token_flags(F.col("t"), v).alias("f")).first().f == [1.0, 0.0, 1.0, 0.0, 0.0]


def test_calendar_and_scaling(spark):
    df = spark.createDataFrame([(dt.date(2018, 8, 1), 20, 0, 40), (dt.date(2021, 1, 1), 45, 0, 40),
                                (dt.date(2021, 1, 2), 5, 3, 3)], "d date, x int, lo int, hi int")
    rows = df.select(features.year_feature(F.col("d")).alias("y"), features.month_flags(F.col("d")).alias("m"),
                     features.min_max(F.col("x"), F.col("lo"), F.col("hi")).alias("s")).collect()
    assert [round(r.y, 9) for r in rows] == [0.6, 1.2, 1.2]
    assert rows[0].m.index(1.0) == 7 and rows[1].m.index(1.0) == 0 and sum(rows[0].m) == 1.0
    assert [r.s for r in rows] == [0.5, 1.125, None]


def test_repair_units_and_errors(spark):
    lab = spark.createDataFrame([("A", "peak_load", D, 25000.0), ("A", "consumption", D, 50000.0),
                                 ("A", "peak_load", dt.date(2020, 8, 2), 10000.0),
                                 ("A", "consumption", dt.date(2020, 8, 2), 1.0)],
                                "area_code string, measure string, day date, value double")
    got = sorted((r.peak, r.consumption) for r in labels.repair_label_units(lab).collect())
    assert got == [(2.5, 5.0), (10.0, 0.0001)]
    pairs = spark.createDataFrame([("A", "m", 100.0, 110.0), ("A", "m", 200.0, 180.0), ("A", "m", 0.0, 5.0)],
                                  "area_code string, measure string, actual double, prediction double")
    m = labels.mape(pairs).first()
    assert (m.n, round(m.mape, 9), m.zeros) == (2, 0.1, 1)
    assert round(labels.mae(pairs.where("actual > 0")).first().mae, 9) == 15.0


def test_future_only_and_season(spark):
    df = spark.createDataFrame([(dt.date(2020, 8, d),) for d in (12, 13, 14)], "day date")
    assert [r.day.day for r in forecasts.future_only(df, "2020-08-13 09:00:00").collect()] == [14]
    assert sorted(r.day.day for r in forecasts.future_only(df, "2020-08-13 00:00:00").collect()) == [13, 14]
    df = spark.createDataFrame([(dt.date(2020, 3, 31),), (dt.date(2020, 4, 1),), (dt.date(2020, 10, 31),),
                                (dt.date(2020, 11, 1),)], "day date")
    assert labels.season_filter(df).count() == 2


def test_sequence_windows_exclude_own_row(spark):
    rows = [("A", D + dt.timedelta(days=k), [float(k)], float(k)) for k in range(9)]
    df = spark.createDataFrame(rows, "area_code string, day date, features array<double>, label double")
    w = splits.sequence_windows(df).orderBy("day").collect()
    assert len(w) == 2
    assert [s[0] for s in w[0].steps] == [0, 1, 2, 3, 4, 5, 6] and w[0].label == 7.0
    assert w[1].first_day == D + dt.timedelta(days=1) and w[1].last_day == D + dt.timedelta(days=7)


def test_tail_holdout_is_a_partition(spark):
    df = spark.createDataFrame([("A", D + dt.timedelta(days=k)) for k in range(60)] + [("B", D)], "area_code string, day date")
    h = splits.tail_holdout(df)
    assert h.where("is_test").count() == 51 and h.count() == 61


def _target(spark):
    def row(eid, rd2, day, v, flags="1"):
        return (eid, "T", "DEFAULT", "S", "P", "D", dt.datetime.combine(day, dt.time()), "R", rd2, "U", "1", v,
                dt.datetime(2020, 7, 1), dt.datetime(2020, 7, 2), flags, flags, flags)
    return spark.createDataFrame([row("a", "X", D, 1.0), row("b", "Y", D, 2.0)], INDICATOR_SCHEMA)


def _changes(spark, rows):
    return spark.createDataFrame(
        [("T", "DEFAULT", "S", "P", "D", dt.datetime.combine(d, dt.time()), "R", rd2, "U", "1", v) for rd2, d, v in rows],
        ", ".join(f"{c} {'timestamp_ntz' if c == 'data_datetime' else 'string'}" for c in KEY_COLUMNS)
        + ", param_value double")


def test_geometry_small_triangle(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    st = spark.createDataFrame([(1, "A", 0.0, 0.0), (2, "A", 0.0, 3.0), (3, "A", 4.0, 0.0), (4, "B", 1.0, 1.0),
                                (5, "C", 0.0, 0.0), (6, "C", 2.0, 0.0)],
                               "station_id long, area_code string, lat double, lon double")
    nn = {r.station_id: (r.d1, r.d2) for r in geometry.nearest_neighbours(st).collect()}
    assert nn[1] == (3.0, 4.0) and nn[2] == (3.0, 5.0) and nn[3] == (4.0, 5.0)
    assert nn[4] == (None, None) and nn[5] == (2.0, None)
    b = {r.area_code: r.bound for r in geometry.tour_lower_bound(geometry.nearest_neighbours(st)).collect()}
    assert b == {"A": 12.0, "B": None, "C": None}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_neighbours_equal_brute_force(spark, tmp_path, seed):
    import random
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rnd = random.Random(seed)
    pts = []
    for i in range(120):
        a = rnd.choice(["A", "A", "A", "B", "C"])
        x, y = (rnd.random() * 10, rnd.random() * 3) if rnd.random() < 0.8 else (rnd.random() * 0.01, 0.0)
        pts.append((i, a, round(y, 3), round(x, 3)))
    pts.append((999, "A", pts[0][2], pts[0][3]))  # an exact duplicate location
    st = spark.createDataFrame(pts, "station_id long, area_code string, lat double, lon double")
    got = {r.station_id: (r.d1, r.d2) for r in geometry.nearest_neighbours(st).collect()}
    for i, a, y, x in pts:
        ds = sorted(((x - x2) ** 2 + (y - y2) ** 2) ** 0.5 for j, a2, y2, x2 in pts if a2 == a and j != i)
        want = (ds[0] if ds else None, ds[1] if len(ds) > 1 else None)
        assert got[i] == pytest.approx(want) if want[1] is not None else got[i][1] is None
