"""What jobs keep: files by partition, rejects with reasons, versions that build on one another."""

import datetime as dt

import pytest

from gridcast.operators import geometry, labels
from gridcast.plans import  weather
from gridcast.sources.exports import read_csv, write_csv
from gridcast.sources.store import keep, keep_snapshots, latest

SNAPSHOT = "run_hour timestamp_ntz, area_code string, station_id long, t_max int"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("tables"))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_areas_join_a_stored_hour_and_stored_rows_stay(spark, root):
    hour = dt.datetime(2021, 12, 1, 8)
    first = spark.createDataFrame([(hour, "A", 1, 5)], SNAPSHOT)
    later = spark.createDataFrame([(hour, "A", 1, 99), (hour, "B", 2, 7)], SNAPSHOT)
    keep_snapshots(first, root)
    for _ in range(2):  # the second run adds nothing
        found = keep_snapshots(later, root)
        assert sorted(map(tuple, found.collect())) == [(hour, "A", 1, 5), (hour, "B", 2, 7)]


def test_every_write_is_a_new_version(spark, root):
    for n in (1, 2):
        keep(spark.createDataFrame([(n, "x")], "a int, b string"), root, "numbers", by="b")
        assert latest(spark, root, "numbers").first().a == n
    assert latest(spark, root, "nothing") is None


def test_cleaning_keeps_history_by_station_and_rejects_with_reasons(spark, sf001, root):
    history = weather.clean_observations(spark, sf001, root)
    assert same(history, weather.clean_observations(spark, sf001, root))
    assert "station_id" in latest(spark, root, "history").columns
    reasons = {r.reason for r in latest(spark, root, "observation_rejects").select("reason").distinct().collect()}
    assert reasons <= {"missing day_text", "unparsable day_text"}


def test_slips_are_repaired_in_fitting_rows_only(spark):
    rows = [("a", 10.0, False)] * 5 + [("a", 100.0, False), ("a", 110.0, True)]
    out = labels.repair_tenfold_slips(spark.createDataFrame(rows, "area_code string, label double, is_test boolean"))
    assert sorted((r.label, r.is_test) for r in out.collect()) == [(10.0, False)] * 6 + [(110.0, True)]


def test_neighbours_of_stations_near_one_line(spark):
    points = [(i, "a", i * 1.0, 1e-9 * (i % 2)) for i in range(30)] + [(99, "a", 5000.0, 0.0)]
    table = spark.createDataFrame(points, "station_id long, area_code string, lon double, lat double")
    for r in geometry.nearest_neighbours(table).collect():
        x, y = next(p[2:] for p in points if p[0] == r.station_id)
        near = sorted(((x - p[2]) ** 2 + (y - p[3]) ** 2) ** 0.5 for p in points if p[0] != r.station_id)
        assert (r.d1, r.d2) == pytest.approx(tuple(near[:2]))


def test_csv_files_give_back_every_value(spark, tmp_path):
    # Texts made up for the test: each holds a character that CSV treats in its own way.
    texts = [None, " a ", "a,b", 'a"b', "a\\", 'a\\"b', "a\nb", "a\r\nb", "#x", "\\N"]
    rows = spark.createDataFrame([(t, i / 3, dt.date(2020, 1, 1 + i), "m") for i, t in enumerate(texts)],
                                 "text string, x double, day date, kind string")
    for _ in range(2):  # the second export replaces the first
        write_csv(rows, str(tmp_path), "out", by="kind")
    assert same(read_csv(spark, str(tmp_path), "out", rows.schema), rows)
