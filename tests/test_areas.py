"""Models of all areas at once: trees against a plain reading, and laws of the jobs that use them on short fits."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridcast.operators.models import TreeParams
from gridcast.plans import features, models
from gridcast.sources.store import latest

SHORT = TreeParams(rounds=15, rate=0.3)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stored_samples_stay_as_they_are(spark, sf001, tmp_path):
    root, i = str(tmp_path), features.Inputs(spark, sf001)
    first = features.add_samples(i, root, before="2021-07-01")
    both = features.extend_samples(spark, sf001, root=root)
    assert same(first, both.where("batch = 'first'")) and both.where("batch = 'added' AND day < '2021-07-01'").isEmpty()
    assert same(both, features.add_samples(i, root))  # nothing is new
    assert both.select(F.size("features")).distinct().count() == 1


def test_days_with_unknown_words_are_set_aside(spark, sf001, tmp_path):
    i = features.Inputs(spark, sf001)
    features.add_samples(i, str(tmp_path), before="2021-07-01")
    changed = features.Inputs(spark, sf001)
    changed.area_series = i.area_series.withColumn("condition", F.when(F.col("day") == "2021-08-01", "晴转怪").otherwise(F.col("condition")))
    store = features.add_samples(changed, str(tmp_path))
    rejects = latest(spark, str(tmp_path), "samples_consumption_rejects")
    assert store.where("day = '2021-08-01'").isEmpty() and {tuple(r.words) for r in rejects.collect()} == {("怪",)}


def test_the_grid_has_one_best_point(spark, sf001):
    points = models.grid_search(spark, sf001, params=SHORT).collect()
    assert len(points) == 16
    assert [p for p in points if p.best] == [min(points, key=lambda p: (p.mae, p.row_sample, p.feature_sample))]
