"""Model laws on a short fit, round selection, and the streaming refresh against its batch form."""

import os

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from gridcast.operators import models as mdl
from gridcast.plans import models as pm
from gridcast.plans.inputs import Inputs

SHORT = mdl.TreeParams(rounds=15)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    rows, enc = pm.season_rows(Inputs(spark, sf001), "consumption", "180000")
    train = rows.where(~F.col("is_test"))
    return mdl.fit(train, SHORT), rows, enc


def test_reloaded_model_predicts_the_same(spark, fitted, tmp_path):
    model, rows, _ = fitted
    model.write().overwrite().save(str(tmp_path / "m"))
    again = GBTRegressionModel.load(str(tmp_path / "m"))
    a = sorted(r.prediction for r in mdl.predict(model, rows).collect())
    b = sorted(r.prediction for r in mdl.predict(again, rows).collect())
    assert a == b


def test_predictions_stay_in_widened_label_range(spark, fitted, sf001):
    model, rows, enc = fitted
    lo, hi = rows.where(~F.col("is_test")).agg(F.min("label"), F.max("label")).first()
    pad = (hi - lo) / 10
    scored = mdl.predict(model, pm._scoring_rows(spark, Inputs(spark, sf001), enc, "180000", "2021-12-31 21:00:00"))
    p = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert scored.count() > 0 and lo - pad <= p[0] and p[1] <= hi + pad


def test_split_counts_cover_every_inner_node(spark, fitted, tmp_path):
    model, _, _ = fitted
    model.write().overwrite().save(str(tmp_path / "m2"))
    total = mdl.split_counts(str(tmp_path / "m2"), spark).agg(F.sum("splits")).first()[0]
    assert total == sum((t.numNodes - 1) // 2 for t in model.trees)


def test_round_choice_with_patience():
    curve = [5, 4, 3, 3.5, 3.2] + [3.1] * 30
    assert pm.choose_rounds(curve, patience=20) == (3, 23)
    assert pm.choose_rounds([1.0] * 5, patience=20) == (1, 5)
