"""Jobs that train, tune, inspect and apply the daily load models.

A fitted model is saved with its encoder under the cluster's shared folder, keyed by
a fingerprint of the input files, area, measure and settings, so the scoring and
inspection jobs reuse the same fit instead of training again.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.context import shared_dir, work_dir
from gridcast.operators import encoder as enc_ops
from gridcast.operators import forecasts as fc
from gridcast.operators import indicators as ind
from gridcast.operators import labels as lab
from gridcast.operators import models as mdl
from gridcast.operators import splits
from gridcast.operators.boosting import fit_models, predict_models
from gridcast.operators.encoder import Encoder
from gridcast.plans.features import latest_area_forecast
from gridcast.plans.indicators import merged
from gridcast.plans.inputs import Inputs
from gridcast.sources import tables as tb
from gridcast.sources.store import fingerprint, finish, finished, keep, table_root

AREA = "180000"
MEASURES = ("peak_load", "consumption")
FOLDS = 5
PATIENCE = 20


def season_rows(i: Inputs, measure: str = "consumption", area_code: str = AREA) -> tuple[DataFrame, Encoder]:
    """One area's encoded season days with the 50-day tail holdout flag, and the encoder."""
    enc = i.encoder(measure)
    tf = enc_ops.training_features(i.training(measure), enc).where(F.col("area_code") == area_code)
    rows = lab.repair_tenfold_slips(splits.tail_holdout(lab.season_filter(tf)))
    # One area's series has one row per day, so the training table is small and bounded.
    return rows.coalesce(1).cache(), enc


def _model_path(spark: SparkSession, data_dir: str, measure: str, area_code: str, params: mdl.TreeParams) -> str:
    key = fingerprint(spark, data_dir, [tb.OBSERVATIONS, tb.STATIONS, tb.LOAD_HISTORY, tb.CONDITION_TERMS],
                       {"measure": measure, "area": area_code, "labels": "fitting rows repaired", **asdict(params)})
    return f"{shared_dir(spark)}/gridcast/models/{key}"


def save_fitted(model: GBTRegressionModel | None, enc: Encoder, path: str) -> None:
    """Saves the encoder and, if there were rows to fit one, the model."""
    if model is not None:
        model.write().overwrite().save(f"{path}/model")
    enc.save(f"{path}/encoder")


def load_fitted(spark: SparkSession, path: str) -> tuple[GBTRegressionModel | None, Encoder]:
    model = GBTRegressionModel.load(f"{path}/model") if finished(spark, f"{path}/model/metadata") else None
    return model, Encoder.load(spark, f"{path}/encoder")


def ready_model(spark: SparkSession, data_dir: str, measure: str = "consumption", area_code: str = AREA,
                retrain: bool = False, params: mdl.TreeParams = mdl.TreeParams()) -> tuple[GBTRegressionModel | None, Encoder]:
    """The saved model and encoder for these inputs.  Weather history is read only to fit one that is absent or to be retrained."""
    path = _model_path(spark, data_dir, measure, area_code, params)
    if retrain or not finished(spark, path):
        model, _, _, enc = trained_model(spark, data_dir, measure, area_code, params, retrain)
        return model, enc
    return load_fitted(spark, path)


def trained_model(spark: SparkSession, data_dir: str, measure: str = "consumption", area_code: str = AREA,
                  params: mdl.TreeParams = mdl.TreeParams(), retrain: bool = False) -> tuple[GBTRegressionModel | None, str, DataFrame, Encoder]:
    """The saved model for these inputs with its training rows; fitted and saved (with its encoder) when absent."""
    path = _model_path(spark, data_dir, measure, area_code, params)
    rows, enc = season_rows(Inputs(spark, data_dir), measure, area_code)
    if not retrain and finished(spark, path):
        model, enc = load_fitted(spark, path)
        return model, path, rows, enc
    model = mdl.fit(rows.where(~F.col("is_test")), params)
    save_fitted(model, enc, path)
    finish(spark, path)
    return model, path, rows, enc


def train_boosted_trees(spark: SparkSession, data_dir: str, measure: str = "consumption",
                        area_code: str = AREA) -> DataFrame:
    """Fit (or reuse) the season model of one area and report holdout error."""
    model, _, rows, _ = trained_model(spark, data_dir, measure, area_code)
    m = mdl.holdout_errors(model, rows.where(~F.col("is_test")), rows.where("is_test"))
    return spark.createDataFrame([(area_code, m["n_train"], m["n_test"], m["mape"], m["mape_mean"])],
                                 "area_code string, n_train bigint, n_test bigint, mape double, mape_mean double")


def train_load_model(spark: SparkSession, data_dir: str, area_code: str = AREA) -> DataFrame:
    """One model per measure, each trained on its own labels, with holdout error."""
    out = []
    for measure in MEASURES:
        model, _, rows, _ = trained_model(spark, data_dir, measure, area_code)
        m = mdl.holdout_errors(model, rows.where(~F.col("is_test")), rows.where("is_test"))
        out.append((area_code, measure, m["n_train"], m["n_test"], m["mape"], m["mape_mean"]))
    return spark.createDataFrame(out, "area_code string, measure string, n_train bigint, n_test bigint, "
                                      "mape double, mape_mean double")


def _scoring_rows(spark: SparkSession, i: Inputs, enc: Encoder, area_code: str, as_of: str) -> DataFrame:
    good, _ = enc_ops.scoring_features(latest_area_forecast(i, as_of), enc)
    return good.where(F.col("area_code") == area_code)


def score_saved_model(spark: SparkSession, data_dir: str, area_code: str = AREA,
                      as_of: str = fc.DEFAULT_AS_OF) -> DataFrame:
    """Reload the saved model and predict each upcoming area day, in label units."""
    model, enc = ready_model(spark, data_dir, "consumption", area_code)
    rows = _scoring_rows(spark, Inputs(spark, data_dir), enc, area_code, as_of)
    return mdl.predict(model, rows).select("area_code", "day", "prediction")


def _forecast(spark: SparkSession, data_dir: str, measure: str, uplift: float, as_of: str,
              area_code: str = AREA, retrain: bool = False) -> DataFrame:
    i = Inputs(spark, data_dir)
    model, enc = ready_model(spark, data_dir, measure, area_code, retrain)
    rows = fc.future_only(_scoring_rows(spark, i, enc, area_code, as_of), as_of)
    scale = i.table(tb.MEASURE_CODES).where(F.col("measure") == measure).select("out_scale")
    preds = mdl.predict(model, rows).crossJoin(F.broadcast(scale)).select(
        "area_code", "day", "run_hour", (F.col("prediction") * F.lit(uplift) * F.col("out_scale")).alias("prediction"))
    return preds


def publish_predictions(spark: SparkSession, data_dir: str, preds: DataFrame, measure: str, as_of: str,
                        root: str | None = None) -> DataFrame:
    """Keeps the predictions and merges them into the indicator table, as a new version of it."""
    i = Inputs(spark, data_dir)
    keep(preds, table_root(spark, data_dir, root), f"predictions_{measure}")
    values = preds.select(F.lit(measure).alias("measure"), F.col("area_code").alias("rd_id2"), "day",
                          F.col("prediction").alias("param_value"))
    return merged(i, ind.code_values(values, i.table(tb.MEASURE_CODES)), as_of, root, measure)


def forecast_peak_load(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF, root: str | None = None,
                       retrain: bool = False) -> DataFrame:
    """Peak load for upcoming days of area 180000, published to the indicator table."""
    preds = _forecast(spark, data_dir, "peak_load", 1.0, as_of, retrain=retrain).cache()
    publish_predictions(spark, data_dir, preds, "peak_load", as_of, root)
    return preds


def forecast_consumption(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF, root: str | None = None,
                         retrain: bool = False) -> DataFrame:
    """Consumption (kWh, tree uplift 1.05) for upcoming days of area 180000, published."""
    preds = _forecast(spark, data_dir, "consumption", lab.CONSUMPTION_UPLIFT, as_of, retrain=retrain).cache()
    publish_predictions(spark, data_dir, preds, "consumption", as_of, root)
    return preds


def feature_importance(spark: SparkSession, data_dir: str, area_code: str = AREA) -> DataFrame:
    """Feature positions ranked by the number of inner nodes splitting on them."""
    model, enc = ready_model(spark, data_dir, "consumption", area_code)
    path = _model_path(spark, data_dir, "consumption", area_code, mdl.TreeParams())
    names = spark.createDataFrame(list(enumerate(enc.names())), "position int, name string")
    splits_of = mdl.split_counts(f"{path}/model", spark) if model else spark.createDataFrame([], "position int, splits bigint")
    counts = splits_of.join(F.broadcast(names), "position", "left")
    w = Window.orderBy(F.col("splits").desc(), "position")
    return counts.select("position", "name", "splits", F.row_number().over(w).cast("int").alias("rank"))


def learning_curve(spark: SparkSession, data_dir: str, area_code: str = AREA) -> DataFrame:
    """Training and holdout RMSE of the model truncated to each round; no rounds without a model."""
    model, _, rows, _ = trained_model(spark, data_dir, "consumption", area_code)
    if model is None:
        return spark.createDataFrame([], "round int, train_rmse double, test_rmse double")
    tr = model.evaluateEachIteration(mdl.with_vector(rows.where(~F.col("is_test"))), "squared")
    te = model.evaluateEachIteration(mdl.with_vector(rows.where("is_test")), "squared")
    data = [(k + 1, math.sqrt(a), math.sqrt(b)) for k, (a, b) in enumerate(zip(tr, te))]
    return spark.createDataFrame(data, "round int, train_rmse double, test_rmse double")


def _folds(rows: DataFrame, seed: int = mdl.SEED) -> DataFrame:
    """Training rows with a seeded fold number 0..4 from a hash of the key."""
    h = F.xxhash64(F.col("area_code"), F.col("day"), F.lit(seed))
    return rows.where(~F.col("is_test")).withColumn("fold", F.pmod(h, F.lit(FOLDS)).cast("int"))


def choose_rounds(mae_by_round: list[float], patience: int = PATIENCE) -> tuple[int, int]:
    """(chosen rounds, last evaluated round): stop ``patience`` rounds after the best without gain."""
    best_k, best = 1, mae_by_round[0]
    last = 1
    for k, v in enumerate(mae_by_round, start=1):
        last = k
        if v < best:
            best_k, best = k, v
        if k - best_k >= patience:
            break
    return best_k, last


def select_rounds_cv(spark: SparkSession, data_dir: str, area_code: str = AREA,
                     params: mdl.TreeParams = mdl.TreeParams(), parallelism: int = FOLDS) -> DataFrame:
    """Five-fold cross-validated MAE per round count, early stopped with patience, then a refit.

    A fold counts if it has rows both to fit and to validate; without one there is no round to choose.
    """
    i = Inputs(spark, data_dir)
    rows, enc = season_rows(i, "consumption", area_code)
    folded = _folds(rows).cache()

    def fold_curve(f: int) -> list[float]:
        held = folded.where(F.col("fold") == f)
        model = None if held.isEmpty() else mdl.fit(folded.where(F.col("fold") != f), params)
        return model.evaluateEachIteration(mdl.with_vector(held), "absolute") if model else []

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        curves = [c for c in pool.map(fold_curve, range(FOLDS)) if c]
    mae = [sum(c) / len(curves) for c in zip(*curves, strict=True)]
    chosen, last = choose_rounds(mae) if mae else (0, 0)
    refit = mdl.fit(folded, replace(params, rounds=chosen)) if mae else None
    save_fitted(refit, enc, work_dir(spark, "select_rounds_cv"))
    data = [(k, mae[k - 1], k == chosen) for k in range(1, last + 1)]
    return spark.createDataFrame(data, "rounds int, mae double, chosen boolean")


GRID = (0.6, 0.7, 0.8, 0.9)


def grid_search(spark: SparkSession, data_dir: str, area_code: str = AREA, params: mdl.TreeParams = mdl.TreeParams()) -> DataFrame:
    """Five-fold MAE for each (row sample, feature sample) on a 4 x 4 grid; the best is flagged.  All fits are made in one pass."""
    rows, _ = season_rows(Inputs(spark, data_dir), "consumption", area_code)
    grid = F.array(*[F.struct(F.lit(r).alias("row_sample"), F.lit(f).alias("feature_sample")) for r in GRID for f in GRID])
    points = _folds(rows).withColumn("point", F.explode(grid)).select("point.*", "fold", "day", "features", "label")
    keys = ["row_sample", "feature_sample", "held"]
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    models = fit_models(points.withColumn("held", F.explode(others)), keys, params)
    scored = predict_models(points.withColumnRenamed("fold", "held"), models, keys)
    folds = scored.groupBy(*keys).agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"))
    result = folds.groupBy("row_sample", "feature_sample").agg(F.avg("mae").alias("mae"))
    best = F.min(F.struct("mae", "row_sample", "feature_sample")).over(Window.partitionBy())
    return result.select("row_sample", "feature_sample", "mae", (F.struct("mae", "row_sample", "feature_sample") == best).alias("best"))


def season_windows(i: Inputs, area_code: str = AREA) -> tuple[DataFrame, Encoder]:
    """One area's June-October windows flagged by the calendar holdout, steps flattened."""
    enc = i.encoder("consumption")
    tf = enc_ops.training_features(i.training("consumption"), enc)
    win = splits.calendar_holdout(splits.sequence_season_filter(splits.sequence_windows(tf)))
    win = win.where(F.col("area_code") == area_code).withColumn("features", F.flatten("steps"))
    return win.coalesce(1).cache(), enc


SEQUENCE_PARAMS = mdl.TreeParams(loss="absolute")


def relative_weight() -> F.Column:
    """Weight 1/label, so absolute error becomes absolute relative error."""
    return F.coalesce(F.try_divide(F.lit(1.0), F.col("label")), F.lit(0.0))


def trained_sequence_model(spark: SparkSession, data_dir: str,
                           area_code: str = AREA) -> tuple[GBTRegressionModel | None, str, DataFrame, Encoder]:
    i = Inputs(spark, data_dir)
    key = fingerprint(spark, data_dir, [tb.OBSERVATIONS, tb.STATIONS, tb.LOAD_HISTORY, tb.CONDITION_TERMS],
                       {"kind": "sequence", "area": area_code, **asdict(SEQUENCE_PARAMS)})
    path = f"{shared_dir(spark)}/gridcast/models/{key}"
    rows, enc = season_windows(i, area_code)
    rows = rows.withColumn("w", relative_weight())
    if finished(spark, path):
        model, enc = load_fitted(spark, path)
        return model, path, rows, enc
    model = mdl.fit(rows.where(~F.col("is_test")), SEQUENCE_PARAMS, weight_col="w")
    save_fitted(model, enc, path)
    finish(spark, path)
    return model, path, rows, enc


def train_sequence_model(spark: SparkSession, data_dir: str, area_code: str = AREA) -> DataFrame:
    """Next-day consumption from seven-row windows, fitted under relative error; holdout error."""
    model, _, rows, _ = trained_sequence_model(spark, data_dir, area_code)
    m = mdl.holdout_errors(model, rows.where(~F.col("is_test")), rows.where("is_test"))
    return spark.createDataFrame([(area_code, m["n_train"], m["n_test"], m["mape"], m["mape_mean"])],
                                 "area_code string, n_train bigint, n_test bigint, mape double, mape_mean double")


def forecast_windows(i: Inputs, enc: Encoder, area_code: str, as_of: str) -> DataFrame:
    """Seven-row windows for upcoming days over history rows followed by forecast rows."""
    hist = enc_ops.training_features(i.training("consumption"), enc).where(F.col("area_code") == area_code)
    last = hist.groupBy("area_code").agg(F.max("day").alias("last_day"))
    fut = _scoring_rows(i.spark, i, enc, area_code, as_of).join(last, "area_code").where(
        F.col("day") > F.col("last_day"))
    series = hist.select("area_code", "day", "features", F.lit(None).cast("double").alias("label")) \
        .unionByName(fut.select("area_code", "day", "features", F.lit(None).cast("double").alias("label")))
    win = splits.sequence_windows(series)
    return fc.future_only(win.join(fut.select("area_code", "day"), ["area_code", "day"], "left_semi"), as_of)


def forecast_consumption_sequence(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF,
                                  area_code: str = AREA, root: str | None = None) -> DataFrame:
    """Upcoming daily consumption (kWh) from seven-row windows, published to the indicator table."""
    i = Inputs(spark, data_dir)
    model, _, _, enc = trained_sequence_model(spark, data_dir, area_code)
    win = forecast_windows(i, enc, area_code, as_of).withColumn("features", F.flatten("steps"))
    preds = mdl.predict(model, win).select(
        "area_code", "day", (F.col("prediction") * lab.LABEL_SCALE).alias("prediction")).cache()
    publish_predictions(spark, data_dir, preds, "consumption", as_of, root)
    return preds
