"""Boosted-tree load models on Spark MLlib.

Training rows are the encoded feature vectors of one area's season days; the latest
days are held out.  Models are saved together with the fitted encoder so scoring
uses exactly the training layout.  A missing scaled temperature (a zero or unknown
range) enters the model as the middle of the range, 0.5.  An area without a fitting
row has no model, written ``None``: nothing is predicted for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
MISSING = 0.5


@dataclass(frozen=True)
class TreeParams:
    """Boosting settings: squared error, 200 rounds of depth-5 trees at rate 0.1."""

    rounds: int = 200
    rate: float = 0.1
    depth: int = 5
    min_rows_per_leaf: int = 3
    min_gain: float = 0.0
    row_sample: float = 0.8
    feature_sample: float = 0.8
    loss: str = "squared"
    seed: int = SEED

    def regressor(self, weight_col: str | None = None) -> GBTRegressor:
        g = GBTRegressor(
            featuresCol="vec", labelCol="label", predictionCol="prediction",
            maxIter=self.rounds, stepSize=self.rate, maxDepth=self.depth,
            minInstancesPerNode=self.min_rows_per_leaf, minInfoGain=self.min_gain,
            subsamplingRate=self.row_sample, featureSubsetStrategy=str(self.feature_sample),
            lossType=self.loss, seed=self.seed, maxBins=64,
        )
        if weight_col:
            g.setWeightCol(weight_col)
        return g


def with_vector(rows: DataFrame, col: str = "features") -> DataFrame:
    """Rows with an MLlib vector column ``vec`` built from an array of doubles."""
    filled = F.transform(col, lambda x: F.coalesce(x, F.lit(MISSING)))
    return rows.withColumn("vec", array_to_vector(filled))


def fit(rows: DataFrame, params: TreeParams = TreeParams(), weight_col: str | None = None) -> GBTRegressionModel | None:
    return None if rows.isEmpty() else params.regressor(weight_col).fit(with_vector(rows))


def predict(model: GBTRegressionModel | None, rows: DataFrame) -> DataFrame:
    """The rows that can be predicted, with their ``prediction``: all, or none without a model."""
    if model is None:
        return rows.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(with_vector(rows)).drop("vec")


def holdout_errors(model: GBTRegressionModel | None, train: DataFrame, test: DataFrame) -> dict:
    """Row counts, holdout MAPE and the MAPE of always predicting the mean training label; errors are null without a model."""
    mean_label = train.agg(F.avg("label")).first()[0]
    scored = predict(model, test)
    def rel(p):
        return F.abs(p - F.col("label")) / F.col("label")

    m = scored.agg(
        F.avg(rel(F.col("prediction"))).alias("mape"),
        F.avg(rel(F.lit(mean_label).cast("double"))).alias("mape_mean"),
    ).first()
    return {"n_train": train.count(), "n_test": test.count(), "mape": m.mape, "mape_mean": m.mape_mean}


def split_counts(model_path: str, spark) -> DataFrame:
    """Inner-node counts per feature position, read from the saved model's node table."""
    nodes = spark.read.parquet(f"{model_path}/data")
    inner = nodes.where(F.col("nodeData.leftChild") >= 0)
    return inner.groupBy(F.col("nodeData.split.featureIndex").cast("int").alias("position")) \
        .agg(F.count("*").alias("splits"))
