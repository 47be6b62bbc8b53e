"""Jobs that join labels, fit the encoder and build model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.context import shared_dir, work_dir
from gridcast.functions import features as ff
from gridcast.operators import encoder as enc_ops
from gridcast.operators import forecasts as fc
from gridcast.operators import labels as lab
from gridcast.operators import rollup, splits
from gridcast.operators.encoder import Encoder
from gridcast.plans.inputs import Inputs
from gridcast.sources import tables as tb
from gridcast.sources.exports import read_csv, write_csv
from gridcast.sources.indicators import versions
from gridcast.sources.store import add_rows, all_rows, fingerprint, finish, finished, keep, table_root

MEASURE = "consumption"


def join_labels(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    return Inputs(spark, data_dir).training(measure)


# The columns of exported training files; the measure names the folder.
TRAINING_FILE = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("DATA_DATETIME", T.DateType()),
    T.StructField("weather", T.StringType()),
    T.StructField("tp_min", T.DecimalType(10, 2)),
    T.StructField("tp_max", T.DecimalType(10, 2)),
    T.StructField("PARAM_VALUE", T.DoubleType()),
    T.StructField("measure", T.StringType()),
])


def export_training_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the training rows of both measures as CSV for other tools, and returns what the files hold.

    Each export is a new version that replaces the one before; a stopped export leaves that in place.
    """
    i, root = Inputs(spark, data_dir), table_root(spark, data_dir, root)
    rows = i.training("peak_load").withColumn("measure", F.lit("peak_load")).union(
        i.training("consumption").withColumn("measure", F.lit("consumption")))
    write_csv(rows.toDF(*TRAINING_FILE.names), root, "training_csv", by="measure")
    return read_csv(spark, root, "training_csv", TRAINING_FILE).select(
        "area_code", "measure", F.col("DATA_DATETIME").alias("day"), F.col("weather").alias("condition"),
        F.col("tp_min").alias("t_min"), F.col("tp_max").alias("t_max"), F.col("PARAM_VALUE").alias("label"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.drop_missing(Inputs(spark, data_dir).area_series)


def season_filter(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    return lab.season_filter(Inputs(spark, data_dir).training(measure))


def rescale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return lab.rescale_units(i.labels, i.table(tb.MEASURE_CODES))


def repair_label_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.repair_label_units(Inputs(spark, data_dir).labels)


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.mape(lab.previous_week_pairs(Inputs(spark, data_dir).labels))


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.mae(lab.previous_week_pairs(Inputs(spark, data_dir).labels))


def calendar_features(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    t = Inputs(spark, data_dir).training(measure)
    return t.select("area_code", "day", ff.year_feature(F.col("day")).alias("year_f"),
                    ff.month_flags(F.col("day")).alias("months"))


def weekday_flags(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    t = Inputs(spark, data_dir).training(measure)
    return t.select("area_code", "day", ff.weekday_flags(F.col("day")).alias("flags"))


def condition_vocabulary(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    return enc_ops.condition_vocabulary(Inputs(spark, data_dir).training(measure))


def pinyin_order(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return enc_ops.pinyin_order(enc_ops.condition_vocabulary(i.training(measure)), i.table(tb.CONDITION_TERMS))


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return enc_ops.min_max_scale(i.area_series, rollup.feature_bounds(i.area_series))


def ready_encoder(i: Inputs, measure: str = MEASURE) -> Encoder:
    """The encoder saved for these tables.  Weather history is read only to fit and save one that is absent."""
    name = fingerprint(i.spark, i.data_dir, [tb.OBSERVATIONS, tb.STATIONS, tb.LOAD_HISTORY, tb.CONDITION_TERMS], {"encoder": measure})
    path = f"{shared_dir(i.spark)}/gridcast/encoders/{name}"
    if not finished(i.spark, path):
        i.encoder(measure).save(path)
        finish(i.spark, path)
    return Encoder.load(i.spark, path)


def encoded_training(i: Inputs, measure: str = MEASURE) -> DataFrame:
    return enc_ops.training_features(i.training(measure), ready_encoder(i, measure))


def training_features(spark: SparkSession, data_dir: str, measure: str = MEASURE, root: str | None = None) -> DataFrame:
    """Feature vectors and labels of all labelled days, kept for reuse; their encoder is saved."""
    return keep(encoded_training(Inputs(spark, data_dir), measure), table_root(spark, data_dir, root), f"training_features_{measure}")


SAMPLE = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("batch", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.DoubleType()),
])


def add_samples(i: Inputs, root: str, measure: str = MEASURE, before: str | None = None) -> DataFrame:
    """Adds the labelled days that the sample store below ``root`` lacks, and returns all that it holds.

    The first call fits the encoder to its days and stores it; later ones only use it, so vectors of all times have equal length and
    meaning.  Days with a condition word that the encoder lacks are set aside with their words.
    """
    rows = i.training(measure)
    if before is not None:
        rows = rows.where(F.col("day") < F.lit(before).cast("date"))
    samples, path = f"samples_{measure}", f"{root}/sample_encoder_{measure}"
    first = not finished(i.spark, path)
    if first:
        known = i.area_series if before is None else i.area_series.where(F.col("day") < F.lit(before).cast("date"))
        enc_ops.fit_encoder(rows, known, i.table(tb.CONDITION_TERMS)).save(path)
        finish(i.spark, path)
    encoder = Encoder.load(i.spark, path)
    new = rows.join(all_rows(i.spark, root, samples, SAMPLE).select("area_code", "day"), ["area_code", "day"], "left_anti")
    good, bad = enc_ops.known_words(new, encoder)
    if not bad.isEmpty():
        keep(bad, root, f"{samples}_rejects")
    if not good.isEmpty():
        held = versions(i.spark, f"{root}/{samples}")
        batch = F.lit("added" if held else "first").alias("batch")
        add_rows(enc_ops.training_features(good, encoder).select("area_code", "day", batch, "features", "label"), root, samples)
    return all_rows(i.spark, root, samples, SAMPLE)


def extend_samples(spark: SparkSession, data_dir: str, measure: str = MEASURE, cut: str = "2021-07-01", root: str | None = None) -> DataFrame:
    """Stores the samples of labelled days before ``cut``, then adds those from ``cut`` on, and returns the store."""
    i, root = Inputs(spark, data_dir), root or work_dir(spark, "samples")
    add_samples(i, root, measure, cut)
    return add_samples(i, root, measure)


def latest_area_forecast(i: Inputs, as_of: str = fc.DEFAULT_AS_OF) -> DataFrame:
    """Each area's rollup_forecast rows from its latest arrived run."""
    return rollup.rollup_forecast(fc.latest_area_snapshot(i.recent_snapshots(as_of), as_of), i.stations)


def scoring_features(spark: SparkSession, data_dir: str, as_of: str = fc.DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Features of each area's latest forecast by the saved encoder; days with unseen words are kept apart with the words."""
    i = Inputs(spark, data_dir)
    good, bad = enc_ops.scoring_features(latest_area_forecast(i, as_of), ready_encoder(i))
    keep(bad, table_root(spark, data_dir, root), "scoring_rejects")
    return good


def condition_multi_hot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Condition flags of all area forecasts; those with unseen words are kept apart with the words."""
    i = Inputs(spark, data_dir)
    shared_dir(spark)
    good, bad = enc_ops.condition_multi_hot(rollup.rollup_forecast(i.forecast_rows(), i.stations).checkpoint(), ready_encoder(i))
    keep(bad, table_root(spark, data_dir, root), "condition_rejects")
    return good


def tail_holdout(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    rows = lab.season_filter(Inputs(spark, data_dir).training(measure))
    return splits.tail_holdout(rows).select("area_code", "day", "is_test")


def sequence_windows(spark: SparkSession, data_dir: str, measure: str = MEASURE, root: str | None = None) -> DataFrame:
    """Windows and labels over all labelled days, kept for reuse."""
    windows = splits.sequence_windows(encoded_training(Inputs(spark, data_dir), measure))
    return keep(windows, table_root(spark, data_dir, root), f"sequence_windows_{measure}")


def season_windows(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    return splits.sequence_season_filter(splits.sequence_windows(encoded_training(Inputs(spark, data_dir), measure)))


def sequence_season_filter(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    return season_windows(spark, data_dir, measure).select("area_code", "day", "first_day", "last_day", "label")


def calendar_holdout(spark: SparkSession, data_dir: str, measure: str = MEASURE) -> DataFrame:
    return splits.calendar_holdout(season_windows(spark, data_dir, measure)).select("area_code", "day", "is_test")


def random_batch(spark: SparkSession, data_dir: str, seed: int = 0, step: int = 0) -> DataFrame:
    rows = calendar_holdout(spark, data_dir).where(~F.col("is_test"))
    return splits.random_batch(rows, seed, step).select("area_code", "day")


def head_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = calendar_holdout(spark, data_dir).where(F.col("is_test"))
    return splits.head_batch(rows).select("area_code", "day")
