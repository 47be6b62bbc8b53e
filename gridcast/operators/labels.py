"""Load labels: joining them to weather, unit handling and stand-in forecast error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast

LABEL_SCALE = 10000.0
# The tree models' consumption forecasts are published 5% higher.
CONSUMPTION_UPLIFT = 1.05
SEASON = (4, 10)


def drop_missing(area_series: DataFrame) -> DataFrame:
    """Area days whose t_max is present; no other column is tested."""
    return area_series.where(F.col("t_max").isNotNull())


def join_labels(area_series: DataFrame, labels: DataFrame, measure: str = "consumption") -> DataFrame:
    """Inner join of complete area days to one measure's labels, label in model units (/10000)."""
    lab = labels.where(F.col("measure") == measure).select(
        "area_code", "day", (F.col("value") / LABEL_SCALE).alias("label"))
    return drop_missing(area_series).join(lab, ["area_code", "day"]).select(
        "area_code", "day", "condition", "t_min", "t_max", "label")


def season_filter(rows: DataFrame, first_month: int = SEASON[0], last_month: int = SEASON[1],
                  day_col: str = "day") -> DataFrame:
    """Rows whose day falls in months first_month..last_month inclusive."""
    return rows.where(F.month(day_col).between(first_month, last_month))


def rescale_units(labels: DataFrame, measure_codes: DataFrame) -> DataFrame:
    """Label values into model units, and model units back into stored units per measure."""
    codes = F.broadcast(measure_codes.select("measure", "out_scale"))
    model = F.col("value") / LABEL_SCALE
    uplift = F.when(F.col("measure") == "consumption", F.lit(CONSUMPTION_UPLIFT)).otherwise(F.lit(1.0))
    return labels.join(codes, "measure", "left").select(
        "area_code", "measure", "day",
        model.alias("model_value"),
        (model * F.col("out_scale") * uplift).alias("stored_value"),
    )


def repair_label_units(labels: DataFrame) -> DataFrame:
    """Paired peak load (MW, tenfold slips undone, /1000) and consumption (/10000) per area day."""
    pairs = labels.groupBy("area_code", "day").agg(
        F.max(F.when(F.col("measure") == "peak_load", F.col("value"))).alias("i"),
        F.max(F.when(F.col("measure") == "consumption", F.col("value"))).alias("j"),
    ).where(F.col("i").isNotNull() & F.col("j").isNotNull())
    i = F.when(F.col("i") > 10000, F.col("i") / 10).otherwise(F.col("i"))
    return pairs.select("area_code", "day", (i / 1000).alias("peak"), (F.col("j") / LABEL_SCALE).alias("consumption"))


def previous_week_pairs(labels: DataFrame, lag_days: int = 7) -> DataFrame:
    """Each label paired with the same area and measure's value ``lag_days`` earlier as prediction."""
    prev = labels.select("area_code", "measure", F.date_add("day", lag_days).alias("day"),
                         F.col("value").alias("prediction"))
    return labels.join(prev, ["area_code", "measure", "day"]).select(
        "area_code", "measure", "day", F.col("value").alias("actual"), "prediction")


def mape(pairs: DataFrame, keys: tuple[str, ...] = ("area_code", "measure")) -> DataFrame:
    """Mean of |prediction - actual| / actual over non-zero actuals, plus the zero-actual count."""
    nz = F.col("actual") != 0
    return pairs.groupBy(*keys).agg(
        F.count(F.when(nz, 1)).alias("n"),
        F.avg(F.when(nz, F.abs(F.col("prediction") - F.col("actual")) / F.col("actual"))).alias("mape"),
        F.count(F.when(~nz, 1)).alias("zeros"),
    )


def mae(pairs: DataFrame, keys: tuple[str, ...] = ("area_code", "measure")) -> DataFrame:
    """Mean absolute error and pair count."""
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
    )


SLIP_FACTOR = 5.0


def repair_tenfold_slips(rows: DataFrame, keys: tuple[str, ...] = ("area_code",), col: str = "label",
                         factor: float = SLIP_FACTOR, held_out: str = "is_test") -> DataFrame:
    """Divide by ten the fitting labels above ``factor`` times their group's median (tenfold unit slips).

    Rows flagged ``held_out`` keep their labels as filed and do not enter the median.

    Load files hold a few values keyed in ten times too large.  One such value among a
    few thousand dominates a squared-error fit, so model training repairs them first;
    the label tables themselves keep the values as filed.
    """
    med = rows.where(~F.col(held_out)).groupBy(*keys).agg(F.percentile_approx(col, 0.5).alias("_median"))
    j = rows.join(bounded_broadcast(med), list(keys), "left")
    fixed = F.when(~F.col(held_out) & (F.col(col) > F.lit(factor) * F.col("_median")), F.col(col) / 10).otherwise(F.col(col))
    return j.withColumn(col, fixed).drop("_median")
