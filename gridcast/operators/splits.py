"""Holdouts, seven-row sequence windows and training batches.

Windows run per area ordered by day.  An area's series has one row per calendar
day, so each window partition is bounded by the length of the calendar, not by data
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_ROWS = 7
TEST_DAYS = 50
BATCH_ROWS = 30


def tail_holdout(rows: DataFrame, n_test: int = TEST_DAYS) -> DataFrame:
    """Flag each area's ``n_test`` latest days as the test set."""
    w = Window.partitionBy("area_code").orderBy(F.col("day").desc())
    return rows.withColumn("is_test", F.row_number().over(w) <= n_test)


def sequence_windows(features: DataFrame, length: int = WINDOW_ROWS) -> DataFrame:
    """Each row after the first ``length`` gets the feature vectors of the rows before it.

    Rows count, not calendar days, so a window may span gaps; the row's own features
    are never part of its window.
    """
    w = Window.partitionBy("area_code").orderBy("day").rowsBetween(-length, -1)
    win = features.select(
        "area_code", "day", "label",
        F.collect_list("features").over(w).alias("steps"),
        F.collect_list("day").over(w).alias("days"),
    )
    return win.where(F.size("steps") == length).select(
        "area_code", "day",
        F.element_at("days", 1).alias("first_day"),
        F.element_at("days", -1).alias("last_day"),
        "steps", "label",
    )


def sequence_season_filter(windows: DataFrame, first_month: int = 6, last_month: int = 10) -> DataFrame:
    """Windows whose first step falls in the season; applied after windowing."""
    return windows.where(F.month("first_day").between(first_month, last_month))


def calendar_holdout(windows: DataFrame, test_year: int = 2020, test_month: int = 8) -> DataFrame:
    """Test windows start in ``test_year`` and end in ``test_month``; the rest train."""
    return windows.withColumn(
        "is_test", (F.year("first_day") == test_year) & (F.month("last_day") == test_month))


def random_batch(rows: DataFrame, seed: int = 0, step: int = 0, n: int = BATCH_ROWS) -> DataFrame:
    """A repeatable draw without replacement: the ``n`` rows with the smallest hash of seed, step and key."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(str(step)), F.col("area_code"),
                          F.date_format("day", "yyyy-MM-dd")))
    return rows.withColumn("_h", h).orderBy("_h").limit(n).drop("_h")


def head_batch(rows: DataFrame, n: int = BATCH_ROWS) -> DataFrame:
    """The first ``n`` rows in (area_code, day) order."""
    return rows.orderBy("area_code", "day").limit(n)
