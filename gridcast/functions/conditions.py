"""Condition text: cleaning, day/night merging and tokenising into weather words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between weather words: '转' (turning into) and '~' in training;
# scoring also splits ranges written with '到' (up to).
TRAIN_SPLIT = "[转~]"
SCORE_SPLIT = "[转到~]"
# A bare '雨' (rain) in forecasts reads as '小雨' (light rain).
RAIN_ALIAS = ("雨", "小雨")
# Thunderstorm, always given a slot so the encoder can score it.
SEED_TOKEN = "雷阵雨"


def clean_condition(c: Column) -> Column:
    """Trimmed condition text, empty text as null."""
    t = F.trim(c)
    return F.when(t != "", t)


def merge_day_night(text: Column) -> Column:
    """'a /b' becomes a when both halves are equal after trimming, else a + '转' + b."""
    parts = F.split(text, "/", 2)
    a = F.trim(F.element_at(parts, 1))
    b = F.trim(F.try_element_at(parts, F.lit(2)))
    return F.when(b.isNull() | (a == b), a).otherwise(F.concat(a, F.lit("转"), b))


def _pieces(text: Column, pattern: str) -> Column:
    return F.filter(F.transform(F.split(F.trim(text), pattern), lambda p: F.trim(p)), lambda p: p != "")


def train_tokens(text: Column) -> Column:
    """Weather words as training reads them: split at '转' and '~'."""
    return F.when(text.isNotNull(), _pieces(text, TRAIN_SPLIT))


def score_tokens(text: Column) -> Column:
    """Weather words as scoring reads them: split at '转', '到' and '~', '雨' read as '小雨'."""
    src, dst = RAIN_ALIAS
    return F.when(
        text.isNotNull(),
        F.transform(_pieces(text, SCORE_SPLIT), lambda p: F.when(p == src, F.lit(dst)).otherwise(p)),
    )
