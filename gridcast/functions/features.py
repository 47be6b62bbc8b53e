"""Feature encoders for daily load models, all built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_YEAR = 2015
YEAR_SPAN = 5.0


def year_feature(day: Column, base_year: int = BASE_YEAR, span: float = YEAR_SPAN) -> Column:
    """(year - base_year) / span, not clamped."""
    return (F.year(day) - F.lit(base_year)) / F.lit(span)


def month_flags(day: Column) -> Column:
    """Twelve doubles, 1.0 at position month - 1."""
    m = F.month(day)
    return F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.when(i == m, 1.0).otherwise(0.0))


def weekday_flags(day: Column) -> Column:
    """[1, 0] for Monday to Friday, [0, 1] for the weekend."""
    workday = F.weekday(day) < 5
    return F.when(workday, F.array(F.lit(1.0), F.lit(0.0))).otherwise(F.array(F.lit(0.0), F.lit(1.0)))


def min_max(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo) as a double, null for a null value or a zero range; not clamped."""
    xd, lod, hid = x.cast("double"), lo.cast("double"), hi.cast("double")
    return F.try_divide(xd - lod, F.when(hid != lod, hid - lod))


def token_flags(tokens: Column, vocabulary: Column) -> Column:
    """One double per vocabulary slot, 1.0 when the token occurs."""
    return F.transform(
        vocabulary,
        lambda t: F.when(F.coalesce(F.array_contains(tokens, t), F.lit(False)), 1.0).otherwise(0.0),
    )
