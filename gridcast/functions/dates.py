"""Parsing the day texts written in history, forecast and label files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day forms the files use, each with a four-digit year and one- or two-digit month and day.
SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
CJK = r"^(\d{4})年(\d{1,2})月(\d{1,2})日$"
PADDED_SLASH = r"^(\d{4})/(\d{2})/(\d{2})$"


def parse_day(text: Column, forms: tuple[str, ...] = (SLASH, DASH, CJK)) -> Column:
    """The calendar date a text names in one of ``forms``, else null.

    Surrounding spaces are ignored; impossible dates such as 2021/2/30 give null.
    """
    t = F.trim(text)
    return F.when(t.rlike("|".join(forms)), F.try_to_date(F.translate(t, "/年月日", "---"), "yyyy-M-d"))


def midnight(day: Column) -> Column:
    """A date as the timestamp of its midnight."""
    return day.cast("timestamp_ntz")


def sunday_zero_weekday(day: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(day) - 1


FAR_FUTURE = "2999-12-31 00:00:00"


def newest_first(t: Column) -> Column:
    """A sort key that puts later timestamps first when sorted ascending."""
    return F.timestamp_diff("MICROSECOND", t, F.lit(FAR_FUTURE).cast("timestamp_ntz"))
