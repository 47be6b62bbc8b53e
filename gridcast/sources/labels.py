"""Typed load labels from raw label file rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.dates import DASH, SLASH, parse_day

# Header words repeated inside label files, and the spreadsheet error marker.
JUNK_VALUES = ["DATA_DATETIME", "PARAM_VALUE", "#NAME?"]
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _typed(rows: DataFrame) -> DataFrame:
    value_text = F.trim("param_value")
    junk = (
        F.col("data_datetime").isin(JUNK_VALUES)
        | F.col("param_value").isin(JUNK_VALUES)
        | (value_text == "")
    )
    return rows.select(
        "*",
        junk.alias("junk"),
        parse_day(F.col("data_datetime"), (SLASH, DASH)).alias("day"),
        F.when(value_text.rlike(NUMBER), value_text.cast("double")).alias("value"),
    )


def parse_labels(rows: DataFrame) -> DataFrame:
    """One value per (area_code, measure, day); the last line in file order is the revision."""
    t = _typed(rows).where(~F.col("junk") & F.col("day").isNotNull() & F.col("value").isNotNull())
    return t.groupBy("area_code", "measure", "day").agg(
        F.max_by("value", F.struct("source_file", "row_no")).alias("value")
    )


def label_rejects(rows: DataFrame) -> DataFrame:
    """Non-junk lines whose day or value does not parse, with the reason."""
    t = _typed(rows).where(~F.col("junk") & (F.col("day").isNull() | F.col("value").isNull()))
    return t.select(
        "area_code", "measure", "data_datetime", "param_value", "source_file", "row_no",
        F.when(F.col("day").isNull(), F.lit("unparsable day")).otherwise(F.lit("unparsable value")).alias("reason"),
    )
