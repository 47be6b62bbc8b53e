"""Reading the stored tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS = "stations"
OBSERVATIONS = "observations"
FORECASTS = "forecasts"
WEATHER_PAGES = "weather_pages"
LOAD_HISTORY = "load_history"
INDICATOR_VALUES = "indicator_values"
MEASURE_CODES = "measure_codes"
CONDITION_TERMS = "condition_terms"
DOCUMENTS = "documents"

# Raw history lines as appended from per-station files.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("line_station", T.StringType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("t_min", T.IntegerType()),
    T.StructField("t_max", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Forecast snapshot lines, one file per area and run.
FORECAST_SCHEMA = T.StructType([
    T.StructField("run_hour", T.TimestampNTZType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("line_station", T.StringType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("t_min", T.IntegerType()),
    T.StructField("t_max", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Raw load label rows, values still text.
LOAD_SCHEMA = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("data_datetime", T.StringType()),
    T.StructField("param_value", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
])

KEY_COLUMNS = [
    "table_id", "edition_id", "source_id", "param_id", "timeflag_id",
    "data_datetime", "rd_id1", "rd_id2", "param_unit", "data_type",
]

INDICATOR_COLUMNS = [
    "event_id", "table_id", "edition_id", "source_id", "param_id", "timeflag_id",
    "data_datetime", "rd_id1", "rd_id2", "param_unit", "data_type", "param_value",
    "input_datetime", "last_modified", "trans_hny_status", "trans_status_nyj",
    "trans_status_self",
]

INDICATOR_SCHEMA = T.StructType(
    [T.StructField("event_id", T.StringType())]
    + [T.StructField(c, T.TimestampNTZType() if c == "data_datetime" else T.StringType())
       for c in KEY_COLUMNS]
    + [
        T.StructField("param_value", T.DoubleType()),
        T.StructField("input_datetime", T.TimestampNTZType()),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("trans_hny_status", T.StringType()),
        T.StructField("trans_status_nyj", T.StringType()),
        T.StructField("trans_status_self", T.StringType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

