"""CSV files for other systems: quoted so that every value comes back as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcast.sources.store import latest_path, next_path

# Quotes are doubled, so backslashes are plain characters; outer spaces stay.
FORMAT = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy/MM/dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, root: str, name: str, by: str) -> str:
    """Writes ``df`` as the next version of a set of CSV files, one folder per value of ``by``; returns its path.

    A null is an empty field.  An empty text is a quoted one, which ``read_csv`` takes for a null too.
    """
    path = next_path(df.sparkSession, root, name)
    df.write.options(**FORMAT).partitionBy(by).csv(path)
    return path


def read_csv(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The newest whole version of a set of CSV files; ``schema`` ends with the column that names the folders."""
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no whole version of {name} under {root}")
    return spark.read.schema(schema).options(**FORMAT, multiLine=True).csv(path)
