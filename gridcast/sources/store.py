"""Tables that jobs keep: each write adds a version or new rows, and nothing stored is changed.

All tables of one data set lie under one root.  A version becomes visible once it is written whole, so a stopped
job leaves the last good one in place.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.context import shared_dir
from gridcast.sources.indicators import VERSION_PREFIX, _fs, versions


def table_root(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """``root``, or the folder for the tables made from ``data_dir`` in the cluster's shared folder."""
    return (root or f"{shared_dir(spark)}/gridcast/tables/{hashlib.sha1(data_dir.encode()).hexdigest()[:16]}").rstrip("/")


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the newest whole version of a table; None if there is none."""
    found = versions(spark, f"{root}/{name}")
    return f"{root}/{name}/{VERSION_PREFIX}{found[-1]}" if found else None


def next_path(spark: SparkSession, root: str, name: str) -> str:
    """The folder for the next version of a table, past those that stopped jobs left unfinished."""
    started = versions(spark, f"{root}/{name}", whole=False)
    return f"{root}/{name}/{VERSION_PREFIX}{(started or [0])[-1] + 1}"


def finish(spark: SparkSession, path: str) -> None:
    """Marks a version that holds several tables as whole."""
    fs, folder = _fs(spark, path)
    fs.create(folder.suffix("/_SUCCESS"), True).close()


def finished(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs(spark, path)
    return fs.exists(folder.suffix("/_SUCCESS"))


def fingerprint(spark: SparkSession, data_dir: str, names: list[str], settings: dict) -> str:
    """Names what is made from these tables with these settings: other files or settings give another name."""
    parts = [json.dumps(settings, sort_keys=True, default=str)]
    for name in names:
        fs, folder = _fs(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        parts += [f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(folder)]
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:20]


def add_rows(df: DataFrame, root: str, name: str) -> None:
    """Writes ``df`` beside the rows that a growing table has; what is stored stays as it is."""
    df.write.parquet(next_path(df.sparkSession, root, name))


def all_rows(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows that were added to a growing table."""
    paths = [f"{root}/{name}/{VERSION_PREFIX}{v}" for v in versions(spark, f"{root}/{name}")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest whole version of a table; None if there is none."""
    path = latest_path(spark, root, name)
    return spark.read.parquet(path) if path else None


def keep(df: DataFrame, root: str, name: str, by: str | None = None) -> DataFrame:
    """Writes ``df`` as the next version of a table, in one folder per value of ``by``, and reads it back."""
    spark = df.sparkSession
    path = next_path(spark, root, name)
    if by is None:
        df.write.parquet(path)
    else:  # ranges of the value keep the files of one folder in few tasks
        df.repartitionByRange(by).write.partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def keep_snapshots(snapshots: DataFrame, root: str, name: str = "forecast_snapshots") -> DataFrame:
    """Adds the snapshots that are not stored yet, one folder per run hour, and returns all that are.

    A snapshot is one area's forecast of one run hour.  A late area joins the hour's folder; what is stored stays as it is, so a
    restart adds nothing twice.
    """
    spark, path = snapshots.sparkSession, f"{root}/{name}"
    fs, folder = _fs(spark, path)
    new = snapshots
    if fs.exists(folder):
        held = spark.read.schema(snapshots.schema).parquet(path).select("area_code", "run_hour").distinct()
        new = snapshots.join(held, ["area_code", "run_hour"], "left_anti").select(snapshots.columns)
    hour = F.date_format("run_hour", "yyyy-MM-dd-HH")
    new.withColumn("hour", hour).repartition("hour").write.mode("append").partitionBy("hour").parquet(path)
    return spark.read.schema(snapshots.schema).parquet(path).select(snapshots.columns)
