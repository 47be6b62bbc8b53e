"""Versioned storage of the indicator table, and of others that change by day, in monthly parts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.tables import INDICATOR_SCHEMA

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, root: str, whole: bool = True) -> list[int]:
    """Committed version numbers under ``root`` (those with a success marker); all that were begun unless ``whole``."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and (not whole or fs.exists(st.getPath().suffix("/_SUCCESS"))):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def month(day: str) -> F.Column:
    """The part of the table that a row belongs to."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


class MonthlyTable:
    """A table below ``path``, by default of indicators, in one folder per month of its column ``day``.

    A version is a list of months and their folders.  Publishing writes the months it changes to new folders and then a new list, so
    the files of all other months stay as they are, readers always see a whole table, and a stopped publish leaves the last version
    in place.  ``batch`` names a publish of a stream, so that one that runs again after a failure is known to be done.
    """

    LIST = "month string, folder string, batch string"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = INDICATOR_SCHEMA, day: str = "data_datetime"):
        self.spark, self.path, self.schema, self.day = spark, path.rstrip("/"), schema, day

    def exists(self) -> bool:
        return bool(versions(self.spark, self.path))

    def parts(self) -> dict[str, tuple[str, str]]:
        """Folder and batch of each month in the newest version; as many as there are months."""
        found = versions(self.spark, self.path)
        rows = self.spark.read.schema(self.LIST).parquet(f"{self.path}/{VERSION_PREFIX}{found[-1]}").collect() if found else []
        return {r.month: (r.folder, r.batch) for r in rows}

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The newest version, or only some months of it."""
        folders = sorted(folder for m, (folder, _) in self.parts().items() if months is None or m in months)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, months: list[str] | None = None, batch: str | None = None) -> None:
        """A new version in which ``rows`` are all that ``months`` hold; without ``months``, all that the table holds."""
        kept = {} if months is None else {m: part for m, part in self.parts().items() if m not in months}
        version = (versions(self.spark, self.path, whole=False) or [0])[-1] + 1
        folder = f"{self.path}/parts/{version}-{uuid.uuid4().hex[:8]}"
        # Rows of a month come to few files; a month too large for one task is split.
        rows.select(*self.schema.names, month(self.day).alias("month")).hint("rebalance", "month").write.partitionBy("month").parquet(folder)
        fs, place = _fs(self.spark, folder)
        names = [f.getPath().getName() for f in fs.listStatus(place)]
        written = {n.removeprefix("month="): (f"{folder}/{n}", batch) for n in names if n.startswith("month=")}
        parts = [(m, f, b) for m, (f, b) in (kept | written).items()] or [("none", folder, batch)]
        self.spark.createDataFrame(parts, self.LIST).coalesce(1).write.parquet(f"{self.path}/{VERSION_PREFIX}{version}")

    def merge(self, changes: DataFrame, apply: Callable[[DataFrame], DataFrame], batch: str | None = None) -> None:
        """A new version in which the months of ``changes`` are what ``apply`` makes of their rows."""
        months = [r.month for r in changes.select(month(self.day).alias("month")).distinct().collect()]
        if months:
            self.replace(apply(self.read(months)), months, batch)
