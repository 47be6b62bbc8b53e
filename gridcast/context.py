"""Session helpers: building a session, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a dimension may hold before it is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str = "local[*]", app: str = "gridcast", partitions: int = 8,
                  driver_memory: str = "16g") -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Only where the session names none, as on a single machine or in a test, is a private temporary folder made, once a session.
    """
    context, path = spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path or tempfile.mkdtemp(prefix="gridcast-"))
    return (path or context.getCheckpointDir().removeprefix("file:")).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/gridcast/{name}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SMALL: dict[tuple[int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it is proven small; otherwise leave it to a shuffle join.

    The row count is checked once per distinct plan (by semantic hash) and session.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _SMALL:
        _SMALL[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _SMALL[key] else df


def ts(value: str):
    """A timestamp-without-zone literal, matching the tables' wall-clock times."""
    return F.lit(value).cast("timestamp_ntz")
