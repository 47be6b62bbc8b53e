"""Daily weather history delivered as CSV files: five fields a record, no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.dates import parse_day
from gridcast.sources.exports import FORMAT
from gridcast.sources.observations import FORMS
from gridcast.sources.store import next_path

FIELDS = ("station", "day_text", "condition", "low", "high")
# All fields are text, so that a value of the wrong kind can be shown with its record; a record of other than five fields is in ``damaged``.
SCHEMA = ", ".join(f"{f} string" for f in (*FIELDS, "damaged"))
WHOLE = r"^[+-]?\d+$"


def scan_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files below ``path``: ``FIELDS``, ``damaged`` and ``source_file``.

    Where files lie in folders ``source_file=NAME``, as partitioned writes leave them, that name counts, else the file's own path.  Quoted text
    may hold line breaks, so one task reads a whole file.
    """
    reader = spark.read.options(**FORMAT | {"header": False}, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord="damaged")
    found = reader.schema(SCHEMA).csv(path)
    if "source_file" in found.columns:  # read again as text: a name such as 007 is no number
        return reader.schema(f"{SCHEMA}, source_file string").csv(path)
    return found.select("*", F.col("_metadata.file_path").alias("source_file"))


def judged(records: DataFrame) -> DataFrame:
    """``records`` typed, with the ``reason`` and ``text`` of those that are not sound.  Empty text becomes null."""
    day = parse_day(F.col("day_text"), FORMS)
    whole = {c: F.when(F.col(c).rlike(WHOLE), F.expr(f"try_cast({c} AS int)")) for c in ("low", "high")}
    reason = (F.when(F.col("damaged").isNotNull(), "not five fields").when(day.isNull(), "unparsable day")
              .when(_wrong("low", whole) | _wrong("high", whole), "temperature is no whole number"))
    text = F.coalesce("damaged", F.to_csv(F.struct(*FIELDS), {k: str(v) for k, v in FORMAT.items()}))
    return records.select("source_file", F.nullif("station", F.lit("")).alias("station"), day.alias("day"),
                          F.nullif("condition", F.lit("")).alias("condition"), whole["low"].alias("t_min"), whole["high"].alias("t_max"),
                          reason.alias("reason"), F.when(reason.isNotNull(), text).alias("text"))


def _wrong(name: str, whole: dict[str, F.Column]) -> F.Column:
    return (F.coalesce(F.col(name), F.lit("")) != "") & whole[name].isNull()


def import_history_files(spark: SparkSession, path: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The sound records of the files below ``path``, and the rejected ones with file name, text and reason.

    Both are stored below ``root`` as the two parts of one version, so the files are read once.
    """
    stored = next_path(spark, root, "imported_history")
    records = judged(scan_history_files(spark, path)).withColumn("rejected", F.col("reason").isNotNull())
    records.write.partitionBy("rejected").parquet(stored)
    found = spark.read.schema(records.schema).parquet(stored)
    sound = found.where("NOT rejected").select("source_file", "station", "day", "condition", "t_min", "t_max")
    return sound, found.where("rejected").select("source_file", "text", "reason")
