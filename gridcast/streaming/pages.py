"""Each station's daily weather, kept current as raw web pages arrive.

Every page is extracted once.  What it says about a day is kept only while no page fetched later says otherwise, so the
stored table is the same whatever the order and grouping of arrivals, and a page or batch that comes twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.context import shared_dir
from gridcast.sources import pages as pg
from gridcast.sources.indicators import MonthlyTable
from gridcast.sources.store import add_rows, all_rows

PAGE_SCHEMA = (T.StructType().add("page_id", "long").add("station_id", "long").add("kind", "string").add("url", "string")
               .add("issued_on", "date").add("fetched_at", "timestamp_ntz").add("content", "binary"))
# What the newest page says about a station's day: one row for measured values and one per issue day of forecasts.
DAY_SCHEMA = (T.StructType().add("station_id", "long").add("day", "date").add("source", "string").add("issued_on", "date")
              .add("fetched_at", "timestamp_ntz").add("page_id", "long").add("sound", "boolean")
              .add("condition", "string").add("t_min", "integer").add("t_max", "integer"))
REJECT_SCHEMA = T.StructType().add("page_id", "long").add("station_id", "long").add("reason", "string")
KINDS = ("history", "d7", "d15")


def page_days(pages: DataFrame) -> DataFrame:
    """What decoded ``pages`` say about days, in the columns of DAY_SCHEMA.

    A forecast page also speaks for the days that it should list and does not: it voids what an earlier fetch of it said.
    """
    about = pages.select("page_id", "fetched_at", "issued_on", "station_id", "kind")
    measured = (pg.history_days(pages.where(F.col("kind") == "history")).where("day IS NOT NULL").drop("station_id", "fetched_at")
                .withColumn("source", F.lit("history")))
    listed = pg.complete_days(pg.forecast_days(pages)).drop("station_id", "issued_on", "lead").withColumn("source", F.lit("forecast"))
    sound = measured.unionByName(listed).withColumn("sound", F.lit(True)).join(about.drop("kind"), "page_id")
    leads = F.when(F.col("kind") == "d7", F.sequence(F.lit(1), F.lit(6))).otherwise(F.sequence(F.lit(7), F.lit(14)))
    blank = (about.where("kind != 'history'").withColumn("lead", F.explode(leads))
             .select("*", F.date_add("issued_on", F.col("lead")).alias("day"), F.lit("forecast").alias("source"), F.lit(False).alias("sound")))
    return sound.unionByName(blank.drop("kind", "lead"), allowMissingColumns=True).select(DAY_SCHEMA.names)


def newest(days: DataFrame) -> DataFrame:
    """For each day, source and issue day of a forecast, what the page fetched last says."""
    issue = F.when(F.col("source") == "forecast", F.col("issued_on"))
    value = F.struct(*DAY_SCHEMA.names[3:])
    return (days.groupBy("station_id", "day", "source", issue.alias("issue"))
            .agg(F.max_by(value, F.struct("fetched_at", "page_id", "sound")).alias("v")).select("station_id", "day", "source", "v.*"))


def current_weather(days: DataFrame) -> DataFrame:
    """One row per station and day: measured values once known, until then the newest forecast."""
    best = F.max_by(F.struct("source", "issued_on", "condition", "t_min", "t_max"), F.struct(F.col("source") == "history", "issued_on"))
    return days.where("sound").groupBy("station_id", "day").agg(best.alias("v")).select("station_id", "day", "v.*")


def rejected_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages without any day, once each, with the reason."""
    return all_rows(spark, root, "pages_without_data", REJECT_SCHEMA).distinct()


def refresh_from_pages(spark: SparkSession, pages_path: str, root: str, checkpoint_dir: str) -> DataFrame:
    """Reads the pages below ``pages_path`` that have arrived since the last run and returns every station's current weather.

    A batch rewrites only the months that its pages speak of.  Progress lies in ``checkpoint_dir``; a run after a stop goes on from there.
    """
    shared_dir(spark)
    table = MonthlyTable(spark, f"{root}/page_days", DAY_SCHEMA, "day")

    def take(batch: DataFrame, _: int) -> None:
        pages = pg.decoded(batch.where(F.col("kind").isin(*KINDS))).drop("content").persist()
        days = page_days(pages).checkpoint()
        empty = pages.join(days.where("sound").select("page_id").distinct(), "page_id", "left_anti")
        reason = F.when(pg.is_data_page(F.col("html")), "no complete day").otherwise("no weather data")
        add_rows(empty.select("page_id", "station_id", reason.alias("reason")), root, "pages_without_data")
        found = newest(days)
        table.merge(found, lambda held: newest(held.unionByName(found)))
        pages.unpersist()

    stream = spark.readStream.schema(PAGE_SCHEMA).parquet(pages_path)
    (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()).awaitTermination()
    return current_weather(table.read())
