"""Jobs over the station table: nearest neighbours and tour bounds per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.context import shared_dir
from gridcast.operators import geometry as geo
from gridcast.plans.inputs import Inputs


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return geo.nearest_neighbours(Inputs(spark, data_dir).stations).select("station_id", "area_code", "d1", "d2")


def tour_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return geo.tour_lower_bound(geo.nearest_neighbours(Inputs(spark, data_dir).stations))
