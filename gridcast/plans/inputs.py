"""Shared, lazily built inputs of the jobs: raw tables and their cleaned forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.context import shared_dir
from gridcast.operators import forecasts as fc
from gridcast.operators import labels as lab
from gridcast.operators import rollup
from gridcast.operators.encoder import Encoder, fit_encoder
from gridcast.sources import tables as tb
from gridcast.sources.forecasts import forecast_rows, snapshot_forecasts
from gridcast.sources.labels import parse_labels
from gridcast.sources.observations import clean_observations


class Inputs:
    """The tables under one folder and the cleaned frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, name)

    @cached_property
    def stations(self) -> DataFrame:
        return self.table(tb.STATIONS)

    @cached_property
    def observation_lines(self) -> DataFrame:
        return self.table(tb.OBSERVATIONS)

    @cached_property
    def forecast_lines(self) -> DataFrame:
        return self.table(tb.FORECASTS)

    @cached_property
    def history(self) -> DataFrame:
        return clean_observations(self.observation_lines)

    @cached_property
    def labels(self) -> DataFrame:
        return parse_labels(self.table(tb.LOAD_HISTORY))

    @cached_property
    def snapshots(self) -> DataFrame:
        return snapshot_forecasts(self.forecast_lines, self.stations)

    def recent_snapshots(self, as_of: str) -> DataFrame:
        """The snapshots of all run hours that are some area's latest by ``as_of``; the lines of other runs are not cleaned."""
        shared_dir(self.spark)
        newest = fc.newest_filed_runs(self.forecast_lines, as_of).checkpoint()
        hours = [r.run_hour for r in newest.select("run_hour").distinct().collect()]
        found = snapshot_forecasts(self.forecast_lines.where(F.col("run_hour").isin(hours)), self.stations)
        # Where all lines of a run also lie in another area's newer file, the area's latest run is an earlier one.
        lost = newest.join(found.select("area_code", "run_hour").distinct(), ["area_code", "run_hour"], "left_anti")
        return found if lost.isEmpty() else self.snapshots

    @cached_property
    def station_snapshots(self) -> DataFrame:
        """The snapshots with all rows of a station in one place, for jobs that compare its runs."""
        return snapshot_forecasts(self.forecast_lines, self.stations, ("station_id",))

    def forecast_rows(self, *together: str) -> DataFrame:
        """Forecasts without the flags of their snapshots; see ``forecast_rows`` in ``sources.forecasts``."""
        return forecast_rows(self.forecast_lines, together or ("run_hour", "day"))

    @cached_property
    def area_series(self) -> DataFrame:
        """The area series, checkpointed once: it is small (one row per area and day) and
        feeds both the label join and the fitted bounds."""
        shared_dir(self.spark)
        return rollup.rollup_history(self.history, self.stations).checkpoint()

    def training(self, measure: str = "consumption") -> DataFrame:
        return lab.join_labels(self.area_series, self.labels, measure)

    def encoder(self, measure: str = "consumption") -> Encoder:
        return fit_encoder(self.training(measure), self.area_series, self.table(tb.CONDITION_TERMS))
