"""Station geometry: exact nearest neighbours within an area and a tour lower bound.

Coordinates are treated as a plane.  Instead of pairing every two stations of an
area, stations are placed in square grid cells sized from the area's extent and
station count, and each station looks only at the cells around it.  A neighbour
found within distance r * cell of a station is provably nearer than anything outside
the searched block of cells, so the search widens (r doubling) only for stations not
yet settled, until the block covers the whole area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dist(x1, y1, x2, y2):
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))


def _cells(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    pts = stations.select("station_id", "area_code", F.col("lon").alias("x"), F.col("lat").alias("y"))
    ext = pts.groupBy("area_code").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.count("*").alias("n"))
    width = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    # About four stations per cell on evenly spread stations.
    cell = F.sqrt(F.greatest((F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0")), F.lit(0.0))
                  * 4.0 / F.col("n"))
    ext = ext.select("area_code", "x0", "y0", width.alias("width"),
                     # Never below the width over the root of the count, or stations near one line would have countless cells.
                     F.when(width > 0, F.greatest(cell, width / F.sqrt(F.col("n")))).otherwise(F.lit(1.0))
                     .alias("cell"))
    placed = pts.join(ext, "area_code").select(
        "station_id", "area_code", "x", "y", "cell", "width",
        F.floor((F.col("x") - F.col("x0")) / F.col("cell")).alias("cx"),
        F.floor((F.col("y") - F.col("y0")) / F.col("cell")).alias("cy"),
    )
    return placed, ext


def nearest_neighbours(stations: DataFrame) -> DataFrame:
    """Per station: the smallest and second smallest distance to another station of its area."""
    placed, _ = _cells(stations)
    placed = placed.checkpoint()
    others = placed.select("area_code", F.col("station_id").alias("other"), F.col("x").alias("ox"),
                           F.col("y").alias("oy"), F.col("cx").alias("ocx"), F.col("cy").alias("ocy"))
    pending = placed
    settled = []
    r = 1
    while True:
        block = pending.select(
            "station_id", "area_code", "x", "y", "cell", "width", "cx", "cy",
            F.explode(F.sequence(F.lit(-r), F.lit(r))).alias("dx"))
        block = block.select("*", F.explode(F.sequence(F.lit(-r), F.lit(r))).alias("dy")).select(
            "station_id", "area_code", "x", "y", "cell", "width",
            (F.col("cx") + F.col("dx")).alias("ocx"), (F.col("cy") + F.col("dy")).alias("ocy"))
        cand = block.join(others, ["area_code", "ocx", "ocy"]).where(F.col("other") != F.col("station_id"))
        d = dist(F.col("x"), F.col("y"), F.col("ox"), F.col("oy"))
        near = cand.select("station_id", "area_code", "cell", "width", d.alias("d")).groupBy(
            "station_id", "area_code", "cell", "width").agg(
            F.min("d").alias("d1"))
        # The second smallest: the smallest above d1, or d1 itself when it occurs twice.
        second = cand.select("station_id", d.alias("d")).join(near.select("station_id", "d1"), "station_id") \
            .groupBy("station_id").agg(
                F.count(F.when(F.col("d") == F.col("d1"), 1)).alias("ties"),
                F.min(F.when(F.col("d") > F.col("d1"), F.col("d"))).alias("above"))
        found = pending.select("station_id", "area_code", "cell", "width") \
            .join(near.select("station_id", "d1"), "station_id", "left") \
            .join(second, "station_id", "left") \
            .select("station_id", "area_code", "cell", "width", "d1",
                    F.when(F.col("ties") >= 2, F.col("d1")).otherwise(F.col("above")).alias("d2"))
        full = F.lit(r) * F.col("cell") >= F.col("width") + F.col("cell")
        done = full | (F.col("d2").isNotNull() & (F.col("d2") <= F.lit(r) * F.col("cell")))
        found = found.withColumn("done", done).checkpoint()
        settled.append(found.where("done").select("station_id", "area_code", "d1", "d2"))
        left = found.where(~F.col("done")).select("station_id")
        if left.isEmpty():
            break
        pending = placed.join(left, "station_id")
        r *= 2
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def tour_lower_bound(neighbours: DataFrame) -> DataFrame:
    """Half the sum of each station's two nearest distances; null below three stations."""
    return neighbours.groupBy("area_code").agg(
        F.count("*").cast("int").alias("n_stations"),
        F.sum(F.col("d1") + F.col("d2")).alias("s"),
    ).select("area_code", "n_stations", F.when(F.col("n_stations") >= 3, F.col("s") / 2).alias("bound"))
