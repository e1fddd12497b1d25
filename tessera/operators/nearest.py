"""Nearest-neighbour join of points on the globe.

Points are placed in space and sorted into cubes. A point is compared with the
sites in its own cube and the 26 around it, which hold everything closer than
one side of a cube. If the nearest of them is closer than that, nothing outside
can beat it; only points without such proof are searched again, in cubes of
twice the size. As cubes know no edge of the map, longitude 180 and the poles
are places like any other. All of it is equi-joins and column functions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

EARTH_RADIUS_KM = 6371.0088
#: Sites that are this much farther away than the nearest one count as equally near.
SAME_KM = 0.001


def in_space(lon: Column, lat: Column) -> Column:
    """Struct ``x, y, z`` in km from the centre of the Earth."""
    out = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return F.struct((out * F.cos(F.radians(lon))).alias("x"), (out * F.sin(F.radians(lon))).alias("y"),
                    (F.sin(F.radians(lat)) * EARTH_RADIUS_KM).alias("z"))


def _cube(at: Column, side: float) -> list[Column]:
    return [F.floor(at[axis] / side).cast("long") for axis in "xyz"]


def nearest_mean(points: DataFrame, sites: DataFrame, keys: Sequence[str], on: Sequence[str], most_km: float, first_km: float = 12.5) -> DataFrame:
    """Mean value of the sites nearest to each point: ``keys``, ``mean`` and ``km``.

    ``points`` has ``keys``, ``lon`` and ``lat``; ``sites`` has ``lon``, ``lat`` and ``value``.
    Both have the columns ``on``, in which a point and its sites agree. Points
    with no site within ``most_km`` (great-circle distance) are left out."""
    axes = ["_x", "_y", "_z"]
    sites = cut_lineage(sites.groupBy(*on, "lon", "lat").agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
                        .where("_n > 0").withColumn("_site", in_space(F.col("lon"), F.col("lat"))).drop("lon", "lat"))
    left = cut_lineage(points.select(*dict.fromkeys([*keys, *on]), in_space(F.col("lon"), F.col("lat")).alias("_at")))
    around = F.explode(F.array(*(F.struct(*(F.lit(d).alias(a) for a, d in zip(axes, step))) for step in itertools.product((-1, 0, 1), repeat=3))))
    found, side = None, min(first_km, most_km + SAME_KM)
    while True:
        dealt = sites.select("*", *(c.alias(a) for a, c in zip(axes, _cube(F.col("_site"), side))))
        asked = left.withColumn("_step", around)
        asked = asked.select("*", *((c + F.col("_step")[a]).alias(a) for a, c in zip(axes, _cube(F.col("_at"), side)))).drop("_step")
        gap = sum((F.pow(F.col("_at")[a] - F.col("_site")[a], 2) for a in "xyz"), F.lit(0.0))
        near = asked.join(dealt, [*on, *axes]).withColumn("_km", F.asin(F.sqrt(gap) / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM))
        near = near.withColumn("_least", F.min("_km").over(Window.partitionBy(*keys))).where(F.col("_km") <= F.col("_least") + SAME_KM)
        reach = most_km if side >= most_km else side - SAME_KM
        near = cut_lineage(near.where(F.col("_least") <= reach).groupBy(*keys)
                           .agg((F.sum("_sum") / F.sum("_n")).alias("mean"), F.min("_least").alias("km")))
        found = near if found is None else found.unionByName(near)
        left = cut_lineage(left.join(near, list(keys), "left_anti"))
        if side >= most_km or left.isEmpty():
            return found
        side = min(2 * side, most_km + SAME_KM)
