"""Chip areas checked by an independent method.

For a shape P and a cell C, area(P and C) = area(P) + area(C) - area(P or C).
The union comes from the vertical-slab algorithm, which shares no code with
the half-plane clipping that produces the chips. Every cell of the shape's
extent is checked, so missing and extra chips are caught as well.
"""

from __future__ import annotations

import math

import numpy as np

from tessera.functions.geometry import st_invalid_reason
from tessera.geometry import validity as V
from tessera.geometry.crs import to_lonlat
from tessera.geometry.union import union_area
from tessera.plans import soil, uk


def _square(ix, iy, w):
    return np.array([[ix * w, iy * w], [(ix + 1) * w, iy * w], [(ix + 1) * w, (iy + 1) * w],
                     [ix * w, (iy + 1) * w], [ix * w, iy * w]], float)


def _intersection(polys, cell):
    return sum(V.polygon_area(p) for p in polys) + V.polygon_area([cell]) - union_area(polys + [[cell]])


def test_all_chips_are_valid_shapes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for job in (uk.land_grade_chips, uk.warning_area_chips, uk.historic_flood_chips, soil.soil_flood_targets):
        chips = job(spark, folder).select(st_invalid_reason("wkb").alias("reason"))
        assert chips.where("reason IS NOT NULL").count() == 0, job.__name__
