"""UK feature jobs on the worked overlay example and on real tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tessera.plans import uk

OX, OY = 400000, 300000


def test_grid_reference_control_points(spark):
    from tessera.functions.grids import bng_reference_xy
    df = spark.createDataFrame([(651409.903, 313177.270), (400000.0, 300000.0), (-1.0, 5.0)], "x double, y double")
    got = [r[0] for r in df.select(bng_reference_xy("x", "y", 3)).collect()]
    assert got == ["TG5113", "SK0000", None]


def test_distinct_cells_exact_and_sketch(spark, small_dir):
    exact = {r.layer: r.approx_cells for r in uk.approx_distinct_cells(spark, small_dir).collect()}
    chips = uk.land_grade_chips(spark, small_dir).select("index_id").distinct().count()
    assert exact["land_grades"] == chips
    sketch = {r.layer: r.approx_cells for r in uk.approx_distinct_cells(spark, small_dir, rsd=0.01).collect()}
    for layer, n in exact.items():
        assert abs(sketch[layer] - n) <= max(1, 0.05 * n)
