"""Soil target roll-up against the pair-by-pair definition, and the holdout."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from tessera.plans import soil


def test_targets_equal_pairwise_definition(spark):
    comps = spark.createDataFrame([
        ("a", "1", "Alton", 2.0, 60, 3.0), ("b", "1", "Bath", None, 40, 0.0),
        ("c", "2", "Bath", 8.0, 90, 4.0), ("x", "4", None, 1.0, 10, 1.0),
    ], "cokey string, mukey string, compname string, slope_r double, comppct_r int, target double")
    chips = spark.createDataFrame([
        ("1", 10, b"\x02"), ("1", 11, b"\x01"), ("1", 11, b"\x03"), ("2", 11, b"\x05"), ("4", 12, b"\x00"),
    ], "mukey string, cell_id long, wkb binary")
    got = {r.cell_id: r for r in soil.targets_from_parts(comps, chips).collect()}
    pairs = pd.DataFrame(
        [(c.cell_id, k.compname, k.slope_r, k.target) for c in chips.collect() for k in comps.collect()
         if c.mukey == k.mukey], columns=["cell_id", "compname", "slope_r", "target"])
    for cell, grp in pairs.groupby("cell_id"):
        assert abs(got[cell].target - grp.target.mean()) < 1e-12
        sl = grp.slope_r.dropna()
        assert (got[cell].slope_r is None and sl.empty) or abs(got[cell].slope_r - sl.mean()) < 1e-12
        counts = grp.compname.dropna().value_counts()
        best = None if counts.empty else sorted(counts[counts == counts.max()].index)[0]
        assert got[cell].compname == best
    assert got[11].wkb == b"\x01"
    assert "comppct_r" not in soil.targets_from_parts(comps, chips).columns


def test_unknown_split_is_rejected(spark, small_dir):
    try:
        soil.split_keys(spark, small_dir, "no_such_split")
    except ValueError:
        pass
    else:
        raise AssertionError("an unknown split name must be rejected")


def test_polygons_are_cut_once_per_job(spark, small_dir):
    """Rows that several joins read are kept, so the finished plan cuts no shapes again."""
    for job in (soil.target_neighbour_mean(spark, small_dir), soil.soil_flood_targets(spark, small_dir, "all", table=None)):
        assert "ArrowEvalPython" not in job._jdf.queryExecution().toString()
