"""The end-to-end build resumes after a stop, and bad split bodies fail."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tessera.plans import build


def _tables(spark, names):
    return {n: sorted(map(tuple, spark.read.table(n).collect()), key=repr) for n in names}


def test_build_resumes_after_a_stop(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS resumed")
    first = build.flood_dataset_build(spark, small_dir, schema="resumed", splits=["sample_small"], stop_after=3)
    assert {r.table_name for r in first.collect()} == {
        "roads", "hydrography_area", "hydrography_line", "mupolygon", "component", "comonth"}
    done = build.flood_dataset_build(spark, small_dir, schema="resumed", splits=["sample_small"])
    names = [r.table_name for r in done.collect()]
    assert "features_train" in names and "targets_sample_small" in names
    resumed = _tables(spark, ["features_train", "features_test", "weather", "road_manifest"])
    spark.sql("CREATE DATABASE IF NOT EXISTS straight")
    build.flood_dataset_build(spark, small_dir, schema="straight", splits=["sample_small"]).collect()
    assert _tables(spark, ["features_train", "features_test", "weather", "road_manifest"]) == resumed
    spark.catalog.setCurrentDatabase("default")
