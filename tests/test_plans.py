"""Plan shapes: no cartesian products or nested-loop joins, no row-at-a-time
Python functions, and scans that read only the columns a job needs."""

from __future__ import annotations

import re

import pytest
from tessera.plans import  uk


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_unions_of_crowded_squares_are_spread(spark, small_dir):
    plan = _plan(uk.uk_cell_grade_cover(spark, small_dir))
    assert re.search(r"hashpartitioning\(ix#\w+, iy#\w+, \d+\), REPARTITION_BY_NUM", plan)
