"""Result tables: saving never disturbs rows that are being read or written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from tessera.sources.tables import save_table


def test_a_returned_frame_keeps_its_rows(spark):
    first = save_table(spark.range(5), "kept_rows")
    save_table(first.selectExpr("id + 10 AS other"), "kept_rows")
    assert first.count() == 5
    assert spark.read.table("kept_rows").columns == ["other"]


def test_two_jobs_can_write_one_table(spark):
    with ThreadPoolExecutor(4) as pool:
        frames = list(pool.map(lambda n: save_table(spark.range(n), "written_at_once"), range(1, 9)))
    assert [f.count() for f in frames] == list(range(1, 9))
    assert spark.read.table("written_at_once").count() in range(1, 9)
