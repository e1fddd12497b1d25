"""Relational jobs against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tessera.plans import listing, soil

CASES = [
    ("component_flood_label", soil.component_flood_label, soil.COMPONENT_FLOOD_LABEL_SQL),
    ("flood_class_values", soil.flood_class_values, soil.FLOOD_CLASS_VALUES_SQL),
    ("parse_split_lists", soil.parse_split_lists, soil.PARSE_SPLIT_LISTS_SQL),
    ("labelled_split_components", soil.labelled_split_components, soil.LABELLED_SPLIT_COMPONENTS_SQL),
    ("duplicate_feature_report", soil.duplicate_feature_report, soil.DUPLICATE_FEATURE_REPORT_SQL),
    ("listing_table_bounds", listing.listing_table_bounds, listing.LISTING_TABLE_BOUNDS_SQL),
]
TABLES = ["component_months", "split_lists", "soil_components", "warning_areas", "road_segments", "listing_pages"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, name, job, sql):
    folder = os.path.join(data_root, scale)
    got = _rows(tuple(r) for r in job(spark, folder).collect())
    want = _rows(_duck(folder, sql))
    assert got == want


def test_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    for name, job, sql in CASES:
        got = _rows(tuple(r) for r in job(spark, folder).collect())
        assert got == _rows(_duck(folder, sql)), name
