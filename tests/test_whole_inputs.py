"""Inputs that are easy to lose in part: every row, ring, record and list must arrive."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
from tessera.sources import shapefile
from tessera.sources.files import fetch_missing


def test_stored_files_are_found_in_every_folder(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/from", exist_ok=True)
    with open(f"{tmp_dir}/from/a.bin", "wb") as f:
        f.write(b"abc")
    targets = spark.createDataFrame([(f"file://{tmp_dir}/from/a.bin", f"{tmp_dir}/to{i}/a.bin") for i in range(3)],
                                    "url string, path string")
    assert {(r.status, r.bytes) for r in fetch_missing(spark, targets).collect()} == {("fetched", 3)}
    assert [r.status for r in fetch_missing(spark, targets).collect()] == ["stored"] * 3


def _name(text: str) -> bytes:
    return struct.pack(">I", len(text)) + text.encode() + b"\0" * (-len(text) % 4)


def test_text_that_does_not_fit_a_table_is_refused():
    with pytest.raises(ValueError, match="do not fit"):
        shapefile._dbf([("name", "C", 3)], [["four"]])
    with pytest.raises(ValueError, match="first 10 bytes"):
        shapefile._dbf([("component_a", "C", 3), ("component_b", "C", 3)], [])


def test_text_keeps_leading_blanks():
    assert shapefile._read_dbf(shapefile._dbf([("name", "C", 9), ("n", "N", 4)], [["  Elm St", 7], [None, None]])) == (
        ["name", "n"], [["  Elm St", 7], [None, None]])


def test_shapes_of_other_types_are_refused():
    with pytest.raises(ValueError, match="shape type 1 "):
        shapefile._read_shp(b"\0" * 100 + struct.pack(">2i", 1, 10) + struct.pack("<i2d", 1, 0.0, 0.0))
