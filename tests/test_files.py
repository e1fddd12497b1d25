"""File staging: archives, sidecar bundles and idempotent fetches."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from tessera.sources.files import bundle_sidecars, expand_archives, fetch_missing, file_inventory


def test_bundle_then_expand_round_trip(spark, tmp_dir):
    loose = os.path.join(tmp_dir, "loose")
    os.makedirs(loose)
    # made-up sidecar bytes for two stems; only "a" has a .shp member
    for name, data in [("a.shp", b"shp-a"), ("a.dbf", b"dbf-a"), ("a.prj", b"prj-a"), ("b.dbf", b"dbf-b")]:
        with open(os.path.join(loose, name), "wb") as f:
            f.write(data)
    out = os.path.join(tmp_dir, "zips")
    rows = bundle_sidecars(spark, loose, out).collect()
    assert [(r.stem, r.members) for r in rows] == [("a", 3)]
    with open(os.path.join(out, "bad.zip"), "wb") as f:
        f.write(b"not a zip")  # a corrupt archive, made up for the test
    members = {(os.path.basename(r.archive), r.member): r.content for r in expand_archives(spark, out).collect()}
    assert members[("a.shp.zip", "a.shp")] == b"shp-a" and members[("a.shp.zip", "a.dbf")] == b"dbf-a"
    assert ("bad.zip", None) in members


def test_fetch_is_idempotent_with_file_urls(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    os.makedirs(src)
    for n in ("x.zip", "y.zip"):
        with zipfile.ZipFile(os.path.join(src, n), "w") as z:
            z.writestr("m.txt", n)
    dest = os.path.join(tmp_dir, "dest")
    targets = spark.createDataFrame(
        [(f"file://{src}/x.zip", f"{dest}/x.zip"), (f"file://{src}/y.zip", f"{dest}/y.zip"),
         (f"file://{src}/missing.zip", f"{dest}/missing.zip")], "url string, path string")
    first = {os.path.basename(r.path): r.status for r in fetch_missing(spark, targets).collect()}
    assert first["x.zip"] == "fetched" and first["missing.zip"].startswith("failed")
    second = {os.path.basename(r.path): r.status for r in fetch_missing(spark, targets).collect()}
    assert second["x.zip"] == "stored" and second["y.zip"] == "stored"
    names = sorted(os.listdir(dest))
    assert names == ["x.zip", "y.zip"]
    inv = file_inventory(spark, dest, "*.zip").where(F.col("length") > 0).count()
    assert inv == 2


def test_feature_collection_split_by_byte_ranges(spark, tmp_dir):
    import json

    from tessera.sources.geojson import feature_spans, read_geojson, read_geojson_collections

    feats = []
    for i in range(30):
        poly = [[[i, 0], [i + 1, 0], [i + 1, 1], [i, 0]]]
        geom = {"type": "Polygon", "coordinates": poly} if i % 7 else {"type": "MultiPolygon", "coordinates": [poly]}
        # a property holding brackets and quotes inside a string, made up for the test
        feats.append({"type": "Feature", "properties": {"fid": i, "note": 'odd "{[" text' if i == 3 else None},
                      "geometry": None if i == 5 else geom})
    doc = {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "EPSG:27700"}},
           "bbox": [0, 0, 31, 1], "features": feats}
    text = json.dumps(doc, indent=1)
    with open(f"{tmp_dir}/layer.geojson", "w") as f:
        f.write(text)
    assert len(feature_spans(text.encode())) == 30
    a = sorted(map(tuple, read_geojson(spark, f"{tmp_dir}/layer.geojson").select("fid", "geom_0").collect()))
    b = sorted(map(tuple, read_geojson_collections(spark, tmp_dir).select("fid", "geom_0").collect()))
    assert a == b and len(b) == 30


def test_soil_archive_reader_holds_few_rows_at_a_time(tmp_dir, monkeypatch):
    import pandas as pd

    from tessera.sources import soil_archive

    rows = pd.DataFrame({"area": "NY001", "layer": "comonth", "payload": [f'{{"cokey": "{k}"}}' for k in range(5)]})
    path = soil_archive._write_area(tmp_dir, [], [], ["cokey"])(rows)["archive"][0]
    monkeypatch.setattr(soil_archive, "ROWS", 2)
    frames = list(soil_archive._reader("comonth", ["cokey"])([pd.DataFrame({"path": [path, path]})]))
    assert [len(f) for f in frames] == [2, 2, 1] * 2
    assert [k for f in frames for k in f["cokey"]] == list("01234") * 2
