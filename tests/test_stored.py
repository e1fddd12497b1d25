"""Layers from stored files: sidecar files, encodings, projections and whole jobs."""

import io
import struct
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import stored as jobs
from tessera.sources import stored
from tessera.sources.shapefile import NAD83_PRJ, shapefile_bytes

ALBERS = ('PROJCS["NAD_1983_Albers",GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137,298.257]]],'
          'PROJECTION["Albers"],PARAMETER["False_Easting",0.0],PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-96.0],'
          'PARAMETER["Standard_Parallel_1",29.5],PARAMETER["Standard_Parallel_2",45.5],PARAMETER["Latitude_Of_Origin",{}],UNIT["Meter",1.0]]')


def test_coordinate_systems_and_encodings():
    assert stored.srid_of_prj(NAD83_PRJ) == 4269
    assert stored.srid_of_prj(ALBERS.format("23.0")) == 5070
    assert stored.srid_of_prj('GEOGCS["WGS 84",DATUM["WGS_1984"],AUTHORITY["EPSG","4326"]]') == 4326
    assert stored.srid_of_prj('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]]]') == 4326
    with pytest.raises(ValueError):
        stored.srid_of_prj(ALBERS.format("40.0"))
    assert [stored.codec_of_cpg(x) for x in ("UTF-8", "65001", "1252", "ANSI 1252", None, "ISO-8859-1", "88591\n")] == [
        "utf-8", "utf-8", "cp1252", "cp1252", "latin-1", "iso8859-1", "iso8859-1"]


def files_of(stem, geoms, columns, rows, prj=NAD83_PRJ, cpg="UTF-8"):
    out = {f"{stem}.{k}": v for k, v in shapefile_bytes(geoms, columns, rows).items()}
    return out | {f"{stem}.prj": prj.encode(), f"{stem}.CPG": cpg.encode()}


def frame(spark, files):
    return spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "path string, content binary")


def test_archives_need_all_layers(spark):
    def archive(*members):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for m in members:
                z.writestr(m, b"x")
        return out.getvalue()

    good = frame(spark, {"/s/a.zip": archive("x/One.dbf", "one.prj", "two.dbf", "three.dbf")})
    assert sorted(r.path for r in stored.unpacked(good, ["one", "two"]).collect()) == ["/s/a.zip/one.prj", "/s/a.zip/two.dbf", "/s/a.zip/x/One.dbf"]
    with pytest.raises(Exception, match="has no four"):
        stored.unpacked(good, ["one", "four"]).collect()


def test_hydrography(spark, small_dir):
    got = jobs.hydrography_from_shapefiles(spark, small_dir)
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{small_dir}/raw_files.parquet").where("path LIKE '%hydrography%'").collect()}
    records = sum(struct.unpack("<I", b[4:8])[0] for p, b in files.items() if p.endswith(".dbf"))
    assert got.count() == records == got.select("layer", "permanent_id").distinct().count() > 20
    points = 0
    for path, b in files.items():  # vertices counted by walking the records
        at = 100
        while path.endswith(".shp") and at < len(b):
            words = struct.unpack(">i", b[at + 4:at + 8])[0]
            points += struct.unpack("<i", b[at + 48:at + 52])[0] if struct.unpack("<i", b[at + 8:at + 12])[0] else 0
            at += 8 + 2 * words
    assert got.agg(F.sum("points")).first()[0] == points
    rows = got.collect()
    assert {r.srid for r in rows} == {4269} and all(r.fdate and r.ftype and r["size"] is not None for r in rows)
    assert {r.geom_type for r in rows if r.layer == "area"} <= {"Polygon", "MultiPolygon", None}
    assert spark.table("stored_water_line").count() == sum(r.layer == "line" for r in rows)
