"""Multi-layer soil survey archives: one zip per survey area.

An archive holds the spatial layer ``mupolygon`` as a polygon shapefile and
the attribute-only layers ``component`` and ``comonth`` as dBASE tables.
Attribute values are stored as JSON-quoted text (so trailing spaces survive
dBASE's space padding) and typed again from the caller's schema on read,
so numbers come back exactly.

Reading one layer opens each archive's central directory and reads only
that layer's members; the other layers' bytes are never decompressed.
Archives are spread over tasks (one archive per task at most).

Polygon rings are written in their own vertex order. On read, a ring that
lies inside the current part's shell is a hole of that part, any other
ring starts a new part, which restores Polygon and MultiPolygon shapes
exactly whatever the rings' orientation. An empty polygon is a record with
no parts.
"""

from __future__ import annotations

import base64
import io
import json
import os
import struct
import uuid
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..geometry import wkb as W
from ..geometry.validity import point_in_ring
from ..operators.partitioning import spread
from .shapefile import _dbf, _read_dbf

POLYGON, NULL_SHAPE = 5, 0
LAYERS = ("mupolygon", "component", "comonth")
#: Rows that a reader holds as a frame at a time.
ROWS = 10_000


def _polygon_record(g) -> bytes:
    if g is None or g.kind not in ("Polygon", "MultiPolygon"):
        return struct.pack("<i", NULL_SHAPE)
    if g.is_empty:
        return struct.pack("<i4d2i", POLYGON, 0.0, 0.0, 0.0, 0.0, 0, 0)
    rings = [r for poly in g.parts for r in poly if len(r)]
    pts = np.vstack(rings)
    starts = np.cumsum([0] + [len(r) for r in rings[:-1]]).astype("<i4")
    return (struct.pack("<i4d2i", POLYGON, pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max(),
                        len(rings), len(pts)) + starts.tobytes() + pts.astype("<f8").tobytes())


def _shp(records: list[bytes]) -> tuple[bytes, bytes]:
    body, index, offset = [], [], 50
    for i, r in enumerate(records, start=1):
        body.append(struct.pack(">2i", i, len(r) // 2) + r)
        index.append(struct.pack(">2i", offset, len(r) // 2))
        offset += 4 + len(r) // 2

    def header(words):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, POLYGON, *([0.0] * 8))
    shp, shx = b"".join(body), b"".join(index)
    return header(50 + len(shp) // 2) + shp, header(50 + len(shx) // 2) + shx


def _text_table(rows: list[dict], columns: list[str]) -> bytes:
    vals = [[None if r.get(c) is None else json.dumps(str(r[c])) for c in columns] for r in rows]
    widths = [max([1] + [len(v[i].encode("utf-8")) for v in vals if v[i] is not None]) for i in range(len(columns))]
    if max(widths, default=0) > 254:
        raise ValueError("a dBASE text field holds 254 bytes at most")
    fields = [(c, "C", w) for c, w in zip(columns, widths)]
    return _dbf(fields, vals)


def _write_area(out_dir: str, poly_cols, comp_cols, month_cols):
    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        area = pdf["area"].iloc[0]
        members = {}
        for layer, cols in (("mupolygon", poly_cols), ("component", comp_cols), ("comonth", month_cols)):
            rows = [json.loads(p) for p in pdf.loc[pdf["layer"] == layer, "payload"]]
            if layer == "mupolygon":
                geoms = [W.try_decode(base64.b64decode(r.pop("_wkb"))) if r.get("_wkb") else None for r in rows]
                shp, shx = _shp([_polygon_record(g) for g in geoms])
                members["mupolygon.shp"], members["mupolygon.shx"] = shp, shx
                members["mupolygon.prj"] = b"PROJCS or GEOGCS per row: see shape_srid"
            members[f"{layer}.dbf"] = _text_table(rows, cols)
        os.makedirs(out_dir, exist_ok=True)
        target = os.path.join(out_dir, f"{area}.zip")
        tmp = f"{target}.{uuid.uuid4().hex}.part"
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
            for name, data in members.items():
                z.writestr(name, data)
        os.replace(tmp, target)
        return pd.DataFrame({"area": [area], "archive": [target], "rows": [len(pdf)]})
    return write


def write_soil_archives(polygons: DataFrame, components: DataFrame, months: DataFrame, out_dir: str,
                        geom: str = "shape", area_col: str = "areasymbol") -> DataFrame:
    """One zip per survey area. A component goes with the first (smallest)
    area of its map unit's polygons and a month row with its component;
    rows with no such area go to an archive named ``unassigned``."""
    out_dir = out_dir.replace("file:", "")
    first_area = polygons.groupBy("mukey").agg(F.min(area_col).alias("area"))
    comp = components.join(first_area, "mukey", "left").withColumn("area", F.coalesce("area", F.lit("unassigned")))
    comp_area = comp.select("cokey", F.col("area").alias("_carea")).dropDuplicates(["cokey"])
    mon = (months.join(comp_area, "cokey", "left")
           .withColumn("area", F.coalesce("_carea", F.lit("unassigned"))).drop("_carea"))
    poly_cols = [c for c in polygons.columns if c != geom]
    comp_cols, month_cols = list(components.columns), list(months.columns)

    def payload(df, cols, extra=None):
        fields = [F.col(c).cast("string").alias(c) for c in cols]
        if extra is not None:
            fields.append(extra.alias("_wkb"))
        return F.to_json(F.struct(*fields))
    p = polygons.select(F.col(area_col).alias("area"), F.lit("mupolygon").alias("layer"),
                        payload(polygons, poly_cols, F.base64(F.col(geom))).alias("payload"))
    c = comp.select("area", F.lit("component").alias("layer"), payload(comp, comp_cols).alias("payload"))
    m = mon.select("area", F.lit("comonth").alias("layer"), payload(mon, month_cols).alias("payload"))
    rows = p.unionByName(c).unionByName(m)
    return rows.groupBy("area").applyInPandas(_write_area(out_dir, poly_cols, comp_cols, month_cols),
                                              "area string, archive string, rows long")


def _rings_to_wkb(rings: list[np.ndarray]) -> bytes:
    if not rings:
        return W.encode(W.Geometry("Polygon", []))
    polys = []
    for r in rings:
        if polys and len(polys[-1][0]) >= 4 and len(r):
            inside, _ = point_in_ring(r[:, 0], r[:, 1], polys[-1][0])
            if inside.any():
                polys[-1].append(r)
                continue
        polys.append([r])
    return W.polygons_to_wkb(polys)


def _read_polygons(b: bytes) -> list:
    out, pos = [], 100
    while pos + 8 <= len(b):
        _, words = struct.unpack(">2i", b[pos:pos + 8])
        rec = b[pos + 8: pos + 8 + 2 * words]
        pos += 8 + 2 * words
        if struct.unpack("<i", rec[:4])[0] == NULL_SHAPE:
            out.append(None)
            continue
        nparts, npts = struct.unpack("<2i", rec[36:44])
        starts = list(np.frombuffer(rec[44:44 + 4 * nparts], "<i4")) + [npts]
        pts = np.frombuffer(rec[44 + 4 * nparts: 44 + 4 * nparts + 16 * npts], "<f8").reshape(npts, 2)
        out.append(_rings_to_wkb([pts[starts[k]:starts[k + 1]].copy() for k in range(nparts)]))
    return out


def _reader(layer: str, names: list[str]):
    def run(batches):
        for path in (path for pdf in batches for path in pdf["path"]):
            local = path.replace("file:", "")
            with zipfile.ZipFile(local) as z:
                if f"{layer}.dbf" not in z.namelist():
                    continue
                cols, rows = _read_dbf(z.read(f"{layer}.dbf"))
                geoms = _read_polygons(z.read(f"{layer}.shp")) if layer == "mupolygon" else None
            keep = [i for i, r in enumerate(rows) if r is not None]
            for at in range(0, len(keep), ROWS):
                some = keep[at:at + ROWS]
                f = pd.DataFrame([[None if v is None else json.loads(str(v)) for v in rows[i]] for i in some],
                                 columns=cols, dtype=object)
                f = f.reindex(columns=[n[:10] for n in names])
                f.columns = names
                f.insert(0, "archive", os.path.basename(local))
                f["geom_wkb"] = [geoms[i] for i in some] if geoms is not None else None
                yield f
    return run


def read_soil_archive(spark: SparkSession, path: str, layer: str, schema: T.StructType,
                      geom_out: str = "Shape") -> DataFrame:
    """Every row of ``layer`` over all archives under ``path``: ``archive``,
    ``layer``, ``row_key`` (first column as text), the columns of
    ``schema`` typed again, and for ``mupolygon`` the WKB ``geom_out``."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    names = [f.name for f in schema.fields]
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path")
    text_schema = "archive string, " + ", ".join(f"`{n}` string" for n in names) + ", geom_wkb binary"
    raw = spread(listing, "path").mapInPandas(_reader(layer, names), text_schema)
    typed = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    out = raw.select("archive", F.lit(layer).alias("layer"), F.col(f"`{names[0]}`").alias("row_key"), *typed,
                     F.col("geom_wkb").alias(geom_out))
    return out if layer == "mupolygon" else out.drop(geom_out)
