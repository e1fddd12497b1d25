"""Zipped shapefiles: write one archive per group, read a folder of them.

An archive holds ``<stem>.shp`` (geometry records), ``<stem>.shx`` (record
offsets), ``<stem>.dbf`` (attributes) and ``<stem>.prj`` (coordinate
system), as laid out in the ESRI Shapefile Technical Description (1998)
and the dBASE III file format. Lines (shape type 3) and polygons (type 5)
are supported, their Z and M forms read without heights and measures; null shapes are written and read as null geometry. Deleted
dBASE records are skipped on read.

Zipped archives are read one task per archive (``binaryFile`` +
``mapInPandas``): compressed members cannot be seeked. Loose shapefiles are
read through a data source whose partitions are record ranges taken from
the ``.shx`` index, so one large file spreads over many tasks. Either way
the result does not depend on partitioning.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..geometry import wkb as W
from ..geometry.validity import point_in_ring

# WKT of EPSG:4269 (NAD83 geographic) as written in .prj files
NAD83_PRJ = ('GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",'
             'SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],'
             'UNIT["Degree",0.0174532925199433]]')
LINE, POLYGON, NULL_SHAPE = 3, 5, 0


def _record(g: W.Geometry | None) -> bytes:
    if g is None or g.is_empty:
        return struct.pack("<i", NULL_SHAPE)
    if g.kind in ("LineString", "MultiLineString"):
        parts, kind = list(g.parts), LINE
    elif g.kind in ("Polygon", "MultiPolygon"):
        parts, kind = [r for poly in g.parts for r in poly], POLYGON
    else:
        raise ValueError(f"unsupported shape {g.kind}")
    pts = np.vstack(parts)
    starts = np.cumsum([0] + [len(p) for p in parts[:-1]]).astype("<i4")
    head = struct.pack("<i4d2i", kind, pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max(),
                       len(parts), len(pts))
    return head + starts.tobytes() + pts.astype("<f8").tobytes()


def _dbf(columns: list[tuple[str, str, int]], rows: list[list]) -> bytes:
    short = [name.encode()[:10] for name, _, _ in columns]
    if len(set(short)) < len(short):
        raise ValueError("column names must differ in their first 10 bytes, all that dBASE keeps")
    rec_len = 1 + sum(w for _, _, w in columns)
    head_len = 32 + 32 * len(columns) + 1
    out = [struct.pack("<B3BIHH20x", 3, 95, 7, 26, len(rows), head_len, rec_len)]
    for name, (_, typ, width) in zip(short, columns):
        out.append(struct.pack("<11sc4xBB14x", name, typ.encode(), width, 0))
    out.append(b"\r")
    for r in rows:
        buf = [b" "]
        for (name, typ, width), v in zip(columns, r):
            text = "" if v is None else str(v)
            cell = text.encode("utf-8")
            if len(cell) > width:
                raise ValueError(f"{name}: {len(cell)} bytes do not fit its {width}")
            buf.append(cell.rjust(width) if typ == "N" else cell.ljust(width))
        out.append(b"".join(buf))
    out.append(b"\x1a")
    return b"".join(out)


def shapefile_bytes(geoms: list, columns: list[tuple[str, str, int]], rows: list[list]) -> dict[str, bytes]:
    """The .shp, .shx and .dbf bytes for decoded geometries and attributes."""
    recs = [_record(g) for g in geoms]
    kinds = {struct.unpack("<i", r[:4])[0] for r in recs} - {NULL_SHAPE}
    kind = kinds.pop() if kinds else NULL_SHAPE
    body, index, offset = [], [], 50
    for i, r in enumerate(recs, start=1):
        body.append(struct.pack(">2i", i, len(r) // 2) + r)
        index.append(struct.pack(">2i", offset, len(r) // 2))
        offset += 4 + len(r) // 2
    allpts = [p for g in geoms if g is not None and not g.is_empty for p in
              ([r for poly in g.parts for r in poly] if g.kind.endswith("Polygon") else g.parts)]
    bbox = (0.0, 0.0, 0.0, 0.0)
    if allpts:
        a = np.vstack(allpts)
        bbox = (a[:, 0].min(), a[:, 1].min(), a[:, 0].max(), a[:, 1].max())

    def header(length_words):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words) + struct.pack("<2i4d4d", 1000, kind, *bbox, 0, 0, 0, 0)
    shp = b"".join(body)
    shx = b"".join(index)
    return {"shp": header(50 + len(shp) // 2) + shp, "shx": header(50 + len(shx) // 2) + shx,
            "dbf": _dbf(columns, rows)}


def write_zipped_shapefiles(df: DataFrame, out_dir: str, group: str, geom: str,
                            columns: list[tuple[str, str, int]], prj: str = NAD83_PRJ) -> DataFrame:
    """One zip per value of ``group`` (named by that value) holding a
    shapefile of its rows; ``columns`` are (name, dBASE type C or N, width).
    Returns ``group, archive, records``."""
    names = [c for c, _, _ in columns]

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        key = str(pdf[group].iloc[0])
        stem = key[:-4] if key.endswith(".zip") else key
        geoms = [W.try_decode(b) for b in pdf[geom]]
        files = shapefile_bytes(geoms, columns, pdf[names].astype(object).where(pdf[names].notna(), None).values.tolist())
        os.makedirs(out_dir, exist_ok=True)
        target = os.path.join(out_dir, f"{stem}.zip")
        tmp = f"{target}.{uuid.uuid4().hex}.part"
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
            for ext in ("shp", "shx", "dbf"):
                z.writestr(f"{stem}.{ext}", files[ext])
            z.writestr(f"{stem}.prj", prj)
        os.replace(tmp, target)
        return pd.DataFrame({group: [key], "archive": [target], "records": [len(pdf)]})
    return df.groupBy(group).applyInPandas(write, f"{group} string, archive string, records long")


def _field_text(raw: bytes, typ: str) -> str:
    """A field's text; character fields are padded at the end only."""
    text = raw.decode("utf-8", "replace")
    return text.rstrip(" \x00") if typ == "C" else text.strip(" \x00")


def polygons_of_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Rings grouped as polygons: a ring inside an outer ring is its hole, one
    inside a hole is an outer ring again. The order of the rings is free."""
    def area(r):
        return abs(np.dot(r[:-1, 0], r[1:, 1]) - np.dot(r[1:, 0], r[:-1, 1]))

    def within(r, outer):
        return ((r.min(0) >= outer.min(0)).all() and (r.max(0) <= outer.max(0)).all()
                and point_in_ring(r[:, 0], r[:, 1], outer)[0].any())
    placed, holes = [], {}  # large rings first; a hole has its outer ring's number
    for i in sorted(range(len(rings)), key=lambda k: -area(rings[k])):
        around = next((j for j in reversed(placed) if within(rings[i], rings[j])), None)
        if around is not None and around not in holes:
            holes[i] = around
        placed.append(i)
    return [[rings[i], *(rings[h] for h in sorted(holes) if holes[h] == i)] for i in range(len(rings)) if i not in holes]


def _read_dbf(b: bytes) -> tuple[list[str], list[list]]:
    n, head_len, rec_len = struct.unpack("<IHH", b[4:12])
    fields, pos = [], 32
    while b[pos] != 0x0D:
        name = b[pos:pos + 11].split(b"\x00")[0].decode()
        typ = chr(b[pos + 11])
        width = b[pos + 16]
        fields.append((name, typ, width))
        pos += 32
    rows = []
    for i in range(n):
        rec = b[head_len + i * rec_len: head_len + (i + 1) * rec_len]
        if rec[:1] == b"*":
            rows.append(None)
            continue
        vals, p = [], 1
        for name, typ, width in fields:
            text = _field_text(rec[p:p + width], typ)
            p += width
            if typ == "N":
                vals.append(int(text) if text and text.lstrip("-").isdigit() else (float(text) if text else None))
            else:
                vals.append(text if text else None)
        rows.append(vals)
    return [f[0] for f in fields], rows


def _read_shp(b: bytes) -> list:
    out, pos = [], 100
    while pos + 8 <= len(b):
        _, words = struct.unpack(">2i", b[pos:pos + 8])
        rec = b[pos + 8: pos + 8 + 2 * words]
        pos += 8 + 2 * words
        kind = struct.unpack("<i", rec[:4])[0]
        if kind == NULL_SHAPE:
            out.append(None)
            continue
        if kind % 10 not in (LINE, POLYGON):
            raise ValueError(f"shape type {kind} is neither a line nor a polygon")
        nparts, npts = struct.unpack("<2i", rec[36:44])
        starts = list(np.frombuffer(rec[44:44 + 4 * nparts], "<i4")) + [npts]
        pts = np.frombuffer(rec[44 + 4 * nparts: 44 + 4 * nparts + 16 * npts], "<f8").reshape(npts, 2)
        parts = [pts[starts[k]:starts[k + 1]].copy() for k in range(nparts)]
        if kind % 10 == LINE:  # 13 and 23 carry heights and measures after the points
            g = W.Geometry("LineString" if nparts == 1 else "MultiLineString", parts)
        else:
            polys = polygons_of_rings([p for p in parts if len(p)])
            g = W.Geometry("MultiPolygon" if len(polys) > 1 else "Polygon", polys)
        out.append(W.encode(g))
    return out


def shapes_of(records: bytes) -> list:
    """WKB of shape records that follow each other, as in a ``.shp`` file after its header; None for null shapes."""
    return _read_shp(bytes(100) + records)


def _read_archives(batches):
    for pdf in batches:
        frames = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                names = z.namelist()
                shp = next(n for n in names if n.lower().endswith(".shp"))
                dbf = next(n for n in names if n.lower().endswith(".dbf"))
                geoms = _read_shp(z.read(shp))
                cols, rows = _read_dbf(z.read(dbf))
            keep = [(g, r) for g, r in zip(geoms, rows) if r is not None]
            f = pd.DataFrame([r for _, r in keep], columns=cols)
            f.insert(0, "source_file", os.path.basename(path))
            f["geom"] = [g for g, _ in keep]
            frames.append(f)
        yield pd.concat(frames) if frames else pd.DataFrame()


def read_zipped_shapefiles(spark: SparkSession, path: str, schema: str, glob: str = "*.zip") -> DataFrame:
    """Rows of every zipped shapefile under ``path``: ``source_file``
    (archive name), the attributes in ``schema`` order and ``geom`` WKB."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "path") \
        .mapInPandas(_read_archives, f"source_file string, {schema}, geom binary")




# ----------------------------------------------------------- loose shapefiles

class _RecordRange(InputPartition):
    def __init__(self, shp: str, start: int, stop: int):
        super().__init__((shp, start, stop))
        self.shp, self.start, self.stop = shp, start, stop


def _shx_offsets(path: str) -> np.ndarray:
    with open(path, "rb") as f:
        raw = f.read()
    return np.frombuffer(raw[100:], ">i4").reshape(-1, 2)


def _dbf_layout(f) -> tuple[int, int, int, list]:
    head = f.read(32)
    n, head_len, rec_len = struct.unpack("<IHH", head[4:12])
    rest = f.read(head_len - 32)
    fields, pos = [], 0
    while rest[pos] != 0x0D:
        name = rest[pos:pos + 11].split(b"\x00")[0].decode()
        fields.append((name, chr(rest[pos + 11]), rest[pos + 16]))
        pos += 32
    return n, head_len, rec_len, fields


class _ShapefileReader(DataSourceReader):
    def __init__(self, options, schema):
        self.paths = [p for p in options["paths"].split("\n") if p]
        self.per = int(options.get("recordsPerPartition", "100000"))
        self.names = [f.name for f in schema.fields][1:-1]

    def partitions(self):
        parts = []
        for shp in self.paths:
            n = len(_shx_offsets(shp[:-4] + ".shx"))
            parts.extend(_RecordRange(shp, a, min(n, a + self.per)) for a in range(0, n, self.per))
        return parts or [_RecordRange("", 0, 0)]

    def read(self, part):
        if not part.shp:
            return
        stem = part.shp[:-4]
        idx = _shx_offsets(stem + ".shx")[part.start:part.stop]
        with open(stem + ".dbf", "rb") as d:
            _, head_len, rec_len, fields = _dbf_layout(d)
            d.seek(head_len + part.start * rec_len)
            recs = d.read((part.stop - part.start) * rec_len)
        with open(part.shp, "rb") as f:
            for k, (off, words) in enumerate(idx):
                rec = recs[k * rec_len:(k + 1) * rec_len]
                if rec[:1] == b"*":
                    continue
                vals, p = {}, 1
                for name, typ, width in fields:
                    text = _field_text(rec[p:p + width], typ)
                    p += width
                    vals[name] = text or None
                f.seek(2 * int(off) + 8)
                geom = _read_shp(b"\x00" * 100 + struct.pack(">2i", 0, int(words)) + f.read(2 * int(words)))[0]
                yield (os.path.basename(stem), *[vals.get(n[:10]) for n in self.names], geom)


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile")``: loose shapefiles, one partition
    per range of records (``recordsPerPartition``)."""

    @classmethod
    def name(cls):
        return "shapefile"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema):
        return _ShapefileReader(self.options, schema)


def read_shapefiles(spark: SparkSession, path: str, schema: str, records_per_partition: int = 100_000) -> DataFrame:
    """Rows of every loose ``.shp`` (with its ``.shx`` and ``.dbf``) under
    ``path``: ``stem``, the attributes in ``schema`` order (typed by
    Spark) and ``geom`` WKB. Large files are split into record ranges."""
    spark.dataSource.register(ShapefileDataSource)
    files = sorted(r[0].replace("file:", "") for r in spark.read.format("binaryFile")
                   .option("pathGlobFilter", "*.shp").load(path).select("path").collect())
    fields = [f.strip() for f in schema.split(",")]
    text = "stem string, " + ", ".join(f"{f.split()[0]} string" for f in fields) + ", geom binary"
    raw = (spark.read.format("shapefile").option("paths", "\n".join(files)).option("schema", text)
           .option("recordsPerPartition", str(records_per_partition)).load())
    return raw.select("stem", *[F.col(f.split()[0]).cast(f.split()[1]).alias(f.split()[0]) for f in fields], "geom")


__all__ = ["write_zipped_shapefiles", "read_zipped_shapefiles", "read_shapefiles", "shapefile_bytes", "NAD83_PRJ"]
