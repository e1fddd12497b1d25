"""Layers from stored files: table rows that hold whole files as ``path`` and ``content``.

A shapefile is several files of one stem: ``.shp`` (shapes), ``.shx`` (where each
one lies), ``.dbf`` (attributes), ``.prj`` (coordinate system) and ``.cpg``
(text encoding). They are brought together by stem and cut into ranges of
records, which is little work; the ranges are then spread and decoded in
parallel, so a large file keeps many tasks busy. Archives become rows for their
members first and are read like loose files after that.
"""

from __future__ import annotations

import codecs
import io
import re
import struct
import zipfile
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..geometry import wkb as W
from ..operators.partitioning import spread
from .netcdf import NUMBER_TYPES, read_header
from .shapefile import shapes_of

#: Records that are decoded together.
RANGE = 2000


def _rows_of(**fields) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in fields.items()]))


_INT, _TEXT, _BYTES = T.IntegerType(), T.StringType(), T.BinaryType()
RANGES = _rows_of(first=_INT, shapes=_BYTES, head=_BYTES, rows=_BYTES)
RECORDS = _rows_of(nr=_INT, attributes=T.MapType(_TEXT, _TEXT), shape=_BYTES, geom_type=_TEXT, parts=_INT, holes=_INT, points=_INT)


def srid_of_prj(text: str) -> int:
    """EPSG code of a ``.prj`` file: by its authority code, or by datum, projection and parameters."""
    code = re.search(r'AUTHORITY\s*\[\s*"EPSG"\s*,\s*"?(\d+)"?\s*\]\s*\]\s*$', text, re.I)
    if code:
        return int(code[1])
    names = re.sub(r"[^A-Z0-9]", "", text.upper())
    has = {re.sub(r"[^a-z0-9]", "", k.lower()): float(v) for k, v in re.findall(r'PARAMETER\s*\[\s*"([^"]+)"\s*,\s*([-+.\deE]+)', text, re.I)}
    near = lambda **want: all(abs(has.get(k, 0.0) - v) < 1e-9 for k, v in want.items())
    nad83 = "NORTHAMERICAN1983" in names or "NORTHAMERICANDATUM1983" in names
    if "PROJCS" not in text.upper():
        if nad83:
            return 4269
        if "WGS1984" in names or "WGS84" in names:
            return 4326
    elif "ALBERS" in names and nad83 and near(falseeasting=0, falsenorthing=0, centralmeridian=-96, standardparallel1=29.5, standardparallel2=45.5):
        if near(latitudeoforigin=23) or near(latitudeofcenter=23):
            return 5070
    elif "TRANSVERSEMERCATOR" in names and ("OSGB1936" in names or "OSGB36" in names):
        if near(falseeasting=400000, falsenorthing=-100000, centralmeridian=-2, latitudeoforigin=49, scalefactor=0.9996012717):
            return 27700
    raise ValueError(f"unknown coordinate system: {text[:300]}")


def codec_of_cpg(text: str | None) -> str:
    """Python's name for the encoding in a ``.cpg`` file; Latin-1, the format's default, without one."""
    name = (text or "").strip()
    if not name:
        return "latin-1"
    number = re.search(r"\d+$", name)
    if name.isdigit() or name.upper().startswith(("ANSI ", "OEM ")):
        name = {"65001": "utf-8", "88591": "latin-1"}.get(number[0], f"cp{number[0]}")
    return codecs.lookup(name).name


def dbf_fields(head: bytes) -> list[tuple[str, str, int]]:
    """Name, type and width of the columns of a dBASE file."""
    out, at = [], 32
    while head[at] != 0x0D:
        out.append((head[at:at + 11].split(b"\0")[0].decode("ascii").upper(), chr(head[at + 11]), head[at + 16]))
        at += 32
    return out


def dbf_rows(head: bytes, rows: bytes, codec: str) -> Iterator[dict[str, str | None] | None]:
    """Each record's texts, null where blank; None for deleted records. Text keeps its leading blanks."""
    fields = dbf_fields(head)
    size = 1 + sum(width for *_, width in fields)
    for start in range(0, len(rows) - size + 1, size):
        if rows[start:start + 1] == b"*":
            yield None
            continue
        out, at = {}, start + 1
        for name, kind, width in fields:
            text = rows[at:at + width].decode(codec).rstrip(" \0")
            out[name] = (text if kind == "C" else text.lstrip()) or None if text.strip() else None
            at += width
        yield out


@F.pandas_udf(RANGES)
def _ranges(shp: pd.Series, shx: pd.Series, dbf: pd.Series) -> pd.Series:
    """Ranges of records. Tables without shapes have null for the first two."""
    out = []
    for shapes, index, table in zip(shp, shx, dbf):
        count, start, size = struct.unpack("<IHH", table[4:12])
        at = None if shapes is None else 2 * np.frombuffer(index[100:], ">i4").reshape(-1, 2).astype(np.int64)
        if at is not None and len(at) != count:
            raise ValueError(f"{len(at)} shapes but {count} records")
        found = []
        for first in range(0, count, RANGE):
            last = min(count, first + RANGE)
            part = None if at is None else b"".join(shapes[o:o + 8 + n] for o, n in at[first:last].tolist())
            found.append({"first": first, "shapes": part, "head": table[:start], "rows": table[start + first * size:start + last * size]})
        out.append(found)
    return pd.Series(out, dtype=object)


def _shape(b: bytes | None) -> dict:
    if b is None:
        return dict.fromkeys(("shape", "geom_type", "parts", "holes", "points"))
    g = W.decode(b)
    holes = sum(len(rings) - 1 for rings in g.polygons)
    return {"shape": b, "geom_type": g.kind, "parts": len(g.parts), "holes": holes, "points": W.num_points(g)}


@F.pandas_udf(RECORDS)
def _decoded(first: pd.Series, shapes: pd.Series, head: pd.Series, rows: pd.Series, cpg: pd.Series) -> pd.Series:
    out = []
    for start, part, top, table, encoding in zip(first, shapes, head, rows, cpg):
        attributes = list(dbf_rows(top, table, codec_of_cpg(encoding)))
        geometry = [None] * len(attributes) if part is None else shapes_of(part)
        out.append([{"nr": start + k, "attributes": a, **_shape(g)} for k, (a, g) in enumerate(zip(attributes, geometry)) if a is not None])
    return pd.Series(out, dtype=object)


@F.pandas_udf(_INT)
def _srid(prj: pd.Series) -> pd.Series:
    return prj.map(srid_of_prj)


def read_stored_layers(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records of all shapefiles and dBASE tables in ``files`` (``path``, ``content``) with one of ``names``.

    Returns ``stem`` (the path without its ending), ``layer`` (the name), ``srid``,
    ``nr`` (place in the file), ``attributes`` (texts by upper-case name), and
    ``wkb``, ``geom_type``, ``parts``, ``holes`` and ``points``, which are null for null
    shapes and for tables. Names are compared without regard to case. A
    shapefile without ``.shx``, ``.dbf`` or ``.prj`` is an error."""
    ending = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    stem = F.regexp_extract("path", r"^(.*)\.[^./]+$", 1)
    layer = F.regexp_extract(stem, r"([^/]+)$", 1)
    wanted = [n.lower() for n in names]
    one = lambda x: F.first(F.when(F.col("_ending") == x, F.col("content")), ignorenulls=True)
    known = files.select(stem.alias("stem"), layer.alias("layer"), ending.alias("_ending"), "content").where(
        F.lower("layer").isin(wanted) & F.col("_ending").isin("shp", "shx", "dbf", "prj", "cpg"))
    found = known.groupBy("stem", "layer").agg(*(one(x).alias(x) for x in ("shp", "shx", "dbf", "prj", "cpg")))

    def needed(x: str):  # tables without shapes only need themselves
        missing = F.col(x).isNull() & (F.col("shp").isNotNull() | F.lit(x == "dbf"))
        return F.when(missing, F.raise_error(F.concat("stem", F.lit(f" has no .{x}"))).cast("binary")).otherwise(F.col(x))

    text = lambda x: F.decode(x, "UTF-8")
    ranges = found.select("stem", "layer", F.when(F.col("shp").isNotNull(), text(needed("prj"))).alias("_prj"), text(F.col("cpg")).alias("_cpg"),
                          F.inline(_ranges("shp", needed("shx"), needed("dbf"))))
    records = spread(ranges, "stem", "first").select("stem", "layer", "_prj", F.inline(_decoded("first", "shapes", "head", "rows", "_cpg")))
    systems = found.where("shp IS NOT NULL").select("stem", _srid(text(needed("prj"))).alias("srid"))
    return records.drop("_prj").join(systems, "stem", "left").select(
        "stem", "layer", "srid", "nr", "attributes", F.col("shape").alias("wkb"), "geom_type", "parts", "holes", "points")


def unpacked(archives: DataFrame, needed: Sequence[str]) -> DataFrame:
    """Members of zip archives as stored files: ``<archive>/<member>`` and content.

    Only members named like ``needed``, whatever their ending and folder, are
    unpacked. An archive that lacks one of them is an error."""
    names = {n.lower() for n in needed}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    layer = {m: m.rpartition("/")[2].rpartition(".")[0].lower() for m in z.namelist()}
                    if missing := names - set(layer.values()):
                        raise ValueError(f"{path} has no {', '.join(sorted(missing))}")
                    for member, name in layer.items():
                        if name in names:
                            yield pd.DataFrame({"path": [f"{path}/{member}"], "content": [z.read(member)]})

    return spread(archives.select("path", "content"), "path").mapInPandas(run, "path string, content binary")


WINDOWS = ("path string, band int, first int, raw binary, kind string, lat array<double>, lon array<double>, "
           "scale double, offset double, missing array<double>")


@F.pandas_udf(_rows_of(lon=T.DoubleType(), lat=T.DoubleType(), value=T.DoubleType()))
def _pixels(raw: pd.Series, kind: pd.Series, lat: pd.Series, lon: pd.Series, scale: pd.Series, offset: pd.Series, missing: pd.Series) -> pd.Series:
    out = []
    for b, k, ys, xs, factor, add, gone in zip(raw, kind, lat, lon, scale, offset, missing):
        stored = np.frombuffer(b, k)
        there = ~np.isin(stored, np.array(gone).astype(stored.dtype)) & ~np.isnan(stored.astype(float))
        x, y = np.tile(xs, len(ys))[there], np.repeat(ys, len(xs))[there]
        values = stored[there].astype(float) * factor + add
        out.append([{"lon": a, "lat": b, "value": v} for a, b, v in zip(((x + 180) % 360 - 180).tolist(), y.tolist(), values.tolist())])
    return pd.Series(out, dtype=object)


def read_stored_grids(files: DataFrame, variable: str, bands: range, pixels: int = 100_000) -> DataFrame:
    """Pixels of a variable (time, lat, lon) in classic NetCDF files: ``path``, ``band``, ``lon``, ``lat``, ``value``.

    ``bands`` are time steps, from 1. Longitudes lie in [-180, 180). Missing
    pixels are left out, others scaled as the file says. Each file is cut into
    windows of about ``pixels`` pixels, which carry their coordinates and are
    decoded in parallel. A file without the variable is an error."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = read_header(io.BytesIO(content))["variables"]
                if variable not in found or len(found[variable]["shape"]) != 3:
                    raise ValueError(f"{path} has no variable {variable} by time, latitude and longitude")
                v = found[variable]
                steps, height, width = v["shape"]
                kind, attrs = np.dtype(NUMBER_TYPES[v["type"]]), v["attrs"]
                lat, lon = (np.frombuffer(content, NUMBER_TYPES[found[d]["type"]], n, found[d]["begin"]).astype(float)
                            for d, n in zip(v["dims"][1:], (height, width)))
                missing = [float(attrs[k]) for k in ("_FillValue", "missing_value") if k in attrs]
                rows = max(1, pixels // width)
                for band in range(max(1, bands.start), min(steps + 1, bands.stop)):
                    for first in range(0, height, rows):
                        last = min(height, first + rows)
                        start = v["begin"] + (band - 1) * v["step"] + first * width * kind.itemsize
                        yield pd.DataFrame({
                            "path": [path], "band": [band], "first": [first], "raw": [content[start:start + (last - first) * width * kind.itemsize]],
                            "kind": [kind.str], "lat": [lat[first:last]], "lon": [lon], "scale": [float(attrs.get("scale_factor", 1.0))],
                            "offset": [float(attrs.get("add_offset", 0.0))], "missing": [missing]})

    cut = spread(files.select("path", "content"), "path").mapInPandas(windows, WINDOWS)
    return spread(cut, "path", "band", "first").select(
        "path", "band", F.inline(_pixels("raw", "kind", "lat", "lon", "scale", "offset", "missing")))
