"""Geometry column functions over WKB, evaluated in Arrow batches.

Each function takes and returns Spark ``Column`` objects, so they compose
with ordinary DataFrame code (``df.select(st_area("geom"))``). The work runs
on executors as vectorised pandas UDFs; per-row Python only walks the
coordinates of one feature with numpy.

``st_describe`` decodes each geometry once and returns everything the
pipelines need (normalised WKB, type, point count, validity reason, bounds,
area and length), so a pipeline pays for one decode per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..geometry import crs
from ..geometry import validity as V
from ..geometry import wkb as W

DESCRIBE_TYPE = T.StructType([
    T.StructField("norm_wkb", T.BinaryType()),
    T.StructField("geom_type", T.StringType()),
    T.StructField("num_points", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("length", T.DoubleType()),
])


def struct_frame(rows: list, schema: T.StructType) -> pd.DataFrame:
    """pandas frame for a struct result with dtypes Arrow can always read,
    also when a batch holds only nulls in some field."""
    df = pd.DataFrame(rows, columns=[f.name for f in schema.fields])
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.DoubleType):
            df[f.name] = df[f.name].astype("float64")
        elif isinstance(t, T.IntegerType):
            df[f.name] = df[f.name].astype("Int32")
        elif isinstance(t, T.LongType):
            df[f.name] = df[f.name].astype("Int64")
        elif isinstance(t, T.BooleanType):
            df[f.name] = df[f.name].astype("boolean")
        else:
            df[f.name] = df[f.name].astype(object).where(df[f.name].notna(), None)
    return df


def _describe_one(buf, g: W.Geometry | None, reason: str | None) -> dict:
    if buf is None:
        return {"reason": "null"}
    if g is None:
        return {"reason": "malformed"}
    out = {"norm_wkb": W.encode(g), "geom_type": g.kind, "num_points": W.num_points(g), "reason": reason}
    if g.is_empty:
        return out
    b = W.bounds(g)
    if b is not None:
        out.update(xmin=b[0], ymin=b[1], xmax=b[2], ymax=b[3])
    out["area"] = V.area(g)
    out["length"] = V.length(g)
    return out


@F.pandas_udf(DESCRIBE_TYPE)
def _describe(s: pd.Series) -> pd.DataFrame:
    shapes = [W.try_decode(b) for b in s]
    reasons = iter(V.geometry_reasons([g for g in shapes if g is not None]))
    return struct_frame([_describe_one(b, g, None if g is None else next(reasons)) for b, g in zip(s, shapes)], DESCRIBE_TYPE)


_describe_once = _describe.asNondeterministic()


def st_describe(geom) -> Column:
    """Struct of norm_wkb (normalised WKB), geom_type, num_points, reason (null when
    valid; else null, malformed, empty, unclosed or invalid), bounds, area
    and length, from one decode of ``geom``.

    The function is marked non-deterministic only so the optimizer keeps it
    in one place: filters on its fields are then not pushed below it, which
    would otherwise evaluate it twice per row.
    """
    return _describe_once(F.col(geom) if isinstance(geom, str) else geom)


@F.pandas_udf(T.BinaryType())
def _normalize(s: pd.Series) -> pd.Series:
    out = []
    for b in s:
        g = W.try_decode(b)
        out.append(None if g is None else W.encode(g))
    return pd.Series(out, dtype=object)


def st_normalize(geom) -> Column:
    """Little-endian 2-D WKB of the same type and vertices; Z and M dropped,
    big-endian converted; null for null or unparsable input."""
    return _normalize(F.col(geom) if isinstance(geom, str) else geom)


@F.pandas_udf(T.StringType())
def _reason(s: pd.Series) -> pd.Series:
    return pd.Series([V.wkb_reason(b) for b in s], dtype=object)


def st_invalid_reason(geom) -> Column:
    """Why a geometry is unusable: null, malformed, empty, unclosed or
    invalid (first that applies); null for a valid geometry."""
    return _reason(F.col(geom) if isinstance(geom, str) else geom)


def st_is_valid(geom) -> Column:
    """OGC validity; null for null input, false for malformed bytes."""
    c = F.col(geom) if isinstance(geom, str) else geom
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(st_invalid_reason(c).isNull())


@F.pandas_udf(T.BinaryType())
def _transform(s: pd.Series, src: pd.Series, dst: pd.Series) -> pd.Series:
    out = []
    for b, a, z in zip(s, src, dst):
        g = W.try_decode(b)
        if g is None or pd.isna(a) or pd.isna(z) or not crs.is_supported(a) or not crs.is_supported(z):
            out.append(None)
            continue
        a, z = int(a), int(z)
        out.append(W.encode(W.map_coords(g, lambda xy: crs.transform(xy, a, z))))
    return pd.Series(out, dtype=object)


def st_transform(geom, src_srid, dst_srid) -> Column:
    """Reproject WKB between supported EPSG codes (4326, 4269, 5070, 27700).

    Vertices are transformed one by one and their order kept; null when the
    input or either SRID is null, unparsable or unsupported.
    """
    g = F.col(geom) if isinstance(geom, str) else geom
    a = F.col(src_srid) if isinstance(src_srid, str) else src_srid
    z = F.col(dst_srid) if isinstance(dst_srid, str) else dst_srid
    return _transform(g, a.cast("int"), z.cast("int"))


TRANSFORM_REPORT_TYPE = T.StructType([
    T.StructField("wkb", T.BinaryType()),
    T.StructField("points", T.IntegerType()),
    *(T.StructField(name, T.DoubleType()) for name in ("xmin", "ymin", "xmax", "ymax", "back_error")),
])


def st_transform_report(geom, src_srid: int, dst_srid: int) -> Column:
    """Struct of the reprojected ``wkb``, its ``points`` and bounds, and ``back_error``: the
    greatest distance, in source units, between a vertex and its way there and back.

    All fields are null for null or unparsable shapes. Empty shapes stay
    empty: 0 points, no bounds and no error."""
    def one(b) -> dict:
        g = W.try_decode(b)
        if g is None:
            return {}
        there = W.map_coords(g, lambda xy: crs.transform(xy, src_srid, dst_srid))
        out = {"wkb": W.encode(there), "points": W.num_points(g)}
        if not g.is_empty:
            lines = [ring for rings in g.parts for ring in rings] if g.kind in ("Polygon", "MultiPolygon") else g.parts
            xy = np.concatenate(lines)
            back = crs.transform(crs.transform(xy, src_srid, dst_srid), dst_srid, src_srid)
            out |= dict(zip(("xmin", "ymin", "xmax", "ymax"), W.bounds(there))) | {"back_error": float(np.hypot(*(back - xy).T).max())}
        return out

    @F.pandas_udf(TRANSFORM_REPORT_TYPE)
    def report(s: pd.Series) -> pd.DataFrame:
        return struct_frame([one(b) for b in s], TRANSFORM_REPORT_TYPE)

    return report.asNondeterministic()(F.col(geom) if isinstance(geom, str) else geom)


def _measure_5070(g: W.Geometry, src: int) -> tuple[float, float]:
    g5 = W.map_coords(g, lambda xy: crs.transform(xy, src, 5070))
    return V.area(g5), V.length(g5)


MEASURE_TYPE = T.StructType([T.StructField("area", T.DoubleType()), T.StructField("length", T.DoubleType())])


@F.pandas_udf(MEASURE_TYPE)
def _measure_albers(s: pd.Series, src: pd.Series) -> pd.DataFrame:
    areas, lengths = [], []
    for b, a in zip(s, src):
        g = W.try_decode(b)
        if g is None or pd.isna(a) or not crs.is_supported(a):
            areas.append(None)
            lengths.append(None)
            continue
        ar, ln = _measure_5070(g, int(a))
        areas.append(ar)
        lengths.append(ln)
    return struct_frame([{"area": a, "length": b} for a, b in zip(areas, lengths)], MEASURE_TYPE)


def st_measure_albers(geom, srid) -> Column:
    """Struct(area m2, length m) after projecting vertices to EPSG:5070."""
    g = F.col(geom) if isinstance(geom, str) else geom
    a = F.col(srid) if isinstance(srid, str) else srid
    return _measure_albers(g, a.cast("int"))


FIRST_VERTEX_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


@F.pandas_udf(FIRST_VERTEX_TYPE)
def _first_vertex(s: pd.Series) -> pd.DataFrame:
    xs, ys = [], []
    for b in s:
        g = W.try_decode(b)
        v = None if g is None else W.first_vertex(g)
        xs.append(None if v is None else float(v[0]))
        ys.append(None if v is None else float(v[1]))
    return struct_frame([{"x": a, "y": b} for a, b in zip(xs, ys)], FIRST_VERTEX_TYPE)


def st_first_vertex(geom) -> Column:
    """First vertex of the first ring or part, as struct(x, y)."""
    return _first_vertex(F.col(geom) if isinstance(geom, str) else geom)


def lines_valid(geom) -> Column:
    """True when every part of a line geometry has two distinct points."""
    d = st_describe(geom)
    return F.when(d.norm_wkb.isNull(), F.lit(None).cast("boolean")).otherwise(d.reason.isNull())


__all__ = [
    "st_describe", "st_normalize", "st_invalid_reason", "st_is_valid", "st_transform",
    "st_measure_albers", "st_first_vertex", "lines_valid", "DESCRIBE_TYPE",
]


def geojson_geometry(g: W.Geometry | None) -> str | None:
    """GeoJSON geometry object text of a decoded geometry."""
    if g is None:
        return None
    import json
    if g.kind == "Point":
        coords = g.parts[0][0].tolist() if g.parts else []
    elif g.kind == "LineString":
        coords = g.parts[0].tolist() if g.parts else []
    elif g.kind == "Polygon":
        coords = [r.tolist() for r in g.parts[0]] if g.parts else []
    elif g.kind == "MultiPoint":
        coords = [p[0].tolist() for p in g.parts]
    elif g.kind == "MultiLineString":
        coords = [p.tolist() for p in g.parts]
    else:
        coords = [[r.tolist() for r in poly] for poly in g.parts]
    return json.dumps({"type": g.kind, "coordinates": coords})


@F.pandas_udf(T.StringType())
def _as_geojson(s: pd.Series) -> pd.Series:
    return pd.Series([geojson_geometry(W.try_decode(b)) for b in s], dtype=object)


def st_as_geojson(geom) -> Column:
    """GeoJSON geometry text of WKB; null for null or unparsable input."""
    return _as_geojson(F.col(geom) if isinstance(geom, str) else geom)
