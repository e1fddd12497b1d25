"""Tessellation: cut shapes into grid cells ("chips"), as a Spark job.

Plan shape, for both grids::

    describe (one decode per row, Arrow batch)
      -> keep usable shapes
      -> halve large shapes until each piece lies in one block of cells (Arrow batch)
      -> repartition on (shape key, block)   # one huge shape spreads out
      -> clip inside each block (Arrow batch) -> inline chips

Blocks bound the work per task: a shape that covers a large area becomes
many (shape, block) rows. Each holds only the part of the shape inside its
block, so what is shuffled grows with the outline and not with the number of
blocks it passes. Small shapes give one block and the extra cost is a single
shuffle of their WKB.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import DESCRIBE_TYPE, struct_frame
from ..functions.grids import bng_reference
from ..geometry import crs
from ..geometry import grids as G
from ..geometry import validity as V
from ..geometry import wkb as W
from .partitioning import spread as spread_rows

POLYGONAL = ("Polygon", "MultiPolygon")
LINEAR = ("LineString", "MultiLineString")
DEFAULT_BLOCK = 32

SQUARE_CHIPS = T.ArrayType(T.StructType([
    T.StructField("ix", T.LongType()),
    T.StructField("iy", T.LongType()),
    T.StructField("chip_area", T.DoubleType()),
    T.StructField("is_core", T.BooleanType()),
    T.StructField("chip_wkb", T.BinaryType()),
]))

HEX_CHIPS = T.ArrayType(T.StructType([
    T.StructField("cell_id", T.LongType()),
    T.StructField("chip_area", T.DoubleType()),
    T.StructField("is_core", T.BooleanType()),
    T.StructField("measured_area", T.DoubleType()),
    T.StructField("chip_wkb", T.BinaryType()),
]))

PIECES = T.ArrayType(T.StructType([
    T.StructField("_bx", T.LongType()),
    T.StructField("_by", T.LongType()),
    T.StructField("_wkb", T.BinaryType()),
]))

HEX_LINE_CHIPS = T.ArrayType(T.StructType([
    T.StructField("cell_id", T.LongType()),
    T.StructField("plane_length", T.DoubleType()),
    T.StructField("measured_length", T.DoubleType()),
]))


def describe(df: DataFrame, geom: str, alias: str = "_g") -> DataFrame:
    """Add the one-pass geometry description struct as column ``alias``."""
    from ..functions.geometry import st_describe
    return df.withColumn(alias, st_describe(geom))


def usable(df: DataFrame, alias: str = "_g", kinds=POLYGONAL) -> DataFrame:
    g = F.col(alias)
    return df.where(g.reason.isNull() & g.geom_type.isin(*kinds))


def _pieces_udf(extent, box):
    """Parts of shapes by block. ``extent`` gives the first and last block of
    a shape's bounds, and ``box`` the bounds of a range of blocks."""
    @F.pandas_udf(PIECES)
    def pieces(wkb: pd.Series, xmin: pd.Series, ymin: pd.Series, xmax: pd.Series, ymax: pd.Series) -> pd.Series:
        out = []
        for b, *bounds in zip(wkb, xmin, ymin, xmax, ymax):
            first, last = extent(*bounds)
            if first == last:
                out.append([{"_bx": first[0], "_by": first[1], "_wkb": b}])
            else:
                g = W.decode(b)
                out.append([{"_bx": x, "_by": y, "_wkb": W.polygons_to_wkb(p)} for x, y, p in G.blocks(g.polygons, first, last, box) if p])
        return pd.Series(out, dtype=object)
    return lambda g: pieces(g.norm_wkb, g.xmin, g.ymin, g.xmax, g.ymax)


# ---------------------------------------------------------------- square grid

def _square_blocks(span: float):
    """Extent and bounds of square blocks with sides of ``span`` metres."""
    def extent(x0, y0, x1, y1):
        return (math.floor(x0 / span), math.floor(y0 / span)), (math.floor(x1 / span), math.floor(y1 / span))

    return extent, lambda x0, y0, x1, y1: (x0 * span, y0 * span, (x1 + 1) * span, (y1 + 1) * span)


def _square_udf(with_wkb: bool, block: int):
    @F.pandas_udf(SQUARE_CHIPS)
    def chips(wkb: pd.Series, w: pd.Series, bx: pd.Series, by: pd.Series) -> pd.Series:
        out = []
        for b, ww, x, y in zip(wkb, w, bx, by):
            g = W.decode(b)
            blk = (int(x) * block, int(y) * block, int(x) * block + block - 1, int(y) * block + block - 1)
            rows = G.square_chips(g.polygons, float(ww), blk, with_wkb)
            out.append([{"ix": r[0], "iy": r[1], "chip_area": r[2], "is_core": bool(r[3]), "chip_wkb": r[4]} for r in rows])
        return pd.Series(out, dtype=object)
    return chips


def tessellate_bng(df: DataFrame, geom: str, resolution: int, keep: list[str],
                   with_wkb: bool = True, block: int = DEFAULT_BLOCK, spread: bool = True,
                   validate: bool = True) -> DataFrame:
    """Chips of usable polygons on British National Grid squares.

    ``df[geom]`` is WKB in EPSG:27700 metres. Returns ``keep`` columns plus
    ``index_id`` (grid reference), ``ix``, ``iy``, ``chip_area`` (m2),
    ``is_core`` (cell fully covered) and ``wkb`` (the chip, when asked for).
    Null, malformed, empty and OGC-invalid shapes give no rows.
    ``spread=False`` skips redistributing the input rows (for inputs that
    were just hash-partitioned by an aggregation); blocks are always spread.
    ``validate=False`` cuts any parsable, non-empty polygonal input (for
    re-cutting chips, which are known to be valid).
    """
    w = G.square_cell_size(resolution)
    src = df.select(*keep, geom)
    if spread:
        src = spread_rows(src, *keep)
    if validate:
        d = usable(describe(src, geom))
    else:
        d = describe(src, geom).where(F.col("_g.norm_wkb").isNotNull() & F.col("_g.xmin").isNotNull()
                                      & F.col("_g.geom_type").isin(*POLYGONAL))
    d = d.select(*keep, F.inline(_pieces_udf(*_square_blocks(float(w * block)))(F.col("_g"))))
    # always: a shape's blocks go to different tasks
    d = spread_rows(d, *keep, "_bx", "_by")
    chips = _square_udf(with_wkb, block)(F.col("_wkb"), F.lit(w), F.col("_bx"), F.col("_by"))
    out = d.select(*keep, F.inline(chips))
    out = out.withColumn("index_id", bng_reference("ix", "iy", resolution))
    cols = [*keep, "index_id", "ix", "iy", "chip_area", "is_core"]
    if with_wkb:
        cols.append(F.col("chip_wkb").alias("wkb"))
    return out.select(*cols)


# ------------------------------------------------------------- hexagonal grid

PLANE_TYPE = DESCRIBE_TYPE


def _to_plane(wkb, srids, std_parallel) -> list[dict]:
    """Describe geometries after taking them to lon/lat and then to the grid plane."""
    out: list[dict] = []
    by_srid: dict[int, list[tuple[int, W.Geometry]]] = {}
    for buf, srid in zip(wkb, srids):
        g = W.try_decode(buf)
        if g is None:
            out.append({"reason": "null" if buf is None else "malformed"})
        elif g.is_empty:
            out.append({"reason": "empty", "geom_type": g.kind})
        elif srid is None or pd.isna(srid) or not crs.is_supported(srid):
            out.append({"reason": "no_srid", "geom_type": g.kind})
        else:
            by_srid.setdefault(int(srid), []).append((len(out), g))
            out.append({"geom_type": g.kind, "num_points": W.num_points(g)})

    def plane(xy):
        return np.column_stack(G.lonlat_to_plane(xy[:, 0], xy[:, 1], std_parallel))
    for srid, rows in by_srid.items():
        lonlat = W.map_all_coords([g for _, g in rows], lambda xy: crs.to_lonlat(xy, srid))
        for (k, _), reason, g in zip(rows, V.geometry_reasons(lonlat), W.map_all_coords(lonlat, plane)):
            out[k] |= {"norm_wkb": W.encode(g), "reason": reason, **dict(zip(("xmin", "ymin", "xmax", "ymax"), W.bounds(g)))}
    return out


def _plane_udf(std_parallel: float):
    @F.pandas_udf(PLANE_TYPE)
    def to_plane(wkb: pd.Series, srid: pd.Series) -> pd.DataFrame:
        return struct_frame(_to_plane(wkb, srid, std_parallel), PLANE_TYPE)
    # kept in one place by the optimizer, so it runs once per row
    return to_plane.asNondeterministic()


def to_grid_plane(df: DataFrame, geom: str, srid, std_parallel: float = 30.0, alias: str = "_g") -> DataFrame:
    """Add ``alias`` = description of the shape on the hexagonal grid's plane.

    ``srid`` is a column name or an EPSG code; shapes are taken to lon/lat,
    judged for validity there, then projected to the equal-area plane.
    ``reason`` adds ``no_srid`` for a null or unsupported code.
    """
    s = F.col(srid) if isinstance(srid, str) else F.lit(int(srid))
    return spread_rows(df).withColumn(alias, _plane_udf(std_parallel)(F.col(geom), s.cast("int")))


def _plane_to_measure(xy: np.ndarray, std_parallel: float, srid: int) -> np.ndarray:
    lon, lat = G.plane_to_lonlat(xy[:, 0], xy[:, 1], std_parallel)
    return crs.from_lonlat(np.column_stack([lon, lat]), srid)


def _hex_udf(resolution: int, with_wkb: bool, block: int, std_parallel: float, measure_srid):
    s = G.hex_size(resolution)

    @F.pandas_udf(HEX_CHIPS)
    def chips(wkb: pd.Series, bq: pd.Series, br: pd.Series) -> pd.Series:
        out, cut = [], []
        shapes = [W.decode(b) for b in wkb]
        shells = [rings[0] for g in shapes for rings in g.polygons]
        ends = np.cumsum([len(x) for x in shells]).tolist()
        corners = np.column_stack(G.plane_to_axial(*np.concatenate(shells).T, s)) if shells else None
        cells = iter([corners[end - len(x):end] for x, end in zip(shells, ends)])
        for g, q, r in zip(shapes, bq, br):
            blk = (int(q) * block, int(r) * block, int(q) * block + block - 1, int(r) * block + block - 1)
            rows = G.hex_chips(g.polygons, s, blk, with_wkb=with_wkb or measure_srid is not None, corners=[next(cells) for _ in g.polygons])
            recs = []
            for cq, cr, a, core, cw in rows:
                measured = None
                if measure_srid is not None:
                    cg = W.decode(cw)
                    measured = V.area(W.map_coords(cg, lambda xy: _plane_to_measure(xy, std_parallel, measure_srid)))
                if with_wkb:
                    cut.append(W.decode(cw))
                recs.append({"cell_id": int(G.pack_cell(resolution, cq, cr)), "chip_area": a,
                             "is_core": bool(core), "measured_area": measured,
                             "chip_wkb": None})
            out.append(recs)
        # chips leave the plane together
        for rec, g in zip((rec for recs in out for rec in recs), W.map_all_coords(cut, lambda xy: _plane_to_measure(xy, std_parallel, 4326))):
            rec["chip_wkb"] = W.encode(g)
        return pd.Series(out, dtype=object)
    return chips


def _hex_blocks(s: float, block: int):
    """Extent and bounds of blocks of hexagons, by axial indices. Bounds leave
    room around the hexagons, so that no cut runs along their sides."""
    step = s * math.sqrt(3.0)

    def extent(x0, y0, x1, y1):
        r0, r1 = G.hex_rows_for(y0, y1, s)
        q0, q1 = G.hex_qrange_for(x0, x1, r1, s)[0], G.hex_qrange_for(x0, x1, r0, s)[1]
        return (q0 // block, r0 // block), (q1 // block, r1 // block)

    def box(q0, r0, q1, r1):
        q0, r0, q1, r1 = q0 * block, r0 * block, (q1 + 1) * block - 1, (r1 + 1) * block - 1
        return step * (q0 + r0 / 2.0) - 2 * s, 1.5 * s * r0 - 2 * s, step * (q1 + r1 / 2.0) + 2 * s, 1.5 * s * r1 + 2 * s

    return extent, box


def tessellate_hex(df: DataFrame, keep: list[str], resolution: int = 7, with_wkb: bool = False,
                   measure_srid: int | None = None, block: int = DEFAULT_BLOCK,
                   std_parallel: float = 30.0, spread: bool = True, alias: str = "_g") -> DataFrame:
    """Chips of usable polygons on the hexagonal grid.

    ``df`` must carry the plane description from :func:`to_grid_plane` in
    ``alias``. Returns ``keep`` plus ``cell_id``, ``chip_area`` (m2 on the
    equal-area plane), ``is_core``, ``measured_area`` (m2 on
    ``measure_srid``, when given) and ``wkb`` (the chip in lon/lat, when
    asked for).
    """
    s = G.hex_size(resolution)
    d = usable(df, alias)
    if alias != "_g":
        d = d.withColumnRenamed(alias, "_g")
    d = d.select(*keep, F.inline(_pieces_udf(*_hex_blocks(s, block))(F.col("_g"))))
    if spread:
        d = spread_rows(d, *keep, "_bx", "_by")
    chips = _hex_udf(resolution, with_wkb, block, std_parallel, measure_srid)(F.col("_wkb"), F.col("_bx"), F.col("_by"))
    cols = [*keep, "cell_id", "chip_area", "is_core"]
    if measure_srid is not None:
        cols.append("measured_area")
    if with_wkb:
        cols.append(F.col("chip_wkb").alias("wkb"))
    return d.select(*keep, F.inline(chips)).select(*cols)


def _hex_line_udf(resolution: int, std_parallel: float, measure_srid: int):
    s = G.hex_size(resolution)

    @F.pandas_udf(HEX_LINE_CHIPS)
    def chips(wkb: pd.Series) -> pd.Series:
        out = []
        for b in wkb:
            g = W.decode(b)
            acc: dict[tuple[int, int], list] = {}
            for part in g.lines:
                pieces = G.hex_line_pieces(part, s)
                if not pieces:
                    continue
                arr = np.array([p[2:] for p in pieces], dtype=float)
                a = _plane_to_measure(arr[:, 0:2], std_parallel, measure_srid)
                z = _plane_to_measure(arr[:, 2:4], std_parallel, measure_srid)
                ml = np.hypot(z[:, 0] - a[:, 0], z[:, 1] - a[:, 1])
                pl = np.hypot(arr[:, 2] - arr[:, 0], arr[:, 3] - arr[:, 1])
                for k, p in enumerate(pieces):
                    slot = acc.setdefault((p[0], p[1]), [0.0, 0.0])
                    slot[0] += pl[k]
                    slot[1] += ml[k]
            out.append([{"cell_id": int(G.pack_cell(resolution, q, r)), "plane_length": v[0], "measured_length": v[1]}
                        for (q, r), v in acc.items() if v[0] > 0])
        return pd.Series(out, dtype=object)
    return chips


LINE_CHUNK = 64


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _line_chunks(s: pd.Series) -> pd.Series:
    """Split line parts into LineStrings of at most LINE_CHUNK segments."""
    out = []
    for b in s:
        g = W.decode(b)
        pieces = []
        for part in g.lines:
            for i in range(0, max(len(part) - 1, 1), LINE_CHUNK):
                seg = part[i:i + LINE_CHUNK + 1]
                if len(seg) >= 2:
                    pieces.append(W.encode(W.Geometry("LineString", [seg])))
        out.append(pieces)
    return pd.Series(out, dtype=object)


def tessellate_hex_lines(df: DataFrame, keep: list[str], resolution: int = 7, measure_srid: int = 5070,
                         std_parallel: float = 30.0, alias: str = "_g") -> DataFrame:
    """Length of usable lines per hexagonal cell.

    Lines are split into chunks of at most 64 segments, spread over tasks
    (a long river is not one task), then cut at hexagon borders on the
    plane; each piece belongs to the cell holding its midpoint, so
    splitting at vertices changes no length. ``measured_length`` is in
    metres on ``measure_srid`` with straight segments between the
    transformed cut points. A line can give several rows for one cell (one
    per chunk); sums and distinct counts over cells are unaffected.
    """
    d = usable(df, alias, LINEAR)
    d = d.select(*keep, F.explode(_line_chunks(F.col(f"{alias}.norm_wkb"))).alias("_chunk"))
    d = spread_rows(d, *keep, F.xxhash64("_chunk"))
    chips = _hex_line_udf(resolution, std_parallel, measure_srid)(F.col("_chunk"))
    return d.select(*keep, F.inline(chips))
