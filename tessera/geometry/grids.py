"""Grid geometry: square British National Grid cells and the hexagonal grid.

Square grid
    Cells of ``w`` metres on EPSG:27700, half-open ``[ix*w, (ix+1)*w)``.
    A cell is addressed by integer ``(ix, iy)``; the grid reference text is
    produced on the JVM side (see :mod:`tessera.functions.grids`).

Hexagonal grid
    Regular pointy-top hexagons on Lambert's cylindrical equal-area plane of
    the authalic sphere (standard parallel 30 degrees by default). Resolution
    ``r`` has cells of ``EARTH_AREA / (120 * 7**r + 2)``, the mean cell area of
    an aperture-7 global grid (5.16 km2 at resolution 7). Because the plane is
    equal-area, areas measured on it are true areas. A cell is addressed by
    axial coordinates ``(q, r)``, packed with the resolution into one long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from .clip import clip_box, clip_convex, polygons, region, region_area
from .validity import point_in_ring
from .wkb import polygons_to_wkb

EARTH_AREA_M2 = 510_065_622.0e6
AUTHALIC_RADIUS = math.sqrt(EARTH_AREA_M2 / (4.0 * math.pi))
SQRT3 = math.sqrt(3.0)
AXIAL_OFFSET = 1 << 27


def blocks(parts: list, first: tuple[int, int], last: tuple[int, int], box) -> Iterator[tuple[int, int, list]]:
    """Cut polygons into blocks: each one's indices and its polygons.

    ``box(x0, y0, x1, y1)`` bounds a range of block indices. The range from
    ``first`` to ``last`` is halved until single blocks are left, and each half
    only gets the part inside it, so long outlines are not read once per block."""
    todo = [([region(rings) for rings in parts], *first, *last)]
    while todo:
        regions, x0, y0, x1, y1 = todo.pop()
        if (x0, y0) == (x1, y1):
            yield x0, y0, [p for r in regions for p in polygons(r)]
            continue
        if x1 - x0 > y1 - y0:
            middle = (x0 + x1) // 2
            halves = (x0, y0, middle, y1), (middle + 1, y0, x1, y1)
        else:
            middle = (y0 + y1) // 2
            halves = (x0, y0, x1, middle), (x0, middle + 1, x1, y1)
        for half in halves:
            inside = [r for r in (clip_box(r, *box(*half)) for r in regions) if r]
            if inside:
                todo.append((inside, *half))


# ---------------------------------------------------------------- square grid

def square_cell_size(resolution: int) -> float:
    if not 1 <= int(resolution) <= 6:
        raise ValueError("British National Grid resolution must be 1..6")
    return float(10 ** (6 - int(resolution)))


def square_chips(polys: list, w: float, block: tuple[int, int, int, int] | None = None,
                 with_wkb: bool = True) -> list:
    """Cut polygons (list of ring lists) into square cells of size ``w``.

    Returns ``(ix, iy, area, is_core, wkb)`` per cell with positive area.
    ``block`` = (cx0, cy0, cx1, cy1) limits the work to those cell indices
    (inclusive), so one huge shape can be split over many tasks.
    """
    cells: dict[tuple[int, int], list] = {}
    for rings in polys:
        if not rings or len(rings[0]) < 4:
            continue
        rings, sh = region(rings), rings[0]
        xmin, ymin = sh[:, 0].min(), sh[:, 1].min()
        xmax, ymax = sh[:, 0].max(), sh[:, 1].max()
        cx0, cx1 = int(math.floor(xmin / w)), int(math.floor(xmax / w))
        cy0, cy1 = int(math.floor(ymin / w)), int(math.floor(ymax / w))
        if cx0 == cx1 and cy0 == cy1 and (block is None or (block[0] <= cx0 <= block[2] and block[1] <= cy0 <= block[3])):
            # the whole part lies in one cell: it is its own chip
            a = region_area(rings)
            if a > 0:
                cells.setdefault((cx0, cy0), []).append((a, rings))
            continue
        if block is not None:
            cx0, cy0 = max(cx0, block[0]), max(cy0, block[1])
            cx1, cy1 = min(cx1, block[2]), min(cy1, block[3])
            if cx0 > cx1 or cy0 > cy1:
                continue
            part = clip_box(rings, cx0 * w, cy0 * w, (cx1 + 1) * w, (cy1 + 1) * w)
        else:
            part = rings
        if not part:
            continue
        for ix in range(cx0, cx1 + 1):
            strip = clip_box(part, ix * w, -math.inf, (ix + 1) * w, math.inf) if cx0 != cx1 else part
            if not strip:
                continue
            edge_rows, inside_rows = _strip_rows(strip, ix * w, (ix + 1) * w, w, cy0, cy1)
            for iy in inside_rows:
                cells.setdefault((ix, iy), []).append((w * w, [_square(ix * w, iy * w, w)]))
            for iy in edge_rows:
                piece = clip_box(strip, ix * w, iy * w, (ix + 1) * w, (iy + 1) * w)
                if not piece:
                    continue
                a = region_area(piece)
                if a <= 0:
                    continue
                cells.setdefault((ix, iy), []).append((a, piece))
    out = []
    full = w * w
    for (ix, iy), pieces in cells.items():
        a = sum(p[0] for p in pieces)
        wkb = polygons_to_wkb([x for p in pieces for x in polygons(p[1])]) if with_wkb else None
        out.append((ix, iy, a, a >= full * (1 - 1e-9), wkb))
    return out


def _square(x0: float, y0: float, w: float) -> np.ndarray:
    return np.array([[x0, y0], [x0 + w, y0], [x0 + w, y0 + w], [x0, y0 + w], [x0, y0]], dtype=float)


def _strip_rows(strip: list, x0: float, x1: float, w: float, cy0: int, cy1: int) -> tuple[list, list]:
    """Split a column strip's rows into rows crossed by an edge (to clip)
    and rows wholly inside the polygon (full cells, no clipping).

    Edges lying on the strip's own sides come from the column cut and do
    not count. A row no other edge reaches is uniformly inside or outside,
    which one even-odd test of its cell centre decides.
    """
    marked = np.zeros(cy1 - cy0 + 1, dtype=bool)
    for ring in strip:
        a, b = ring[:-1], ring[1:]
        on_side = ((a[:, 0] == x0) & (b[:, 0] == x0)) | ((a[:, 0] == x1) & (b[:, 0] == x1))
        lo = np.minimum(a[:, 1], b[:, 1])[~on_side]
        hi = np.maximum(a[:, 1], b[:, 1])[~on_side]
        r0 = np.clip(np.floor(lo / w).astype(np.int64) - cy0, 0, len(marked) - 1)
        r1 = np.clip(np.floor(hi / w).astype(np.int64) - cy0, 0, len(marked) - 1)
        for s, e in zip(r0, r1):
            marked[s:e + 1] = True
    rest = np.nonzero(~marked)[0]
    inside_rows = []
    if len(rest):
        cx = np.full(len(rest), (x0 + x1) / 2.0)
        cy = (rest + cy0 + 0.5) * w
        parity = np.zeros(len(rest), dtype=bool)
        for ring in strip:
            inside, on = point_in_ring(cx, cy, ring)
            parity ^= inside | on
        inside_rows = [int(r + cy0) for r in rest[parity]]
    edge_rows = [int(r + cy0) for r in np.nonzero(marked)[0]]
    return edge_rows, inside_rows


# ------------------------------------------------------------- hexagonal grid

def hex_cell_area(resolution: int) -> float:
    return EARTH_AREA_M2 / (120.0 * 7.0 ** int(resolution) + 2.0)


def hex_size(resolution: int) -> float:
    """Circumradius in metres of a resolution's hexagon."""
    return math.sqrt(2.0 * hex_cell_area(resolution) / (3.0 * SQRT3))


def lonlat_to_plane(lon, lat, std_parallel: float = 30.0):
    c = math.cos(math.radians(std_parallel))
    lon = np.asarray(lon, dtype=float)
    lat = np.asarray(lat, dtype=float)
    return AUTHALIC_RADIUS * np.radians(lon) * c, AUTHALIC_RADIUS * np.sin(np.radians(lat)) / c


def plane_to_lonlat(x, y, std_parallel: float = 30.0):
    c = math.cos(math.radians(std_parallel))
    lon = np.degrees(np.asarray(x, dtype=float) / (AUTHALIC_RADIUS * c))
    lat = np.degrees(np.arcsin(np.clip(np.asarray(y, dtype=float) * c / AUTHALIC_RADIUS, -1.0, 1.0)))
    return lon, lat


def plane_to_axial(x, y, s: float):
    """Nearest hexagon centre (pointy-top, axial q/r) by cube rounding.

    Rounds with floor(v + 0.5) so the JVM expression gives the same cells.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    qf = (SQRT3 / 3.0 * x - y / 3.0) / s
    rf = (2.0 / 3.0 * y) / s
    sf = -qf - rf
    rq = np.floor(qf + 0.5)
    rr = np.floor(rf + 0.5)
    rs = np.floor(sf + 0.5)
    dq, dr, ds = np.abs(rq - qf), np.abs(rr - rf), np.abs(rs - sf)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    q = np.where(fix_q, -rr - rs, rq)
    r = np.where(fix_r, -rq - rs, rr)
    return q.astype(np.int64), r.astype(np.int64)


def pack_cell(resolution: int, q, r):
    q = np.asarray(q, dtype=np.int64)
    r = np.asarray(r, dtype=np.int64)
    return (np.int64(resolution) << np.int64(56)) + ((q + AXIAL_OFFSET) << np.int64(28)) + (r + AXIAL_OFFSET)


def unpack_cell(cell):
    cell = np.asarray(cell, dtype=np.int64)
    res = cell >> 56
    q = ((cell >> 28) & ((1 << 28) - 1)) - AXIAL_OFFSET
    r = (cell & ((1 << 28) - 1)) - AXIAL_OFFSET
    return res, q, r


def hex_center(q, r, s: float):
    q = np.asarray(q, dtype=float)
    r = np.asarray(r, dtype=float)
    return s * SQRT3 * (q + r / 2.0), s * 1.5 * r


def hex_planes(cx: float, cy: float, s: float) -> np.ndarray:
    """Six half-planes ``a*x + b*y <= c`` bounding a pointy-top hexagon."""
    apothem = s * SQRT3 / 2.0
    out = np.empty((6, 3))
    for k in range(6):
        ang = math.radians(60.0 * k)
        a, b = math.cos(ang), math.sin(ang)
        out[k] = (a, b, a * cx + b * cy + apothem)
    return out


def hex_vertices(cx: float, cy: float, s: float) -> np.ndarray:
    ang = np.radians(30.0 + 60.0 * (np.arange(7) % 6))
    return np.column_stack([cx + s * np.cos(ang), cy + s * np.sin(ang)])


def hex_rows_for(ymin: float, ymax: float, s: float) -> tuple[int, int]:
    return int(math.floor((ymin - s) / (1.5 * s))), int(math.ceil((ymax + s) / (1.5 * s)))


def hex_qrange_for(xmin: float, xmax: float, r: int, s: float) -> tuple[int, int]:
    step = s * SQRT3
    return int(math.floor(xmin / step - r / 2.0)) - 1, int(math.ceil(xmax / step - r / 2.0)) + 1


def hex_chips(polys: list, s: float, block: tuple[int, int, int, int] | None = None,
              with_wkb: bool = False, corners: list | None = None) -> list:
    """Cut plane-coordinate polygons into hexagons of circumradius ``s``.

    Returns ``(q, r, area, is_core, wkb)`` per cell with positive area.
    ``block`` = (q0, r0, q1, r1) limits the work to those axial indices.
    ``corners`` holds, per polygon, the axial indices of its shell's points,
    for callers that find those of many shapes at once.
    """
    cells: dict[tuple[int, int], list] = {}
    full = 1.5 * SQRT3 * s * s
    for part, rings in enumerate(polys):
        if not rings or len(rings[0]) < 4:
            continue
        rings, sh = region(rings), rings[0]
        # a part whose vertices all fall in one hexagon lies inside it (the
        # cell is convex): the chip is the part itself, no clipping needed
        vq, vr = corners[part].T if corners else plane_to_axial(sh[:, 0], sh[:, 1], s)
        if (vq == vq[0]).all() and (vr == vr[0]).all():
            cq, cr = int(vq[0]), int(vr[0])
            if block is None or (block[0] <= cq <= block[2] and block[1] <= cr <= block[3]):
                a = region_area(rings)
                if a > 0:
                    cells.setdefault((cq, cr), []).append((a, rings))
            continue
        xmin, ymin = sh[:, 0].min(), sh[:, 1].min()
        xmax, ymax = sh[:, 0].max(), sh[:, 1].max()
        r0, r1 = hex_rows_for(ymin, ymax, s)
        if block is not None:
            r0, r1 = max(r0, block[1]), min(r1, block[3])
        for r in range(r0, r1 + 1):
            cy = 1.5 * s * r
            if ymax <= cy - s or ymin >= cy + s:
                continue
            strip = clip_box(rings, -math.inf, cy - s, math.inf, cy + s)
            if not strip:
                continue
            sx0, sx1 = min(x[:, 0].min() for x in strip), max(x[:, 0].max() for x in strip)
            q0, q1 = hex_qrange_for(sx0, sx1, r, s)
            if block is not None:
                q0, q1 = max(q0, block[0]), min(q1, block[2])
            if q1 < q0:
                continue
            half = s * SQRT3 / 2.0
            edge_q, inside_q = _hex_row_cells(strip, r, cy, s, q0, q1)
            for q in inside_q:
                cells.setdefault((q, r), []).append((full, [hex_vertices(s * SQRT3 * (q + r / 2.0), cy, s)]))
            for q in edge_q:
                cx = s * SQRT3 * (q + r / 2.0)
                if cx + half <= sx0 or cx - half >= sx1:
                    continue
                piece = clip_box(strip, cx - half, cy - s, cx + half, cy + s)
                if not piece:
                    continue
                piece = clip_convex(piece, hex_planes(cx, cy, s))
                if not piece:
                    continue
                a = region_area(piece)
                if a <= 0:
                    continue
                cells.setdefault((q, r), []).append((a, piece))
    out = []
    for (q, r), pieces in cells.items():
        a = sum(p[0] for p in pieces)
        wkb = polygons_to_wkb([x for p in pieces for x in polygons(p[1])]) if with_wkb else None
        out.append((q, r, a, a >= full * (1 - 1e-9), wkb))
    return out


def _hex_row_cells(strip: list, r: int, cy: float, s: float, q0: int, q1: int) -> tuple[list, list]:
    """Split a hexagon row's candidate cells into cells an edge may cross
    (to clip) and cells wholly inside the polygon (full, no clipping).

    Within the row's strip, an edge whose x-range misses a hexagon's
    x-range cannot enter it; edges lying on the strip's own top and bottom
    come from the row cut and touch a hexagon at most in a vertex. A cell
    no edge reaches is uniformly inside or outside, which one even-odd test
    of its centre decides.
    """
    step, half = s * SQRT3, s * SQRT3 / 2.0
    marked = np.zeros(q1 - q0 + 1, dtype=bool)
    top, bottom = cy + s, cy - s
    for ring in strip:
        a, b = ring[:-1], ring[1:]
        on_side = ((a[:, 1] == top) & (b[:, 1] == top)) | ((a[:, 1] == bottom) & (b[:, 1] == bottom))
        lo = np.minimum(a[:, 0], b[:, 0])[~on_side]
        hi = np.maximum(a[:, 0], b[:, 0])[~on_side]
        k0 = np.clip(np.ceil((lo - half) / step - r / 2.0).astype(np.int64) - 1 - q0, 0, len(marked) - 1)
        k1 = np.clip(np.floor((hi + half) / step - r / 2.0).astype(np.int64) + 1 - q0, 0, len(marked) - 1)
        for i, j in zip(k0, k1):
            marked[i:j + 1] = True
    rest = np.nonzero(~marked)[0]
    inside_q = []
    if len(rest):
        cx = (rest + q0 + r / 2.0) * step
        cyy = np.full(len(rest), cy)
        parity = np.zeros(len(rest), dtype=bool)
        for ring in strip:
            inside, on = point_in_ring(cx, cyy, ring)
            parity ^= inside | on
        inside_q = [int(q + q0) for q in rest[parity]]
    return [int(q + q0) for q in np.nonzero(marked)[0]], inside_q


def hex_line_pieces(line: np.ndarray, s: float) -> list:
    """Split a plane-coordinate polyline at hexagon borders.

    Returns ``(q, r, x0, y0, x1, y1)`` per piece of positive length.

    Every hexagon edge lies on a line of one of three families (normals at
    0, 60 and 120 degrees) spaced ``s * sqrt(3) / 2`` apart; together the
    families cut the plane into triangles that each lie in one hexagon. So
    each segment is cut wherever it crosses any line of the families, all
    segments at once, and each piece goes to the cell holding its midpoint;
    a piece on a border belongs to exactly one cell.
    """
    if len(line) < 2:
        return []
    p, q = line[:-1], line[1:]
    keep = np.any(q != p, axis=1)
    p, q = p[keep], q[keep]
    if not len(p):
        return []
    d = s * SQRT3 / 2.0
    seg_ids, ts = [np.arange(len(p)), np.arange(len(p))], [np.zeros(len(p)), np.ones(len(p))]
    for ang in (0.0, 60.0, 120.0):
        n = np.array([math.cos(math.radians(ang)), math.sin(math.radians(ang))])
        v0, v1 = p @ n / d, q @ n / d
        lo, hi = np.minimum(v0, v1), np.maximum(v0, v1)
        k0 = np.floor(lo).astype(np.int64) + 1
        k1 = np.ceil(hi).astype(np.int64) - 1
        count = np.maximum(k1 - k0 + 1, 0)
        if not count.sum():
            continue
        seg = np.repeat(np.arange(len(p)), count)
        first = np.repeat(k0, count)
        offset = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        k = first + offset
        seg_ids.append(seg)
        ts.append((k - v0[seg]) / (v1[seg] - v0[seg]))
    seg = np.concatenate(seg_ids)
    t = np.clip(np.concatenate(ts), 0.0, 1.0)
    order = np.lexsort((t, seg))
    seg, t = seg[order], t[order]
    same = seg[1:] == seg[:-1]
    a_seg, a_t, b_t = seg[:-1][same], t[:-1][same], t[1:][same]
    dvec = q - p
    a = p[a_seg] + a_t[:, None] * dvec[a_seg]
    b = p[a_seg] + b_t[:, None] * dvec[a_seg]
    pos = np.any(b != a, axis=1)
    a, b = a[pos], b[pos]
    if not len(a):
        return []
    mid = (a + b) / 2.0
    cq, cr = plane_to_axial(mid[:, 0], mid[:, 1], s)
    return list(zip(cq.tolist(), cr.tolist(), a[:, 0].tolist(), a[:, 1].tolist(), b[:, 0].tolist(), b[:, 1].tolist()))
