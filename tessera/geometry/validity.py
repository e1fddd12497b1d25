"""OGC Simple Features validity with a reason for each failure.

Reasons are checked in a fixed order so every unusable feature gets exactly
one: ``null`` (no bytes), ``malformed`` (bytes do not parse), ``empty``
(no points), ``unclosed`` (a polygon ring whose ends differ) and
``invalid`` (any other broken rule).

Polygon rules: finite coordinates; closed rings of at least four points
with three distinct ones; simple rings (no self-crossing or self-touch);
rings never cross and touch in single points only; holes lie inside the shell
and not inside each other; the interior is in one piece. Touching rings can cut
it: rings and the points where they meet form a graph, and a closed way in that
graph fences something off. Multi-polygon parts must not cross or overlap. Lines
need at least two distinct points per part.

All segments of a shape are compared in one pass over the pairs that come
close to each other, and rings are nested by one ray from each.
"""

from __future__ import annotations

import numpy as np

from .pairs import above, close_segments, segments
from .wkb import Geometry, try_decode


def _dedupe(ring: np.ndarray) -> np.ndarray:
    if len(ring) < 2:
        return ring
    keep = np.ones(len(ring), dtype=bool)
    keep[1:] = np.any(ring[1:] != ring[:-1], axis=1)
    return ring[keep]


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _classify(sa, sb, ii, jj):
    """For candidate pairs return (intersects, proper, collinear_overlap)."""
    a, b = sa[ii], sb[jj]
    d1 = _orient(b[:, 0], b[:, 1], b[:, 2], b[:, 3], a[:, 0], a[:, 1])
    d2 = _orient(b[:, 0], b[:, 1], b[:, 2], b[:, 3], a[:, 2], a[:, 3])
    d3 = _orient(a[:, 0], a[:, 1], a[:, 2], a[:, 3], b[:, 0], b[:, 1])
    d4 = _orient(a[:, 0], a[:, 1], a[:, 2], a[:, 3], b[:, 2], b[:, 3])
    proper = (np.sign(d1) * np.sign(d2) < 0) & (np.sign(d3) * np.sign(d4) < 0)
    collinear = (d1 == 0) & (d2 == 0)
    # touching: an endpoint of one lies on the other (bbox already overlaps)
    def on_seg(px, py, s, d):
        return (d == 0) & (px >= np.minimum(s[:, 0], s[:, 2])) & (px <= np.maximum(s[:, 0], s[:, 2])) & (
            py >= np.minimum(s[:, 1], s[:, 3])) & (py <= np.maximum(s[:, 1], s[:, 3]))
    t1 = on_seg(a[:, 0], a[:, 1], b, d1)
    t2 = on_seg(a[:, 2], a[:, 3], b, d2)
    t3 = on_seg(b[:, 0], b[:, 1], a, d3)
    t4 = on_seg(b[:, 2], b[:, 3], a, d4)
    touch = t1 | t2 | t3 | t4
    overlap = np.zeros(len(ii), dtype=bool)
    if collinear.any():
        idx = np.nonzero(collinear)[0]
        aa, bb = a[idx], b[idx]
        # project on the dominant axis and test for a positive-length overlap
        dx = np.abs(aa[:, 2] - aa[:, 0]) >= np.abs(aa[:, 3] - aa[:, 1])
        a0 = np.where(dx, aa[:, 0], aa[:, 1])
        a1 = np.where(dx, aa[:, 2], aa[:, 3])
        b0 = np.where(dx, bb[:, 0], bb[:, 1])
        b1 = np.where(dx, bb[:, 2], bb[:, 3])
        lo = np.maximum(np.minimum(a0, a1), np.minimum(b0, b1))
        hi = np.minimum(np.maximum(a0, a1), np.maximum(b0, b1))
        overlap[idx] = hi > lo
    return proper | touch, proper, overlap, (t1, t2, t3, t4)


def point_in_ring(px: np.ndarray, py: np.ndarray, ring: np.ndarray):
    """Return (inside, on_boundary) arrays for points against one closed ring."""
    x0, y0 = ring[:-1, 0], ring[:-1, 1]
    x1, y1 = ring[1:, 0], ring[1:, 1]
    px = np.asarray(px, dtype=float)[:, None]
    py = np.asarray(py, dtype=float)[:, None]
    cond = (y0 > py) != (y1 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    crosses = cond & (px < xint)
    inside = (np.count_nonzero(crosses, axis=1) % 2) == 1
    cross = _orient(x0, y0, x1, y1, px, py)
    on = (cross == 0) & (px >= np.minimum(x0, x1)) & (px <= np.maximum(x0, x1)) & (
        py >= np.minimum(y0, y1)) & (py <= np.maximum(y0, y1))
    on_b = on.any(axis=1)
    return inside & ~on_b, on_b


def _closed_way(meetings: set[tuple[int, tuple[float, float]]]) -> bool:
    """Whether rings and meeting points, linked where a ring has a point, form a cycle."""
    group: dict = {}

    def top(x):
        while group.setdefault(x, x) != x:
            group[x] = x = group[group[x]]
        return x

    for ring, point in meetings:
        a, b = top(ring), top(point)
        if a == b:
            return True
        group[a] = b
    return False


def _free_point(ring: np.ndarray, taken: set[tuple[float, float]]) -> np.ndarray:
    """A point of the ring where no other ring touches it."""
    for points in (ring[:-1], (ring[:-1] + ring[1:]) / 2, (3 * ring[:-1] + ring[1:]) / 4):
        for p in points:
            if tuple(p.tolist()) not in taken:
                return p
    return ring[0]


def touching_ends(sa: np.ndarray, sb: np.ndarray, ii: np.ndarray, jj: np.ndarray) -> tuple:
    """For pairs of close segments: whether the first's start and end lie on the second, then the reverse."""
    return _classify(sa, sb, ii, jj)[3]


def _containing(rings: list, segs: np.ndarray, of: np.ndarray, touched: dict) -> set[tuple[int, int]]:
    """Pairs of a ring and a ring that contains it."""
    points = np.array([_free_point(r, touched.get(k, set())) for k, r in enumerate(rings)])
    crossed = [np.unique(i * len(rings) + of[j], return_counts=True) for i, j in above(points[:, 0], points[:, 1], segs)]
    times: dict[int, int] = {}
    for keys, counts in crossed:
        for key, count in zip(keys.tolist(), counts.tolist()):
            times[key] = times.get(key, 0) + count
    return {divmod(key, len(rings)) for key, count in times.items() if count % 2 and key // len(rings) != key % len(rings)}


def areal_reason(polys: list) -> str | None:
    """Reason polygons (lists of rings, the shell first) are not valid, or None."""
    for rings in polys:
        for ring in rings:
            if len(ring) < 2 or np.any(ring[0] != ring[-1]):
                return "unclosed"
    rings = [_dedupe(ring) for rings in polys for ring in rings]
    if any(len(r) < 4 or not np.isfinite(r).all() for r in rings):
        return "invalid"
    part = np.repeat(np.arange(len(polys)), [len(p) for p in polys])
    shell = np.concatenate([[True], part[1:] != part[:-1]])

    segs = np.vstack([segments(r) for r in rings])
    sizes = np.array([len(r) - 1 for r in rings])
    of = np.repeat(np.arange(len(rings)), sizes)
    first = np.cumsum(sizes) - sizes
    meetings: dict[int, set] = {}
    touched: dict[int, set] = {}
    for i, j in close_segments(segs):
        hit, proper, overlap, ends = _classify(segs, segs, i, j)
        if np.any(proper) or np.any(overlap):
            return "invalid"
        own = of[i] == of[j]
        neighbours = own & ((j == i + 1) | ((i == first[of[i]]) & (j == i + sizes[of[i]] - 1)))
        if np.any(hit & own & ~neighbours):
            return "invalid"
        for k in np.nonzero(hit & ~own)[0].tolist():
            a, b = segs[i[k]], segs[j[k]]
            x, y = next(p for p, at in zip((a[:2], a[2:], b[:2], b[2:]), ends) if at[k]).tolist()
            for ring in (int(of[i[k]]), int(of[j[k]])):
                touched.setdefault(ring, set()).add((x, y))
                if part[of[i[k]]] == part[of[j[k]]]:
                    meetings.setdefault(int(part[ring]), set()).add((ring, (x, y)))
    if any(map(_closed_way, meetings.values())):
        return "invalid"
    if len(rings) == 1:
        return None
    within: dict[int, list[int]] = {}
    for inner, outer in _containing(rings, segs, of, touched):
        within.setdefault(inner, []).append(outer)
    for ring in range(len(rings)):
        outer = np.array(within.get(ring, []), dtype=np.int64)
        own = outer[part[outer] == part[ring]]
        if (len(own) if shell[ring] else len(own) != 1 or not shell[own[0]]):
            return "invalid"
        if shell[ring] and np.any(np.bincount(part[outer]) % 2):  # inside another part and not in a hole of it
            return "invalid"
    return None


def line_reason(lines: list) -> str | None:
    """Lines need at least two distinct points in every part."""
    for part in lines:
        if not np.all(np.isfinite(part)):
            return "invalid"
        if len(_dedupe(part)) < 2:
            return "invalid"
    return None


def geometry_reason(g: Geometry) -> str | None:
    if g.is_empty:
        return "empty"
    if g.kind in ("Polygon", "MultiPolygon"):
        return areal_reason(g.parts)
    if g.kind in ("LineString", "MultiLineString"):
        return line_reason(g.parts)
    for p in g.parts:
        if not np.all(np.isfinite(p)):
            return "invalid"
    return None


#: Rings of at most this many segments are compared whole, many rings at a time.
SMALL_RING = 64
PAIRS_AT_ONCE = 1 << 20


def _surely_simple(rings: np.ndarray) -> np.ndarray:
    """Which of equally long rings are closed, finite, free of repeated points and
    meet themselves only where one segment follows another."""
    n = rings.shape[1] - 1
    good = np.isfinite(rings).all((1, 2)) & (rings[:, 0] == rings[:, -1]).all(1) & (rings[:, 1:] != rings[:, :-1]).any(2).all(1)
    low, high = np.minimum(rings[:, 1:], rings[:, :-1]), np.maximum(rings[:, 1:], rings[:, :-1])
    i, j = np.triu_indices(n, 1)
    near = good[:, None]
    for axis in (0, 1):
        lo, hi = low[:, :, axis], high[:, :, axis]
        near = near & (lo[:, i] <= hi[:, j]) & (lo[:, j] <= hi[:, i])
    ring, pair = np.nonzero(near)
    i, j = i[pair], j[pair]
    segs = np.concatenate([rings[:, :-1], rings[:, 1:]], 2).reshape(-1, 4)
    hit, proper, overlap, _ = _classify(segs, segs, ring * n + i, ring * n + j)
    follows = (j == i + 1) | ((i == 0) & (j == n - 1))
    good[ring[proper | overlap | (hit & ~follows)]] = False
    return good


def geometry_reasons(shapes: list[Geometry]) -> list[str | None]:
    """:func:`geometry_reason` of many shapes. Small polygons without holes are
    judged together; only those in doubt, and all other shapes, one by one."""
    by_size: dict[int, list[int]] = {}
    for k, g in enumerate(shapes):
        if g.kind in ("Polygon", "MultiPolygon") and len(g.parts) == 1 and len(g.parts[0]) == 1 and 4 <= len(g.parts[0][0]) <= SMALL_RING + 1:
            by_size.setdefault(len(g.parts[0][0]), []).append(k)
    valid = np.zeros(len(shapes), dtype=bool)
    for size, found in by_size.items():
        step = max(1, PAIRS_AT_ONCE // (size * size))
        for at in range(0, len(found), step):
            some = found[at:at + step]
            valid[some] = _surely_simple(np.stack([shapes[k].parts[0][0] for k in some]))
    return [None if ok else geometry_reason(g) for g, ok in zip(shapes, valid.tolist())]


def wkb_reason(buf) -> str | None:
    """Reason WKB bytes are unusable, in the order null, malformed, empty,
    unclosed, invalid; None for a valid geometry."""
    if buf is None:
        return "null"
    g = try_decode(buf)
    if g is None:
        return "malformed"
    return geometry_reason(g)


def ring_area(ring: np.ndarray) -> float:
    """Signed shoelace area of a closed ring (counter-clockwise positive)."""
    if len(ring) < 3:
        return 0.0
    # shift to the first vertex: projected coordinates are large, and the
    # cross products would otherwise lose most of their precision
    x, y = ring[:, 0] - ring[0, 0], ring[:, 1] - ring[0, 1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def polygon_area(rings: list) -> float:
    if not rings:
        return 0.0
    return abs(ring_area(rings[0])) - sum(abs(ring_area(h)) for h in rings[1:])


def area(g: Geometry) -> float:
    return float(sum(polygon_area(p) for p in g.polygons))


def line_length(a: np.ndarray) -> float:
    if len(a) < 2:
        return 0.0
    d = np.diff(a, axis=0)
    return float(np.sqrt((d * d).sum(axis=1)).sum())


def length(g: Geometry) -> float:
    return float(sum(line_length(p) for p in g.lines))
