"""Cutting polygons to convex cells, with valid polygons as the result.

A region is a list of closed rings whose inside lies to their left: shells run
counter-clockwise and holes clockwise. Cutting it at a line walks the rings from
where they enter the kept side to where they leave it. Along the line, the
region lies between one point of leaving and one of entering; these pairs are
joined, so a shape that a cell cuts into pieces becomes several rings with
nothing between them. Points on the line count as beyond it. Where two of them
coincide, the way they come from decides their order.

Signed ring areas add up to the region's area.
"""

from __future__ import annotations

import math

import numpy as np

from .pairs import close_segments, segments
from .validity import point_in_ring, ring_area, touching_ends


def _with_meeting_points(rings: list) -> list:
    """``rings`` with a point of their own wherever another ring touches one of their sides."""
    segs = np.vstack([segments(r) for r in rings])
    of = np.repeat(np.arange(len(rings)), [len(r) - 1 for r in rings])
    first = np.searchsorted(of, np.arange(len(rings)))
    new: dict[int, list] = {}
    for i, j in close_segments(segs):
        i, j = i[of[i] != of[j]], j[of[i] != of[j]]
        for point, side, at in zip((segs[i, :2], segs[i, 2:], segs[j, :2], segs[j, 2:]), (j, j, i, i), touching_ends(segs, segs, i, j)):
            for p, k in zip(point[at].tolist(), side[at].tolist()):
                if p != segs[k, :2].tolist() and p != segs[k, 2:].tolist():
                    new.setdefault(k, []).append(p)
    for k in sorted(new, reverse=True):
        start = segs[k, :2]
        points = sorted({tuple(p) for p in new[k]}, key=lambda p: abs(p[0] - start[0]) + abs(p[1] - start[1]))
        rings[of[k]] = np.insert(rings[of[k]], k - first[of[k]] + 1, points, axis=0)
    return rings


def region(rings: list) -> list:
    """A polygon's rings (shell first, then holes), turned so that the inside lies to the left."""
    rings = [ring if (ring_area(ring) > 0) == (k == 0) else ring[::-1] for k, ring in enumerate(rings)]
    return _with_meeting_points(rings) if len(rings) > 1 else rings


def region_area(rings: list) -> float:
    return sum(map(ring_area, rings))


def _crossings(ring: np.ndarray, s: np.ndarray, inner: np.ndarray, outer: np.ndarray, line: tuple[float, float, float]) -> np.ndarray:
    """Points where edges from ``inner`` to ``outer`` vertices reach the line."""
    a, b, c = line
    p, q, before, after = ring[inner], ring[outer], s[inner], s[outer]
    at = p + (before / (before - after))[:, None] * (q - p)
    if not after.all():
        at[after == 0] = q[after == 0]
    if b == 0:
        at[:, 0] = c / a
    elif a == 0:
        at[:, 1] = c / b
    return at


def _order(at: np.ndarray, inner: np.ndarray, depth: np.ndarray, a: float, b: float) -> np.ndarray:
    """Order of crossings along the line; of those in one place, as they would lie a bit further in."""
    along = at @ (-b, a)
    return np.lexsort(((inner @ (-b, a) - along) / -depth, along))


def cut(rings: list, a: float, b: float, c: float) -> list:
    """The part of a region where ``a * x + b * y < c``."""
    sides = [ring @ (a, b) - c for ring in rings]
    if all(s.max() <= 0 for s in sides):
        return rings
    kept, ways, starts, ends = [], [], [], []
    for ring, s in zip(rings, sides):
        inside = s < 0
        if inside.all():
            kept.append(ring)
            continue
        enter = np.nonzero(~inside[:-1] & inside[1:])[0]
        if not len(enter):
            continue
        leave = np.nonzero(inside[:-1] & ~inside[1:])[0]
        if leave[0] < enter[0]:
            leave = np.append(leave[1:], leave[0])
        first = _crossings(ring, s, enter + 1, enter, (a, b, c))
        last = _crossings(ring, s, leave, leave + 1, (a, b, c))
        for k, (i, j) in enumerate(zip((enter + 1).tolist(), leave.tolist())):
            middle = (ring[i:j + 1],) if i <= j else (ring[i:-1], ring[:j + 1])
            ways.append(np.concatenate([first[k:k + 1], *middle, last[k:k + 1]]))
        starts.append((first, ring[enter + 1], s[enter + 1]))
        ends.append((last, ring[leave], s[leave]))
    if not ways:
        return kept
    after = np.zeros(len(ways), dtype=np.int64)
    if len(ways) > 1:  # from the n-th point of leaving to the n-th of entering
        start, end = (_order(*map(np.concatenate, zip(*x)), a, b) for x in (starts, ends))
        after[end] = start
    left = set(range(len(ways)))
    while left:
        k = left.pop()
        parts = [ways[k]]
        while (k := int(after[k])) in left:
            left.remove(k)
            parts.append(ways[k])
        ring = np.concatenate([*parts, parts[0][:1]])
        moved = (ring[1:] != ring[:-1]).any(1)
        if not moved.all():
            ring = ring[np.append(True, moved)]
        if len(ring) > 3:
            kept.append(ring)
    return kept


def clip_box(rings: list, x0: float, y0: float, x1: float, y1: float) -> list:
    """The part of a region inside a box; infinite sides do not cut."""
    for a, b, c in ((-1.0, 0.0, -x0), (1.0, 0.0, x1), (0.0, -1.0, -y0), (0.0, 1.0, y1)):
        if rings and not math.isinf(c):
            rings = cut(rings, a, b, c)
    return rings


def clip_convex(rings: list, planes: np.ndarray) -> list:
    """The part of a region where ``planes[:, :2] @ xy < planes[:, 2]``."""
    for a, b, c in planes.tolist():
        if rings:
            rings = cut(rings, a, b, c)
    return rings


def _simple_rings(ring: np.ndarray) -> list:
    """A ring split where it comes back to one of its points."""
    points = list(map(tuple, ring[:-1].tolist()))
    if len(set(points)) == len(points):
        return [ring]
    out, way, at = [], [], {}
    for point in [*points, points[0]]:
        if point in at:
            loop = way[at[point]:]
            if len(loop) > 2:
                out.append(np.array([*loop, point]))
            for passed in loop[1:]:
                del at[passed]
            del way[at[point] + 1:]
        else:
            at[point] = len(way)
            way.append(point)
    return out


def polygons(rings: list) -> list:
    """The region's polygons: lists of rings, the shell first and each hole with the shell around it."""
    rings = [part for ring in rings for part in _simple_rings(ring)]
    areas = [ring_area(ring) for ring in rings]
    shells = sorted((area, k) for k, area in enumerate(areas) if area > 0)
    out = {k: [rings[k]] for _, k in shells}
    for hole, area in zip(rings, areas):
        if area < 0:
            around = [k for size, k in shells if size > -area]
            if len(around) > 1:
                held = [point_in_ring(hole[:-1, 0], hole[:-1, 1], rings[k]) for k in around]
                around = [k for k, (inside, on) in zip(around, held) if (inside | on).all()]
            if around:
                out[around[0]].append(hole)
    return list(out.values())
