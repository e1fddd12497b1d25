"""Exact area of the union of polygons, by vertical slabs.

All edge end points and pairwise edge crossings split the plane into
vertical slabs in which no two edges cross. Inside a slab the covered
length of a vertical line changes linearly, so the union area of the slab
is its width times the covered length at its middle. The covered length is
the union of every polygon's inside intervals (even-odd rule, so holes are
handled) at that x.
"""

from __future__ import annotations

import numpy as np

from .pairs import CHUNK, close_segments


def _edges(polys: list) -> tuple[np.ndarray, np.ndarray]:
    segs, owner = [], []
    for k, rings in enumerate(polys):
        for ring in rings:
            if len(ring) < 2:
                continue
            s = np.hstack([ring[:-1], ring[1:]])
            segs.append(s)
            owner.append(np.full(len(s), k))
    if not segs:
        return np.zeros((0, 4)), np.zeros(0, dtype=int)
    return np.vstack(segs), np.concatenate(owner)


def _crossing_xs(s: np.ndarray) -> np.ndarray:
    found = list(close_segments(s))
    if not found:
        return np.zeros(0)
    ii, jj = map(np.concatenate, zip(*found))
    a, b = s[ii], s[jj]
    d1x, d1y = a[:, 2] - a[:, 0], a[:, 3] - a[:, 1]
    d2x, d2y = b[:, 2] - b[:, 0], b[:, 3] - b[:, 1]
    den = d1x * d2y - d1y * d2x
    ok = den != 0
    with np.errstate(divide="ignore", invalid="ignore"):
        t = ((b[:, 0] - a[:, 0]) * d2y - (b[:, 1] - a[:, 1]) * d2x) / den
        u = ((b[:, 0] - a[:, 0]) * d1y - (b[:, 1] - a[:, 1]) * d1x) / den
    ok &= (t > 0) & (t < 1) & (u > 0) & (u < 1)
    return (a[ok, 0] + t[ok] * d1x[ok])


def union_area(polys: list) -> float:
    """Area covered by at least one of the polygons (lists of rings)."""
    s_all, own_all = _edges(polys)
    # vertical edges never cross the vertical line through a slab's middle
    keep = s_all[:, 0] != s_all[:, 2]
    s, owner = s_all[keep], own_all[keep]
    if not len(s):
        return 0.0
    xs = np.unique(np.concatenate([s[:, 0], s[:, 2], _crossing_xs(s)]))
    s = np.where((s[:, 0] < s[:, 2])[:, None], s, s[:, [2, 3, 0, 1]])
    slope = (s[:, 3] - s[:, 1]) / (s[:, 2] - s[:, 0])
    middle, width = (xs[:-1] + xs[1:]) / 2, np.diff(xs)
    total, many = 0.0, max(1, CHUNK // len(s))
    for at in range(0, len(middle), many):
        m = middle[at:at + many, None]
        slab, e = np.nonzero((s[:, 0] < m) & (s[:, 2] > m))
        y = s[e, 1] + (m[slab, 0] - s[e, 0]) * slope[e]
        # up a slab's middle line, each polygon is entered and left in turn
        order = np.lexsort((y, owner[e], slab))
        slab, y, step = slab[order], y[order], np.where(np.arange(len(order)) % 2, -1, 1)
        order = np.lexsort((y, slab))
        inside = np.cumsum(step[order])[:-1] > 0
        total += (np.diff(y[order]) * width[at + slab[order][:-1]])[inside].sum()
    return float(total)
