"""Cells cut from polygons: valid, whole, and without overlap."""

import numpy as np

from tessera.geometry import clip as C
from tessera.geometry import validity as V


def ring(*points):
    return np.array([*points, points[0]], float)


def pieces(rings, *bounds):
    out = C.polygons(C.clip_box(C.region(rings), *bounds))
    assert not out or V.areal_reason(out) is None, out
    return out


def test_a_comb_falls_into_pieces_without_bridges():
    comb = ring((0, 0), (9, 0), (9, 5), (7, 5), (7, 1), (5, 1), (5, 5), (3, 5), (3, 1), (1, 1), (1, 5), (0, 5))
    got = pieces([comb], 0, 2, 9, 5)
    assert sorted(V.polygon_area(p) for p in got) == [3, 6, 6] and all(len(p) == 1 for p in got)
