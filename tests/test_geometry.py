"""Geometry helpers: WKB codec, validity reasons, clipping laws, grids and
projections, checked against closed forms and published control points."""

from __future__ import annotations

import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.geometry import grids as G
from tessera.geometry import validity as V
from tessera.geometry.crs import CLARKE1866, CONUS_ALBERS, Albers
from tessera.geometry.union import union_area


def box(x0, y0, x1, y1):
    return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], float)


def test_square_chips_follow_worked_example():
    # warning (100,100,900,900) and (200,200,1500,800) from (400000, 300000)
    ox, oy = 400000, 300000
    a = G.square_chips([[box(ox + 100, oy + 100, ox + 900, oy + 900)]], 1000.0)
    assert [(c[0], c[1]) for c in a] == [(400, 300)]
    b = sorted(G.square_chips([[box(ox + 200, oy + 200, ox + 1500, oy + 800)]], 1000.0))
    assert [(c[0], c[1]) for c in b] == [(400, 300), (401, 300)]
    assert abs(b[0][2] - 480000) < 1e-6 and abs(b[1][2] - 300000) < 1e-6
    # a box that is exactly one cell is one core chip, not two
    c = G.square_chips([[box(ox, oy, ox + 1000, oy + 1000)]], 1000.0)
    assert len(c) == 1 and c[0][3]


def test_hole_swallowing_a_cell_and_u_shape():
    shell = box(0, 0, 5000, 5000)
    hole = box(1000, 1000, 2000, 2000)
    chips = G.square_chips([[shell, hole]], 1000.0)
    cells = {(c[0], c[1]) for c in chips}
    assert (1, 1) not in cells and len(cells) == 24
    u = np.array([[0, 0], [3000, 0], [3000, 900], [2000, 900], [2000, 500], [1000, 500], [1000, 900], [0, 900], [0, 0]], float)
    chips = G.square_chips([[u]], 1000.0)
    assert abs(sum(c[2] for c in chips) - V.polygon_area([u])) < 1e-6


@settings(max_examples=30, deadline=None)
@given(st.floats(-100, -70), st.floats(30, 50), st.floats(0.01, 0.3), st.floats(0.01, 0.3))
def test_hex_chip_areas_conserve_area(lon, lat, dlon, dlat):
    x, y = G.lonlat_to_plane(np.array([lon, lon + dlon, lon]), np.array([lat, lat, lat + dlat]))
    tri = np.array([[x[0], y[0]], [x[1], y[1]], [x[2], y[2]], [x[0], y[0]]])
    s = G.hex_size(7)
    chips = G.hex_chips([[tri]], s)
    total = abs(V.ring_area(tri))
    assert abs(sum(c[2] for c in chips) - total) <= 1e-6 * total
    assert len({(c[0], c[1]) for c in chips}) == len(chips)


def test_hex_line_pieces_conserve_length():
    x, y = G.lonlat_to_plane(np.array([-75.0, -74.6, -74.9]), np.array([42.0, 42.3, 42.5]))
    line = np.column_stack([x, y])
    pieces = G.hex_line_pieces(line, G.hex_size(7))
    total = sum(np.hypot(p[4] - p[2], p[5] - p[3]) for p in pieces)
    assert abs(total - V.line_length(line)) < 1e-6


def test_hex_cell_area_at_resolution_7():
    assert abs(G.hex_cell_area(7) / 1e6 - 5.1613) < 1e-3


def test_albers_control_points():
    x, y = Albers(ellipsoid=CLARKE1866).forward(-75.0, 35.0)
    assert abs(x - 1885472.7) < 0.1 and abs(y - 1535925.0) < 0.1
    lon, lat = CONUS_ALBERS.inverse(0.0, 0.0)
    assert abs(lon + 96) < 1e-9 and abs(lat - 23) < 1e-9
    lon, lat = CONUS_ALBERS.inverse(*CONUS_ALBERS.forward(-73.5, 42.25))
    assert abs(lon + 73.5) < 1e-9 and abs(lat - 42.25) < 1e-9


def test_union_area_counts_overlaps_once():
    assert abs(union_area([[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]]) - 7.0) < 1e-12
    assert abs(union_area([[box(0, 0, 4, 4), box(1, 1, 3, 3)], [box(2, 2, 5, 5)]]) - 18.0) < 1e-12


def test_large_polygons_use_full_cells_and_conserve_area():
    s = G.hex_size(7)
    x, y = G.lonlat_to_plane(np.array([-76.0, -74.0]), np.array([42.0, 43.5]))
    big = box(x[0], y[0], x[1], y[1])
    lake = box(x[0] + 20000, y[0] + 20000, x[0] + 60000, y[0] + 50000)
    chips = G.hex_chips([[big, lake]], s)
    total = V.polygon_area([big, lake])
    assert abs(sum(c[2] for c in chips) - total) <= 1e-6 * total
    assert sum(1 for c in chips if c[3]) > 0.8 * len(chips)
    sq = G.square_chips([[box(0, 0, 40000, 30000), box(5000, 5000, 9000, 9000)]], 1000.0)
    assert abs(sum(c[2] for c in sq) - (40000 * 30000 - 16e6)) < 1e-3
    assert len(sq) == 40 * 30 - 16
