"""The British National Grid: published control points, and whole layers there and back."""

import numpy as np

from tessera.geometry import crs


def degrees(d, m, s):
    return d + m / 60 + s / 3600


def test_projection_control_point():
    """The worked example of the Ordnance Survey's guide to coordinate systems."""
    lon, lat = degrees(1, 43, 4.5177), degrees(52, 39, 27.2531)
    x, y = crs.NATIONAL_GRID.forward(lon, lat)
    assert abs(x - 651409.903) < 0.001 and abs(y - 313177.270) < 0.001
    back = crs.NATIONAL_GRID.inverse(x, y)
    assert abs(back[0] - lon) < 1e-11 and abs(back[1] - lat) < 1e-11


def test_datum_shift_control_point():
    lon, lat = crs.to_lonlat(np.array([[651409.792, 313177.448]]), 27700)[0]
    assert abs(lon - degrees(1, 42, 57.8663)) < 0.0001 and abs(lat - degrees(52, 39, 28.8282)) < 0.0001


def test_there_and_back_over_the_whole_grid():
    x, y = np.meshgrid(np.arange(0, 700_001, 50_000.0), np.arange(0, 1_300_001, 50_000.0))
    xy = np.column_stack([x.ravel(), y.ravel()])
    ll = crs.transform(xy, 27700, 4326)
    assert np.abs(crs.transform(ll, 4326, 27700) - xy).max() < 0.005
    assert ll[:, 0].min() > -10 and ll[:, 0].max() < 4 and ll[:, 1].min() > 49 and ll[:, 1].max() < 62
