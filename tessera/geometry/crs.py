"""Coordinate transforms between the reference systems the layers use.

Supported EPSG codes:

* 4326 — longitude/latitude degrees (WGS84); 4269 (NAD83) is taken as equal.
* 5070 — NAD83 / Conus Albers: Albers equal-area conic on the GRS80
  ellipsoid, standard parallels 29.5 and 45.5 degrees, origin 23 N, 96 W,
  no false easting or northing. Formulas follow Snyder, *Map Projections: A
  Working Manual* (1987), equations 14-3 to 14-21.
* 27700 — OSGB36 / British National Grid: transverse Mercator on the Airy 1830
  ellipsoid by Krueger's series in the third flattening (to its fourth power),
  and a seven-parameter shift between the datums of OSGB36 and WGS84. The shift
  is within some metres of the official grid of corrections.

Transforms are vectorised over ``(n, 2)`` arrays.
"""

from __future__ import annotations

import math

import numpy as np

GRS80 = (6378137.0, 1.0 / 298.257222101)
CLARKE1866 = (6378206.4, 1.0 / 294.978698214)

AIRY1830 = (6377563.396, 1.0 - 6356256.909 / 6377563.396)
WGS84 = (6378137.0, 1.0 / 298.257223563)

LONLAT_SRIDS = (4326, 4269)


class Albers:
    """Albers equal-area conic projection on an ellipsoid."""

    def __init__(self, lat1=29.5, lat2=45.5, lat0=23.0, lon0=-96.0, ellipsoid=GRS80):
        a, f = ellipsoid
        self.a = a
        self.e2 = f * (2.0 - f)
        self.e = math.sqrt(self.e2)
        self.lon0 = math.radians(lon0)
        m1, m2 = self._m(math.radians(lat1)), self._m(math.radians(lat2))
        q1, q2, q0 = self._q(math.radians(lat1)), self._q(math.radians(lat2)), self._q(math.radians(lat0))
        self.n = (m1 * m1 - m2 * m2) / (q2 - q1)
        self.C = m1 * m1 + self.n * q1
        self.rho0 = a * math.sqrt(self.C - self.n * q0) / self.n
        self.qp = float(self._q(math.pi / 2))

    def _m(self, phi):
        s = np.sin(phi)
        return np.cos(phi) / np.sqrt(1.0 - self.e2 * s * s)

    def _q(self, phi):
        s = np.sin(phi)
        e = self.e
        return (1.0 - self.e2) * (s / (1.0 - self.e2 * s * s) - (1.0 / (2.0 * e)) * np.log((1.0 - e * s) / (1.0 + e * s)))

    def forward(self, lon, lat):
        lam = np.radians(np.asarray(lon, dtype=float))
        phi = np.radians(np.asarray(lat, dtype=float))
        rho = self.a * np.sqrt(self.C - self.n * self._q(phi)) / self.n
        theta = self.n * (lam - self.lon0)
        return rho * np.sin(theta), self.rho0 - rho * np.cos(theta)

    def inverse(self, x, y):
        x = np.asarray(x, dtype=float)
        y = np.asarray(y, dtype=float)
        dy = self.rho0 - y
        rho = np.hypot(x, dy)
        theta = np.arctan2(x, dy)
        q = (self.C - (rho * self.n / self.a) ** 2) / self.n
        e, e2 = self.e, self.e2
        # start from the authalic-latitude series (Snyder eq. 3-18), then
        # refine with Newton steps (eq. 14-19) until below 1e-14 rad
        beta = np.arcsin(np.clip(q / self.qp, -1.0, 1.0))
        e4, e6 = e2 * e2, e2 * e2 * e2
        phi = (beta + (e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * np.sin(2 * beta)
               + (23 * e4 / 360 + 251 * e6 / 3780) * np.sin(4 * beta) + (761 * e6 / 45360) * np.sin(6 * beta))
        moving = np.ones(np.shape(phi), dtype=bool)  # a point's result does not depend on the others
        for _ in range(15):
            s = np.sin(phi)
            one = 1.0 - e2 * s * s
            dphi = (one * one) / (2.0 * np.cos(phi)) * (
                q / (1.0 - e2) - s / one + (1.0 / (2.0 * e)) * np.log((1.0 - e * s) / (1.0 + e * s)))
            phi = np.where(moving, phi + dphi, phi)
            moving = moving & (np.abs(dphi) >= 1e-14)
            if not moving.any():
                break
        return np.degrees(self.lon0 + theta / self.n), np.degrees(phi)


class TransverseMercator:
    """Transverse Mercator projection on an ellipsoid."""

    def __init__(self, lat0, lon0, scale, x0, y0, ellipsoid):
        a, f = ellipsoid
        n = f / (2.0 - f)
        self.e = math.sqrt(f * (2.0 - f))
        self.radius = scale * a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        self.to_plane = (n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180, 13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
                         61 * n**3 / 240 - 103 * n**4 / 140, 49561 * n**4 / 161280)
        self.to_sphere = (n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360, n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
                          17 * n**3 / 480 - 37 * n**4 / 840, 4397 * n**4 / 161280)
        self.lon0, self.x0, self.y0 = lon0, x0, 0.0
        self.y0 = y0 - float(self.forward(lon0, lat0)[1])

    def _shifted(self, z, series, sign):
        """Krueger's series at the complex position ``z``."""
        return z + sign * sum(c * np.sin(2 * k * z) for k, c in enumerate(series, 1))

    def forward(self, lon, lat):
        lam = np.radians(np.asarray(lon, dtype=float) - self.lon0)
        s = np.sin(np.radians(np.asarray(lat, dtype=float)))
        t = np.sinh(np.arctanh(s) - self.e * np.arctanh(self.e * s))  # tangent of the conformal latitude
        z = self._shifted(np.arctan2(t, np.cos(lam)) + 1j * np.arcsinh(np.sin(lam) / np.hypot(t, np.cos(lam))), self.to_plane, 1)
        return self.x0 + self.radius * z.imag, self.y0 + self.radius * z.real

    def inverse(self, x, y):
        z = (np.asarray(y, dtype=float) - self.y0 + 1j * (np.asarray(x, dtype=float) - self.x0)) / self.radius
        z = self._shifted(z, self.to_sphere, -1)
        conformal = np.arctanh(np.sin(z.real) / np.cosh(z.imag))
        s = np.tanh(conformal)
        for _ in range(8):  # each step gains more than two digits
            s = np.tanh(conformal + self.e * np.arctanh(self.e * s))
        return self.lon0 + np.degrees(np.arctan2(np.sinh(z.imag), np.cos(z.real))), np.degrees(np.arcsin(s))


class DatumShift:
    """Seven-parameter shift (metres, seconds of arc, parts per million) of longitudes and latitudes to another datum."""

    def __init__(self, move, turn, ppm, source, target):
        x, y, z = np.radians(np.array(turn) / 3600.0)
        self.move, self.source, self.target = np.array(move), source, target
        self.matrix = np.array([[0, -z, y], [z, 0, -x], [-y, x, 0]]) + (1 + ppm * 1e-6) * np.eye(3)

    @staticmethod
    def _to_space(lon, lat, ellipsoid):
        a, f = ellipsoid
        e2, lam, phi = f * (2 - f), np.radians(lon), np.radians(lat)
        nu = a / np.sqrt(1 - e2 * np.sin(phi) ** 2)
        return np.stack([nu * np.cos(phi) * np.cos(lam), nu * np.cos(phi) * np.sin(lam), nu * (1 - e2) * np.sin(phi)], -1)

    @staticmethod
    def _from_space(xyz, ellipsoid):
        a, f = ellipsoid
        e2, p = f * (2 - f), np.hypot(xyz[..., 0], xyz[..., 1])
        phi = np.arctan2(xyz[..., 2], p * (1 - e2))
        for _ in range(6):
            phi = np.arctan2(xyz[..., 2] + e2 * a / np.sqrt(1 - e2 * np.sin(phi) ** 2) * np.sin(phi), p)
        return np.degrees(np.arctan2(xyz[..., 1], xyz[..., 0])), np.degrees(phi)

    def forward(self, lon, lat):
        return self._from_space(self._to_space(lon, lat, self.source) @ self.matrix.T + self.move, self.target)

    def inverse(self, lon, lat):
        return self._from_space((self._to_space(lon, lat, self.target) - self.move) @ np.linalg.inv(self.matrix).T, self.source)


CONUS_ALBERS = Albers()
NATIONAL_GRID = TransverseMercator(lat0=49.0, lon0=-2.0, scale=0.9996012717, x0=400000.0, y0=-100000.0, ellipsoid=AIRY1830)
OSGB36_TO_WGS84 = DatumShift((446.448, -125.157, 542.060), (0.1502, 0.2470, 0.8421), -20.4894, AIRY1830, WGS84)


def to_lonlat(xy: np.ndarray, srid: int) -> np.ndarray:
    """Transform an ``(n, 2)`` array from ``srid`` to lon/lat degrees."""
    srid = int(srid)
    if srid in LONLAT_SRIDS:
        return xy
    if srid == 5070:
        lon, lat = CONUS_ALBERS.inverse(xy[:, 0], xy[:, 1])
        return np.column_stack([lon, lat])
    if srid == 27700:
        return np.column_stack(OSGB36_TO_WGS84.forward(*NATIONAL_GRID.inverse(xy[:, 0], xy[:, 1])))
    raise ValueError(f"unsupported SRID {srid}")


def from_lonlat(xy: np.ndarray, srid: int) -> np.ndarray:
    srid = int(srid)
    if srid in LONLAT_SRIDS:
        return xy
    if srid == 5070:
        x, y = CONUS_ALBERS.forward(xy[:, 0], xy[:, 1])
        return np.column_stack([x, y])
    if srid == 27700:
        return np.column_stack(NATIONAL_GRID.forward(*OSGB36_TO_WGS84.inverse(xy[:, 0], xy[:, 1])))
    raise ValueError(f"unsupported SRID {srid}")


def transform(xy: np.ndarray, src: int, dst: int) -> np.ndarray:
    if int(src) == int(dst) or (int(src) in LONLAT_SRIDS and int(dst) in LONLAT_SRIDS):
        return xy
    return from_lonlat(to_lonlat(xy, src), dst)


def is_supported(srid) -> bool:
    return srid is not None and int(srid) in (*LONLAT_SRIDS, 5070, 27700)
