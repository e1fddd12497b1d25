"""Grid cell ids as JVM-side column expressions.

Everything here is built from ``pyspark.sql.functions`` arithmetic, so it
runs inside whole-stage code generation with no Python round trip.

British National Grid
    ``bng_reference`` turns integer cell indices, or coordinates in metres,
    into the grid reference text: two 100 km letters, then ``r-1`` easting
    and ``r-1`` northing digits (truncated). The letters come from the
    25-letter alphabet without I: with ``e = x div 100 km`` and
    ``n = 19 - y div 100 km``, the first letter is at position
    ``n - n mod 5 + (e + 10) div 5`` and the second at
    ``(5 n) mod 25 + e mod 5``.

Hexagonal grid
    ``hex_cell`` maps lon/lat degrees to the packed cell id of
    :mod:`tessera.geometry.grids`, with the same cube rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..geometry.grids import AUTHALIC_RADIUS, AXIAL_OFFSET, SQRT3, hex_size

# the 25 grid letters of the British National Grid (the alphabet without I)
BNG_LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"
BNG_MAX_EASTING = 700_000
BNG_MAX_NORTHING = 1_300_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def bng_reference(ix, iy, resolution: int) -> Column:
    """Grid reference of square cell ``(ix, iy)`` at ``resolution`` (1..6).

    Cell indices are ``floor(coordinate / cell size)``; null outside the grid.
    """
    r = int(resolution)
    if not 1 <= r <= 6:
        raise ValueError("British National Grid resolution must be 1..6")
    per100 = 10 ** (r - 1)  # cells per 100 km at this resolution
    ix, iy = _c(ix).cast("long"), _c(iy).cast("long")
    e = F.floor(ix / per100).cast("int")
    n = F.lit(19) - F.floor(iy / per100).cast("int")
    first = n - F.pmod(n, F.lit(5)) + F.floor((e + 10) / 5).cast("int")
    second = F.pmod(n * 5, F.lit(25)) + F.pmod(e, F.lit(5))
    letters = F.concat(
        F.substring(F.lit(BNG_LETTERS), first + 1, 1),
        F.substring(F.lit(BNG_LETTERS), second + 1, 1),
    )
    if r == 1:
        ref = letters
    else:
        ref = F.concat(
            letters,
            F.lpad(F.pmod(ix, F.lit(per100)).cast("string"), r - 1, "0"),
            F.lpad(F.pmod(iy, F.lit(per100)).cast("string"), r - 1, "0"),
        )
    max_ix = BNG_MAX_EASTING // 10 ** (6 - r)
    max_iy = BNG_MAX_NORTHING // 10 ** (6 - r)
    inside = (ix >= 0) & (ix < max_ix) & (iy >= 0) & (iy < max_iy)
    return F.when(inside, ref)


def bng_cell_index(coord, resolution: int) -> Column:
    """Integer cell index of a coordinate in metres (half-open cells)."""
    return F.floor(_c(coord) / F.lit(float(10 ** (6 - int(resolution))))).cast("long")


def bng_reference_xy(x, y, resolution: int) -> Column:
    """Grid reference of a point in EPSG:27700 metres; null outside the grid."""
    x, y = _c(x), _c(y)
    inside = (x >= 0) & (x < BNG_MAX_EASTING) & (y >= 0) & (y < BNG_MAX_NORTHING)
    return F.when(inside, bng_reference(bng_cell_index(x, resolution), bng_cell_index(y, resolution), resolution))


def lonlat_to_plane(lon, lat, std_parallel: float = 30.0) -> tuple[Column, Column]:
    c = math.cos(math.radians(std_parallel))
    x = F.lit(AUTHALIC_RADIUS * c) * F.radians(_c(lon))
    y = F.lit(AUTHALIC_RADIUS / c) * F.sin(F.radians(_c(lat)))
    return x, y


def pack_cell(resolution: int, q, r) -> Column:
    return (F.lit(int(resolution)).cast("long") * F.lit(1 << 56)
            + (_c(q).cast("long") + F.lit(AXIAL_OFFSET)) * F.lit(1 << 28)
            + (_c(r).cast("long") + F.lit(AXIAL_OFFSET)))


def plane_to_cell(x, y, resolution: int) -> Column:
    s = hex_size(resolution)
    x, y = _c(x), _c(y)
    qf = (F.lit(SQRT3 / 3.0) * x - y / 3.0) / F.lit(s)
    rf = (F.lit(2.0 / 3.0) * y) / F.lit(s)
    sf = -qf - rf
    rq, rr, rs = F.floor(qf + 0.5), F.floor(rf + 0.5), F.floor(sf + 0.5)
    dq, dr, ds = F.abs(rq - qf), F.abs(rr - rf), F.abs(rs - sf)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    q = F.when(fix_q, -rr - rs).otherwise(rq)
    r = F.when(fix_r, -rq - rs).otherwise(rr)
    return pack_cell(resolution, q, r)


def hex_cell(lon, lat, resolution: int = 7, std_parallel: float = 30.0) -> Column:
    """Packed hexagonal cell id of lon/lat degrees at ``resolution``."""
    x, y = lonlat_to_plane(lon, lat, std_parallel)
    return plane_to_cell(x, y, resolution)


def cell_resolution(cell) -> Column:
    return F.shiftright(_c(cell), 56).cast("int")


def cell_axial(cell) -> tuple[Column, Column]:
    c = _c(cell)
    q = F.shiftright(c, 28).bitwiseAND(F.lit((1 << 28) - 1)) - F.lit(AXIAL_OFFSET)
    r = c.bitwiseAND(F.lit((1 << 28) - 1)) - F.lit(AXIAL_OFFSET)
    return q, r


# axial offsets of the six edge-sharing neighbours of a hexagon
HEX_NEIGHBOUR_OFFSETS = [(1, 0), (1, -1), (0, -1), (-1, 0), (-1, 1), (0, 1)]


def hex_neighbours(cell) -> Column:
    """Array of the six edge-sharing neighbour ids of a packed cell."""
    q, r = cell_axial(cell)
    res = cell_resolution(cell)
    return F.array(*[
        res.cast("long") * F.lit(1 << 56) + (q + dq + F.lit(AXIAL_OFFSET)) * F.lit(1 << 28) + (r + dr + F.lit(AXIAL_OFFSET))
        for dq, dr in HEX_NEIGHBOUR_OFFSETS
    ])
