"""Pairs of segments that come close to each other, without comparing all with all.

Segments that follow each other on a ring lie near each other. So runs of them
share a bounding box, neighbouring runs a larger one, and so on up to one box
for all. Two sets of segments are compared from the top down: only parts of
boxes that overlap are looked at again. Boxes have eight sides, as diagonal
lines next to each other would fill the same upright box. Pairs come in chunks
of bounded size, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

RUN = 64
CHUNK = 1 << 20
#: From the sides of a box to the opposite ones.
TURN = np.array([4, 5, 6, 7, 0, 1, 2, 3])


def segments(ring: np.ndarray) -> np.ndarray:
    """``x0, y0, x1, y1`` of each segment of a line or ring."""
    return np.hstack([ring[:-1], ring[1:]])


def _boxes(s: np.ndarray) -> np.ndarray:
    """Least and negated greatest x, y, x + y and x - y of each segment."""
    ends = [np.stack([x, y, x + y, x - y], 1) for x, y in ((s[:, 0], s[:, 1]), (s[:, 2], s[:, 3]))]
    return np.hstack([np.minimum(*ends), -np.maximum(*ends)])


def rays(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Boxes of the vertical lines that run up from points."""
    far = np.full(len(x), -np.inf)
    return np.stack([x, y, x + y, far, -x, far, far, y - x], 1)


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where boxes meet: the least of one is not above the greatest of the other."""
    return ((a + b[:, TURN]) <= 0).all(1)


def _levels(boxes: np.ndarray, run: int) -> list[np.ndarray]:
    levels = [np.minimum.reduceat(boxes, np.arange(0, len(boxes), run))]
    while len(levels[-1]) > 1:
        levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    return levels


def _grown(i: np.ndarray, j: np.ndarray, by: int, n: int, m: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the ``by`` members of each pair of boxes."""
    step = np.arange(by)
    i, j = (i[:, None] * by + step)[:, :, None], (j[:, None] * by + step)[:, None, :]
    there = (i < n) & (j < m)
    if same:
        there &= i <= j
    pair, a, b = np.nonzero(there)
    return i[pair, a, 0], j[pair, 0, b]


def close_pairs(a: np.ndarray, b: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of boxes that overlap: of ``a`` and ``b``, or each pair within ``a`` once."""
    same = b is None
    b = a if same else b
    if not len(a) or not len(b):
        return
    run = min(RUN, max(len(a), len(b)))
    la, lb = _levels(a, run), _levels(b, run)
    la += la[-1:] * (len(lb) - len(la))
    lb += lb[-1:] * (len(la) - len(lb))
    todo = [(len(la) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, i, j = todo.pop()
        by, upper, lower = (2, la[level - 1], lb[level - 1]) if level else (run, a, b)
        most = CHUNK // (by * by)
        if len(i) > most:
            todo.append((level, i[most:], j[most:]))
            i, j = i[:most], j[:most]
        i, j = _grown(i, j, by, len(upper), len(lower), same)
        if same and not level:
            i, j = i[i < j], j[i < j]
        near = _overlap(upper[i], lower[j])
        i, j = i[near], j[near]
        if len(i) and level:
            todo.append((level - 1, i, j))
        elif len(i):
            yield i, j


def close_segments(a: np.ndarray, b: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of segments whose boxes overlap."""
    return close_pairs(_boxes(a), None if b is None else _boxes(b))


def above(x: np.ndarray, y: np.ndarray, s: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of points and the segments that a line straight up from them crosses."""
    for i, j in close_pairs(rays(x, y), _boxes(s)):
        left = np.where((s[j, 0] <= s[j, 2])[:, None], s[j], s[j][:, [2, 3, 0, 1]])
        spans = (left[:, 0] <= x[i]) & (left[:, 2] > x[i])
        side = (left[:, 2] - left[:, 0]) * (y[i] - left[:, 1]) - (left[:, 3] - left[:, 1]) * (x[i] - left[:, 0])
        hit = spans & (side < 0)
        yield i[hit], j[hit]
