"""Validity of shapes with many points, many holes, and rings that touch."""

import time

import numpy as np

from tessera.geometry import validity as V
from tessera.geometry.pairs import close_segments


def ring(*points):
    return np.array([*points, points[0]], float)


def wavy(n, x=0.0, y=0.0, radius=1000.0):
    a = np.linspace(0, 2 * np.pi, n, endpoint=False)
    r = radius * (1 + 0.3 * np.sin(37 * a) + 0.01 * np.sin(1013 * a))
    xy = np.column_stack([x + r * np.cos(a), y + r * np.sin(a)])
    return np.vstack([xy, xy[:1]])


def test_close_segments_equal_a_comparison_of_all():
    rnd = np.random.default_rng(5)
    for n in (1, 2, 63, 64, 65, 700):
        start = rnd.uniform(0, 100, (n, 2))
        s = np.hstack([start, start + rnd.normal(0, 4, (n, 2))])
        want = set()
        for i in range(n):
            for j in range(i + 1, n):
                boxes = [np.array([[x, y, x + y, x - y] for x, y in (t[:2], t[2:])]) for t in (s[i], s[j])]
                if np.all(boxes[0].min(0) <= boxes[1].max(0)) and np.all(boxes[1].min(0) <= boxes[0].max(0)):
                    want.add((i, j))
        got = [p for i, j in close_segments(s) for p in zip(i.tolist(), j.tolist())]
        assert len(got) == len(set(got)) and set(got) == want


def test_long_rings_take_seconds():
    started = time.time()
    good = wavy(100_000)
    assert V.areal_reason([[good]]) is None
    bad = good.copy()
    bad[50_000] = bad[10]
    assert V.areal_reason([[bad]]) == "invalid"
    zigzag = np.column_stack([np.tile([0.0, 1000.0], 25_000), np.arange(50_000) * 0.01])
    comb = np.vstack([zigzag, [[-5.0, 500.0]], [[-5.0, 0.0]], zigzag[:1]])
    assert V.areal_reason([[comb]]) is None
    assert time.time() - started < 60
