import numpy as np
import pytest

from tessera.llm import embedding_dedup


def made_up_vectors():
    """Loose clusters, chains, copies and odd rows."""
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rnd.normal(0, 0.35, 6)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(50)] + [(2000, [2 * x for x in rows[8][1]]), (2001, [1e200] * 6), (2002, [1e-200] * 6)]
    rows += [(3000, None), (3001, [0.0] * 6), (3002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (3003, [float("nan")] * 6), (3004, [float("inf")] * 6), (3005, []),
             (3006, [1.0, 2.0]), (3007, [1.0, 2.1]), (None, rows[9][1]), (9, rows[9][1])]
    return rows


@pytest.mark.parametrize("sizes", [(8192, 8192, 32768), (40, 16, 64)])
def test_links_equal_brute_force(spark, sizes, monkeypatch):
    for name, size in zip(("CELL", "QUERIES", "MEMBERS"), sizes):
        monkeypatch.setattr(embedding_dedup, name, size)
    rows = made_up_vectors()
    vectors = [embedding_dedup.usable(v) for _, v in rows]
    n, root = len(rows), list(range(len(rows)))
    links = [0] * n
    for i in range(n):
        for j in range(i):
            a, b = vectors[i], vectors[j]
            if a is not None and b is not None and len(a) == len(b):
                a, b = a / abs(a).max(), b / abs(b).max()
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.9:
                    links[i] += 1
                    links[j] += 1
                    if root[i] != root[j]:
                        old, new = root[i], root[j]
                        root = [new if r == old else r for r in root]
    least = {r: min((rows[i][0] for i in range(n) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    want = [(rows[i][0], links[i], least[root[i]], rows[i][0] == least[root[i]]) for i in range(n)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, copies int").repartition(3)
    got = [tuple(r) for r in embedding_dedup.linked_vectors(table).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert embedding_dedup.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
