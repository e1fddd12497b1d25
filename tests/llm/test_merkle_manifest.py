import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle_manifest as M

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """All layers of one tree, without superblocks."""
    layers = [nodes]
    while len(layers[-1]) > 1:
        layers.append([H("".join(layers[-1][i:i + 2])) for i in range(0, len(layers[-1]), 2)])
    return layers


def siblings(layers, i):
    out = []
    for layer in layers[:-1]:
        run = range(i // 2 * 2, min(i // 2 * 2 + 2, len(layer)))
        out += [layer[j] for j in run if j != i]
        i //= 2
    return out


def brute(rows):
    """(doc_id, leaf, subroot, root, proof) of every row."""
    trees = defaultdict(list)
    for row in rows:
        leaf = H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        trees[row[2]].append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    layers = {name: climb([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    top = climb([layers[name][-1][0] for name in names])
    out = []
    for t, name in enumerate(names):
        for i, (known, key, leaf) in enumerate(sorted(trees[name])):
            out.append((key if known else None, leaf, layers[name][-1][0], top[-1][0], H("".join(siblings(layers[name], i) + siblings(top, t)))))
    return out


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_equals_a_brute_force_version(spark, levels):
    rows = [(i, f"s{i % 3}", "en" if i % 4 else "de", 5 * i, "x" * i) for i in range(40)]
    rows += [(100, None, None, None, None), (101, "", "", 0, ""), (102, "a", "Ü", -1, "é\n:7"), (2**62 + 1, "a", "en", 1, "z" * 500_000)]
    rows += [(7, "s1", "en", 35, "x" * 7)] * 3 + [(7, "other", "en", 1, "-"), (None, "s", "en", 1, "t"), (None, "s", None, 1, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").withColumn("leaf", F.lit("L")).repartition(5)
    got = M.merkle_manifest(docs, FIELDS, "doc_id", "lang", siblings=levels == 2, levels=levels).collect()
    order = lambda x: tuple(map(str, x))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=order) == sorted(brute(rows), key=order)
    assert all(r.verified and r.folded_root == r.root for r in got)
    if levels == 2:
        assert all(M.fold(r.leaf, r.siblings) == r.root and M.fold(H("other"), r.siblings) != r.root for r in got)


def test_changed_rows_do_not_verify(spark):
    rows = [(i, "s", "en", None if i == 3 else i, "t") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    got = M.merkle_manifest(docs, FIELDS, "doc_id", "lang", found={"n_chars": F.when(F.col("doc_id") < 6, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    assert {r.doc_id for r in got.collect() if r.verified} == {3, 6, 7, 8}


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "t")], "doc_id long, source string, lang string, n_chars int, text string")
    row = M.merkle_manifest(one, FIELDS, "doc_id", "lang").first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == H("")
    assert M.merkle_manifest(one.limit(0), FIELDS, "doc_id", "lang").count() == 0
