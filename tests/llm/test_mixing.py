import random
import re
from collections import defaultdict

import pytest

from tessera.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight; fix what is above its limit; share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    done, left = {}, dict(sizes)
    while True:
        rest, total = sum(sizes.values()) - sum(done.values()), sum(weight[s] for s in left)
        now = {s: rest * weight[s] / total for s in left}
        over = [s for s in left if now[s] > most * sizes[s]]
        if not over:
            return done | now
        for s in over:
            done[s] = most * left.pop(s)


def test_targets_and_taken_words(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join("w" * rnd.choice((3, 40, 300))), f"s{min(rnd.randrange(12), 7)}" if i % 30 else None, "x") for i in range(2000)]
    rows += [(5000, "one two", "a", "x"), (5001, None, "b", "x"), (5002, "", "é", "x"), (None, "a b\x0bc\xa0d", "s1", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mixing.mixture_report(docs).collect()
    assert len(got) == len(rows)
    size, taken, target, source = defaultdict(int), defaultdict(int), {}, {i: s for i, _, s, _ in rows}
    text = {i: t for i, t, _, _ in rows}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r["size"]
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    for s, want in targets(size).items():
        assert target[s] == pytest.approx(want)
        assert abs(taken[s] - want) <= max(2, 0.01 * want), s
    again = mixing.mixture_report(docs.repartition(3)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.selectExpr("sum(regexp_count(text, '[^\\\\x20\\\\x09-\\\\x0D]+'))").first()[0] == sum(taken.values())


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mixture_report(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
    docs = spark.createDataFrame([(1, None, None, None), (1, None, None, None)], SCHEMA)
    assert [r.taken for r in mixing.mixture_report(docs).collect()] == [0, 0]
