import random
import re

import numpy as np
import pytest

from tessera.llm import jaccard_join


def made_up_docs(seed):
    """Invented texts: families of edited copies, a common passage, and odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice(("ta", "Re", "no", "li")) for _ in range(rnd.randint(1, 4)))
    passage = " ".join(word() for _ in range(12))
    texts = []
    for _ in range(60):
        words = [word() for _ in range(rnd.choice((1, 2, 4, 30, 90)))]
        for _ in range(rnd.choice((1, 1, 2, 9))):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + ("\n" + passage if rnd.random() < 0.5 else ""))
    return [*enumerate(texts), (9000, None), (9001, ""), (9002, " \n"), (9003, "É b"), (9004, "É  B"), (None, "É b"), (None, "alone"), (5, texts[5])]


def brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = {r: min((rows[i][0] for i, x in enumerate(root) if x == r and rows[i][0] is not None), default=None) for r in set(root)}
    return [(rows[i][0], len(sets[i]), ids[root[i]]) for i in range(len(rows))]


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, n, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 4)  # so that large groups are split here
    rows = made_up_docs(n)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, size int, digest string").repartition(4)
    got = [tuple(r) for r in jaccard_join.similar_documents(docs, n, percent).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, n, percent), key=str)


def test_first_tokens_of_similar_sets_meet():
    rnd = np.random.default_rng(2)
    for size in (1, 5, 9, 10, 11, 200):
        a = np.unique(rnd.integers(0, 1 << 63, size).astype(np.uint64))
        need = jaccard_join.least_overlap(size, 90)
        b = np.concatenate([a[size - need:], rnd.integers(0, 1 << 63, size // 20).astype(np.uint64)])
        order = {t: rnd.integers(0, 3) for t in [*a, *b]}
        first = [jaccard_join.first_tokens(x, np.array([order[t] for t in x]), 90) for x in (a, b)]
        assert len(np.intersect1d(*first)) >= min(jaccard_join.least_shared(len(x), 90) for x in (a, b))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, "other words", "z"), (4, None, None), (None, "a b c d e f", "n")], "doc_id long, text string, source string")
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 2, 4, None]
    assert jaccard_join.one_of_each(docs.limit(0)).count() == 0


def test_a_family_of_edited_copies_meets_in_proportion_to_its_size(spark, monkeypatch):
    """Invented copies of one text, each with words of its own: they fall into many groups."""
    rnd = random.Random(4)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(160):
        copy = list(base)
        copy[rnd.randrange(80)] = f"own{i}"
        rows.append((i, " ".join(copy)))
    met = []
    compare = jaccard_join.similar_classes

    def counted(members, meetings, *rest):
        met.append(meetings.count())
        return compare(members, meetings, *rest)

    monkeypatch.setattr(jaccard_join, "similar_classes", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.similar_documents(docs).collect()} == {0}
    assert sum(met) <= 2 * len(rows)


def test_a_family_whose_members_stay_apart_is_moved_a_few_times(spark, monkeypatch):
    """Invented copies of one text, half of them edited too much to be similar to others."""
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 4)
    rnd = random.Random(6)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(240):
        copy = list(base)
        for at in rnd.sample(range(80), 1 + i % 2 * 2):
            copy[at] = f"own{i}-{at}"
        rows.append((i, " ".join(copy)))
    moved = []
    compare = jaccard_join.similar_classes

    def counted(members, meetings, *rest):
        moved.append(meetings.join(members, "group").count())
        return compare(members, meetings, *rest)

    monkeypatch.setattr(jaccard_join, "similar_classes", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in jaccard_join.similar_documents(docs).collect()]
    assert sorted(got) == sorted(brute_force(rows, 5, 80))
    assert sum(moved) <= 12 * len(rows)
