import random

import numpy as np

from tessera.llm import toxicity


def made_up_docs(n, seed):
    """Invented prose; every fifth text holds an invented insult with a random ending."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice(("ta", "re", "no", "li", "su", "mo")) for _ in range(rnd.randint(1, 4)))
    for i in range(n):
        words = [word() for _ in range(rnd.randint(5, 120))]
        if i % 5 == 0:
            words[rnd.randrange(len(words))] = "zwirk" + word()
        yield i, " ".join(words), int(i % 5 == 0)


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up_docs(1500, 3))
    docs = spark.createDataFrame([(i, t, "x", 0.0) for i, t, _ in rows], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = toxicity.toxicity_report(docs, labels).where("held_out").collect()
    truth = {i: y for i, _, y in rows}
    assert len(got) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in got]) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_held_out_labels_change_nothing(spark):
    rows = list(made_up_docs(300, 4))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    held = {r.doc_id for r in toxicity.toxicity_report(docs, labels).where("held_out").collect()}
    flipped = spark.createDataFrame([(i, 1 - y if i in held else y) for i, _, y in rows], "doc_id long, toxic int")
    a, b = ({r.doc_id: r.score for r in toxicity.toxicity_report(docs, x).collect()} for x in (labels, flipped))
    assert a == b


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "a"), (2, ""), (2, ""), (3, "x" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (2, 0), (2, 1)], "doc_id long, toxic int")
    assert toxicity.toxicity_report(docs, labels).count() == 5
    assert toxicity.toxicity_report(docs, labels.limit(0)).where("score < 0.5").count() == 5
    assert toxicity.toxicity_report(docs.limit(0), labels).count() == 0
