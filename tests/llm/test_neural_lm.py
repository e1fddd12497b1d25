import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import neural_lm


def made_up_docs(n, seed=3):
    """Two invented languages, so that the words before tell much about the next."""
    rnd = random.Random(seed)
    kinds = [["ta", "re", "no", "Li"], ["zu", "ko", "vi", "pe"]]
    for i in range(n):
        part = kinds[i % 2]
        yield i, " ".join("".join(rnd.choice(part) for _ in range(rnd.randint(1, 3))) for _ in range(rnd.randint(1, 150)))


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


@pytest.mark.parametrize("lexicon", [1 << 18, 40])
def test_base_score_and_held_out_gain(spark, lexicon):
    rows = list(made_up_docs(600)) + [(1000, None), (1001, ""), (1002, "never\x0bseen É ta"), (1003, "ta " * 50_000), (None, "ta re"), (None, "ta re")]
    held = {i for i, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(t for i, text in rows if i not in held for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double").repartition(3)
    got = neural_lm.language_model_scores(docs, lexicon=lexicon).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own))
        assert r.score < 0
    unseen = [r for r in got if r.held_out and r.n_tokens < 1000]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)


def test_probabilities_add_up_to_one():
    rnd = np.random.default_rng(1)
    model = neural_lm.Model.start(np.full(neural_lm.OUTPUTS, 1 / neural_lm.OUTPUTS))
    model.context += rnd.normal(0, 0.5, model.context.shape).astype(np.float32)
    scorer = neural_lm.Scorer(model)
    logs = [scorer.log10(np.array([5, 9, w]))[-1] for w in range(neural_lm.OUTPUTS)]
    assert sum(10.0 ** np.array(logs, float)) == pytest.approx(1, rel=1e-4)


def test_empty_table(spark):
    assert neural_lm.language_model_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0
