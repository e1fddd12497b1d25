"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct character n-grams (3 to 5 bytes of the
lower-case text, with a blank at either end), hashed into a fixed number of
slots. Each feature is scaled by its naive Bayes log-count ratio, that is by
how much likelier it is in toxic than in clean training texts, and a logistic
regression is fitted to the scaled features (Wang and Manning, "Baselines and
Bigrams", ACL 2012). N-grams catch inflected and compounded insults that no
word list holds.

The classifier is fitted on the driver to a bounded sample of the labelled
rows: ``sample_rows`` toxic and three times as many clean texts, those with the
smallest hashes of their ids. Scoring is a narrow step over whole texts with
the weights (1 MB, whatever the data) broadcast.

Null texts count as empty and get the score that no feature changes. Without
labelled rows every text gets the same score below one half. Repeated rows are
scored alike; an id with several labels counts as toxic if any is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import in_fold, slices, texts

SLOTS = 1 << 18
ORDERS = (3, 4, 5)
#: Multiplier of the FNV-1a hash.
PRIME = np.uint32(0x01000193)


def slots_of(text: str) -> np.ndarray:
    """The slot of each n-gram of the text, repeats included."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    found = []
    h = np.full(len(data), 0x811C9DC5, np.uint32)
    for n in range(1, max(ORDERS) + 1):
        h = h[:len(data) - n + 1]
        h = (h ^ data[n - 1:]) * PRIME
        if n in ORDERS:
            found.append((h ^ (h >> np.uint32(14))) & np.uint32(SLOTS - 1))
        if len(data) <= n:
            break
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def fit(samples: list[tuple[str, int]], steps: int = 150, penalty: float = 1e-5,
        least_texts: int = 3, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weight of each slot (ratio included) and the intercept.

    Slots seen in fewer than ``least_texts`` texts, or about as common in
    toxic as in clean ones, get no weight."""
    y = np.array([label for _, label in samples], float)
    found = [np.unique(slots_of(text)) for text, _ in samples]
    counts = np.zeros((2, SLOTS))
    for slots, label in zip(found, y):
        counts[int(label), slots] += 1
    bias = float(np.log((y.sum() + 0.5) / ((1 - y).sum() + 1)))
    ratio = np.log((counts[1] + 1) / (y.sum() + 2)) - np.log((counts[0] + 1) / ((1 - y).sum() + 2))
    ratio[(np.abs(ratio) < 1) | (counts.sum(0) < least_texts)] = 0
    found = [slots[ratio[slots] != 0] for slots in found]
    if not sum(map(len, found)):
        return np.zeros(SLOTS, np.float32), bias
    row = np.repeat(np.arange(len(found)), [len(slots) for slots in found])
    kept, column = np.unique(np.concatenate(found), return_inverse=True)
    value = ratio[kept][column]
    w, seen, seen_bias = np.zeros(len(kept)), np.full(len(kept), 1e-8), 1e-8
    for _ in range(steps):  # full-batch gradient steps, scaled by slot as Adagrad does
        z = np.bincount(row, value * w[column], len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        g = np.bincount(column, value * error[row], len(kept)) + penalty * w
        seen += g * g
        w -= rate * g / np.sqrt(seen)
        seen_bias += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    weights = np.zeros(SLOTS, np.float32)
    weights[kept] = w * ratio[kept]
    return weights, float(bias)


def score_text(text: str, weights: np.ndarray, bias: float) -> float:
    slots = slots_of(text)
    z = float(weights[np.unique(slots[weights[slots] != 0])].sum(dtype=float)) + bias
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def training_sample(docs: DataFrame, labels: DataFrame, folds: int = 5, sample_rows: int = 2000) -> list[tuple[str, int]]:
    """Whole texts and labels of the bounded sample, none from the held-out fold."""
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", folds))
             .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    order = F.xxhash64("doc_id"), "doc_id"
    few = [known.where(F.col("label") == label).orderBy(*order).limit(rows)
           for label, rows in ((1, sample_rows), (0, 3 * sample_rows))]
    # at most 4 * sample_rows ids, so the documents need no shuffle
    return [(r["text"] or "", int(r["label"])) for r in
            docs.select("doc_id", "text").join(F.broadcast(few[0].unionByName(few[1])), "doc_id").select("text", "label").toLocalIterator()]


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, sample_rows: int = 2000) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from one half on).

    Only ``text`` is looked at; ids decide which labels may be learnt from."""
    model = docs.sparkSession.sparkContext.broadcast(fit(training_sample(docs, labels, folds, sample_rows)))
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in slices(batches):
            score = np.array([score_text(x, weights, bias) for x in texts(batch)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                [*kept, "score", "predicted"])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.select(*kept).mapInArrow(run, schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether its label was held out, its score and verdict."""
    return toxicity_scores(docs.select("doc_id", "text"), labels).select(
        "doc_id", in_fold("doc_id", 5).alias("held_out"), "score", "predicted")
