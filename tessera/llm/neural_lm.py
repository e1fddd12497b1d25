"""Score texts with a log-bilinear neural language model.

The model (Mnih and Hinton, "Three new graphical models for statistical
language modelling", 2007) predicts a vector for the next word from the vectors
of the two words before it and compares it with every output's vector. Its
outputs are the most frequent words and classes of the rest, grouped by how
words end; a word of a class then gets its smoothed share of the class, so
every word has a normalised probability.

How it works on a corpus of any size:

* Words are counted over all training documents, by task and then by word.
* Parameters are trained with noise-contrastive estimation (Mnih and Teh,
  2012) in numpy, inside Spark tasks: each task trains on its own documents
  from the same start, and the results are averaged with their numbers of
  tokens as weights. A first round on a sixteenth of the documents gives the
  second one, on all others, its start.
* Scoring needs exact normalisers. The sum over all outputs splits into a
  factor for either context word, so one matrix product yields the normaliser
  of every possible context, and a token costs three table look-ups.
* The ``lexicon`` most frequent words are broadcast with their counts (its size
  is fixed). All other words leave the scan as rows and meet their counts in
  a shuffled join.

Words are runs without ASCII blanks, with A-Z lower-cased; a text ends with an
end token. Null texts count as empty, null ids as training rows, and repeated
rows count and score each. Without training documents every word is unseen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import in_fold, slices, staged, texts

OUTPUTS = 1024
CLASSES = 128
DIMENSIONS = 32
NOISE = 64
#: The end token, which no word can equal, and the output that stands for it.
END, END_OUTPUT = b"\n", 0
SMOOTHING = 0.1
FLUSHED_WORDS = 1 << 19


def words_of(text: str) -> list[bytes]:
    """Words and the end token. Bytes are split at ASCII blanks and lower-cased in A-Z only."""
    return [*text.encode().lower().split(), END]


def class_of(word: bytes) -> int:
    return OUTPUTS - CLASSES + zlib.crc32(word[-2:]) % CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in texts(batch):
                counts.update(words_of(text))
            if len(counts) > FLUSHED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """The frequent words: their counts, outputs, and the totals that smoothing needs."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray

    def __post_init__(self) -> None:
        listed = OUTPUTS - CLASSES - 1
        self.index = {word: i for i, word in enumerate(self.words)}
        plain = [word for word in self.words if word != END][:listed]
        named = {word: i + 1 for i, word in enumerate(plain)} | {END: END_OUTPUT}
        self.outputs = np.array([named.get(word) or (0 if word == END else class_of(word)) for word in self.words], np.int32)
        #: log10 of count and smoothing, by word.
        self.log_count = np.log10(self.counts + SMOOTHING)
        self.base_total = np.log10(self.total + SMOOTHING * (self.distinct + 1))
        counts = self.class_total + SMOOTHING * (self.class_distinct + 1)
        for word, n in zip(plain, self.counts[[self.index[w] for w in plain]]):
            c = class_of(word) - OUTPUTS + CLASSES  # named words are no members of their class
            counts[c] -= n + SMOOTHING
        self.class_log_total = np.log10(np.maximum(counts, SMOOTHING))
        self.frequency = np.full(OUTPUTS, SMOOTHING)
        self.frequency[OUTPUTS - CLASSES:] = np.maximum(counts, SMOOTHING)
        for word, output in named.items():
            if word in self.index:
                self.frequency[output] += self.counts[self.index[word]]
        self.frequency /= self.frequency.sum()

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the lexicon, -1 if it has none, and its output."""
        get = self.index.get
        place = np.array([get(word, -1) for word in words], np.int32)
        output = self.outputs[place] if len(self.outputs) else np.zeros(len(words), np.int32)
        for i in np.flatnonzero(place < 0):
            output[i] = END_OUTPUT if words[i] == END else class_of(words[i])
        return place, output


def build_lexicon(counts: DataFrame, size: int) -> Lexicon:
    """Totals over all counted words, and the ``size`` most frequent ones."""
    ends = (F.crc32(F.substring("word", -2, 2)) % CLASSES).cast("int").alias("ending")
    rows = counts.groupBy((F.col("word") == F.lit(bytearray(END))).alias("end"), ends).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in rows:
        if not r["end"]:
            total[r["ending"]], distinct[r["ending"]] = r["n"], r["v"]
    top = counts.orderBy(F.desc("n"), "word").limit(size).toArrow()
    return Lexicon(top.column("word").to_pylist(), top.column("n").to_numpy(), sum(r["n"] for r in rows), sum(r["v"] for r in rows), total, distinct)


@dataclass
class Model:
    """Vectors of context words and outputs, a weight vector per position, and output biases."""

    context: np.ndarray
    output: np.ndarray
    position: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, frequency: np.ndarray) -> Model:
        rnd = np.random.default_rng(7)
        small = lambda *shape: rnd.normal(0, 0.1, shape).astype(np.float32)
        return cls(small(OUTPUTS, DIMENSIONS), small(OUTPUTS, DIMENSIONS), np.ones((2, DIMENSIONS), np.float32), np.log(frequency).astype(np.float32))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.context, self.output, self.position, self.bias

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts()])

    def replaced(self, flat: np.ndarray) -> Model:
        ends = np.cumsum([x.size for x in self.parts()])
        return Model(*(x.reshape(y.shape).astype(np.float32) for x, y in zip(np.split(flat, ends[:-1]), self.parts())))


def contexts(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one text's outputs, those one and two places before; the end token stands before a text."""
    padded = np.concatenate([[END_OUTPUT, END_OUTPUT], outputs])
    return padded[1:-1], padded[:-2]


def _summed(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum the rows that belong to the same output."""
    return np.stack([np.bincount(at, column, OUTPUTS) for column in rows.T], 1).astype(np.float32)


class Trainer:
    """Noise-contrastive training in mini-batches with Adagrad steps."""

    def __init__(self, model: Model, frequency: np.ndarray, seed: int, rate: float = 0.1) -> None:
        self.model = Model(*(x.copy() for x in model.parts()))
        self.seen = [np.full_like(x, 1e-4) for x in model.parts()]
        self.noise_log, self.cumulated = np.log(NOISE * frequency).astype(np.float32), np.cumsum(frequency)
        self.random, self.rate = np.random.default_rng(seed), rate

    def step(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> None:
        """Tell the true next words from ``NOISE`` words drawn by frequency."""
        m = self.model
        noise = np.minimum(np.searchsorted(self.cumulated, self.random.random(NOISE)), OUTPUTS - 1)
        a, b = m.context[one], m.context[two]
        guess = a * m.position[0] + b * m.position[1]
        true = np.einsum("ij,ij->i", guess, m.output[target]) + m.bias[target] - self.noise_log[target]
        false = guess @ m.output[noise].T + (m.bias[noise] - self.noise_log[noise])
        wrong = 1 / (1 + np.exp(np.clip(true, -30, 30))) * -1
        taken = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
        back = wrong[:, None] * m.output[target] + taken @ m.output[noise]
        output = _summed(wrong[:, None] * guess, target)
        np.add.at(output, noise, taken.T @ guess)
        bias = np.bincount(target, wrong, OUTPUTS)
        np.add.at(bias, noise, taken.sum(0))
        context = _summed(back * m.position[0], one) + _summed(back * m.position[1], two)
        position = np.stack([(back * a).sum(0), (back * b).sum(0)])
        for x, g, seen in zip(m.parts(), (context, output, position, bias.astype(np.float32)), self.seen):
            g = g / len(target) * 100
            seen += g * g
            x -= self.rate * g / np.sqrt(seen)


def train_round(docs: DataFrame, lexicon, model: Model, batch_tokens: int = 8192) -> Model:
    """Train on each partition from ``model`` and average by tokens."""
    start = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trainer, total = lexicon.value, None, 0
        waiting: list[tuple[np.ndarray, ...]] = []

        def train(least: int) -> None:
            nonlocal total, waiting
            if not waiting or sum(len(x[2]) for x in waiting) < least:
                return
            columns = [np.concatenate(x) for x in zip(*waiting)]
            order = trainer.random.permutation(len(columns[2]))
            for i in range(0, len(order), batch_tokens):
                trainer.step(*(x[order[i:i + batch_tokens]] for x in columns))
            total, waiting = total + len(order), []

        for batch in slices(batches):
            trainer = trainer or Trainer(start.value, words.frequency, seed=11)
            for text in texts(batch):
                output = words.encode(words_of(text))[1]
                waiting.append((*contexts(output), output))
            train(40 * batch_tokens)
        train(1)
        if total:
            yield pa.RecordBatch.from_pydict({"n": [total], "value": [(trainer.model.flat() * total).astype(float)]})

    trained = docs.select("text").mapInArrow(run, "n long, value array<double>")
    # a fixed number of parameters, summed over tasks by Spark
    rows = trained.select("n", F.posexplode("value").alias("at", "value")).groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow()
    if not rows.num_rows:
        return model
    flat = np.empty(rows.num_rows)
    flat[rows.column("at").to_numpy()] = rows.column("value").to_numpy()
    return model.replaced(flat)


class Scorer:
    """Log10 probabilities of outputs in context, from tables of all contexts."""

    def __init__(self, model: Model) -> None:
        one = (model.context * model.position[0]).astype(float) @ model.output.T + model.bias
        two = (model.context * model.position[1]).astype(float) @ model.output.T
        top = one.max(1, keepdims=True), two.max(1, keepdims=True)
        normaliser = np.log(np.exp(one - top[0]) @ np.exp(two - top[1]).T) + top[0] + top[1].T
        self.one, self.two, self.normaliser = (np.float32(x / np.log(10)) for x in (one, two, normaliser))

    def log10(self, outputs: np.ndarray) -> np.ndarray:
        one, two = contexts(outputs)
        return self.one[one, outputs] + self.two[two, outputs] - self.normaliser[one, two]


def score_texts(docs: DataFrame, counts: DataFrame, lexicon, scorer) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex, model = lexicon.value, scorer.value
        for batch in slices(batches):
            out = {name: [] for name in ("row", "doc_id", "n_tokens", "n_known", "base_score", "score", "word", "n")}
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts(batch)):
                words = words_of(text)
                place, output = lex.encode(words)
                known = place >= 0
                base = float(lex.log_count[place[known]].sum()) if known.any() else 0.0
                classed = output >= OUTPUTS - CLASSES
                score = float(model.log10(output).sum(dtype=float)) - float(lex.class_log_total[output[classed] - OUTPUTS + CLASSES].sum())
                if len(lex.words):
                    score += float(lex.log_count[place[classed & known]].sum())
                rare = Counter(words[i] for i in np.flatnonzero(~known))
                # the text's own row has a key that is no word, so rows spread evenly
                rows = [(row, doc_id, len(words), int(known.sum()), base - len(words) * lex.base_total, score, b" %d" % row, 0)]
                rows += [(row, None, 0, 0, 0.0, 0.0, word, n) for word, n in rare.items()]
                for column, values in zip(out.values(), zip(*rows)):
                    column.extend(values)
            kinds = [pa.int64()] * 4 + [pa.float64()] * 2 + [pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out.values(), kinds)], list(out))

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, word binary, n long"
    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    each = parts.join(counts.withColumnRenamed("n", "_count"), "word", "left")
    rare = F.col("n") * F.log10(F.coalesce("_count", F.lit(0)) + SMOOTHING)
    classed = F.when(F.col("word") != F.lit(bytearray(END)), rare).otherwise(0.0)
    return each.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("_count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + rare).alias("base_score"), F.sum(F.col("score") + classed).alias("score")).drop("row")


def language_model_scores(docs: DataFrame, folds: int = 10, lexicon: int = 1 << 18) -> DataFrame:
    """Learn from the rows outside the held-out fold and score all rows:
    the unigram baseline and the model, as log10 probabilities of whole texts."""
    context = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    training = docs.where(~in_fold("doc_id", folds))
    counts = staged(count_words(training), "word-counts")
    words = build_lexicon(counts, lexicon)
    shared = context.broadcast(words)
    first = F.xxhash64("doc_id") % 16 == 0
    model = train_round(training.where(first), shared, Model.start(words.frequency))
    model = train_round(training.where(~first), shared, model)
    scored = score_texts(docs, counts, shared, context.broadcast(Scorer(model)))
    return scored.select("doc_id", in_fold("doc_id", folds).alias("held_out"), "n_tokens", "n_known",
                         F.lit(int(words.total)).cast("long").alias("train_tokens"), "base_score", "score")
