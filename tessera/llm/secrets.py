"""Find credentials in texts: by fixed patterns, and by formats learnt from them.

Three patterns report keys and passwords whose surroundings or prefix give them
away. Their values are labelled examples of how credentials look, and from
them the scan learns a probabilistic automaton per kind: the examples' prefix
tree, in which states with statistically compatible futures are merged until
only the format is left (Carrasco and Oncina's ALERGIA, 1994). Every other token
with letters and digits that could be such a value is a candidate and is scored
by how likely the automata make it; those as likely as true credentials are
reported as ``learned``.

One pass over the whole texts finds spans and candidates and writes them to
the shared folder; they are a small part of the text. The automata are fitted
on the driver to a bounded number of whole values, ``examples`` per kind with
the smallest hashes, and then score all candidates of all documents.

Positions count code points, ends are exclusive. Null texts count as empty and
have no spans; repeated rows are reported alike; without examples of a kind,
no format is learnt for it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import slices, staged, texts

KINDS = ("assign", "access", "hex")
LEARNED = "learned"
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of 16 or more starts where the run starts, as when all runs are matched and short ones dropped.
HEX = re.compile(r"[0-9a-f]{16,}")
#: The characters and the least length of assigned values, the widest of the three kinds.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
PIECE = re.compile(r"[^.]{12,}")
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) by start, then kind as listed in KINDS."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def candidate_spans(text: str, known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens with both letters and digits outside the known spans.

    Dots can belong to a credential or stand around it, so a token with dots
    comes without its outer dots, whole, and in pieces between dots."""
    found = []
    for m in CANDIDATE.finditer(text):
        spans = [m.span()]
        if "." in m[0]:
            start, end = m.end() - len(m[0].lstrip(".")), m.start() + len(m[0].rstrip("."))
            spans = dict.fromkeys([(start, end), *spans, *(p.span() for p in PIECE.finditer(text, *m.span()))])
        found += [("", start, end, text[start:end]) for start, end in spans if end - start >= 12]
    return [s for s in found if any(c.isdigit() for c in s[3]) and any(c.isalpha() for c in s[3])
            and not any(start < s[2] and s[1] < end for _, start, end, _ in known)]


class Automaton:
    """A probabilistic automaton inferred from strings by merging states.

    ``alpha`` is the significance of the test by which two states count as
    different; ``known`` the number of strings the inference starts from."""

    def __init__(self, strings: list[str], alpha: float = 0.01) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.count, self.ends, self.taken = [0], [0], [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for string in strings:
            state = 0
            for c in string:
                self.count[state] += 1
                self.taken[state][c] = self.taken[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(0)
                    self.ends.append(0)
                    self.taken.append({})
                state = self.next[state][c]
            self.count[state] += 1
            self.ends[state] += 1
        self._merge_states()
        logs = sorted(self.score(s) for s in strings)
        #: The least score, per character, of nearly all examples.
        self.least = logs[len(logs) // 100] if logs else math.inf
        lengths = sorted(map(len, strings))
        self.lengths = (lengths[len(lengths) // 100], lengths[-1 - len(lengths) // 100]) if lengths else (0, 0)

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a], self.count[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.taken[a].keys() | self.taken[b].keys():
                if self._differ(self.taken[a].get(c, 0), n, self.taken[b].get(c, 0), m):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the automaton at ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.count[a] += self.count[b]
            self.ends[a] += self.ends[b]
            for c, n in self.taken[b].items():
                self.taken[a][c] = self.taken[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge_states(self) -> None:
        """Settle states one by one: merge each into the first settled one
        that it is compatible with, or settle it as a state of its own."""
        settled = [0]
        while True:
            open_edges = [(self.count[self.next[s][c]], s, c) for s in settled for c in self.next[s] if self.next[s][c] not in settled]
            if not open_edges:
                break
            _, s, c = max(open_edges)
            state = self.next[s][c]
            for other in settled:
                if self._compatible(other, state):
                    self.next[s][c] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)
        self.states = len(settled)

    def score(self, string: str) -> float:
        """Log-probability per character; unseen steps count as half a string."""
        total, state = 0.0, 0
        for c in string:
            n = self.count[state]
            total += math.log(max(self.taken[state].get(c, 0), 0.5) / (n + 1))
            state = self.next[state].get(c, state)
        total += math.log(max(self.ends[state], 0.5) / (self.count[state] + 1))
        return total / (len(string) + 1)

    def accepts(self, string: str) -> bool:
        return self.lengths[0] <= len(string) <= self.lengths[1] and self.score(string) >= self.least


def like_examples(starts: Iterable[int], values: Iterable[str], models: dict[str, Automaton]) -> list[bool]:
    """Which of a text's candidates have a learnt format; of overlapping ones the first."""
    taken, done = [], 0
    for start, value in zip(starts, values):
        taken.append(bool(start >= done and any(m.accepts(value) for m in models.values())))
        if taken[-1]:
            done = start + len(value)
    return taken


def found_spans(docs: DataFrame) -> DataFrame:
    """``docs`` without texts, with ``known`` and ``candidates``: pattern spans and long tokens."""
    kept = [c for c in docs.columns if c not in ("text", "known", "candidates")]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    name = ("kind", "start", "end", "value")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = [pattern_spans(x) for x in texts(batch)]
            more = [candidate_spans(x, spans) for x, spans in zip(texts(batch), known)]
            columns = [pa.array([[dict(zip(name, s)) for s in spans] for spans in x], kind) for x in (known, more)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, "known", "candidates"])

    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType()), T.StructField("value", T.StringType())]))
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("known", spans), T.StructField("candidates", spans)])
    return docs.select(*kept, "text").mapInArrow(run, schema)


def learn_formats(found: DataFrame, examples: int = 300) -> dict[str, Automaton]:
    """An automaton per kind with at least 20 different labelled credentials."""
    values = found.select(F.explode("known").alias("s")).select("s.kind", "s.value").distinct()
    models = {}
    for kind in KINDS:
        rows = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()
        if len(rows) >= 20:
            models[kind] = Automaton([r["value"] for r in rows])
    return models


def secret_spans(docs: DataFrame, examples: int = 300) -> DataFrame:
    """``docs`` without texts, with ``known`` (pattern spans) and ``spans``: these and the learnt ones, by start."""
    found = staged(found_spans(docs), "secret-spans")
    models = found.sparkSession.sparkContext.broadcast(learn_formats(found, examples))

    @F.pandas_udf("array<boolean>")
    def like_credentials(starts, values):
        return pd.Series([np.array(like_examples(*row, models.value), bool) for row in zip(starts, values)], dtype=object)

    more = F.filter(F.arrays_zip(F.col("candidates").alias("span"), like_credentials("candidates.start", "candidates.value").alias("like")), lambda x: x["like"])
    learned = F.transform(more, lambda x: F.struct(
        F.lit(LEARNED).alias("kind"), x["span"]["start"].alias("start"), x["span"]["end"].alias("end"), x["span"]["value"].alias("value")))
    # a learnt span overlaps no other, so only pattern spans can start together
    rank = "array_position(array('assign', 'access', 'hex'), {0}.kind)"
    order = (f"(a, b) -> CAST(sign(CASE WHEN a.start <> b.start THEN a.start - b.start "
             f"ELSE {rank.format('a')} - {rank.format('b')} END) AS INT)")
    return (found.withColumn("spans", F.concat("known", learned))
            .withColumn("spans", F.expr(f"array_sort(spans, {order})")).drop("candidates"))


def _written(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the pattern spans by kind and as a digest, and all spans written out."""
    counts = [F.expr(f"bigint(size(filter(known, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return secret_spans(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_written("known"), 256).alias("base_sha256"), _written("spans").alias("spans"))


def redacted(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``.

    The same rules and formats as in ``secret_spans``; texts are scanned once
    more so that they need no shuffle."""
    models = docs.sparkSession.sparkContext.broadcast(learn_formats(staged(found_spans(docs.select("text")), "secret-spans")))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for value in batch.column("text"):
                text = value.as_py()
                spans = pattern_spans(text or "")
                more = candidate_spans(text or "", spans)
                spans += compress(more, like_examples([s[1] for s in more], [s[3] for s in more], models.value))
                done, pieces = 0, []
                for _, start, end, value in sorted(spans, key=lambda s: (s[1], -s[2])):
                    start = max(start, end - len(value))  # keep the name that a value is assigned to
                    if start >= done:
                        pieces += [text[done:start], mask]
                    done = max(done, end)
                out.append("".join(pieces) + text[done:] if spans else text)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()) if c == "text" else batch.column(c) for c in names], names)

    return docs.mapInArrow(run, docs.schema)
