"""Collocations: phrases of two or three words that occur together more than their parts suggest.

A phrase that occurs a times, cut into parts that occur l and r times, scores
a * a / (l * r), in millionths and rounded down; of its cuts the lowest counts.
Phrases that mostly occur inside a longer one are left out. The best of each
language are found without counting all longer phrases, by growing the most
promising first:

* Words are counted, then pairs of words that are frequent enough.
* What follows a pair can never score above f(x y) / f(x), and rarely needs to be
  known. So three-word phrases are counted in rounds: first those whose first
  pair has a high bound, and those that decide whether a good pair is left out.
  The next round goes on where the last one stopped, with lower bounds, and
  only for languages whose best phrases are not all known yet. A language is
  settled when enough phrases score at least as high as all bounds left.

Texts are counted in tasks, which number their words and count whole arrays of
numbers at a time. They learn what to count from a bitmap of hashes, the same few megabytes for any
corpus; it may let a phrase through that is not wanted, which exact joins on
the sums remove. Ranks that decide how far a round goes come from histograms of
scores, so no language is ever sorted as a whole.

Null texts count as empty, and languages that are null as ``und``. Repeated
rows count once each.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

#: Characters that end a run of words; a phrase does not go past them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BREAKS + string.ascii_uppercase.encode(), b"." * len(BREAKS) + string.ascii_lowercase.encode())
#: Hashes of phrases to grow; a power of two, as Spark's bitmaps hold 32,768 bits each.
MARKS = 2 ** 25
#: Words that a task counts at once, and bytes of text that it takes at a time.
BLOCK, CHUNK = 1_000_000, 1 << 20
#: What a mark stands for: the phrase is to be grown by a word behind it, or one before it.
BEHIND, BEFORE = 1, 2
ONE = 1_000_000


class Vocabulary(dict):
    """Numbers for words as they come up, and their hashes; 0 is the end of a run."""

    def __init__(self):
        super().__init__({b".": 0})
        self.words, self.hashes = [b"."], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(crc32(word))
        return number


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, with ``.`` between runs, in parts that end with a run."""
    start, text = 0, text.translate(PLAIN)
    while start < len(text):
        end = text.find(b".", start + CHUNK) + 1 or len(text)
        yield text[start:end].replace(b".", b" . ").split()
        start = end


def _marked(bitmap: np.ndarray, lang: bytes, kind: int, *words: np.ndarray) -> np.ndarray:
    """Whether phrases, given by the hashes of their words, have a mark."""
    at = np.int64(crc32(lang) + kind)
    for word in words:
        at = at * 31 + word
    at = at % MARKS
    return (bitmap[at >> 3] >> (at & 7) & 1).astype(bool)


def bitmap_of(marked: DataFrame) -> bytes:
    """The marks of all rows (``kind``, ``lang`` and ``phrase``, of two words at most) as bits: ``MARKS`` of them, however many rows there are."""
    crc = lambda text: F.crc32(text.cast("binary"))
    at = crc(F.col("lang")) + F.col("kind")
    one = at * 31 + crc(_words("phrase", 1))
    at = F.when(F.col("phrase") == "", at).when(F.instr("phrase", " ") == 0, one).otherwise(one * 31 + crc(_words("phrase", -1))) % MARKS
    rows = (marked.select(F.bitmap_bucket_number(at + 1).alias("part"), F.bitmap_bit_position(at + 1).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    out = bytearray(MARKS // 8)
    for row in rows:
        start = (row["part"] - 1) * len(row["bits"])
        out[start:start + len(row["bits"])] = row["bits"]
    return bytes(out)


def count_block(numbers: np.ndarray, vocabulary: Vocabulary, length: int, lang: bytes, bitmap: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The phrases of ``length`` words that are worth counting, and how often they occur."""
    words = [numbers[i:len(numbers) - length + 1 + i].astype(np.int64) for i in range(length)]
    wanted = np.logical_and.reduce([w > 0 for w in words])
    hashes = np.array(vocabulary.hashes)
    if length == 2:  # both words are frequent
        frequent = _marked(bitmap, lang, BEHIND, hashes)
        wanted &= frequent[words[0]] & frequent[words[1]]
    elif length == 3:
        x, y, z = (hashes[w] for w in words)
        wanted &= _marked(bitmap, lang, BEHIND, x, y) | _marked(bitmap, lang, BEFORE, y, z)
    codes, *rest = (w[wanted] for w in words)
    if rest:
        codes = codes << 32 | rest[0]
    if length == 3:  # three numbers do not fit into one: the first two become their place among all pairs
        starts, codes = np.unique(codes, return_inverse=True)
        codes = codes << 32 | rest[1]
    codes, times = np.unique(codes, return_counts=True)
    known = pa.array(vocabulary.words, pa.binary())
    for i in range(0, len(codes), 100_000):
        part = codes[i:i + 100_000]
        columns = [part]
        if length > 1:
            columns = [part >> 32, part & 0xFFFFFFFF]
        if length == 3:
            first = starts[columns[0]]
            columns = [first >> 32, first & 0xFFFFFFFF, columns[1]]
        phrase = [known.take(pa.array(c)) for c in columns]
        yield (pc.binary_join_element_wise(*phrase, b" ") if length > 1 else phrase[0]), times[i:i + 100_000]


def phrase_counts(docs: DataFrame, length: int, bitmap: bytes = b"") -> DataFrame:
    """``lang``, ``phrase`` and ``a``, how often it occurs. Phrases of one word have the empty phrase beside them, for all words."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(shared.value, np.uint8)
        vocabulary, blocks, held = Vocabulary(), {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, numbers in blocks.items():
                block = np.concatenate(numbers)
                found = count_block(block, vocabulary, length, lang, marks)
                if length == 1:
                    yield row_batch(lang, pa.array([b""], pa.binary()), [np.count_nonzero(block)])
                yield from (row_batch(lang, *part) for part in found)

        def row_batch(lang: bytes, phrase: pa.Array, times) -> pa.RecordBatch:
            langs = pa.array([lang], pa.binary()).take(pa.array(np.zeros(len(phrase), np.int8)))
            return pa.RecordBatch.from_arrays([langs.cast(pa.string()), phrase.cast(pa.string()), pa.array(times, pa.int64())], ["lang", "phrase", "a"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").cast(pa.binary()), batch.column("text").cast(pa.large_binary())):
                lang = lang.as_py()
                if length == 3 and not _marked(marks, lang, BEHIND):
                    continue  # the language is settled
                for words in word_runs(text.as_py()):
                    numbers = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
                    blocks.setdefault(lang, []).extend((numbers, np.zeros(1, np.int32)))
                    held += len(words)
                    if held > BLOCK:
                        yield from counted()
                        vocabulary, blocks, held = Vocabulary(), {}, 0
        yield from counted()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _whole(x: Column) -> Column:
    return x.cast("decimal(19,0)")


def score(a: Column, l: Column, r: Column) -> Column:
    """a * a / (l * r) in millionths, rounded down; products have up to 38 digits."""
    return F.call_function("div", _whole(a) * _whole(a) * F.lit(ONE), _whole(l) * _whole(r))


def _words(phrase: str, n: int) -> Column:
    """The first ``n`` words, or the last ones if ``n`` is negative."""
    return F.substring_index(phrase, " ", n)


def _scored_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Pairs with their counts, their ``score``, and ``bound``, the most that a phrase which starts with them can score."""
    pairs = phrase_counts(docs, 2, bitmap_of(words.select("lang", "phrase", F.lit(BEHIND).alias("kind")))).where(F.col("a") >= least)
    first = words.select("lang", F.col("phrase").alias("_first"), F.col("a").alias("l"))
    last = words.select("lang", F.col("phrase").alias("_last"), F.col("a").alias("r"))
    pairs = (pairs.withColumn("_first", _words("phrase", 1)).withColumn("_last", _words("phrase", -1))
             .join(first, ["lang", "_first"]).join(last, ["lang", "_last"]))
    return pairs.select("lang", "phrase", "a", "l", "r", score(F.col("a"), F.col("l"), F.col("r")).alias("score"),
                        F.call_function("div", _whole(F.col("a")) * F.lit(ONE), _whole(F.col("l"))).alias("bound"))


def _scored_triples(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Three-word phrases with their score, and ``due``: the highest score at which they must be known."""
    start = pairs.select("lang", F.col("phrase").alias("_start"), F.col("a").alias("_l2"), F.col("l").alias("_l1"),
                         F.greatest("bound", "score").alias("_grow"))
    end = pairs.select("lang", F.col("phrase").alias("_end"), F.col("a").alias("_r1"), F.col("r").alias("_r2"), F.col("score").alias("_check"))
    both = (counts.withColumn("_start", _words("phrase", 2)).withColumn("_end", _words("phrase", -2))
            .join(start, ["lang", "_start"]).join(end, ["lang", "_end"])
            .withColumn("_one", score(F.col("a"), F.col("_l1"), F.col("_r1"))).withColumn("_two", score(F.col("a"), F.col("_l2"), F.col("_r2"))))
    later = F.col("_two") < F.col("_one")
    return both.select("lang", "phrase", "a", F.when(later, F.col("_l2")).otherwise(F.col("_l1")).alias("l"),
                       F.when(later, F.col("_r2")).otherwise(F.col("_r1")).alias("r"), F.least("_one", "_two").alias("score"),
                       F.greatest("_grow", "_check").alias("due"))


def _reached(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language ``floor``, a score that ``wanted`` pairs reach; 0 if there are fewer. Scores are counted in 10,000 steps."""
    steps = pairs.groupBy("lang", F.expr("score div 100").alias("step")).count()
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    return (steps.withColumn("above", above).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= wanted, F.col("step") * 100)), F.lit(0)).alias("floor")))


def _survivors(pairs: DataFrame, triples: DataFrame, floors: DataFrame, share: int) -> DataFrame:
    """Phrases that score ``floor`` or more, without pairs that mostly occur inside a longer phrase."""
    inside = (triples.select("lang", F.explode(F.array(_words("phrase", 2), _words("phrase", -2))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longest")))
    found = [x.join(floors, "lang").where(F.col("score") >= F.col("floor")) for x in (pairs, triples)]
    alone = found[0].join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longest") < share * F.col("a"), F.lit(True)))
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    return alone.select(columns).unionAll(found[1].select(columns))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, share: int = 50) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang``, ``text``): ``lang``, ``rank``, ``phrase``, its
    counts ``a``, ``l`` and ``r``, ``n`` (all words) and ``score``.

    Phrases occur ``least`` times or more. A pair is left out if one longer
    phrase holds ``share`` percent of its occurrences or more. Equal scores are
    ordered by count, then by phrase."""
    counted = staged(phrase_counts(docs, 1).where((F.col("a") >= least) | (F.col("phrase") == "")), "words")
    total = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    pairs = staged(_scored_pairs(docs, counted.where("phrase != ''"), least), "pairs")

    triples, wanted = None, 2 * top
    still_open = total.select("lang", F.lit(ONE + 1).alias("before"))
    floors = None
    while True:
        reached = staged(still_open.join(_reached(pairs, wanted), "lang", "left").fillna(0, ["floor"]), "floors")
        band = pairs.join(reached, "lang")
        due = lambda x: (F.col(x) >= F.col("floor")) & (F.col(x) < F.col("before"))
        marked = (band.withColumn("grow", F.greatest("bound", "score")).select("lang", "phrase", F.explode(F.filter(F.array(
            F.when(due("grow"), BEHIND), F.when(due("score"), BEFORE)), lambda kind: kind.isNotNull())).alias("kind"))
            .unionByName(reached.select("lang", F.lit("").alias("phrase"), F.lit(BEHIND).alias("kind"))))
        grown = _scored_triples(phrase_counts(docs, 3, bitmap_of(marked)).where(F.col("a") >= least), pairs)
        grown = staged(grown.join(reached, "lang").where(due("due")).drop("floor", "before", "due"), "triples")
        triples = grown if triples is None else triples.unionByName(grown)
        settled = reached.select("lang", "floor")
        floors = settled if floors is None else floors.join(settled, "lang", "left_anti").unionByName(settled)
        floors = staged(floors, "settled")
        found = _survivors(pairs, triples, floors, share)
        enough = found.groupBy("lang").count().where(F.col("count") >= top)
        still_open = staged(reached.where("floor > 0").join(enough, "lang", "left_anti").select("lang", F.col("floor").alias("before")), "open")
        if still_open.isEmpty():
            break
        wanted *= 4

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
