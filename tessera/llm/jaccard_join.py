"""Link documents whose sets of word n-grams are similar, without comparing all pairs.

The join follows the token-group matrix of Li et al., "LES3: Learning-based
Exact Set Similarity Search" (VLDB 2021): similar sets are put in small groups,
each group stores the union of its members' tokens, and a group is opened for
a query only if the query's overlap with that union could still suffice.

1. One scan hashes every text's distinct word n-grams. Texts with equal sets
   become one class, so copies cost nothing later. Groups are formed by the
   smallest hash, which similar sets tend to share; large groups are split.
2. Sets that are similar enough share several tokens among the few that come
   first in any fixed order of tokens. The second scan emits just those, with
   the n-grams of common passages last and those of rare words first, so texts
   that differ hardly ever meet. They are the matrix: tokens by groups.
3. Sets that share too few of these tokens with all others are done. The rest
   are opened in two rounds. First each group meets the one that leads most of
   its tokens, and the groups with the same leader form a few packs, which links
   families of near copies. Then packs whose unions share enough tokens meet in
   pairs, except for pairs that the first round has connected. As a family has
   few packs, it is moved a few times, however many of its members stay apart.
4. Where groups meet, queries below the overlap bound are left out, and the
   others are compared exactly. Only links that connect something new go out.
5. Connected components over the classes give every document its group.

A text with fewer words than an n-gram has its whole sequence as its only one.
Null texts count as empty; a text without words has an empty set and links
with nothing. Documents are labelled by the smallest id of their component;
null ids are ignored there, and a component without ids has a null label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.components import connected_components
from .common import slices, staged, texts

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words and n-grams are counted in this many slots each, by hash.
SLOTS = 1 << 18
SLOT = np.uint64(SLOTS - 1)
GROUP_MEMBERS = 256
#: Packs of a family: more only where one would hold over this many tokens.
FAMILY_PACKS, PACK_TOKENS = 8, 1 << 20
#: Bits that tell, by hash, which texts are opened: 8 MB.
SIEVE = 1 << 26


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words, with A-Z lower-cased. Bytes are split at ASCII blanks only."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, text.encode().lower().split())), np.uint64)


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all n-grams in a row; of the whole text if it has fewer words."""
    if not len(hashes):
        return hashes
    size = min(len(hashes), words)
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = mixed * MIX + hashes[i:len(hashes) - size + 1 + i]
    return (mixed ^ (mixed >> np.uint64(31))) * MIX


def least_overlap(size, percent: int):
    """What a set of this size must share with any set it links with."""
    return -(-size * percent // 100)


def least_shared(size: int, percent: int) -> int:
    """How many of their first tokens similar sets share at least: more for
    large sets, which have more in common by chance."""
    return min(least_overlap(size, percent), 4 + size // 32)


def first_tokens(tokens: np.ndarray, order: np.ndarray, percent: int) -> np.ndarray:
    """The tokens that come first: by ``order`` (0 to 255), then by hash.

    With sets of at least ``least_overlap`` in common, let x be the k-th common
    token in the order. All later common tokens follow x in either set, so x is
    among the first ``size - overlap + k`` tokens of both."""
    placed = order.astype(np.uint64) << np.uint64(56) | tokens >> np.uint64(8)
    count = len(tokens) - least_overlap(len(tokens), percent) + least_shared(len(tokens), percent)
    return placed if count >= len(placed) else np.partition(placed, count - 1)[:count]


@dataclass
class Frequencies:
    """How far n-gram slots exceed what chance piles up, and how common words are."""

    passages: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, grams: np.ndarray) -> Frequencies:
        usual = grams.mean() + 4 * np.sqrt(grams.mean()) + 4
        above = np.ceil(np.log2(np.maximum(grams / usual, 1)))
        return cls(np.clip(above, 0, 7).astype(np.uint8), np.log2(np.maximum(words, 1) / max(words.sum(), 1)).astype(np.float32))

    def order(self, tokens: np.ndarray, hashes: np.ndarray, first: np.ndarray, words: int) -> np.ndarray:
        """Each token's place: its passage's frequency in three bits, then its words' in five.
        ``first`` tells where the token's first word is."""
        common, size = self.words[hashes & SLOT], min(len(hashes), words)
        total = sum(common[first + i] for i in range(size)) / size
        rate = np.clip(np.floor(2 * (total + 19)), 0, 31).astype(np.uint8)
        return self.passages[tokens & SLOT] << np.uint8(5) | rate


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row its id, text hash, set size, set digest and smallest token.
    A last row of each task, without a text hash, has the slots' counts."""
    names = ["doc_id", "text_hash", "size", "digest", "least", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS), np.int32)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary()]
        make = lambda columns: pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names)
        for batch in slices(batches):
            size, digest, least = [], [], []
            for text in texts(batch):
                hashes = word_hashes(text)
                tokens = np.unique(shingles(hashes, words))
                np.add.at(counts[0], hashes & SLOT, 1)
                np.add.at(counts[1], tokens & SLOT, 1)
                size.append(len(tokens))
                digest.append(xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None)
                least.append(int(tokens[0] >> np.uint64(1)) if len(tokens) else None)
            yield make([batch.column("doc_id"), batch.column("text_hash"), size, digest, least, [None] * len(size)])
        yield make([[None], [None], [None], [None], [None], [counts.tobytes()]])

    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return staged(source.mapInArrow(run, "doc_id long, text_hash long, size long, digest binary, least long, counts binary"), "shingle-sets")


def frequencies(sets: DataFrame) -> Frequencies:
    """The slots' counts over all texts: a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("counts"):
                counts = np.frombuffer(value.as_py(), np.int32)
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at], pa.int64())], ["slot", "n"])

    summed = (sets.where("counts IS NOT NULL").select("counts").mapInArrow(run, "slot int, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(2 * SLOTS)
    counts[summed.column("slot").to_numpy()] = summed.column("n").to_numpy()
    return Frequencies.of(*counts.reshape(2, SLOTS))


def _group(large: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``group``: by smallest token, in parts where too many share it."""
    part = F.coalesce(F.pmod(F.xxhash64("digest"), F.col("parts")), F.lit(0))
    return rows.join(large, "least", "left").withColumn("group", F.xxhash64("least", part)).drop("parts")


def matrix(docs: DataFrame, common: Frequencies, words: int, percent: int) -> DataFrame:
    """(token, set, size) for the first tokens of every set, once or more."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in slices(batches, 256):
            digests, sizes, first = [], [], []
            for text in texts(batch):
                hashes = word_hashes(text)
                tokens, at = np.unique(shingles(hashes, words), return_index=True)
                digest = xxhash.xxh3_128_digest(tokens.tobytes())
                if not len(tokens) or digest in seen:
                    continue  # a copy adds nothing
                if len(seen) < SLOTS:
                    seen.add(digest)
                chosen = first_tokens(tokens, shared.value.order(tokens, hashes, at, words), percent)
                first.append(chosen)
                digests.append(digest)
                sizes.append(len(tokens))
            if first:
                ends = np.cumsum([0, *map(len, first)])
                values = pa.array(np.concatenate(first).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                                                  pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["digest", "size", "tokens"])

    rows = docs.select("text").mapInArrow(run, "digest binary, size long, tokens array<long>")
    return rows.select(F.xxhash64("digest").alias("set"), "size", F.explode("tokens").alias("token"))


def shared_tokens(cells: DataFrame, groups: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sets (set, group, size) that share enough of their first tokens with others to
    have a similar one, and their tokens (token, group, n, low, high): ``n`` sets of the
    group have the token, with sizes from ``low`` to ``high``. ``groups`` has each set's group."""
    # the tokens are by far the largest table: they are moved once
    each = cells.repartition("token").groupBy("token", "set").agg(F.first("size").alias("size"))
    token = Window.partitionBy("token")
    shared = each.select("*", F.min("set").over(token).alias("_a"), F.max("set").over(token).alias("_b")).where("_a < _b")
    hits = staged(shared.drop("_a", "_b"), "shared-cells")
    # the other set may be smaller, and then fewer tokens will do
    able = hits.groupBy("set", "size").agg(F.count("*").alias("n")).where(_enough(F.col("n"), F.ceil(F.col("size") * percent / 100), percent))
    able = staged(able.join(groups, "set").select("set", "group", "size"), "sharing-sets")
    cells = hits.join(able.select("set", "group"), "set").groupBy("token", "group").agg(
        F.count("*").alias("n"), F.min("size").alias("low"), F.max("size").alias("high"))
    return able, staged(cells, "group-tokens")


def _enough(n, size, percent: int):
    return n >= F.least(F.ceil(size * percent / 100), 4 + F.floor(size / 32))


def nearest_groups(able: DataFrame, cells: DataFrame) -> DataFrame:
    """(group, a, b): each group goes to pack ``b`` of the group ``a`` that leads most of
    its tokens. Of the groups that have a token, the one with most sets leads it, so
    that a family has few leaders."""
    sets = able.groupBy("group").agg(F.count("*").alias("sets"), F.sum("size").alias("tokens"))
    cells = cells.join(sets, "group").select("token", "group", "sets")
    leads = cells.groupBy("token").agg(F.max(F.struct("sets", "group")).alias("lead"), F.count("*").alias("n")).where("n > 1")
    votes = cells.join(leads.select("token", F.col("lead.group").alias("a")), "token").groupBy("group", "a").agg(F.count("*").alias("n"))
    chosen = votes.groupBy("group").agg(F.max(F.struct("n", "a")).alias("best")).select("group", F.col("best.a").alias("a"))
    chosen = staged(sets.join(chosen, "group", "left").withColumn("a", F.coalesce("a", "group")), "nearest-groups")
    packs = F.greatest(F.least(F.ceil(F.sum("sets") / GROUP_MEMBERS), F.lit(FAMILY_PACKS)), F.ceil(F.sum("tokens") / PACK_TOKENS))
    return staged(chosen.join(chosen.groupBy("a").agg(packs.alias("packs")), "a").select("group", "a", F.pmod(F.xxhash64("group"), "packs").alias("b")), "packs")


def other_packs(cells: DataFrame, packs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of packs, a before b, whose unions share as many first
    tokens as similar sets of theirs would, and that could hold sets of similar size.
    Pairs inside one component are left out; ``whole`` has the packs that lie in one."""
    cells = cells.join(packs, "group").groupBy("token", "pack").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    cells = staged(cells.join(whole, "pack", "left"), "labelled-tokens")
    label = F.coalesce("component", "pack")
    open_ = cells.groupBy("token").agg(F.min(label).alias("x"), F.max(label).alias("y")).where("x < y").select("token")
    cells = cells.join(open_, "token", "left_semi")
    a, b = (cells.select("token", *(F.col(c).alias(f"{c}_{side}") for c in ("pack", "low", "high", "component"))) for side in "ab")
    return (a.join(b, "token").where("pack_a < pack_b AND coalesce(component_a <> component_b, true)")
            .groupBy(F.col("pack_a").alias("a"), F.col("pack_b").alias("b")).agg(
                F.count("*").alias("n"), *(F.min(f"low_{x}").alias(f"low_{x}") for x in "ab"), *(F.max(f"high_{x}").alias(f"high_{x}") for x in "ab"))
            .where(_enough(F.col("n"), F.least("low_a", "low_b"), percent))
            .where((100 * F.col("high_a") >= percent * F.col("low_b")) & (100 * F.col("high_b") >= percent * F.col("low_a")))
            .select("a", "b"))


def compare_groups(sets: list[np.ndarray], first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets where ``first`` holds and the others; if it holds
    for all, between them all. Of links that close a circle one is left out."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    inner = first.all()
    others = np.flatnonzero(first if inner else ~first)
    queries = np.flatnonzero(first)
    tokens = np.concatenate([codes[starts[i]:starts[i] + sizes[i]] for i in others])
    ends = np.cumsum(sizes[others]) - sizes[others]
    flags = np.zeros(codes.max() + 1, np.int32)
    flags[tokens] = 1  # the group's union
    bound = np.add.reduceat(flags[codes], starts) >= least_overlap(sizes, percent)
    flags[:] = 0
    root = np.arange(len(sets))
    links = []
    for q in queries[bound[queries]]:
        own = codes[starts[q]:starts[q] + sizes[q]]
        flags[own] = 1
        common = np.add.reduceat(flags[tokens], ends)
        flags[own] = 0
        for d in others[100 * common >= percent * (sizes[q] + sizes[others] - common)]:
            if root[d] != root[q]:
                root[root == root[d]] = root[q]
                links.append((int(q), int(d)))
    return links


def _sieve(hashes: DataFrame) -> np.ndarray:
    """A bit for each of the hashes, in a table of fixed size."""
    at = F.pmod(hashes.columns[0], F.lit(SIEVE)) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    bits = np.zeros((SIEVE >> 15, 1 << 12), np.uint8)
    for bucket, value in zip(rows.column("bucket").to_pylist(), rows.column("bits")):
        bits[bucket - 1] = np.frombuffer(value.as_py(), np.uint8)
    return bits.ravel()


def class_texts(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(digest, group, text): one text for each class. Most other texts are left out before the join."""
    wanted = staged(classes.select("digest", "group", "text_hash", F.coalesce("doc_id", F.lit(-1)).alias("_id")), "opened-classes")
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(wanted.select("text_hash")))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("text_hash").to_numpy() % SIEVE
            yield batch.filter(pa.array((sieve.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), F.xxhash64("text").alias("text_hash"), "text")
    # ids keep copies from meeting in one task
    return staged(rows.mapInArrow(sift, rows.schema).join(wanted.hint("merge"), ["text_hash", "_id"]).select("digest", "group", "text"), "opened-texts")


def similar_classes(members: DataFrame, meetings: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b, u, v, whole) between set digests. Groups with equal (a, b) in ``meetings``
    meet: those that are ``first`` are compared with the others, or with each other if all
    are. ``whole`` tells that the meeting's links connect all of its sets."""
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        digests, tokens = table.column("digest").to_pylist(), [np.unique(shingles(word_hashes(text), words)) for text in texts(table)]
        links = compare_groups(tokens, table.column("first").to_numpy(), percent)
        a, b, whole = (pa.array([x] * len(links), kind) for x, kind in (
            (key[0].as_py(), pa.int64()), (key[1].as_py(), pa.int64()), (len(links) == len(digests) - 1, pa.bool_())))
        u, v = (pa.array([digests[link[side]] for link in links], pa.binary()) for side in (0, 1))
        return pa.table({"a": a, "b": b, "u": u, "v": v, "whole": whole})

    return staged(meetings.join(members, "group").groupBy("a", "b").applyInArrow(compare, "a long, b long, u binary, v binary, whole boolean"), "set-links")


def components(links: DataFrame) -> DataFrame:
    """(id, component) of all linked set digests."""
    links = links.select("u", "v")
    nodes = links.select(F.col("u").alias("id")).unionByName(links.select(F.col("v").alias("id"))).distinct()
    return staged(connected_components(nodes, links), "set-components")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row: documents link when the
    Jaccard similarity of their sets is at least ``percent`` hundredths."""
    docs = docs.select("doc_id", "text")
    sets = shingle_sets(docs, words)
    filled = sets.where("size > 0")
    each = filled.groupBy("digest", "least").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one"), F.count("*").alias("copies"))
    classes = staged(each.select("digest", "least", "copies", "one.doc_id", "one.text_hash"), "set-classes")
    large = staged(classes.groupBy("least").agg(F.ceil(F.count("*") / GROUP_MEMBERS).alias("parts")).where("parts > 1"), "large-groups")
    classes = _group(large, classes)
    groups = classes.select(F.xxhash64("digest").alias("set"), "group")
    able, cells = shared_tokens(matrix(docs, frequencies(sets), words, percent), groups, percent)
    members = class_texts(docs, classes.withColumn("set", F.xxhash64("digest")).join(able.select("set"), "set", "left_semi"))

    nearest = nearest_groups(able, cells)
    leaders = nearest.select(F.col("a").alias("group"), "a", "b")
    links = similar_classes(members, nearest.unionByName(leaders).distinct().withColumn("first", F.lit(True)), words, percent)
    packs = nearest.select("group", F.xxhash64("a", "b").alias("pack"))
    # packs with the same leader have its sets in common
    whole = links.where("whole").select(F.xxhash64("a", "b").alias("pack"), F.col("a").alias("component")).distinct()
    pairs = staged(other_packs(cells, packs, whole, percent), "other-meetings")
    sides = F.array(*(F.struct(F.col(x).alias("pack"), F.lit(x == "a").alias("first")) for x in "ab"))
    meetings = pairs.select("a", "b", F.inline(sides)).join(packs, "pack").select("group", "a", "b", "first")
    links = links.unionByName(similar_classes(members, meetings, words, percent))

    linked = components(links).join(classes.select(F.col("digest").alias("id"), "doc_id"), "id")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = linked.join(least, "component").select(F.col("id").alias("digest"), "component_id").unionByName(
        classes.where("copies > 1").join(linked.select(F.col("id").alias("digest")), "digest", "left_anti").select("digest", F.col("doc_id").alias("component_id")))
    return (sets.where("counts IS NULL").join(staged(labels, "set-labels"), "digest", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller id
    in their component. Rows without an id stay."""
    groups = similar_documents(docs, words, percent)
    gone = staged(groups.where("doc_id <> component_id").select("doc_id").distinct(), "similar-documents")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
