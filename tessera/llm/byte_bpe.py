"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern, and each piece is merged on
its own. The pairs that can merge wait in a queue made for a fixed set of
priorities: one bucket per merge rank holds the places of its pairs, and a
two-level bitmap marks the buckets in use, so the next rank is found by two
find-first-set steps. Merging changes the neighbours' pairs; their old
entries stay behind and are skipped when they come up. A piece of n bytes
costs about n steps, also when a text without blanks is one huge piece.

Rows are independent, so both directions are narrow steps: nothing is
shuffled, and a lost task is simply run again. Null texts count as empty and
give no ids; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import slices, texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BITS = 256
#: Pieces kept with their ids per Python worker, some 110 MB in all. Those not
#: asked for while half of them came in are forgotten.
CACHED_PIECES = 600_000
#: The rank of a pair that does not merge: above all others.
NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class RankQueue:
    """Places by merge rank; ``pop`` gives the leftmost place of the lowest rank."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * (ranks // WORD_BITS + 1)
        self.top = 0

    def push(self, rank: int, place: int) -> None:
        if rank in self.buckets:
            heapq.heappush(self.buckets[rank], place)
            return
        self.buckets[rank] = [place]
        word = rank // WORD_BITS
        self.words[word] |= 1 << rank % WORD_BITS
        self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heapq.heappop(bucket)
        del self.buckets[rank]
        self.words[word] = bits = bits & (bits - 1)
        if not bits:
            self.top &= self.top - 1
        return rank, bucket[0]


def merge_piece(piece: bytes, ranks: dict[bytes, int], queue: RankQueue) -> tuple[int, ...]:
    """Token ids of one piece: always merge the lowest rank, leftmost first.

    Only pairs that come before both neighbours wait in the queue: the lowest
    is always among them. ``queue`` comes empty and is left empty."""
    if piece in ranks:
        return (ranks[piece],)
    rank_of, push, pop = ranks.get, queue.push, queue.pop
    last = len(piece) + 2
    piece = b"  " + piece + b" "  # places 0, 1 and the last one are margins without pairs
    end = list(range(1, last + 3))  # where the token that starts here ends
    before = [0, *range(last + 1)]  # where the token before it starts
    pair = [NEVER, NEVER, *(rank_of(piece[i:i + 2], NEVER) for i in range(2, last - 1)), NEVER, NEVER, NEVER]  # rank of merging it with the next
    for i in range(2, last - 1):
        if pair[i - 1] > pair[i] <= pair[i + 1]:
            push(pair[i], i)
    while queue.top:
        rank, i = pop()
        if pair[i] != rank:
            continue  # a merge has changed this pair since
        middle, left = end[i], before[i]
        stop, first = end[middle], before[left]
        old_right, old_left, far, after = pair[middle], pair[left], pair[first], pair[stop]
        end[i], before[stop], pair[middle] = stop, i, NEVER
        pair[i] = own = rank_of(piece[i:end[stop]], NEVER) if stop < last else NEVER
        pair[left] = joined = rank_of(piece[left:stop], NEVER) if left > 1 else NEVER
        if joined > own <= after:
            push(own, i)
        if far > joined <= own:
            push(joined, left)
        if old_left < far <= joined and pair[before[first]] > far:
            push(far, first)
        if old_right <= after < own and after <= pair[end[stop]]:
            push(after, stop)
    out, i = [], 2
    while i < last:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return tuple(out)


class Codec:
    """Encoder and decoder of one vocabulary, with the ids of recent pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.find = ranks, regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.queue = RankQueue(max(self.tokens, default=0))
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        pieces = self.find(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            found = [ids or self.merge(piece) for piece, ids in zip(pieces, found)]
        return list(chain.from_iterable(found))

    def merge(self, piece: str) -> tuple[int, ...]:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.older.get(piece) or merge_piece(piece.encode(), self.ranks, self.queue)
            if len(self.known) >= CACHED_PIECES // 2:
                self.known, self.older = {}, self.known
            if len(piece) <= 64:
                self.known[piece] = ids
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_CODECS: dict[str, Codec] = {}


def worker_codec(path: str, ranks: dict[bytes, int]) -> Codec:
    """The codec that this Python worker keeps from task to task, with its cache."""
    if path not in _CODECS:
        _CODECS.clear()
        _CODECS[path] = Codec(ranks)
    return _CODECS[path]


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids``, an array of token ids, in place of ``text``.

    The driver reads the vocabulary once and broadcasts it: about 1 MB, as
    large as the file and independent of the data."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(ranks_path, ranks.value)
        for batch in slices(batches):
            values, ends = array("i"), [0]
            for x in texts(batch, text):
                values.extend(codec.encode(x))
                ends.append(len(values))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, ids])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*kept, text).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in the binary column ``decoded``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = [c for c in encoded.columns if c != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(ranks_path, ranks.value)
        for batch in slices(batches):
            data = [codec.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(data, pa.binary())], [*kept, decoded])

    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField(decoded, T.BinaryType())])
    return encoded.select(*kept).mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document its number of tokens and the SHA-256 of its ids, written
    in decimal with single spaces, and of the bytes decoded from them."""
    both = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks_path), ranks_path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
