"""Token ids in Arrow stream files of equal-length sequences.

Documents are encoded, joined in the order of their ids with an end id after
each, and cut into sequences of one length. A file holds record batches with
two fixed-size-list columns, ``ids`` and ``mask`` (false where the last
sequence is padded). As all batches but the last are equally long, sequence i
is found by arithmetic, and a memory-mapped file gives it as an array without
a copy. Beside each file lies an index file with the documents' ids and
lengths, in the same order.

Rows are dealt to tasks by ranges of ``doc_id`` and every task writes a file
of its own. File names are unique to the attempt, and only the files of the
attempt that succeeded are listed, so a task that is run again or twice does
no harm. Null ids come first; rows with equal ids lie side by side, ordered by
a hash of their text. Null texts count as empty and consist of the end id.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import shared_folder, slices, staged, texts

#: Words kept with their ids per Python worker; the cache starts anew when full.
CACHED_WORDS = 1 << 19
CACHED_PIECES = 1 << 17
BATCH_SEQUENCES = 256


def ascii_splitter(definition: str) -> Callable[[str], list[str]] | None:
    """How a tokenizer cuts a word of printable ASCII characters into the pieces that its
    model takes; None if its definition does more than lower-casing and one regular split.

    Composing letters and merging blanks change nothing in such a word, and
    printable ASCII bytes stand for themselves in a byte-level model."""
    parts = json.loads(definition)
    normal = (parts["normalizer"] or {}).get("normalizers", [])
    steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if ([n["type"] for n in normal] != ["NFC", "Replace", "Lowercase"] or normal[1]["pattern"] != {"Regex": r"\s+"}
            or [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[1]["add_prefix_space"] or steps[1]["use_regex"]
            or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True) or "Regex" not in steps[0]["pattern"]):
        return None
    pattern = steps[0]["pattern"]["Regex"].replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
    if r"\p" in pattern or "(" in pattern:
        return None
    found = re.compile(pattern, re.ASCII).findall
    return lambda word: found(word.lower())


class WordEncoder:
    """A tokenizer whose tokens never reach across blanks, with recent words' ids.

    Ids are kept as bytes, so joining words joins their ids."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        self.split = ascii_splitter(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        model, width = self.tokenizer.model, self.kind.itemsize
        self.piece = lru_cache(CACHED_PIECES)(lambda piece: b"".join(t.id.to_bytes(width, "little") for t in model.tokenize(piece)))

    def _learn(self, words: list[bytes]) -> None:
        """Find the ids of new words: the model alone is asked where nothing else changes the word."""
        others = []
        for word in words:
            text = word.decode()
            if self.split and text.isascii() and text.isprintable() and not any(token in text for token in self.added):
                self.known[word] = b"".join(map(self.piece, self.split(text)))
            else:
                others.append((word, text))
        if others:
            for (word, _), found in zip(others, self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)):
                self.known[word] = np.array(found.ids, self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        words = text.encode().split()  # bytes split at ASCII blanks only
        known = self.known
        new = list({word for word in words if word not in known})
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join(map(known.__getitem__, words))


_ENCODERS: dict[str, WordEncoder] = {}


def worker_encoder(path: str, definition: str) -> WordEncoder:
    """The encoder that this Python worker keeps from task to task."""
    if path not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[path] = WordEncoder(definition)
    return _ENCODERS[path]


class SequenceWriter:
    """Writes ids, given bit by bit, as batches of equal-length sequences."""

    def __init__(self, sink, kind: np.dtype, length: int) -> None:
        self.kind, self.length, self.rest, self.total = kind, length, bytearray(), 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)

    def _write(self, ids: np.ndarray, valid: int) -> None:
        mask = np.arange(len(ids)) < valid
        self.stream.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def add(self, ids: bytes) -> None:
        self.rest += ids
        self.total += len(ids) // self.kind.itemsize
        size = BATCH_SEQUENCES * self.length * self.kind.itemsize
        full = len(self.rest) // size * size
        for start in range(0, full, size):
            self._write(np.frombuffer(bytes(self.rest[start:start + size]), self.kind), size)
        del self.rest[:full]

    def close(self) -> None:
        last = np.frombuffer(bytes(self.rest), self.kind)
        if len(last):
            self._write(np.pad(last, (0, -len(last) % self.length)), len(last))
        self.stream.close()


class SequenceFile:
    """Reads one file; sequences and masks are views of the mapped file."""

    def __init__(self, uri: str) -> None:
        store, path = fs.FileSystem.from_uri(uri)
        self.source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(self.source))
        self.per_batch = self.batches[0].num_rows if self.batches else 0

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        batch, row = divmod(i, self.per_batch)
        columns = self.batches[batch].slice(row, 1)
        return columns.column(0).flatten().to_numpy(zero_copy_only=True), columns.column(1).flatten()

    def ids(self) -> np.ndarray:
        """All ids in a row, padding included."""
        parts = [b.column(0).flatten().to_numpy(zero_copy_only=True) for b in self.batches]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Write the files below ``folder`` (a local path or a URI that all
    executors reach); returns (part, path, n_tokens), a row for each file in order."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = worker_encoder(tokenizer_path, definition.value), f"{folder}/{uuid.uuid4().hex}"
        store, base = fs.FileSystem.from_uri(path)
        sink = None
        for batch in slices(batches):
            if sink is None:
                store.create_dir(os.path.dirname(base), recursive=True)
                sink, index = store.open_output_stream(base + ".arrows"), store.open_output_stream(base + ".docs.arrows")
                writer = SequenceWriter(sink, encoder.kind, length)
                documents = pa.ipc.new_stream(index, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))
                part = batch.column("part")[0].as_py()
            end, sizes = np.array([end_id], encoder.kind).tobytes(), []
            for text in texts(batch):
                ids = encoder.encode(text) + end
                writer.add(ids)
                sizes.append(len(ids) // encoder.kind.itemsize)
            documents.write_batch(pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"]))
        if sink is not None:
            for x in (writer, documents, sink, index):
                x.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [writer.total]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
               .withColumn("part", F.spark_partition_id()))
    return staged(ordered.mapInArrow(run, "part long, path string, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the listed files."""
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one small row per file
    listed = files.select("path", F.coalesce(before, F.lit(0)).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"] + ".docs.arrows")
            with store.open_input_stream(path) as f:
                index = pa.ipc.open_stream(f).read_all()
            ids, sizes = SequenceFile(row["path"] + ".arrows").ids(), index.column("n_tokens").to_numpy()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[end - size:end].astype("<u4")) for end, size in zip(ends, sizes)]
            table = pa.table({"doc_id": index.column("doc_id"), "start": ends - sizes + row["first"], "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})
            yield from table.combine_chunks().to_batches(10_000)

    tasks = max(1, files.count())
    return listed.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write all documents to token files in the shared folder and read them back."""
    folder = shared_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_path, folder))
