"""Token ids on disk as patched frame-of-reference blocks.

Ids are cut into blocks of 128.  A block stores its minimum once and the
differences to it in the fewest bits that hold nine in ten of them; the others
keep their full difference in an exception list.  An index of block starts lets a
reader unpack any range of blocks.

A token file is a Parquet folder whose rows are segments: the ids of consecutive
documents with their packed blocks.  Parquet supplies what plain binary files lack
on a cluster: writes that survive a lost executor, on any store Spark can reach.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.bpe import byte_alphabet, tokenizer_file
from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import table

BLOCK = 128
#: Ids after which a segment ends; a document is never split over two.
SEGMENT_IDS = 1 << 19
SEGMENT_SCHEMA = ("part int, segment int, first long, doc_ids array<bigint>, sizes array<int>, "
                  "n_ids long, blocks binary")
#: Letters and numbers below U+0300; texts with other characters are split by the library.
LETTERS, NUMBERS = ("".join(filter(kind, map(chr, range(0x300)))) for kind in (str.isalpha, str.isnumeric))
ASCII_WORDS = re.compile(r"[a-z]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^ \t-\ra-z0-9]+")
WORDS = re.compile(rf"[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d|[{NUMBERS}]|[^ \t-\r\x85\xa0{LETTERS}{NUMBERS}]+")


#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 300_000


def pack(ids: np.ndarray) -> bytes:
    """Blocks of unsigned 32-bit ids (see the module text)."""
    n, count = len(ids), -(-len(ids) // BLOCK)
    grid = np.zeros(count * BLOCK, np.uint32)
    grid[:n] = ids
    grid[n:] = ids[-1] if n else 0
    grid = grid.reshape(count, BLOCK)
    low = grid.min(1) if count else np.zeros(0, np.uint32)
    rest = grid - low[:, None]
    held = np.partition(rest, BLOCK * 9 // 10, axis=1)[:, BLOCK * 9 // 10] if count else low
    width = np.ceil(np.log2(held.astype(np.float64) + 1)).astype(np.uint8)
    over = rest.astype(np.uint64) >> width.astype(np.uint64)[:, None] > 0
    starts = np.concatenate([[0], np.cumsum(2 * width.astype(np.int64))])
    words = np.zeros(int(starts[-1]), np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == w)
        values = (rest[chosen].astype(np.uint64) & np.uint64((1 << w) - 1)).reshape(-1, 2, 64)
        out = np.zeros((len(chosen), 2, w), np.uint64)
        for i in range(64):
            word, shift = divmod(i * w, 64)
            out[:, :, word] |= values[:, :, i] << np.uint64(shift)
            if shift + w > 64:
                out[:, :, word + 1] |= values[:, :, i] >> np.uint64(64 - shift)
        words[starts[chosen][:, None] + np.arange(2 * w)] = out.reshape(len(chosen), 2 * w)
    exceptions = np.concatenate([[0], np.cumsum(over.sum(1))]).astype(np.uint32)
    return b"".join([
        struct.pack("<QQ", n, count), starts.astype(np.uint64).tobytes(), exceptions.tobytes(), low.tobytes(),
        width.tobytes(), words.tobytes(), np.nonzero(over)[1].astype(np.uint8).tobytes(), rest[over].tobytes()])


def unpack(packed: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to ``last`` (default: all)."""
    n, count = struct.unpack_from("<QQ", packed)
    at = 16

    def part(kind, size: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(packed, kind, size, at)
        at += found.nbytes
        return found

    starts, exceptions = part(np.uint64, count + 1).astype(np.int64), part(np.uint32, count + 1)
    low, width = part(np.uint32, count), part(np.uint8, count)
    words, columns, full = part(np.uint64, starts[-1]), part(np.uint8, exceptions[-1]), part(np.uint32, exceptions[-1])
    last = count if last is None else min(last, count)
    first = min(first, last)
    low, width, starts, exceptions = low[first:last], width[first:last], starts[first:last], exceptions[first:last + 1]
    rest = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == w)
        lanes = words[starts[chosen][:, None] + np.arange(2 * w)].reshape(-1, 2, w)
        values = np.empty((len(chosen), 2, 64), np.uint64)
        for i in range(64):
            word, shift = divmod(i * w, 64)
            values[:, :, i] = lanes[:, :, word] >> np.uint64(shift)
            if shift + w > 64:
                values[:, :, i] |= lanes[:, :, word + 1] << np.uint64(64 - shift)
        rest[chosen] = (values & np.uint64((1 << w) - 1)).reshape(-1, BLOCK)
    if last > first:
        rows = np.repeat(np.arange(last - first), np.diff(exceptions.astype(np.int64)))
        own = slice(int(exceptions[0]), int(exceptions[-1]))
        rest[rows, columns[own]] = full[own]
    return (rest + low[:, None]).reshape(-1)[:n - first * BLOCK if last == count else None]


class PackedIds(dict):
    """Ids (unsigned 32-bit, packed) by word; a missing word is encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = array("I", self.encode(word)).tobytes()
        if len(word) < 200:
            self[word] = ids
        return ids


class WordIds:
    """Ids of whole texts from a tokenizers definition that drops white space and encodes each word by itself.

    Words come from the definition's own model.  Space-separated pieces that need its
    normalizer or hold special tokens go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Combining marks, letters of newer Unicode versions and letters whose lower case lies beyond
        # the word pattern are left to the library.
        beyond = "".join(c for c in map(chr, range(0x80, 0x300)) if max(c.lower()) >= "\u0300")
        self.needs_library = re.compile("|".join([f"[{beyond}\u0300-\U0010ffff]", *special])).search
        self.letters = {byte: char for char, byte in byte_alphabet().items()}
        self.known = PackedIds(self.encode_word)

    def split(self, text: str) -> list[str]:
        """Lower-case words, and unchanged pieces for the library."""
        if not self.needs_library(text):
            return (ASCII_WORDS if text.isascii() else WORDS).findall(text.lower())
        found = []
        for piece in text.split(" "):
            found += [piece] if self.needs_library(piece) else WORDS.findall(piece.lower())
        return found

    def encode_word(self, word: str) -> list[int]:
        if self.needs_library(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        if not word.isascii() or not word.isalnum():
            word = "".join(map(self.letters.__getitem__, word.encode()))
        return [token.id for token in self.model.tokenize(word)]

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        return b"".join(map(self.known.__getitem__, self.split(text)))


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def _segment(part: int, segment: int, first: int, docs: list, lists: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(lists), np.uint32)
    row = [part, segment, first, docs, [len(x) // 4 for x in lists], len(ids), pack(ids)]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                      ["part", "segment", "first", "doc_ids", "sizes", "n_ids", "blocks"])


def write_token_file(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Write the ids of ``docs(doc_id, text)`` to a new token file, in ascending ``doc_id`` order.

    Each document's ids are closed by ``end_id``; a null text counts as empty.  Null
    document ids come first; rows that share an id all stay, in any order.  An empty
    table gives a file without segments.
    """
    ship_package(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = word_ids(definition), struct.pack("<I", end_id)
        part, segment, first, held = TaskContext.get().partitionId(), 0, 0, 0
        ids: list = []
        lists: list[bytes] = []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                lists.append((own.encode(text.as_py()) if text.is_valid else b"") + end)
                held += len(lists[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield _segment(part, segment, first, ids, lists)
                    segment, first, held, ids, lists = segment + 1, first + held, 0, [], []
        if ids:
            yield _segment(part, segment, first, ids, lists)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Of every segment: the number of ids before it, its document ids, where each document ends, and its ids."""
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.concatenate([[0], np.cumsum(np.asarray(row["sizes"], np.int64))])
            yield row["first"], pa.array(row["doc_ids"], pa.int64()), ends, unpack(row["blocks"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first, docs, ends, ids in _unpacked(batches):
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))
        yield pa.RecordBatch.from_arrays([docs, pa.array(ends[:-1] + first), lists], ["doc_id", "start", "token_ids"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first, docs, ends, ids in _unpacked(batches):
        data = memoryview(ids.astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays([docs, pa.array(ends[:-1] + first), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file, with the number of ids in front of each."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each file that was written, so the running sum and the broadcast stay small.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return segments.join(F.broadcast(before), "part").select(
        (F.col("first") + F.col("before")).alias("first"), "doc_ids", "sizes", "blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` of every document in a token file."""
    return _placed(spark, path).mapInArrow(_documents, "doc_id long, start long, token_ids array<int>")


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in a token file.

    The checksum is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    return _placed(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of all documents to a token file, read it back and report each document's place and checksum."""
    path = scratch_dir(spark, "token-file")
    definition = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_file(table(spark, tables_dir, "documents"), path, definition, end_id=1)
    return token_file_checksums(spark, path)
