"""Finding benchmark passages in documents with Wu-Manber multi-pattern search over words.

The patterns are the 10-word windows of the benchmark texts.  The last two words
under the search window are looked up in a shift table: pairs that occur in no
pattern let the window jump nine words, others jump to where they would fit.  Where
a pair can end a pattern, the patterns ending so are compared word by word.

The patterns are searched in blocks of bounded size, so the benchmark may outgrow
one task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import table

WINDOW = 10
#: Windows searched in one pass over the documents; about 100 MB in a task.
BLOCK_WINDOWS = 200_000

#: Separators become spaces and A-Z become a-z; digits, a-z and all non-ASCII bytes stay.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class WordPatterns:
    """Wu-Manber tables for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[str]]):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[str]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = pattern[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.jump), length - end)
            self.ending.setdefault(pattern[-self.block:], {})[pattern] = items

    def find(self, words: list[bytes], hit: np.ndarray, items: set[str]) -> None:
        """Mark the words inside occurrences in ``hit`` and add the patterns' items."""
        end, shift, jump, block = self.length, self.shift, self.jump, self.block
        while end <= len(words):
            pair = tuple(words[end - block:end])
            step = shift.get(pair, jump)
            if step:
                end += step
                continue
            found = self.ending[pair].get(tuple(words[end - self.length:end]))
            if found:
                hit[end - self.length:end] = 1
                items.update(found)
            end += 1


def pattern_blocks(items: DataFrame, limit: int = BLOCK_WINDOWS) -> Iterator[list[WordPatterns]]:
    """Search tables for ``items(item_id, text)`` in blocks of about ``limit`` windows.

    An item of fewer than 10 words is one window; an item without words has none.
    A null ``item_id`` is reported as ``null``.
    """
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = {}
    held = 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = tuple(words_of(row[1]))
        size = min(WINDOW, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            by_length.setdefault(size, {}).setdefault(words[start:start + size], []).append(row[0] or "null")
            held += 1
        if held >= limit:
            yield [WordPatterns(n, p) for n, p in by_length.items()]
            by_length, held = {}, 0
    if held:
        yield [WordPatterns(n, p) for n, p in by_length.items()]


def _search(docs: DataFrame, tables: list[WordPatterns]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    @F.arrow_udf("struct<hit: binary, items: array<string>>")
    def search(texts: pa.Array, found: pa.Array) -> pa.Array:
        hits, lists = [], []
        for text, before in zip(texts.to_pylist(), found.to_pylist()):
            words = words_of(text)
            hit = np.unpackbits(np.frombuffer(before["hit"], np.uint8))[:len(words)] if before else np.zeros(len(words), np.uint8)
            items = set(before["items"]) if before else set()
            for own in shared.value:
                own.find(words, hit, items)
            hits.append(np.packbits(hit).tobytes())
            lists.append(sorted(items))
        return pa.StructArray.from_arrays([pa.array(hits, pa.binary()), pa.array(lists, pa.list_(pa.string()))],
                                          ["hit", "items"])

    return docs.withColumn("contamination", search("text", "contamination"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``contamination``: ``hit`` (a bit for each word, set inside occurrences) and ``items`` (their ids).

    Every row stays.  Null texts and texts without words have no hits; so has every
    document if no item has words.  A column named ``contamination`` is replaced.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    none = F.lit(None).cast("struct<hit: binary, items: array<string>>")
    out, passes = docs.withColumn("contamination", none), 0
    for tables in pattern_blocks(items):
        if passes:  # keeps one block of patterns in memory at a time
            path = scratch_dir(spark, "contamination")
            out.write.parquet(path)
            out = spark.read.parquet(path)
        out, passes = _search(out, tables), passes + 1
    return out if passes else _search(out, [])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and the benchmark items found."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, tables_dir, "benchmark"))

    @F.arrow_udf("struct<n_words: bigint, n_hit: bigint>")
    def counts(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array([len(words_of(t)) for t in texts.to_pylist()], pa.int64()),
             pa.array([int.from_bytes(h, "big").bit_count() for h in hits.to_pylist()], pa.int64())], ["n_words", "n_hit"])

    items = F.col("contamination.items")
    return found.withColumn("n", counts("text", "contamination.hit")).select(
        "doc_id", "n.n_words", "n.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n.n_hit") > 0).alias("contaminated"))
