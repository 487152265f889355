"""Ranked search for many texts at once, by grouping documents that match the same terms.

Every document is read once and leaves its length and the counts of the terms that
are asked for.  A task then takes these rows in blocks.  For each searched item it
marks in a bit mask which of the item's terms a document holds and groups the block
by mask.  All documents of a mask share an upper bound for their score, so masks are
evaluated from the highest bound down, until no further one can reach the item's best
documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import table

#: Characters of item texts that are searched in one pass; more items take more passes.
ITEM_CHARS = 8_000_000
#: Documents, and their term counts, that a block holds at most (one document may hold more).
BLOCK_DOCUMENTS, BLOCK_COUNTS = 8_192, 1 << 20

#: ASCII characters other than letters and digits separate terms.
_LOWER = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters, with A-Z in lower case."""
    return text.encode().translate(_LOWER).split() if text else []


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items with their terms in blocks of about ITEM_CHARS."""
    block, held = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        if terms := Counter(terms_of(row["text"])):
            block.append((row["item_id"], terms))
            held += len(row["text"])
        if held >= ITEM_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``n`` (all terms), and ``terms`` with ``counts``: the places in ``vocabulary`` of terms that a text holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: i for i, term in enumerate(vocabulary)}
        for batch in batches:
            sizes, parts = [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                found = np.fromiter(map(place.get, words, repeat(-1)), np.int32, len(words))
                parts.append(np.unique(found[found >= 0], return_counts=True))
            ends = pa.array(np.cumsum([0, *[len(p[0]) for p in parts]]).astype(np.int32))
            terms, counts = (pa.array(np.concatenate([np.zeros(0, np.int32), *[p[i] for p in parts]]).astype(np.int32)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, counts)],
                ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Searched:
    """One item: its terms' places and weights, and the best documents found so far."""

    def __init__(self, terms: list[int], weights: list[int], best: int):
        order = np.argsort(terms)
        self.terms, self.weights, self.best = np.array(terms)[order], np.array(weights, np.int64)[order], best
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document needs to be among the best; at equal scores the smaller id wins."""
        return int(self.scores[-1]) if len(self.scores) == self.best else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.best]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Term counts of some documents, ordered by term."""

    def __init__(self, ids: np.ndarray, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        order = np.argsort(terms, kind="stable")
        self.ids, self.documents, self.impacts = ids, documents[order], impacts[order]
        self.keys = terms[order].astype(np.int64) * len(ids) + self.documents
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, terms, impacts)

    def masks(self, item: Searched) -> np.ndarray:
        """One row of 64-bit words for each document; a bit is set for each of the item's terms that it holds."""
        masks = np.zeros((len(self.ids), -(-len(item.terms) // 64)), np.uint64)
        for i, term in enumerate(item.terms.tolist()):
            masks[self.documents[self.starts[term]:self.starts[term + 1]], i // 64] |= np.uint64(1 << i % 64)
        return masks

    def score(self, item: Searched, documents: np.ndarray) -> np.ndarray:
        wanted = item.terms[None, :] * len(self.ids) + documents[:, None]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.impacts[at], 0) @ item.weights

    def search(self, item: Searched) -> int:
        """Add the block's best documents to the item; returns how many documents were scored."""
        highest = self.highest[item.terms] * item.weights
        if not len(self.keys) or highest.sum() < item.least():
            return 0
        masks = self.masks(item)
        whole = masks.view(f"V{masks.shape[1] * 8}").ravel() if masks.shape[1] > 1 else masks.ravel()
        if masks.shape[1] > 1:
            whole = np.unique(masks, axis=0, return_inverse=True)[1].ravel()
        _, example, group = np.unique(whole, return_index=True, return_inverse=True)
        bits = np.unpackbits(masks[example].astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :len(item.terms)]
        bounds = (bits @ highest)[group]
        order = np.argsort(-bounds, kind="stable")
        bounds, at, step = bounds[order], 0, 2 * item.best
        while at < len(order) and bounds[at] >= item.least():
            # All documents of a step could still be among the best.
            end = at + int(np.searchsorted(-bounds[at:at + step], -item.least(), "right"))
            item.add(self.score(item, order[at:end]), self.ids[order[at:end]])
            at, step = end, 2 * step
        return at


def best_documents(counted: DataFrame, items: list[tuple], vocabulary: list[bytes], best: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score`` of the best documents of each task."""
    total = counted.filter("n > 0").agg(F.count("*").alias("n"), F.sum("n").alias("terms")).first()
    # One row for each term of the items, whatever the corpus.
    held = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    documents, all_terms = total["n"], total["terms"]
    place = {term: i for i, term in enumerate(vocabulary)}
    weight = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for i, n in held.items()}
    asked = [[(place[t], weight[place[t]] * n) for t, n in terms.items() if weight.get(place[t])] for _, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Searched([t for t, _ in terms], [w for _, w in terms], best) if terms else None for terms in asked]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes = batch.column(1).to_numpy()
            ends = batch.column(2).offsets.to_numpy()
            terms, counts = (batch.column(i).values.to_numpy().astype(np.int64) for i in (2, 3))
            first = 0
            while first < len(ids):
                last = min(first + BLOCK_DOCUMENTS, max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_COUNTS))))
                last = min(last, len(ids))
                own = slice(ends[first], ends[last])
                documents_of = np.repeat(np.arange(last - first), np.diff(ends[first:last + 1]))
                length = 75 + 25 * sizes[first:last] * documents // all_terms
                impacts = 1_000_000_000 * counts[own] // (1000 * counts[own] + 12 * length[documents_of])
                block = Block(ids[first:last], documents_of, terms[own], impacts, len(vocabulary))
                for item in searched:
                    if item:
                        block.search(item)
                first = last
        for i, item in enumerate(searched):
            if item and len(item.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(item.ids), i, np.int32)), pa.array(item.ids), pa.array(item.scores)], ["item", "doc_id", "score"])

    return counted.filter("doc_id is not null and n > 0").mapInArrow(search, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for scores above 0; equal
    scores rank by ascending ``doc_id``.  Rare terms and documents in which a term makes up
    much of a short text score higher; the whole calculation is in integers, so it gives the same result
    on any cluster.  Null texts have no terms.  Documents without an id count towards the
    statistics but are not returned.  Repeated item rows count once; different texts with one id are
    searched separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = None
    for block in _item_blocks(items):
        vocabulary = sorted({term for _, terms in block for term in terms})
        path = scratch_dir(spark, "term-counts")
        term_counts(docs, vocabulary).write.parquet(path)
        counted = spark.read.schema("doc_id long, n long, terms array<int>, counts array<int>").parquet(path)
        if counted.filter("n > 0").isEmpty():
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = best_documents(counted, block, vocabulary, best).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        kind = items.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return found


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark text."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
