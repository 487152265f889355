"""Near-duplicate documents: an n-gram Jaccard join over a MinHash forest.

A document is the set of its five-word shingles.  Documents with equal sets form one
class member and are compared once.  MinHash values label each set's leaf in
several tries.  Sets are matched on label prefixes, which are shortened from full
length until the forest finds a pair at the wanted similarity with the target
recall.  Sets whose signatures look alike form a neighbourhood, and all sets of a
neighbourhood are compared exactly.

Both comparisons run on blocks of bounded size: a crowded prefix or neighbourhood
is cut into blocks, and each pair of blocks is one group of its own.  No step emits
pairs; groups return counts and one link to a common root for each set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.components import connected_components
from quarry.llm.decontamination import WORD_BYTES
from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 16, 6
RECALL = 0.9995
#: Sets in a block.
BLOCK = 1024

_RANDOM = np.random.default_rng(20_240_101)
_TIMES = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)
_PLUS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, np.uint32)
_ORDER = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix on which the forest still finds a pair of this similarity with the target recall."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word (lower-cased runs of letters, digits and non-ASCII characters)."""
    letters = np.frombuffer(b" " + text.encode().translate(WORD_BYTES) + b" ", np.uint8)
    inside = letters != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), 0x100000001B3, np.uint64))
    place = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
    return _mix(np.add.reduceat((letters[inside].astype(np.uint64) + np.uint64(1)) * powers[place], firsts))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's shingles; a text of one to four words has one."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return np.zeros(0, np.uint32)
    size = min(SHINGLE_WORDS, len(words))
    joined = sum(words[i:len(words) - size + 1 + i] * _ORDER[i] for i in range(size))
    return np.unique((_mix(joined + np.uint64(size)) >> np.uint64(32)).astype(np.uint32))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values, in slices so that a very long text needs little memory."""
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[i:i + 2048, None] * _TIMES + _PLUS).min(0), out=least)
    return least


def _describe(text: Column, length: int) -> Column:
    kind = "struct<set_id: bigint, prefixes: array<bigint>, signature: binary, shingles: binary>"

    @F.arrow_udf(kind)
    def describe(texts: pa.Array) -> pa.Array:
        ids, prefixes, signatures, sets = [], [], [], []
        for text in texts.to_pylist():
            own = shingles(text)
            if not len(own):
                for column in (ids, prefixes, signatures, sets):
                    column.append(None)
                continue
            values = signature(own)
            tree = values.reshape(TREES, DEPTH)[:, :length].astype(np.uint64)
            label = np.arange(TREES, dtype=np.uint64)
            for i in range(length):
                label = _mix(label * np.uint64(0xD6E8FEB86659FD93) + tree[:, i])
            ids.append(int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True))
            prefixes.append(label.view(np.int64))
            signatures.append(values.astype(np.uint8).tobytes())
            sets.append(own.tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
             pa.array(sets, pa.binary())], ["set_id", "prefixes", "signature", "shingles"])

    return describe(text)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Groups of two rows or more with equal ``group``, from rows sorted by it."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if not len(rows):
            continue
        keys = rows["group"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for i in np.flatnonzero(np.diff(edges[:-1]) > 1):
            yield rows.slice(edges[i], edges[i + 1] - edges[i])
        held = rows.slice(edges[-2])
    if held is not None and len(held) > 1:
        yield held


def _roots(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected to."""
    size = len(alike)
    label = np.arange(size)
    while True:
        least = np.minimum(label, np.where(alike, label[None, :], size).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(rows: DataFrame, key: str, kernel: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare all ``rows(set_id, copies, <key>, ...)`` that share a key, in blocks.

    ``kernel`` gives a group's matrix of matches.  Returns ``set_id``, ``links`` (copies of the sets
    that match it in this group) and ``root`` (a set connected with it).
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "crowded-keys")
    rows.groupBy(key).count().filter(F.col("count") > BLOCK).select(
        F.col(key).alias("crowded"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).write.parquet(path)
    crowded = spark.read.schema("crowded long, blocks int").parquet(path)
    placed = rows.join(crowded, rows[key] == crowded["crowded"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    grouped = placed.withColumn("group", pair).drop("crowded", "blocks", key)
    ordered = grouped.repartition("group").sortWithinPartitions("group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*out)]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["set_id", "links", "root"])

        for group in _groups(batches):
            block, other = group["block"].to_numpy(), group["other"].to_numpy()
            alike = kernel(group)
            if (block != other).any():  # two blocks meet here; pairs within one are compared elsewhere
                alike &= block[:, None] != block[None, :]
            np.fill_diagonal(alike, False)
            linked = alike.any(1)
            if linked.any():
                ids = group["set_id"].to_numpy()
                out.append((ids[linked], (alike @ group["copies"].to_numpy())[linked], ids[_roots(alike)][linked]))
            if len(out) >= 5000:
                yield flush()
        if out:
            yield flush()

    return ordered.mapInArrow(compare, "set_id long, links long, root long")


def _similar_signatures(group: pa.Table) -> np.ndarray:
    """Whether five standard errors of the estimate still reach the wanted similarity."""
    size = TREES * DEPTH
    values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, size)
    least = size * (SIMILARITY - 5 * (SIMILARITY * (1 - SIMILARITY) / size) ** 0.5)
    out = np.empty((len(values), len(values)), bool)
    for i in range(0, len(values), 32):
        out[i:i + 32] = (values[i:i + 32, None] == values[None]).sum(2) >= least
    return out


def _similar_sets(group: pa.Table) -> np.ndarray:
    """Whether the Jaccard similarity of the shingle sets reaches SIMILARITY."""
    sets = [np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.diag(sizes)
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, len(values), 4096):
            own = slice(*np.searchsorted(column, [first, first + 4096]))
            part = np.zeros((len(sets), min(4096, len(values) - first)), np.float32)
            part[row[own], column[own] - first] = 1
            shared += part @ part.T
    union = sizes[:, None] + sizes[None] - shared
    return shared >= SIMILARITY * union - 1e-6


def _probably_in(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose ``set_id`` is in ``chosen``, and a few others.

    The chosen ids set bits in 1024 bitmaps of 4 KB, so what is broadcast has a fixed
    size.  Most other rows are gone before a join has to shuffle them.
    """
    bit = F.pmod("set_id", F.lit(1 << 25))
    place = (bit % 32768).cast("int")
    bitmaps = chosen.groupBy(F.shiftright(bit, 15).alias("_map")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), F.shiftright(bit, 15) == F.col("_map")).filter(
        F.getbit(byte, place % 8) == 1).drop("_map", "_bits")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``class_id``, ``n_links`` and ``class_key`` for every row of ``docs(doc_id, text)``.

    A link joins two rows whose shingle sets have a Jaccard similarity of 0.8 or
    more; ``n_links`` counts a row's links, copies included, and ``class_id`` is the smallest
    ``doc_id`` that links lead to.  Repeated rows are copies.  Rows without words have no links
    and stand alone; so does a text of one to four words, unless another has
    the same words.  A null ``doc_id`` is a class id only if no other id is in the class.
    ``class_key`` tells classes apart even where ids repeat; it is null for rows without words.

    Shingles are compared by 32-bit hashes: for texts of n shingles, the similarity
    is exact but for about n in 2**32.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    path = scratch_dir(spark, "shingle-sets")
    described = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _describe(F.col("text"), prefix_length()).alias("s"))
    described.select("doc_id", "text_hash", "s.*").write.parquet(path)
    rows = spark.read.parquet(path)
    members = rows.select("doc_id", "text_hash", "set_id")

    path = scratch_dir(spark, "distinct-sets")
    rows.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.count("*").alias("copies"), F.any_value("signature").alias("signature"),
        F.any_value("prefixes").alias("prefixes")).write.parquet(path)
    sets = spark.read.parquet(path)
    alike = _compare(sets.select("set_id", "copies", "signature", F.explode("prefixes").alias("prefix")), "prefix", _similar_signatures)
    near = connected_components(alike.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    path = scratch_dir(spark, "neighbourhoods")
    near.join(sets.select("set_id", "copies"), near["id"] == F.col("set_id")).select("set_id", "copies", "root").write.parquet(path)
    near = spark.read.parquet(path)
    content = _probably_in(rows.select("set_id", "shingles"), near).join(near, "set_id").groupBy("set_id").agg(
        F.any_value("copies").alias("copies"), F.any_value("root").alias("near"), F.any_value("shingles").alias("shingles"))
    path = scratch_dir(spark, "verified-links")
    _compare(content, "near", _similar_sets).write.parquet(path)
    verified = spark.read.parquet(path)

    path = scratch_dir(spark, "set-classes")
    linked = verified.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    smallest = members.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    found = smallest.join(linked, "set_id", "left").join(classes, F.col("set_id") == F.col("id"), "left").select(
        "set_id", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "set_id").alias("root"))
    found.filter(F.col("set_id").isNotNull()).write.parquet(path)
    found = spark.read.parquet(path)
    named = found.join(found.groupBy("root").agg(F.min("first").alias("class_id")), "root").select("set_id", "n_links", "class_id", F.col("root").alias("class_key"))
    return members.join(named, "set_id", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "class_key")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate class: the one with the smallest ``doc_id``.

    Rows without words are one class if their texts are equal.  Rows that repeat both
    id and text count as one document.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "near-duplicate-classes")
    near_duplicate_classes(docs).write.parquet(path)
    classes = spark.read.parquet(path)
    row = F.struct("doc_id", "text_hash")
    wordless = F.when(F.col("class_key").isNull(), F.col("text_hash")).alias("wordless")
    chosen = classes.groupBy("class_key", wordless).agg(F.min(row).alias("row")).select("row.*").withColumnsRenamed(
        {"doc_id": "_doc", "text_hash": "_hash"})
    kept = docs.withColumn("_text_hash", F.xxhash64("text")).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    if not classes.groupBy("doc_id", "text_hash").count().filter("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "_text_hash"])
    return kept.drop("_text_hash")
