"""Sharding on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring of hash values; a key belongs to the
first point clockwise of its own hash.  A shard takes its own keys until it is full,
and the keys beyond that continue clockwise to the next shard with room.  Shard
sizes are thus guaranteed, and a new shard moves few keys besides those it takes.

Rows are sorted by ring position once, so each stretch of the ring is a range of
row numbers.  Only the row counts of the stretches reach the driver, which deals
them out; their number depends on the ring, not on the data.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import table

POINTS_PER_SHARD = 256


def ring(shards: int, points: int = POINTS_PER_SHARD) -> tuple[np.ndarray, np.ndarray]:
    """Positions (ascending signed 64-bit) and the shard that stands at each."""
    spots = sorted((int.from_bytes(hashlib.sha256(f"{shard}/{i}".encode()).digest()[:8], "big", signed=True), shard)
                   for shard in range(shards) for i in range(points))
    positions, owners = zip(*spots)
    return np.array(positions, np.int64), np.array(owners)


def deal(counts: np.ndarray, owners: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int]]:
    """Ranges of rows in ring order as ``(first row, shard, slot of the first row)``.

    ``counts`` has the rows of each stretch, ``owners`` its shard and ``room`` the
    rows that each shard may hold, in all at least as many as there are.
    """
    starts = np.concatenate([[0], np.cumsum(counts)])
    filled = np.zeros(len(room), np.int64)
    ranges, beyond = [], []
    for i, shard in enumerate(owners):
        own = min(int(counts[i]), int(room[shard] - filled[shard]))
        if own:
            ranges.append((int(starts[i]), int(shard), int(filled[shard])))
            filled[shard] += own
        if own < counts[i]:
            beyond.append((i, int(starts[i]) + own, int(counts[i]) - own))
    for i, first, left in beyond:
        while left:
            i = (i + 1) % len(owners)
            shard = owners[i]
            taken = min(left, int(room[shard] - filled[shard]))
            if taken:
                ranges.append((first, int(shard), int(filled[shard])))
                filled[shard] += taken
                first, left = first + taken, left - taken
    return sorted(ranges)


def assign_shards(rows: DataFrame, key: Column, shards: int, tie: str, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).

    ``key`` is hashed to a ring position: rows with equal keys share a shard unless
    it is full, and are then split in order of the column ``tie``.  Each shard holds at most
    ``1 + slack`` times its even share; without slack, counts differ by one at most.
    Null keys share a position.  Repeated rows all stay.  Columns named like the two
    new ones are replaced.
    """
    ship_package(rows.sparkSession)
    spark = rows.sparkSession
    positions, owners = ring(shards)
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]

    @F.arrow_udf("int")
    def stretch(points: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(positions, points.to_numpy()) % len(positions)).astype(np.int32))

    # Rows past the last point belong to the first, so they are numbered before the others.
    placed = rows.select(*names, F.xxhash64(key).alias("_point"))
    wrapped = (F.col("_point") <= F.lit(int(positions[-1]))).alias("_wrapped")
    path = scratch_dir(spark, "ring-order")
    (placed.select("*", wrapped).repartitionByRange("_wrapped", "_point", tie)
     .sortWithinPartitions("_wrapped", "_point", tie)
     .select(*names, "_point", F.monotonically_increasing_id().alias("_place")).write.parquet(path))
    stored = spark.read.parquet(path)
    part = F.shiftright("_place", 33)
    tally = stored.groupBy(part.alias("part"), stretch("_point").alias("stretch")).count().collect()

    counts = np.zeros(len(positions), np.int64)
    by_part: dict[int, int] = {}
    for row in tally:
        counts[row["stretch"]] += row["count"]
        by_part[row["part"]] = by_part.get(row["part"], 0) + row["count"]
    total = int(counts.sum())
    even = np.array([total // shards + (shard < total % shards) for shard in range(shards)])
    ranges = deal(counts, owners, np.maximum(even, np.ceil(total / shards * (1 + slack)).astype(np.int64)) if slack else even)
    first = np.array([r[0] for r in ranges], np.int64)
    parts = np.array(sorted(by_part), np.int64)
    before = np.concatenate([[0], np.cumsum([by_part[p] for p in parts.tolist()])])

    @F.arrow_udf("struct<shard: int, slot: bigint>")
    def place(places: pa.Array) -> pa.Array:
        spots = places.to_numpy()
        row = before[np.searchsorted(parts, spots >> 33)] + (spots & ((1 << 33) - 1))
        at = np.searchsorted(first, row, "right") - 1
        own = np.array(ranges, np.int64).reshape(-1, 3)[at]
        return pa.StructArray.from_arrays([pa.array(own[:, 1].astype(np.int32)), pa.array(own[:, 2] + row - own[:, 0])], ["shard", "slot"])

    return stored.withColumn("_at", place("_place")).select(*names, "_at.shard", "_at.slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard (0 to 7) and slot of every document; equal texts stay together where room allows."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"))
    return assign_shards(docs, F.col("key"), 8, tie="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
