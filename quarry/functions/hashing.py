"""Stable hashes used for sharding and offline embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(col: Column) -> Column:
    """Java's ``String.hashCode`` as a signed 32-bit int, computed natively.

    ``h = 31 * h + unit`` over UTF-16 code units with 32-bit wrap-around.  The
    fold runs in 64-bit arithmetic modulo 2^32 (no overflow under ANSI mode);
    a code point above U+FFFF contributes its two surrogate units.
    """
    folded = F.aggregate(
        F.split(col, ""),
        F.lit(0).cast("bigint"),
        lambda h, ch: F.when(
            F.ascii(ch) >= 0x10000,
            F.pmod(h * 961
                   + (F.lit(0xD800) + F.shiftright(F.ascii(ch) - 0x10000, 10)) * 31
                   + (F.lit(0xDC00) + (F.ascii(ch) - 0x10000).bitwiseAND(F.lit(0x3FF))),
                   F.lit(1 << 32)),
        ).otherwise(F.pmod(h * 31 + F.ascii(ch), F.lit(1 << 32))),
    )
    hashed = F.when(col == "", F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(hashed >= (1 << 31), hashed - (1 << 32)).otherwise(hashed).cast("int")


def shard_of(doc_id: Column, n_shards: int | Column) -> Column:
    """Shard of a document id: ``|java_string_hash(doc_id)| mod n_shards``, the absolute value in 64 bits.

    ``n_shards`` may be a column (of positive counts) to place each id under several layouts.
    """
    if isinstance(n_shards, int):
        if n_shards < 1:
            raise ValueError("n_shards must be at least 1")
        n_shards = F.lit(n_shards)
    return F.pmod(F.abs(java_string_hash(doc_id).cast("bigint")), n_shards).cast("int")


def md5_prefix_codes(words: Column) -> Column:
    """Per word, the first eight hex digits of its UTF-8 MD5 read as an unsigned integer."""
    return F.transform(words, lambda w: F.conv(F.substring(F.md5(w), 1, 8), 16, 10).cast("bigint"))
