"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.session import scratch_dir


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id of its component) of every end of ``edges(a long, b long)``.

    Alternates two steps until nothing changes: link each vertex's larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step is
    written to the shared scratch folder, so a lost executor never restarts the
    whole search.  The smallest neighbours are written before they are joined, which
    lets Spark split a vertex with very many edges over several tasks.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return _stored(pairs.groupBy("a").agg(F.min("b").alias("least")), "component-least")

    def state(pairs: DataFrame):
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = _stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.filter("b > a").join(smallest(both), "a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        large = _stored(large, "component-large")
        least = smallest(large)
        small = large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = _stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "component-edges")
        now = state(current)
        if now == before:
            break
        before = now
    return current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root")).unionByName(
        current.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
