"""Document normalisation and sentence-aware chunking as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import DEFAULT_OVERLAP, DEFAULT_SIZE, chunk_spans, normalize, piece_window, text_pieces

CHUNK_COLUMNS = ["doc_id", "chunk_id", "start", "length", "text"]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame whose scan yields fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and are left alone; a table
    stored as one row group would otherwise run all per-row work in one task.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def normalize_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by its normalised form (white-space runs collapsed, ends trimmed)."""
    return df.withColumn(text_col, normalize(F.col(text_col)))


def chunk_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP, tail: str = "stop",
                    keep: list[str] | None = None, normalized: bool = False) -> DataFrame:
    """One row per chunk: ``doc_id, chunk_id, start, length, text`` (+ ``keep`` columns).

    The text is normalised first unless ``normalized`` is set, then held as
    fixed-width pieces so each chunk is cut in time proportional to its own
    length.  Chunk texts are cut inside the per-document array, so exploding
    never copies the whole document into every chunk row.  Null, empty or
    blank texts give no rows.
    """
    keep = [c for c in (keep or []) if c not in (id_col, text_col)]
    norm = F.col(text_col) if normalized else normalize(F.col(text_col))
    base = df.select(F.col(id_col).alias("doc_id"), norm.alias("__norm"), *keep).select(
        "doc_id", *keep, text_pieces(F.col("__norm"), size).alias("__pieces"),
        F.char_length("__norm").alias("__n"))
    spans = chunk_spans("__pieces", "__n", size, overlap, tail)
    pieces = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["length"].alias("length"),
        piece_window(F.col("__pieces"), s["start"], s["length"], size).alias("text")))
    exploded = base.select("doc_id", *keep, F.posexplode(pieces).alias("chunk_id", "piece"))
    return exploded.select(
        "doc_id",
        F.col("chunk_id").cast("int").alias("chunk_id"),
        F.col("piece.start").cast("int").alias("start"),
        F.col("piece.length").cast("int").alias("length"),
        F.col("piece.text").alias("text"),
        *keep,
    )



def with_chunk_counts(df: DataFrame, text_col: str = "text", size: int = DEFAULT_SIZE,
                      overlap: int = DEFAULT_OVERLAP, tail: str = "stop", out: str = "n_chunks") -> DataFrame:
    """Add the number of chunks of each (already normalised) text as ``out``.

    The chunk spans are folded as in ``chunk_documents`` but only counted, so
    no chunk rows are produced and no grouping or join is needed.
    """
    base = df.withColumn("__pieces", text_pieces(F.col(text_col), size)).withColumn(
        "__n", F.char_length(text_col))
    return base.withColumn(out, F.size(chunk_spans("__pieces", "__n", size, overlap, tail))).drop(
        "__pieces", "__n")
