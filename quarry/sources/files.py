"""Path lists and stored files: scanning manifests and resolving paths to file bytes."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import EDGE_CONTROL
from quarry.sources.csv_files import number_rows

PDF_MAGIC_HEX = "255044462D"  # the bytes of '%PDF-'


def scan_manifest(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Trim U+0000..U+0020 from both ends of each line and drop lines left empty.

    Everything else is kept as written: inner spaces, backslashes, a leading
    '#', case and repeated lines (each with its own line id).
    """
    trimmed = lines.withColumn("path", F.regexp_replace(F.col(line_col), EDGE_CONTROL, ""))
    return trimmed.filter(F.col("path") != "").drop(line_col)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Scan a path-list text file (or folder of them): ``line_id, list_name, path``."""
    lines = spark.read.text(path).select(F.col("value").alias("text"),
                                         F.col("_metadata.file_name").alias("list_name"))
    numbered = number_rows(lines).select(F.col("line").cast("bigint").alias("line_id"), "list_name", "text")
    return scan_manifest(numbered, line_col="text")


def read_files(spark: SparkSession, folder: str, pattern: str = "*.[pP][dD][fF]") -> DataFrame:
    """Files under a folder of any store Spark can read: ``file_id, path, content, size_bytes, modified_at``.

    ``path`` has no scheme or host, as path lists write it; ``file_id`` is a hash of it.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
        "pathGlobFilter", pattern).load(folder)
    path = F.regexp_replace("path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "")
    return found.select(F.xxhash64(path).alias("file_id"), path.alias("path"), "content",
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def read_listed_files(paths: DataFrame, folder: str) -> DataFrame:
    """Bytes of each listed ``path`` below ``folder``: ``file_id, path, content`` (null where there is no file).

    Tasks open just the files of their own rows, on any store PyArrow can reach, so
    nothing lists the folder and names reach the store unchanged.
    """
    def run(batches):
        files, base = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                full = f"{base.rstrip('/')}/{path.lstrip('/')}"
                content = None
                if files.get_file_info(full).type == FileType.File:
                    with files.open_input_stream(full) as stream:
                        content = stream.read()
                # One file a batch: a task holds no more than one file's bytes.
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([content], pa.binary())],
                                                 names=["path", "content"])

    spread = paths.select("path").distinct().repartition(paths.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(run, "path string, content binary").select(F.xxhash64("path").alias("file_id"), "path",
                                                                        "content")


def base_name(path) -> F.Column:
    """The part of a path after its last '/', extension included."""
    return F.substring_index(path, "/", -1)


def load_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows whose path equals a stored file's path exactly, with the file's bytes.

    Paths without a file are skipped.  The join is on the path only; the
    optimizer broadcasts whichever side is small at run time, so file bytes
    move only when both sides are large.
    """
    stored = files.select("path", "file_id", "content")
    return manifest.join(stored, "path").select(
        "line_id", "path", base_name(F.col("path")).alias("doc_id"), "file_id", "content")


def file_errors(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Scanned lines that cannot become documents: ``missing``, ``empty`` or ``unreadable`` (no '%PDF-')."""
    meta = files.select("path", F.col("size_bytes").alias("size"),
                        (F.hex(F.substring("content", 1, 5)) == PDF_MAGIC_HEX).alias("is_pdf"))
    joined = manifest.join(meta, "path", "left")
    reason = (F.when(F.col("size").isNull(), "missing").when(F.col("size") == 0, "empty")
              .when(~F.col("is_pdf"), "unreadable"))
    return joined.select("line_id", "path", reason.alias("reason")).filter(F.col("reason").isNotNull())
