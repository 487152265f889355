"""Ingestion jobs: path lists, stored files, PDF text and the index built from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.index import INDEX_COLUMNS, index_chunks, index_meta, upsert_documents
from quarry.session import scratch_dir
from quarry.sources import index_store as store
from quarry.sources.files import file_errors, load_files, read_listed_files, read_manifest, scan_manifest
from quarry.sources.pdf import extract_texts
from quarry.sources.tables import table

N_SHARDS = 2

_TRIM_SQL = r"regexp_replace(line, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"
_MANIFEST_SQL = f"(SELECT line_id, list_name, {_TRIM_SQL} AS path FROM path_lines WHERE {_TRIM_SQL} <> '')"

MANIFEST_SCAN_SQL = f"SELECT line_id, list_name, path FROM {_MANIFEST_SQL}"

FILE_LOAD_SQL = f"""SELECT m.line_id, m.path, regexp_extract(m.path, '[^/]*$') AS doc_id, f.file_id, f.content
FROM {_MANIFEST_SQL} m JOIN pdf_files f ON f.path = m.path"""

DOC_ID_COLLISIONS_SQL = f"""WITH p AS (SELECT DISTINCT path, doc_id FROM ({FILE_LOAD_SQL}))
SELECT doc_id, count(*) AS n_paths, list_sort(list(path)) AS paths FROM p GROUP BY doc_id HAVING count(*) >= 2"""

DUPLICATE_FILE_CONTENT_SQL = """SELECT min(file_id) AS keep_file_id, count(*) AS n_files, any_value(size_bytes) AS size_bytes,
       list_sort(list(file_id)) AS file_ids
FROM pdf_files WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) >= 2"""

FILE_ERROR_REPORT_SQL = f"""SELECT m.line_id, m.path,
  CASE WHEN f.path IS NULL THEN 'missing' WHEN f.size_bytes = 0 THEN 'empty'
       WHEN NOT starts_with(hex(f.content), '255044462D') THEN 'unreadable' END AS reason
FROM {_MANIFEST_SQL} m LEFT JOIN pdf_files f ON f.path = m.path
WHERE f.path IS NULL OR f.size_bytes = 0 OR NOT starts_with(hex(f.content), '255044462D')"""


def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, non-blank lines of the path lists, repeats kept."""
    return scan_manifest(table(spark, tables_dir, "path_lines")).select("line_id", "list_name", "path")


def file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned paths resolved to stored files (missing paths skipped), named by base name."""
    return load_files(manifest_scan(spark, tables_dir), table(spark, tables_dir, "pdf_files"))


def collisions(loaded: DataFrame) -> DataFrame:
    """Document ids (base names) shared by two or more distinct paths, with those paths sorted."""
    paths = loaded.select("doc_id", "path").distinct()
    return paths.groupBy("doc_id").agg(F.count("*").alias("n_paths"),
                                       F.sort_array(F.collect_list("path")).alias("paths")).filter("n_paths >= 2")


def doc_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base-name ids that distinct manifest paths would share."""
    return collisions(file_load(spark, tables_dir))


def duplicate_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of non-empty stored files with identical bytes; the smallest file id is the one to keep.

    Files are grouped by a SHA-256 digest of their bytes plus their length,
    computed where the file is read, so the shuffle carries no file content.
    """
    files = table(spark, tables_dir, "pdf_files").filter(F.col("size_bytes") > 0)
    keyed = files.select("file_id", "size_bytes", F.sha2("content", 256).alias("digest"))
    groups = keyed.groupBy("digest", "size_bytes").agg(
        F.min("file_id").alias("keep_file_id"), F.count("*").alias("n_files"),
        F.sort_array(F.collect_list("file_id")).alias("file_ids"))
    return groups.filter("n_files >= 2").select("keep_file_id", "n_files", "size_bytes", "file_ids")


def file_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scanned line that cannot become a document, with why: missing, empty or unreadable."""
    return file_errors(manifest_scan(spark, tables_dir), table(spark, tables_dir, "pdf_files"))


def pdf_extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per stored file; unreadable files come back as error rows."""
    files = table(spark, tables_dir, "pdf_files")
    n = spark.sparkContext.defaultParallelism
    return extract_texts(files.repartition(n, "file_id"), on_error="report")


class DocIdCollision(ValueError):
    """Distinct paths would share one document id."""


def build_file_index(spark: SparkSession, manifest: DataFrame, files: DataFrame, root: str, *,
                     id_mode: str = "path", on_error: str = "fail", n_shards: int = N_SHARDS) -> DataFrame:
    """Whole index job from path lists: load, extract, normalise, chunk, embed, shard and write.

    Repeated paths are indexed once.  ``id_mode='basename'`` names documents
    by file name and fails when two paths share one; ``id_mode='path'`` uses
    the full trimmed path.  Unreadable files fail the job, or with
    ``on_error='report'`` are skipped and written to ``<root>/errors``.
    """
    unique = load_files(manifest.groupBy("path").agg(F.min("line_id").alias("line_id")), files)
    if id_mode == "basename":
        clash = collisions(unique).limit(5).collect()
        if clash:
            raise DocIdCollision(f"document ids shared by several paths: {[r['doc_id'] for r in clash]}")
    elif id_mode != "path":
        raise ValueError("id_mode must be 'path' or 'basename'")
    n = spark.sparkContext.defaultParallelism
    return index_file_bytes(spark, unique.select("file_id", "path", "content").repartition(n, "file_id"), root,
                            id_mode=id_mode, on_error=on_error, n_shards=n_shards)


def index_file_bytes(spark: SparkSession, files: DataFrame, root: str, *, id_mode: str = "path",
                     on_error: str = "fail", n_shards: int = N_SHARDS) -> DataFrame:
    """Extract, chunk, embed and write ``(file_id, path, content)`` rows; failed files go to ``<root>/errors``."""
    texts = extract_texts(files, on_error=on_error).persist()
    texts.filter(F.col("error").isNotNull()).select("file_id", "path", "error").write.parquet(f"{root}/errors")
    good = texts.filter(F.col("error").isNull())
    docs = good.select((F.col("path") if id_mode == "path" else F.col("doc_id")).alias("doc_id"), "text")
    store.write_index(spark, index_chunks(docs, n_shards=n_shards), root, index_meta("seeded", n_shards))
    texts.unpersist()
    return store.scan_index(spark, root)


def build_storage_index(spark: SparkSession, lists: str, folder: str, root: str, *, on_error: str = "fail",
                        n_shards: int = N_SHARDS) -> DataFrame:
    """Whole index job on stored files: ``lists`` holds path lists, ``folder`` the files they name.

    Documents are named by their path as listed.  Missing files, and with
    ``on_error='report'`` unreadable ones, are written to ``<root>/errors``.
    """
    files = read_listed_files(read_manifest(spark, lists), folder)
    return index_file_bytes(spark, files, root, on_error=on_error, n_shards=n_shards)


def sync_file_index(spark: SparkSession, root: str, manifest: DataFrame, files: DataFrame, known: DataFrame) -> DataFrame:
    """Bring a file index in line with today's path lists; return ``path, action, n_chunks`` of every path.

    ``known`` holds the ``path`` and ``modified_at`` of each file as it was indexed,
    ``files`` the files of today, one row a path.  Only new and changed files are
    read and extracted; their chunks, and those of files no longer listed, are
    replaced in one merge that readers see whole or not at all.  Unreadable files
    lose their chunks.
    """
    listed = manifest.select("path").distinct().join(files.select("path", "modified_at"), "path")
    state = known.select("path", F.col("modified_at").alias("before")).join(listed, "path", "full")
    action = (F.when(F.col("modified_at").isNull(), "removed").when(F.col("before").isNull(), "added")
              .when(F.col("before") != F.col("modified_at"), "changed").otherwise("unchanged"))
    out = scratch_dir(spark, "file-sync")
    state.select("path", action.alias("action")).write.parquet(f"{out}/actions")
    actions = spark.read.parquet(f"{out}/actions")
    renewed = files.join(actions.filter(F.col("action").isin("added", "changed")), "path", "left_semi")
    n = spark.sparkContext.defaultParallelism
    texts = extract_texts(renewed.select("file_id", "path", "content").repartition(n, "file_id"), on_error="report")
    updates = texts.select(F.col("path").alias("doc_id"), "text").unionByName(
        actions.filter("action = 'removed'").select(F.col("path").alias("doc_id"), F.lit(None).cast("string").alias("text")))
    updates.write.parquet(f"{out}/updates")
    updates = spark.read.parquet(f"{out}/updates")
    if not updates.isEmpty():
        upsert_documents(spark, root, updates)
    counts = store.scan_index(spark, root).groupBy(F.col("doc_id").alias("path")).agg(F.count("*").alias("n"))
    return actions.join(counts, "path", "left").select("path", "action", F.coalesce("n", F.lit(0)).cast("bigint").alias(
        "n_chunks"))


def index_build_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable chunk index of the files named by the path lists (full paths as ids)."""
    root = scratch_dir(spark, "index-files")
    build_file_index(spark, manifest_scan(spark, tables_dir), table(spark, tables_dir, "pdf_files"), root,
                     id_mode="path", on_error="report")
    return store.scan_index(spark, root).select(*INDEX_COLUMNS)
