"""The chunk index on storage: segments of shard-partitioned Parquet, status and metadata.

Layout under an index root::

    <root>/<segment>/chunks/shard=N/part-*.parquet   chunk rows (doc_id, chunk_id, start, text, vec)
    <root>/<segment>/documents/                       doc_id, shard, chunks and terms of every document
    <root>/<segment>/postings/                        blocks of term postings (optional)
    <root>/<segment>/replaced/                        ids whose rows in older segments no longer count
    <root>/versions/N/status/                         tab-separated: shard, location, n_chunks, n_docs
    <root>/versions/N/meta/                           one JSON line, written last

A build writes one segment, right under the root; an update adds another that holds only its own rows and
the ids it replaces, and readers leave replaced rows out.  ``compact`` merges all
segments into one.  The metadata lists the segments, oldest first; the newest version
with finished metadata is current.  An index without one is incomplete: it is never
read as a result, and a new build replaces its partial output.  Nothing else is ever
overwritten, so readers see either the old or the new index, never a mix.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.hashing import shard_of
from quarry.functions.text import terms
from quarry.operators.postings import BLOCKS, block_postings, posting_blocks, query_terms

#: Segments after which an update merges them.
MOST_SEGMENTS = 8


class IndexStateError(RuntimeError):
    """Raised for missing, incomplete or empty indexes and mismatched searches."""


class MissingRoot(IndexStateError):
    """Raised for an index root that does not exist."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *filter(None, parts)])


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Names of all version folders, finished or not, oldest first."""
    return sorted(name for name in list_dir(spark, _join(root, "versions")) if name.isdigit())


def _current_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder whose metadata is finished."""
    for name in reversed(_versions(spark, root)):
        if path_exists(spark, _join(root, "versions", name, "meta", "_SUCCESS")):
            return _join(root, "versions", name)
    return None


def read_meta(spark: SparkSession, root: str) -> dict | None:
    """The current index metadata, or None when the index is incomplete."""
    version = _current_version(spark, root)
    return None if version is None else json.loads(spark.read.text(_join(version, "meta")).first()[0])


def commit_version(spark: SparkSession, root: str, meta: dict, status: DataFrame) -> None:
    """Make a new state of the index current: its status first, then its metadata, in a folder of their own.

    Nothing is overwritten, so a stop at any point leaves the previous state in force.
    """
    version = _join(root, "versions", f"{int((_versions(spark, root) or ['0'])[-1]) + 1:08d}")
    status.coalesce(1).write.option("sep", "\t").option("header", True).csv(_join(version, "status"))
    line = spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string")
    line.coalesce(1).write.text(_join(version, "meta"))


def with_shard(df: DataFrame, n_shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add the stable ``shard`` of each row's document id (ids are hashed as strings)."""
    return df.withColumn("shard", shard_of(F.col(id_col).cast("string"), n_shards))


def write_chunks(chunks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write chunk rows partitioned by ``shard``.

    Spark sizes the write tasks from the measured bytes: small shards share a task
    and a large one is split over several.
    """
    (chunks.hint("rebalance", F.col("shard")).sortWithinPartitions("shard", "doc_id", "chunk_id")
     .write.mode(mode).partitionBy("shard").parquet(path))


def write_segment(chunks: DataFrame, root: str, name: str, *, with_postings: bool, replaced: DataFrame | None = None,
                  mode: str = "errorifexists") -> None:
    """Write one segment: chunk rows, then everything that is derived from the written rows."""
    spark = chunks.sparkSession
    write_chunks(chunks, _join(root, name, "chunks"), mode)
    stored = spark.read.schema(chunks.schema).parquet(_join(root, name, "chunks"))
    own_terms = F.size(terms(F.col("text"))) if with_postings else F.lit(0)
    stored.groupBy("doc_id", "shard").agg(F.count("*").alias("n_chunks"), F.sum(own_terms).alias("n_terms")).write.mode(
        mode).parquet(_join(root, name, "documents"))
    if with_postings:
        posting_blocks(stored.select("doc_id", "chunk_id", terms(F.col("text")).alias("terms"))).write.mode(mode).parquet(
            _join(root, name, "postings"))
    if replaced is not None:
        replaced.write.mode(mode).parquet(_join(root, name, "replaced"))


def live_rows(spark: SparkSession, root: str, meta: dict, part: str) -> DataFrame:
    """Rows of ``chunks``, ``documents`` or ``postings`` over all segments, with ``segment`` (0 is the oldest).

    Replaced rows of ``chunks`` and ``documents`` are left out.  Blocks of postings hold many
    documents; ``live_postings`` leaves the replaced ones out.
    """
    schema = StructType.fromJson(meta["schema"])
    ids = schema["doc_id"].dataType.simpleString()
    kinds = {"chunks": schema, "documents": f"doc_id {ids}, shard int, n_chunks bigint, n_terms bigint",
             "postings": BLOCKS.format(ids=ids)}
    frames = [spark.read.schema(kinds[part]).parquet(_join(root, name, part)).withColumn("segment", F.lit(i))
              for i, name in enumerate(meta["segments"])]
    rows = reduce(DataFrame.unionByName, frames)
    return rows if part == "postings" else without_replaced(rows, replaced_ids(spark, root, meta))


def replaced_ids(spark: SparkSession, root: str, meta: dict) -> DataFrame | None:
    """``doc_id`` and the newest segment that replaced it (``since``), or None if there was no update."""
    ids = StructType.fromJson(meta["schema"])["doc_id"].dataType.simpleString()
    frames = [spark.read.schema(f"doc_id {ids}").parquet(_join(root, name, "replaced")).withColumn("since", F.lit(i))
              for i, name in enumerate(meta["segments"]) if i]
    return reduce(DataFrame.unionByName, frames).groupBy("doc_id").agg(F.max("since").alias("since")) if frames else None


def without_replaced(rows: DataFrame, replaced: DataFrame | None) -> DataFrame:
    """``rows(doc_id, segment)`` that no later segment replaced."""
    if replaced is None:
        return rows
    return rows.join(replaced, "doc_id", "left").filter(F.col("since").isNull() | (F.col("segment") >= F.col("since"))).drop("since")


def live_postings(spark: SparkSession, root: str, queries: DataFrame) -> DataFrame:
    """``term, doc_id, chunk_id, tf, positions`` from the stored postings, for the terms of ``queries(text)``."""
    meta = postings_meta(spark, root)
    blocks = live_rows(spark, root, meta, "postings").join(query_terms(queries).select("term").distinct(), "term", "left_semi")
    return without_replaced(block_postings(blocks), replaced_ids(spark, root, meta)).drop("len", "segment")


def postings_meta(spark: SparkSession, root: str) -> dict:
    """The metadata of an index that has postings."""
    meta = read_meta(spark, root)
    if meta is None:
        raise IndexStateError(f"index at {root} is incomplete: no metadata")
    if not meta["postings"]:
        raise IndexStateError(f"index at {root} was built without postings")
    return meta


def index_status(spark: SparkSession, root: str, meta: dict) -> DataFrame:
    """One row per non-empty shard: ``shard, location, n_chunks, n_docs``; folders of several segments are joined by commas."""
    folder = F.element_at(F.lit([_join(root, name, "chunks") for name in meta["segments"]]), F.col("segment") + 1)
    folders = F.transform(F.array_sort(F.collect_set(F.struct("segment", folder.alias("folder")))),
                          lambda x: F.concat(x["folder"], F.lit("/shard="), F.col("shard").cast("string")))
    return live_rows(spark, root, meta, "documents").groupBy("shard").agg(
        F.array_join(folders, ",").alias("location"), F.sum("n_chunks").alias("n_chunks"), F.count("*").alias("n_docs"))


def read_status(spark: SparkSession, root: str) -> DataFrame:
    """The current status: ``shard, location, n_chunks, n_docs`` of each non-empty shard."""
    version = _current_version(spark, root)
    if version is None:
        raise IndexStateError(f"index at {root} is incomplete: no metadata")
    return (spark.read.option("sep", "\t").option("header", True)
            .schema("shard int, location string, n_chunks bigint, n_docs bigint").csv(_join(version, "status")))


def write_index(spark: SparkSession, chunks: DataFrame, root: str, meta: dict, with_postings: bool = False) -> DataFrame:
    """Write a complete index as one segment: chunk rows, optional postings, status, then metadata.

    An existing root that holds no metadata is an interrupted build and its
    partial output is replaced; a complete index is never overwritten.
    """
    if read_meta(spark, root) is not None:
        raise IndexStateError(f"an index already exists at {root}")
    write_segment(chunks, root, "", with_postings=with_postings, mode="overwrite")
    full = dict(meta, segments=[""], schema=json.loads(chunks.schema.json()), postings=with_postings,
                built_at=time.time(), build_id=uuid.uuid4().hex)
    commit_version(spark, root, full, index_status(spark, root, full))
    return live_rows(spark, root, full, "chunks").drop("segment")


def add_segment(spark: SparkSession, chunks: DataFrame, root: str, meta: dict, replaced: DataFrame) -> None:
    """Add chunk rows that take the place of all rows of the ``replaced`` ids; compact once there are many segments."""
    name = f"update-{uuid.uuid4().hex[:12]}"
    write_segment(chunks, root, name, with_postings=meta["postings"], replaced=replaced.select("doc_id").distinct())
    full = dict(meta, segments=[*meta["segments"], name], updated_at=time.time())
    commit_version(spark, root, full, index_status(spark, root, full))
    if len(full["segments"]) > MOST_SEGMENTS:
        compact(spark, live_rows(spark, root, full, "chunks").drop("segment"), root, full)


def compact(spark: SparkSession, chunks: DataFrame, root: str, meta: dict) -> None:
    """Make ``chunks`` the only segment of the index; older ones stay on storage for readers that still use them."""
    name = f"merged-{uuid.uuid4().hex[:12]}"
    write_segment(chunks, root, name, with_postings=meta["postings"])
    full = dict(meta, segments=[name], updated_at=time.time())
    commit_version(spark, root, full, index_status(spark, root, full))


def scan_index(spark: SparkSession, roots: str | list[str]) -> DataFrame:
    """Every stored chunk row of every shard under every root, as one bag (``unionByName``).

    Fails when a root is missing, has no metadata, or never held a shard.  An index
    whose documents were all removed is empty.
    """
    roots = [roots] if isinstance(roots, str) else list(roots)
    if not roots:
        raise IndexStateError("no index root given")
    frames = []
    for root in roots:
        if not path_exists(spark, root):
            raise MissingRoot(f"index root {root} does not exist")
        meta = read_meta(spark, root)
        if meta is None:
            raise IndexStateError(f"index at {root} is incomplete: no metadata")
        if "updated_at" not in meta and not any(n.startswith("shard=") for n in list_dir(spark, _join(root, "chunks"))):
            raise IndexStateError(f"index root {root} holds no shard folders")
        frames.append(live_rows(spark, root, meta, "chunks").drop("segment"))
    return reduce(DataFrame.unionByName, frames)


def check_search_matches(meta: dict, embedder: str, model: str | None, dim: int) -> None:
    """Refuse a search whose embedder, model or dimension differs from the index's."""
    if meta.get("embedder") != embedder:
        raise IndexStateError(f"embedder_mismatch: index {meta.get('embedder')!r}, query {embedder!r}")
    if meta.get("model") != model:
        raise IndexStateError(f"model_mismatch: index {meta.get('model')!r}, query {model!r}")
    if int(meta.get("dim", -1)) != int(dim):
        raise IndexStateError(f"dimension_mismatch: index {meta.get('dim')}, query {dim}")
