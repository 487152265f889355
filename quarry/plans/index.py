"""Index jobs: build, write, scan, inspect and search a stored chunk index; JSON records.

Every job writes under a fresh folder inside the session's shared
checkpoint folder and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.embedders import SEEDED_DIM, TOKEN_HASH_DIM, seeded_embedding, token_hash_embedding
from quarry.functions.text import collapse_whitespace, terms
from quarry.operators.chunking import chunk_documents as chunk_op
from quarry.operators.chunking import spread
from quarry.operators.knn import top_k
from quarry.operators.model_client import Transport, embed_with_model
from quarry.operators.postings import chunk_postings
from quarry.plans.search import SNIPPET_CHARS
from quarry.session import scratch_dir
from quarry.sources import index_store as store
from quarry.sources.records import export_records, import_records_strict, validate_record_lines
from quarry.sources.tables import table

SIZE, OVERLAP = 1200, 240
N_SHARDS = 2
EMBEDDERS = {"seeded": (seeded_embedding, SEEDED_DIM), "token_hash": (token_hash_embedding, TOKEN_HASH_DIM)}
INDEX_COLUMNS = ["doc_id", "chunk_id", "start", "text", "vec", "shard"]


def index_chunks(docs: DataFrame, *, n_shards: int = N_SHARDS, embedder: str = "seeded",
                 tail: str = "stop", normalized: bool = False) -> DataFrame:
    """Chunk, embed and shard a ``(doc_id, text)`` table: rows of ``INDEX_COLUMNS``."""
    embed, _ = EMBEDDERS[embedder]
    chunks = chunk_op(spread(docs.select("doc_id", "text")), size=SIZE, overlap=OVERLAP, tail=tail,
                      normalized=normalized)
    rows = chunks.select("doc_id", "chunk_id", "start", "text", embed(F.col("text")).alias("vec"))
    return store.with_shard(rows, n_shards).select(*INDEX_COLUMNS)


def index_meta(embedder: str, n_shards: int, model: str | None = None, dim: int | None = None) -> dict:
    return {"embedder": embedder, "model": model, "dim": dim if dim is not None else EMBEDDERS[embedder][1],
            "n_shards": n_shards, "size": SIZE, "overlap": OVERLAP, "tail": "stop"}


def build_index(spark: SparkSession, docs: DataFrame, root: str, *, n_shards: int = N_SHARDS,
                embedder: str = "seeded", with_postings: bool = True) -> DataFrame:
    """Whole index job over a text table: chunks, status, postings, then metadata.

    Returns the stored chunk rows read back.  A root left by an interrupted
    run (no metadata) is rebuilt from scratch.
    """
    rows = index_chunks(docs, n_shards=n_shards, embedder=embedder)
    return store.write_index(spark, rows, root, index_meta(embedder, n_shards), with_postings=with_postings)


def _corpus_index(spark: SparkSession, tables_dir: str, name: str) -> str:
    root = scratch_dir(spark, name)
    build_index(spark, table(spark, tables_dir, "corpus_texts"), root)
    return root


def index_build_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index ``corpus_texts`` (2 shards, seeded vectors) and return the written index."""
    root = _corpus_index(spark, tables_dir, "index-table")
    return store.scan_index(spark, root).select(*INDEX_COLUMNS)


def shard_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status file of a fresh corpus index: each non-empty shard, its folder and counts."""
    root = _corpus_index(spark, tables_dir, "index-status")
    return store.read_status(spark, root)


def index_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All chunk rows of every shard of a fresh corpus index, read as one table."""
    root = _corpus_index(spark, tables_dir, "index-scan")
    return store.scan_index(spark, [root]).select("doc_id", "chunk_id", "text", "vec", "shard")


def inspect(index: DataFrame) -> DataFrame:
    """Per shard and overall (``shard`` null): chunk and document counts and the first entry."""
    per_doc = index.groupBy("shard", "doc_id").agg(
        F.count("*").alias("c"), F.min(F.struct("chunk_id", "text")).alias("first"))
    first = F.min(F.struct("doc_id", F.col("first.chunk_id").alias("chunk_id"), F.col("first.text").alias("text")))
    summary = per_doc.rollup("shard").agg(
        F.sum("c").cast("bigint").alias("n_chunks"), F.count("*").alias("n_docs"), first.alias("f"))
    return summary.select(
        F.col("shard").cast("int"), "n_chunks", "n_docs", F.col("f.doc_id").alias("first_doc_id"),
        F.col("f.chunk_id").cast("int").alias("first_chunk_id"), F.col("f.text").alias("first_text"))


def index_inspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of a fresh corpus index: per-shard and total counts with each shard's first entry."""
    root = _corpus_index(spark, tables_dir, "index-inspect")
    return inspect(store.scan_index(spark, root))


def term_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of corpus chunk terms, written as a table and read back."""
    docs = table(spark, tables_dir, "corpus_texts")
    chunks = chunk_op(spread(docs.select("doc_id", "text")), size=SIZE, overlap=OVERLAP)
    path = scratch_dir(spark, "postings")
    chunk_postings(chunks.select("doc_id", "chunk_id", terms(F.col("text")).alias("terms"))).select(
        "term", "doc_id", "chunk_id", "tf", "positions").write.parquet(path)
    return spark.read.parquet(path)


class ModelError(RuntimeError):
    """A model answered a text without a usable vector, or with vectors of several lengths."""


def embed_once(rows: DataFrame, embedder: str, *, model: str | None = None,
               client: Callable[[], Transport] | None = None, known: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Add ``vec`` to rows with a ``text``, embedding each distinct text once; also return the vector length.

    Texts of ``known(text, vec)`` keep their vectors and are not embedded again.

    ``embedder`` is one of ``EMBEDDERS``, or ``model`` for a service reached through
    ``client`` and asked for ``model``.  Null text counts as empty.  The vectors are
    written before they are used, so no later step asks the service again; its
    answers must all hold a vector of one length.
    """
    spark = rows.sparkSession
    keyed = rows.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = keyed.groupBy("digest").agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))
    path = scratch_dir(spark, "text-vectors")
    if known is not None:
        stored = known.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "vec").join(texts.select("digest"), "digest", "left_semi")
        stored.groupBy("digest").agg(F.first("vec").alias("vec")).write.parquet(f"{path}/known=1")
        texts = texts.join(spark.read.parquet(f"{path}/known=1"), "digest", "left_anti")
    if embedder == "model":
        if client is None or model is None:
            raise ModelError("a model index needs a model name and a client")
        answers = embed_with_model(texts, model, client).select("digest", F.when(F.col("ok"), F.col("vec")).alias("vec"))
    elif embedder in EMBEDDERS:
        answers = texts.select("digest", EMBEDDERS[embedder][0](F.col("text")).alias("vec"))
    else:
        raise store.IndexStateError(f"no embedder {embedder!r} for texts")
    answers.write.parquet(f"{path}/known=0")
    vectors = spark.read.parquet(path).drop("known")
    lengths = [r[0] for r in vectors.select(F.when(F.col("vec").isNotNull(), F.size("vec"))).distinct().limit(2).collect()]
    if len(lengths) > 1 or None in lengths:
        raise ModelError(f"{model or embedder} gave no vector, or vectors of several lengths: {lengths}")
    dim = lengths[0] if lengths else EMBEDDERS.get(embedder, (None, 0))[1]
    return keyed.join(vectors, "digest").drop("digest"), dim


def build_model_index(spark: SparkSession, docs: DataFrame, root: str, model: str, client: Callable[[], Transport], *,
                      n_shards: int = N_SHARDS) -> DataFrame:
    """Index a ``(doc_id, text)`` table with the vectors of a named model; its name and vector length are stored."""
    chunks = chunk_op(spread(docs.select("doc_id", "text")), size=SIZE, overlap=OVERLAP)
    rows, dim = embed_once(chunks.select("doc_id", "chunk_id", "start", "text"), "model", model=model, client=client)
    return store.write_index(spark, store.with_shard(rows, n_shards).select(*INDEX_COLUMNS), root,
                             index_meta("model", n_shards, model=model, dim=dim))


def reembed_index(spark: SparkSession, root: str, embedder: str, *, model: str | None = None,
                  client: Callable[[], Transport] | None = None) -> DataFrame:
    """Give every stored chunk a vector of another embedder, from its stored text alone.

    The rows go to a new folder and a new version of the metadata then names it, so
    readers see the whole old index until the new one is complete.  An index that
    already has this embedder is left as it is.
    """
    meta = store.read_meta(spark, root)
    if meta is None:
        raise store.IndexStateError(f"index at {root} is incomplete: no metadata")
    if (meta["embedder"], meta["model"]) == (embedder, model):
        return store.scan_index(spark, root)
    rows, dim = embed_once(store.scan_index(spark, root).drop("vec"), embedder, model=model, client=client)
    store.compact(spark, rows.select(*INDEX_COLUMNS), root, dict(meta, embedder=embedder, model=model, dim=dim))
    return store.scan_index(spark, root)


def search_index(spark: SparkSession, root: str, queries: DataFrame, k: int = 5, *, embedder: str | None = None,
                 model: str | None = None, client: Callable[[], Transport] | None = None) -> DataFrame:
    """The ``k`` best stored chunks for every ``(query_id, text)``, with a snippet of the stored text.

    Queries are embedded as the index's metadata says; an index made with a model
    service needs its ``client``.  An ``embedder`` or ``model`` that differs from the
    index's is refused, and so is a model whose vectors have another length.
    Returns ``query_id, rank, score, doc_id, chunk_id, snippet``.
    """
    meta = store.read_meta(spark, root)
    if meta is None:
        raise store.IndexStateError(f"index at {root} is incomplete: no metadata")
    embedder, model = embedder or meta["embedder"], model or meta["model"]
    store.check_search_matches(meta, embedder, model, meta["dim"])
    asked, dim = embed_once(queries.select("query_id", "text"), embedder, model=model, client=client)
    store.check_search_matches(meta, embedder, model, dim or meta["dim"])
    index = store.scan_index(spark, root)
    vectors = asked.select("query_id", "vec")
    hits = top_k(index.select("doc_id", "chunk_id", "vec"), vectors, k, key_cols=["doc_id", "chunk_id"]).checkpoint()
    texts = index.select("doc_id", "chunk_id", "text").join(
        hits.select("doc_id", "chunk_id").distinct(), ["doc_id", "chunk_id"], "left_semi")
    # Rows that repeat a key hold the same chunk; one of them is enough for the snippet.
    snippets = texts.groupBy("doc_id", "chunk_id").agg(
        F.min(F.substring(collapse_whitespace(F.col("text")), 1, SNIPPET_CHARS)).alias("snippet"))
    return hits.join(snippets, ["doc_id", "chunk_id"], "left").select(
        "query_id", "rank", "score", "doc_id", "chunk_id", F.coalesce("snippet", F.lit("")).alias("snippet"))


def search_stored_index(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Token-hash search of ``benchmark`` against a ``documents`` index written and read back.

    The index metadata is checked against the query embedder before scoring.
    """
    root = scratch_dir(spark, "index-docs")
    docs = table(spark, tables_dir, "documents")
    build_index(spark, docs, root, embedder="token_hash", with_postings=False)
    queries = table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return search_index(spark, root, queries, k, embedder="token_hash").drop("snippet")


# ---------------------------------------------------------------- JSON records


def seeded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "corpus_texts")
    chunks = chunk_op(spread(docs.select("doc_id", "text")), size=SIZE, overlap=OVERLAP)
    return chunks.select("doc_id", "chunk_id", "text", seeded_embedding(F.col("text")).alias("vec"))


def records_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded chunk records written as compact JSON Lines; returns the lines read back with their keys."""
    path = scratch_dir(spark, "records")
    export_records(seeded_records(spark, tables_dir), path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.doc_id").alias("doc_id"),
                        F.get_json_object("value", "$.chunk_id").cast("int").alias("chunk_id"),
                        F.col("value").alias("json"))


def records_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export seeded chunk records to JSON Lines and import them back strictly."""
    path = scratch_dir(spark, "records")
    export_records(seeded_records(spark, tables_dir), path)
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("json"))
    return import_records_strict(lines).select("doc_id", "chunk_id", "text", "vec")


def record_lines_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every exported record line; valid records and the quarantine are written."""
    lines = table(spark, tables_dir, "record_lines").distinct()
    checked = validate_record_lines(lines)
    root = scratch_dir(spark, "record-lines")
    checked.filter("valid").select("line_id", "doc_id", "chunk_id", "text", "vec").write.parquet(f"{root}/valid")
    lines.join(checked.filter(~F.col("valid")).select("line_id", "reason"), "line_id") \
        .write.parquet(f"{root}/quarantine")
    valid = spark.read.parquet(f"{root}/valid")
    bad = spark.read.parquet(f"{root}/quarantine")
    return valid.select("line_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"),
                        "doc_id", "chunk_id").unionByName(
        bad.select("line_id", F.lit(False).alias("valid"), "reason",
                   F.lit(None).cast("string").alias("doc_id"), F.lit(None).cast("int").alias("chunk_id")))


def records_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict import of the record lines that pass validation (the raw table holds bad lines).

    The valid lines are checkpointed under the shared checkpoint folder so the
    strict check cannot be moved below the join that selects them.
    """
    lines = table(spark, tables_dir, "record_lines")
    good = validate_record_lines(lines.distinct()).filter("valid").select("line_id")
    return import_records_strict(lines.join(good, "line_id", "left_semi").checkpoint())


def usable_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into searchable ones and rejects with a reason.

    Rejected: empty vectors, non-finite components, and lengths other than
    the most common length (found from a small per-length count).
    """
    lengths = records.groupBy(F.size("vec").alias("dim")).count().orderBy(F.desc("count"), "dim").limit(1).collect()
    common = lengths[0]["dim"] if lengths else 0
    finite = F.forall("vec", lambda x: ~F.isnan(x) & (F.abs(x) != float("inf")))
    reason = (F.when(F.size("vec") == 0, "empty_vector").when(~finite, "non_finite")
              .when(F.size("vec") != common, "dimension_mismatch"))
    tagged = records.withColumn("reject_reason", reason)
    return tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason"), \
        tagged.filter(F.col("reject_reason").isNotNull())


def index_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the valid exported records by shard, rejecting unsearchable vectors; returns the index."""
    lines = table(spark, tables_dir, "record_lines").distinct()
    valid = validate_record_lines(lines).filter("valid").select("line_id", "doc_id", "chunk_id", "text", "vec")
    good, rejected = usable_records(valid)
    # A repeated (doc_id, chunk_id) keeps the record of its smallest line id.
    first = good.groupBy("doc_id", "chunk_id").agg(F.min_by(F.struct("text", "vec"), "line_id").alias("r"))
    rows = store.with_shard(first.select("doc_id", "chunk_id", F.lit(None).cast("int").alias("start"),
                                         "r.text", "r.vec"), N_SHARDS)
    root = scratch_dir(spark, "index-records")
    dims = good.select(F.size("vec").alias("d")).limit(1).collect()
    rejected.write.parquet(f"{root}-rejected")
    store.write_index(spark, rows, root, index_meta("records", N_SHARDS, dim=dims[0]["d"] if dims else 0))
    return store.scan_index(spark, root).select("doc_id", "chunk_id", "text", "vec", "shard")


def upsert_documents(spark: SparkSession, root: str, updates: DataFrame, n_shards: int | None = None, *,
                     model: str | None = None, client: Callable[[], Transport] | None = None) -> DataFrame:
    """Merge a batch of ``(doc_id, text)`` documents into a complete index.

    Every chunk of a re-loaded document is replaced by the chunks of its new
    text (none when the text is blank or null); other documents keep theirs.
    Only the new chunks are written, with their postings and the list of replaced ids, as
    one more segment.  A different ``n_shards`` rewrites every row.  Running the
    same merge again yields the same rows.

    An index made with a model service needs its ``client``, which is asked only for texts
    that no stored chunk has; a ``model`` other than the index's is refused, and so are
    vectors of another length.
    """
    meta = store.read_meta(spark, root)
    if meta is None:
        raise store.IndexStateError(f"index at {root} is incomplete: no metadata")
    store.check_search_matches(meta, meta["embedder"], model or meta["model"], meta["dim"])
    shards = n_shards or int(meta["n_shards"])
    reloaded = updates.select("doc_id", "text")
    if meta["embedder"] == "model":
        chunks = chunk_op(spread(reloaded), size=SIZE, overlap=OVERLAP).select("doc_id", "chunk_id", "start", "text")
        rows, dim = embed_once(chunks, "model", model=meta["model"], client=client, known=store.scan_index(spark, root).select("text", "vec"))
        store.check_search_matches(meta, "model", meta["model"], dim or meta["dim"])
        fresh = store.with_shard(rows, shards).select(*INDEX_COLUMNS)
    else:
        fresh = index_chunks(reloaded, n_shards=shards, embedder=meta["embedder"])
    if shards == int(meta["n_shards"]):
        store.add_segment(spark, fresh, root, meta, reloaded)
    else:
        kept = store.scan_index(spark, root).drop("shard").join(reloaded.select("doc_id").distinct(), "doc_id", "left_anti")
        store.compact(spark, store.with_shard(kept, shards).select(*INDEX_COLUMNS).unionByName(fresh), root, dict(meta, n_shards=shards))
    return store.scan_index(spark, root)
