"""Jobs over logged embedding-service responses, and an index built from their vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.chunking import chunk_documents as chunk_op
from quarry.operators.chunking import spread
from quarry.plans.index import N_SHARDS, OVERLAP, SIZE, index_meta
from quarry.plans.querylog import dedupe_requests
from quarry.session import scratch_dir
from quarry.sources import index_store as store
from quarry.sources.responses import latest_usable, load_responses, response_reason, usable
from quarry.sources.tables import table

RESPONSE_MODEL = "embed-small-v2"
RESPONSE_DIM = 16

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_DECODE_SQL = f"""r AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j FROM embed_responses),
t AS (
  SELECT *,
    CASE WHEN json_type(j, '$.embedding') = 'ARRAY' THEN CAST(json_extract(j, '$.embedding') AS JSON[]) END AS emb,
    CASE WHEN json_type(j, '$.embeddings') = 'ARRAY' THEN CAST(json_extract(j, '$.embeddings') AS JSON[]) END AS rws
  FROM r),
d AS (
  SELECT *,
    coalesce(emb IS NOT NULL AND coalesce(list_bool_and(list_transform(emb,
      lambda x: coalesce(json_type(x) IN {_NUM}, false))), true), false) AS emb_ok,
    coalesce(rws IS NOT NULL AND len(rws) > 0 AND list_bool_and(list_transform(rws,
      lambda r: json_type(r) = 'ARRAY' AND coalesce(list_bool_and(list_transform(
        CASE WHEN json_type(r) = 'ARRAY' THEN CAST(r AS JSON[]) ELSE CAST([] AS JSON[]) END,
        lambda x: coalesce(json_type(x) IN {_NUM}, false))), true))), false) AS rows_ok
  FROM t),
dec AS (
  SELECT response_id, doc_id, chunk_id, model, http_status, body, received_at, j IS NOT NULL AS ok,
    CASE WHEN j IS NULL THEN NULL
         WHEN emb_ok THEN CAST(emb AS FLOAT[])
         WHEN rows_ok THEN CAST(CAST(rws[1] AS JSON[]) AS FLOAT[])
         ELSE CAST([] AS FLOAT[]) END AS vec
  FROM d)"""

EMBEDDING_RESPONSES_LOAD_SQL = f"""WITH {_DECODE_SQL}
SELECT response_id, doc_id, chunk_id, model, ok, vec FROM dec"""

_USABLE_SQL = f"""WITH {_DECODE_SQL},
u AS (SELECT DISTINCT response_id, doc_id, chunk_id, model, received_at, vec FROM dec
      WHERE http_status = 200 AND ok AND len(vec) > 0)"""

RESPONSE_LATEST_PER_CHUNK_SQL = f"""{_USABLE_SQL}
SELECT doc_id, chunk_id, model, response_id, received_at, CAST(len(vec) AS INTEGER) AS dim, vec FROM u
QUALIFY row_number() OVER (PARTITION BY doc_id, chunk_id, model ORDER BY received_at DESC, response_id DESC) = 1"""

EMBEDDING_DIMENSION_CHECK_SQL = f"""{_USABLE_SQL}
SELECT model, CAST(len(vec) AS INTEGER) AS dim, count(*) AS n_responses FROM u GROUP BY 1, 2"""

RESPONSE_QUARANTINE_SQL = f"""WITH {_DECODE_SQL},
q AS (SELECT DISTINCT response_id, doc_id, chunk_id, model,
        CASE WHEN body IS NULL THEN 'no_body' WHEN http_status <> 200 THEN 'http_error'
             WHEN NOT ok THEN 'not_json' WHEN len(vec) = 0 THEN 'empty_vector' END AS reason FROM dec)
SELECT * FROM q WHERE reason IS NOT NULL"""


def _decoded(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    raw = table(spark, tables_dir, "embed_responses")
    return load_responses(raw.distinct() if distinct else raw)


def embedding_responses_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw response decoded into ``ok`` and a vector, repeats kept."""
    return _decoded(spark, tables_dir, distinct=False).select(
        "response_id", "doc_id", "chunk_id", "model", "ok", "vec")


def response_latest_per_chunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each chunk and model, the vector of the latest usable response."""
    return latest_usable(_decoded(spark, tables_dir))


def embedding_dimension_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector lengths carried by usable responses, per model, with their counts."""
    dec = _decoded(spark, tables_dir)
    return dec.filter(usable(dec)).groupBy("model", F.size("vec").alias("dim")).agg(
        F.count("*").alias("n_responses"))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable responses with the first reason, written as a quarantine table and read back."""
    dec = _decoded(spark, tables_dir)
    bad = dec.select("response_id", "doc_id", "chunk_id", "model", response_reason().alias("reason")).filter(
        F.col("reason").isNotNull())
    path = scratch_dir(spark, "response-quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def build_response_index(spark: SparkSession, docs: DataFrame, responses: DataFrame, root: str, *,
                         model: str = RESPONSE_MODEL, dim: int = RESPONSE_DIM,
                         n_shards: int = N_SHARDS) -> DataFrame:
    """Index chunks with service vectors: the latest usable response of ``model`` with length ``dim``.

    Chunks without such a response are written to ``<root>/missing`` instead.
    The model and dimension are recorded in the index metadata.
    """
    chunks = chunk_op(spread(docs.select("doc_id", "text")), size=SIZE, overlap=OVERLAP)
    vectors = latest_usable(load_responses(responses.filter(F.col("model") == model).distinct())).filter(
        F.col("dim") == dim).select("doc_id", "chunk_id", "vec")
    joined = chunks.join(vectors, ["doc_id", "chunk_id"], "left")
    found = store.with_shard(joined.filter(F.col("vec").isNotNull()), n_shards).select(
        "doc_id", "chunk_id", "start", "text", "vec", "shard")
    joined.filter(F.col("vec").isNull()).select("doc_id", "chunk_id").write.parquet(f"{root}/missing")
    store.write_index(spark, found, root, index_meta("service", n_shards, model=model, dim=dim))
    return store.scan_index(spark, root)


def index_build_with_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of ``corpus_texts`` chunks carrying the embedding service's vectors."""
    root = scratch_dir(spark, "index-responses")
    build_response_index(spark, table(spark, tables_dir, "corpus_texts"),
                         table(spark, tables_dir, "embed_responses"), root)
    return store.scan_index(spark, root).select("doc_id", "chunk_id", "text", "vec", "shard")


def index_meta_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model asked for in the search log, whether the service-vector index may answer it.

    The index's recorded model and dimension are read from its metadata;
    a request whose model differs is refused with ``model_mismatch`` (null
    means the default model).
    """
    root = scratch_dir(spark, "index-responses")
    build_response_index(spark, table(spark, tables_dir, "corpus_texts"),
                         table(spark, tables_dir, "embed_responses"), root)
    meta = store.read_meta(spark, root)
    models = dedupe_requests(table(spark, tables_dir, "query_log")).select("model").distinct()
    allowed = F.coalesce(F.col("model") == F.lit(meta["model"]), F.lit(False))
    return models.select("model", allowed.alias("allowed"),
                         F.when(~allowed, F.lit("model_mismatch")).alias("reason"))
