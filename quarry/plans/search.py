"""Vector search jobs: exact top-k, text search with snippets, similarity joins.

Each job takes ``(spark, tables_dir)``.  Scoring goes through
``quarry.operators.knn`` (NumPy blocks on Arrow batches, no cross join); text
is attached to hits only after ranking (late materialisation).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.embedders import token_hash_embedding
from quarry.functions.text import collapse_whitespace
from quarry.operators.chunking import chunk_documents as chunk_op
from quarry.operators.chunking import spread
from quarry.operators.knn import label_pairs, similarity_pairs, top_k
from quarry.sources.tables import table

SIZE, OVERLAP = 1200, 240
SEARCH_K = 5
SNIPPET_CHARS = 160

# ---------------------------------------------------------------- reference SQL

_EMBEDDING_PAIRS_SQL = """e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings WHERE {where}),
p AS (
  SELECT q.vec_id AS query_id, s.vec_id, s.label AS label, q.label AS qlabel, list_dot_product(q.v, s.v) AS dot,
         sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(s.v, s.v)) AS nn,
         sqrt(list_sum(list_transform(list_zip(q.v, s.v), lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS dist
  FROM e q, e s),
c AS (SELECT *, CASE WHEN nn = 0 THEN 0.0 ELSE dot / nn END AS cosine FROM p)"""
_SEARCHABLE_PAIRS_SQL = _EMBEDDING_PAIRS_SQL.format(where="embedding IS NOT NULL")

KNN_EXACT_SQL = f"""WITH {_SEARCHABLE_PAIRS_SQL}
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round((1 + cosine) / 2, 5) DESC, vec_id)
                      AS INTEGER) AS rank, vec_id, (1 + cosine) / 2 AS score
FROM c QUALIFY rank <= 5"""

KNN_EUCLIDEAN_SQL = f"""WITH {_SEARCHABLE_PAIRS_SQL}
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(dist, 9), vec_id) AS INTEGER) AS rank,
       vec_id, dist AS distance
FROM c QUALIFY rank <= 5"""

NEAR_DUPLICATE_CHUNKS_SQL = f"""WITH {_SEARCHABLE_PAIRS_SQL}
SELECT query_id AS left_id, vec_id AS right_id, cosine FROM c WHERE query_id < vec_id AND cosine >= 0.9"""

PAIR_SIMILARITY_VECTORS_SQL = f"""WITH {_EMBEDDING_PAIRS_SQL.format(where="true")}
SELECT query_id AS left_id, vec_id AS right_id, label, cosine FROM c
WHERE query_id < vec_id AND label = qlabel"""


def token_hash_vectors_sql(source: str, id_cols: str) -> str:
    """SQL for sparse token-hash vectors: rows ``(*id_cols, idx, val)`` of non-zero components."""
    return f"""(SELECT {id_cols}, idx, sum(sign) AS val FROM (
      SELECT {id_cols}, ('0x' || substr(md5(w), 1, 8))::UBIGINT AS h,
             CAST(h % 64 AS INTEGER) AS idx, CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END AS sign
      FROM (SELECT {id_cols}, unnest(regexp_extract_all(lower(text), '[a-z][a-z0-9_''-]+')) AS w FROM {source}))
    GROUP BY ALL HAVING sum(sign) <> 0)"""


def _search_text_sql() -> str:
    from quarry.plans.corpus import chunks_cte_sql

    return f"""WITH RECURSIVE {chunks_cte_sql('documents')},
cv AS {token_hash_vectors_sql('chunks', 'doc_id, chunk_id')},
qv AS {token_hash_vectors_sql('benchmark', 'item_id')},
cn AS (SELECT doc_id, chunk_id, sqrt(sum(val * val)) AS n FROM cv GROUP BY ALL),
qn AS (SELECT item_id, sqrt(sum(val * val)) AS n FROM qv GROUP BY ALL),
dots AS (SELECT q.item_id, c.doc_id, c.chunk_id, sum(q.val * c.val) AS dot
         FROM qv q JOIN cv c USING (idx) GROUP BY ALL),
pairs AS (
  SELECT b.item_id AS query_id, ch.doc_id, ch.chunk_id, ch.text,
         (1 + CASE WHEN coalesce(qn.n, 0) * coalesce(cn.n, 0) = 0 THEN 0.0
                   ELSE coalesce(d.dot, 0) / (qn.n * cn.n) END) / 2 AS score
  FROM benchmark b CROSS JOIN chunks ch
  LEFT JOIN qn ON qn.item_id = b.item_id
  LEFT JOIN cn ON cn.doc_id = ch.doc_id AND cn.chunk_id = ch.chunk_id
  LEFT JOIN dots d ON d.item_id = b.item_id AND d.doc_id = ch.doc_id AND d.chunk_id = ch.chunk_id)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 5) DESC, doc_id, chunk_id)
                      AS INTEGER) AS rank,
       score, doc_id, chunk_id,
       substring(regexp_replace(text, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), 1, {SNIPPET_CHARS}) AS snippet
FROM pairs QUALIFY rank <= {SEARCH_K}"""


SEARCH_TEXT_SQL = _search_text_sql()

HIT_REPORT_SQL = f"""WITH s AS ({SEARCH_TEXT_SQL.replace('WITH RECURSIVE', 'WITH RECURSIVE', 1)})
SELECT query_id, rank, printf('%.5f', round(score, 5)) AS score_text, doc_id, chunk_id, snippet FROM s"""

# ---------------------------------------------------------------- vector jobs


def stored_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vec"), "label")


def knn_exact(spark: SparkSession, root: str, k: int = SEARCH_K) -> DataFrame:
    """Exact cosine top-k of every stored embedding used as a query against all of them."""
    vecs = stored_embeddings(spark, root)
    return top_k(vecs, vecs.select(F.col("vec_id").alias("query_id"), "vec"), k, key_cols=["vec_id"])


def knn_euclidean(spark: SparkSession, root: str, k: int = SEARCH_K) -> DataFrame:
    """Exact top-k by Euclidean distance (smallest first) for every stored embedding."""
    vecs = stored_embeddings(spark, root)
    return top_k(vecs, vecs.select(F.col("vec_id").alias("query_id"), "vec"), k, key_cols=["vec_id"],
                 metric="euclidean", decimals=9, score_col="distance")


def near_duplicate_chunks(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Unordered pairs of different stored vectors whose cosine is at least ``threshold``."""
    return similarity_pairs(stored_embeddings(spark, root), threshold, id_col="vec_id")


def pair_similarity_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Cosine of every unordered pair of stored vectors sharing a non-null label."""
    return label_pairs(stored_embeddings(spark, root), id_col="vec_id")


# ---------------------------------------------------------------- text search


def token_hash_index(docs: DataFrame) -> DataFrame:
    """Chunks of a ``(doc_id, text)`` table with their ranges and token-hash vectors (no text column)."""
    chunks = chunk_op(spread(docs.select("doc_id", "text")), size=SIZE, overlap=OVERLAP)
    return chunks.select("doc_id", "chunk_id", "start", "length", token_hash_embedding(F.col("text")).alias("vec"))


def attach_snippets(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each hit to its chunk text and add a 160-character snippet.

    Only the documents that appear among the hits are re-chunked: the
    documents are semi-joined to the hit ids first, so the second pass reads
    the table but chunks a bounded set.
    """
    hit_docs = hits.select("doc_id").distinct()
    wanted = docs.select("doc_id", "text").join(hit_docs, "doc_id", "left_semi")
    chunks = chunk_op(wanted, size=SIZE, overlap=OVERLAP).select("doc_id", "chunk_id", "text")
    joined = hits.join(chunks, ["doc_id", "chunk_id"], "left")
    snippet = F.substring(collapse_whitespace(F.coalesce(F.col("text"), F.lit(""))), 1, SNIPPET_CHARS)
    return joined.withColumn("snippet", snippet).drop("text")


def search_docs(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = SEARCH_K) -> DataFrame:
    """Token-hash top-k chunks for a ``(query_id, text)`` table, with snippets.

    The hits (at most ``k`` per query) feed both the document selection and
    the snippet join, so they are checkpointed once instead of the corpus
    being chunked, embedded and scored twice.
    """
    index = token_hash_index(docs)
    qv = queries.select("query_id", token_hash_embedding(F.col("text")).alias("vec"))
    hits = top_k(index, qv, k, key_cols=["doc_id", "chunk_id"]).checkpoint()
    return attach_snippets(hits, docs).select("query_id", "rank", "score", "doc_id", "chunk_id", "snippet")


def search_text(spark: SparkSession, root: str) -> DataFrame:
    """Top five chunks of ``documents`` for every ``benchmark`` text, with ranked snippets."""
    docs = table(spark, root, "documents")
    queries = table(spark, root, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return search_docs(spark, docs, queries)


def hit_report(spark: SparkSession, root: str) -> DataFrame:
    """Search hits presented with a five-decimal score text and placeholder-safe keys."""
    hits = search_text(spark, root)
    return hits.select(
        "query_id", "rank", F.format_string("%.5f", F.round("score", 5)).alias("score_text"),
        "doc_id", "chunk_id", F.coalesce("snippet", F.lit("")).alias("snippet"))


# ---------------------------------------------------------------- logged requests

DEFAULT_K = 5


def check_requests(requests: DataFrame) -> DataFrame:
    """Add ``reason, key`` to ``(text, k)`` requests and fill in the default ``k``.

    Null text and ``k < 1`` are rejected with a reason.  ``key`` is the text's word
    sequence, on which alone its vector depends.
    """
    from quarry.functions.text import words

    reason = F.when(F.col("text").isNull(), "null_text").when(F.col("k") < 1, "bad_k")
    return requests.withColumn("reason", reason).withColumn(
        "key", F.when(F.col("reason").isNull(), F.concat_ws(" ", words(F.col("text"))))).withColumn(
        "k", F.coalesce(F.col("k"), F.lit(DEFAULT_K))).drop("text")


def answer_keys(index: DataFrame, valid: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Hits of each distinct ``key`` among checked requests, as deep as the largest ``k`` asked for it.

    Returns ``key, rank, score, doc_id, chunk_id``.  With ``work_dir`` the embedded
    keys are written there once instead of being derived for every search.
    """
    # Each distinct word sequence is searched once, in a bucket of k rounded up to a power of two,
    # so the rare requests for very large k do not make every query carry that many candidates.
    keys = valid.groupBy("key").agg(F.max("k").alias("k")).select(
        "key", F.pow(F.lit(2), F.ceil(F.log2(F.col("k")))).cast("int").alias("bucket"),
        token_hash_embedding(F.col("key")).alias("vec"))
    if work_dir:
        keys = _materialise(keys, f"{work_dir}/keys")
    buckets = sorted(r[0] for r in keys.select("bucket").distinct().collect())
    if not buckets:
        return valid.select("key", F.lit(1).alias("rank"), F.lit(0.0).alias("score"),
                            F.lit(None).cast(index.schema["doc_id"].dataType).alias("doc_id"),
                            F.lit(0).alias("chunk_id")).limit(0)
    stored = index.select("doc_id", "chunk_id", "vec")
    parts = []
    for bucket in buckets:
        qv = keys.filter(F.col("bucket") == bucket).select("key", "vec")
        parts.append(top_k(stored, qv, int(bucket), key_cols=["doc_id", "chunk_id"], query_col="key"))
    return reduce(DataFrame.unionByName, parts)


def answer_requests(index: DataFrame, requests: DataFrame, work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Answer ``(query_id, text, k)`` requests against a token-hash chunk index ``(doc_id, chunk_id, vec)``.

    Returns ``(hits, rejected)``.  Requests with null text or ``k < 1``
    are rejected with a reason; ``k`` null means 5.  A text without words has a zero
    vector: all chunks score alike and their keys decide.  Each distinct word
    sequence is embedded and searched once and its hits are fanned out to its
    requests.  With ``work_dir`` the checked requests are written there once, so
    the searches and both outputs read them instead of deriving them from the log.
    """
    tagged = check_requests(requests.select("query_id", "text", "k"))
    if work_dir:
        tagged = _materialise(tagged, f"{work_dir}/requests")
    rejected = tagged.filter(F.col("reason").isNotNull()).select("query_id", "reason")
    valid = tagged.filter(F.col("reason").isNull()).select("query_id", "key", "k")
    fanned = valid.join(answer_keys(index, valid, work_dir), "key").filter(F.col("rank") <= F.col("k"))
    return fanned.select("query_id", "rank", "score", "doc_id", "chunk_id"), rejected


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def search_query_log(spark: SparkSession, root: str) -> DataFrame:
    """Replay the logged requests against a token-hash index of ``corpus_texts``, honouring each ``k``.

    Rejected requests are written with their reason next to the hits.
    """
    from quarry.plans.index import build_index
    from quarry.plans.querylog import dedupe_requests
    from quarry.session import scratch_dir

    out = scratch_dir(spark, "query-log-search")
    index = build_index(spark, table(spark, root, "corpus_texts"), f"{out}/index", embedder="token_hash",
                        with_postings=False)
    requests = dedupe_requests(table(spark, root, "query_log").select("query_id", "text", "k"))
    hits, rejected = answer_requests(index, requests, work_dir=out)
    rejected.write.parquet(f"{out}/rejected")
    hits.write.parquet(f"{out}/hits")
    return spark.read.parquet(f"{out}/hits")
