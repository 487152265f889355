"""Corpus preparation and statistics jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The SQL
constants state the same results in DuckDB over the tables registered as
views; the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.embedders import seeded_embedding, token_hash_embedding
from quarry.functions.hashing import shard_of
from quarry.functions.text import normalize, words
from quarry.operators.chunking import chunk_documents as chunk_op
from quarry.operators.chunking import spread, with_chunk_counts
from quarry.operators.tokenize import term_tokenize as term_op
from quarry.operators.tokenize import tokenize_words as word_op
from quarry.session import scratch_dir
from quarry.sources.tables import table

SIZE, OVERLAP = 1200, 240

# ---------------------------------------------------------------- reference SQL

NORMALIZED_TEXT_SQL = (
    r"regexp_replace(regexp_replace(text, '[ \t\n\x0B\f\r]+', ' ', 'g'), "
    r"'\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"
)

TEXT_NORMALIZE_SQL = f"SELECT doc_id, {NORMALIZED_TEXT_SQL} AS text FROM corpus_texts"


def _chunk_len_sql(t: str, off: str) -> str:
    w = f"substring({t}, ({off}) + 1, {SIZE})"
    head = rf"regexp_extract({w}, '(?s)^(.*)\.', 1)"
    return (f"(CASE WHEN contains({w}, '.') AND length({head}) >= {int(SIZE * 0.6)} "
            f"THEN length({head}) + 1 ELSE length({w}) END)")


def chunks_cte_sql(source: str) -> str:
    """CTEs ``norm`` and ``chunks(doc_id, chunk_id, start, length, text, n)`` over a table with doc_id, text."""
    nxt = f"start + greatest(len - {OVERLAP}, 1)"
    return f"""
norm AS (SELECT doc_id, {NORMALIZED_TEXT_SQL} AS t FROM {source}),
rec(doc_id, chunk_id, start, len, t, n) AS (
  SELECT doc_id, 0, 0, {_chunk_len_sql('t', '0')}, t, length(t) FROM norm WHERE length(t) > 0
  UNION ALL
  SELECT doc_id, chunk_id + 1, {nxt}, {_chunk_len_sql('t', nxt)}, t, n FROM rec WHERE start + len < n
),
chunks AS (
  SELECT doc_id, CAST(chunk_id AS INTEGER) AS chunk_id, CAST(start AS INTEGER) AS start,
         CAST(len AS INTEGER) AS length, substring(t, start + 1, len) AS text, n
  FROM rec
)"""


CHUNK_DOCUMENTS_SQL = f"""WITH RECURSIVE {chunks_cte_sql('corpus_texts')}
SELECT doc_id, chunk_id, start, length, text FROM chunks"""

CHUNK_DOCUMENTS_SUFFIXES_SQL = f"""WITH RECURSIVE {chunks_cte_sql('corpus_texts')},
counts AS (SELECT doc_id, max(chunk_id) AS last_id, any_value(n) AS n FROM chunks GROUP BY doc_id),
suffixes AS (
  SELECT c.doc_id, CAST(c.last_id + 1 + (s - greatest(c.n - {OVERLAP}, 1)) AS INTEGER) AS chunk_id,
         CAST(s AS INTEGER) AS start, CAST(c.n - s AS INTEGER) AS length, substring(nm.t, s + 1) AS text
  FROM counts c JOIN norm nm USING (doc_id),
       LATERAL generate_series(greatest(c.n - {OVERLAP}, 1), c.n - 1) AS g(s)
)
SELECT doc_id, chunk_id, start, length, text FROM chunks
UNION ALL
SELECT doc_id, chunk_id, start, length, text FROM suffixes"""

WORD_REGEX_SQL = r"[a-z][a-z0-9_''-]+"  # quote doubled for SQL

TOKENIZE_WORDS_SQL = f"""WITH RECURSIVE {chunks_cte_sql('corpus_texts')},
w AS (SELECT doc_id, chunk_id, regexp_extract_all(lower(text), '{WORD_REGEX_SQL}') AS ws FROM chunks)
SELECT doc_id, chunk_id, CAST(g.i - 1 AS INTEGER) AS pos, ws[g.i] AS word
FROM w, LATERAL generate_series(1, len(ws)) AS g(i)"""

TERM_TOKENIZE_SQL = rf"""WITH RECURSIVE {chunks_cte_sql('corpus_texts')},
w AS (SELECT doc_id, chunk_id, regexp_extract_all(text, '[\pL\pN]+') AS ws FROM chunks)
SELECT doc_id, chunk_id, CAST(g.i - 1 AS INTEGER) AS pos, lower(ws[g.i]) AS term
FROM w, LATERAL generate_series(1, len(ws)) AS g(i)"""

VOCAB_FREQUENCY_SQL = f"""WITH RECURSIVE {chunks_cte_sql('documents')},
w AS (SELECT unnest(regexp_extract_all(lower(text), '{WORD_REGEX_SQL}')) AS word FROM chunks)
SELECT word, count(*) AS freq FROM w GROUP BY word"""

DOCUMENT_FREQUENCY_SQL = f"""WITH RECURSIVE {chunks_cte_sql('documents')},
w AS (SELECT doc_id, chunk_id, unnest(regexp_extract_all(lower(text), '{WORD_REGEX_SQL}')) AS word FROM chunks)
SELECT word, count(DISTINCT doc_id) AS n_docs, count(DISTINCT (doc_id, chunk_id)) AS n_chunks
FROM w GROUP BY word"""

VOCAB_BY_LANGUAGE_SQL = f"""WITH RECURSIVE {chunks_cte_sql('corpus_texts')},
w AS (SELECT c.doc_id, ct.lang, unnest(regexp_extract_all(lower(c.text), '{WORD_REGEX_SQL}')) AS word
      FROM chunks c JOIN corpus_texts ct USING (doc_id))
SELECT lang, word, count(*) AS freq, count(DISTINCT doc_id) AS n_docs FROM w GROUP BY lang, word"""

CHUNK_LENGTH_HISTOGRAM_SQL = f"""WITH RECURSIVE {chunks_cte_sql('corpus_texts')}
SELECT CAST(floor(length / 100) * 100 AS INTEGER) AS band, count(*) AS n_chunks,
       count(*) FILTER (WHERE start + length >= n) AS n_final
FROM chunks GROUP BY 1"""

DOCUMENT_PROFILE_SQL = f"""WITH RECURSIVE {chunks_cte_sql('corpus_texts')},
stop AS (SELECT doc_id, count(*) AS n_chunks, any_value(n) AS n FROM chunks GROUP BY doc_id)
SELECT d.doc_id,
       CAST(coalesce(length({NORMALIZED_TEXT_SQL.replace('text', 'd.text')}), 0) AS BIGINT) AS n_chars,
       CAST(coalesce(len(regexp_extract_all(lower({NORMALIZED_TEXT_SQL.replace('text', 'd.text')}),
                                            '{WORD_REGEX_SQL}')), 0) AS BIGINT) AS n_words,
       coalesce(s.n_chunks, 0) AS n_chunks,
       coalesce(s.n_chunks + least({OVERLAP}, s.n - 1), 0) AS n_chunks_suffixes
FROM corpus_texts d LEFT JOIN stop s USING (doc_id)"""

EXACT_DUPLICATE_DOCUMENTS_SQL = f"""WITH n AS (
  SELECT doc_id, {NORMALIZED_TEXT_SQL} AS t FROM corpus_texts)
SELECT min(doc_id) AS keep_doc_id, count(*) AS n_docs, CAST(length(any_value(t)) AS BIGINT) AS n_chars,
       list_sort(list(doc_id)) AS doc_ids
FROM n WHERE t IS NOT NULL AND t <> '' GROUP BY t HAVING count(*) >= 2"""

CORPUS_TEXT_VALIDATE_SQL = f"""WITH n AS (
  SELECT doc_id, text, {NORMALIZED_TEXT_SQL} AS t FROM corpus_texts),
r AS (
  SELECT doc_id, CASE WHEN text IS NULL THEN 'null_text' WHEN t = '' THEN 'blank_text'
                      WHEN doc_id <> min(doc_id) OVER (PARTITION BY t) THEN 'copy' END AS reason
  FROM n)
SELECT doc_id, reason FROM r WHERE reason IS NOT NULL"""

# ---------------------------------------------------------------- jobs


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "corpus_texts")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents")


def text_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each corpus text with white-space runs collapsed to one space and its ends trimmed."""
    return _corpus(spark, root).select("doc_id", normalize(F.col("text")).alias("text"))


def corpus_chunks(spark: SparkSession, root: str, tail: str = "stop", source: str = "corpus_texts",
                  keep: list[str] | None = None) -> DataFrame:
    """Chunks (size 1200, overlap 240) of a text table, spread over the cluster's cores first."""
    df = table(spark, root, source)
    cols = ["doc_id", "text"] + [c for c in (keep or []) if c not in ("doc_id", "text")]
    return chunk_op(spread(df.select(*cols)), size=SIZE, overlap=OVERLAP, tail=tail, keep=keep)


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Numbered, overlapping, sentence-aware chunks of each corpus text, stopping at the end."""
    return corpus_chunks(spark, root)


def chunk_documents_suffixes(spark: SparkSession, root: str) -> DataFrame:
    """Chunks as the original loop makes them, including the trailing one-step suffix chunks."""
    return corpus_chunks(spark, root, tail="suffixes")


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per lower-cased vocabulary word occurrence in each corpus chunk."""
    return word_op(corpus_chunks(spark, root))


def term_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per index term (Unicode letter/digit run, lower-cased) in each corpus chunk."""
    return term_op(corpus_chunks(spark, root))


def document_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per document: normalised length, word count and chunk counts in both tail modes.

    The suffix-mode count is ``n_chunks + min(overlap, length - 1)``, which the
    tail rule guarantees for ``overlap <= floor(0.6 * size)``; the suffix chunks
    are never materialised, and the stop-mode chunks are only counted, in the
    same pass as the other per-document figures.
    """
    docs = spread(_corpus(spark, root).select("doc_id", normalize(F.col("text")).alias("t")))
    prof = with_chunk_counts(docs, "t", size=SIZE, overlap=OVERLAP).select(
        "doc_id",
        F.coalesce(F.char_length("t"), F.lit(0)).cast("bigint").alias("n_chars"),
        F.coalesce(F.size(words(F.col("t"))), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.col("n_chunks"), F.lit(0)).alias("n_chunks"),
    )
    return prof.select(
        "doc_id", "n_chars", "n_words", F.col("n_chunks").cast("bigint"),
        F.when(F.col("n_chunks") > 0, F.col("n_chunks") + F.least(F.lit(OVERLAP), F.col("n_chars") - 1))
        .otherwise(0).cast("bigint").alias("n_chunks_suffixes"),
    )


def chunk_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Chunk counts per 100-character length band, and how many of them end their document."""
    docs = spread(_corpus(spark, root).select("doc_id", normalize(F.col("text")).alias("text"))).withColumn(
        "n", F.char_length("text"))
    # Each chunk carries its document's normalised length; the final chunk is the one whose end reaches it.
    chunks = chunk_op(docs, size=SIZE, overlap=OVERLAP, normalized=True, keep=["n"])
    final = chunks.select(
        (F.floor(F.col("length") / 100) * 100).cast("int").alias("band"),
        (F.col("start") + F.col("length") >= F.col("n")).alias("is_final"))
    return final.groupBy("band").agg(F.count("*").alias("n_chunks"),
                                     F.count(F.when(F.col("is_final"), 1)).alias("n_final"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more documents whose normalised texts are identical.

    Grouping is by a SHA-256 digest of the normalised text, so the shuffle
    carries fixed-size keys instead of whole texts.
    """
    docs = _corpus(spark, root).select("doc_id", normalize(F.col("text")).alias("t")).filter(
        F.col("t").isNotNull() & (F.col("t") != ""))
    keyed = docs.select("doc_id", F.sha2("t", 256).alias("digest"), F.char_length("t").cast("bigint").alias("n"))
    groups = keyed.groupBy("digest").agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("keep_doc_id"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"), F.first("n").alias("n_chars"))
    return groups.filter(F.col("n_docs") >= 2).select("keep_doc_id", "n_docs", "n_chars", "doc_ids")


def corpus_quarantine(corpus: DataFrame) -> DataFrame:
    """Documents that cannot be indexed, with the first failing reason.

    ``null_text``, then ``blank_text`` (empty after normalising), then ``copy``
    when a document with a smaller id has the same normalised text.
    """
    # Only ids and digests are shuffled; null and blank texts take no part in the join.
    keyed = corpus.select("doc_id", F.sha2(normalize(F.col("text")), 256).alias("digest"))
    blank = F.sha2(F.lit("").cast("binary"), 256)
    unusable = keyed.filter(F.col("digest").isNull() | (F.col("digest") == blank)).select(
        "doc_id", F.when(F.col("digest").isNull(), "null_text").otherwise("blank_text").alias("reason"))
    usable = keyed.filter(F.col("digest") != blank)
    first = usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = usable.join(first, "digest").filter(F.col("doc_id") != F.col("first_id"))
    return unusable.unionByName(copies.select("doc_id", F.lit("copy").alias("reason")))


def corpus_text_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of corpus documents that cannot be indexed, written and read back."""
    out = os.path.join(scratch_dir(spark, "corpus-quarantine"), "quarantine")
    corpus_quarantine(_corpus(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- vocabulary


def document_words(spark: SparkSession, root: str, source: str = "documents",
                   keep: list[str] | None = None) -> DataFrame:
    return word_op(corpus_chunks(spark, root, source=source, keep=keep), keep=keep)


def vocab_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over all chunks of ``documents`` (overlaps count twice)."""
    return document_words(spark, root).groupBy("word").agg(F.count("*").alias("freq"))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """For each word, the documents and chunks holding it.

    A chunk's repeated words are dropped inside its row, so no shuffle is needed to find them.
    """
    per_chunk = corpus_chunks(spark, root, source="documents").select(
        "doc_id", "chunk_id", F.explode_outer(F.array_distinct(words(F.col("text")))).alias("word"))
    per_doc = per_chunk.filter(F.col("word").isNotNull()).groupBy("word", "doc_id").agg(F.count("*").alias("c"))
    return per_doc.groupBy("word").agg(F.count("*").alias("n_docs"), F.sum("c").alias("n_chunks"))


def vocab_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences and documents per declared language (null language is its own group)."""
    w = document_words(spark, root, source="corpus_texts", keep=["lang"])
    per_doc = w.groupBy("lang", "word", "doc_id").agg(F.count("*").alias("c"))
    return per_doc.groupBy("lang", "word").agg(F.sum("c").alias("freq"), F.count("*").alias("n_docs"))


def vocab_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Whole vocabulary as a ``word,freq`` CSV by falling frequency, replacing earlier output.

    The sort is a range-partitioned global sort; the single output file is
    produced by ``coalesce(1)`` after sorting, which keeps the order.  Returns
    the file read back with 1-based line numbers.
    """
    from quarry.sources.csv_files import read_csv_lines, write_single_csv

    path = out_path or os.path.join(scratch_dir(spark, "vocab-export"), "vocab")
    vocab = vocab_frequency(spark, root).orderBy(F.desc("freq"), F.asc("word"))
    write_single_csv(vocab, path)
    lines = read_csv_lines(spark, path, ["word", "freq"])
    return lines.select(F.col("line").cast("int"), "word", F.col("freq").cast("bigint"))


# ---------------------------------------------------------------- sharding and embeddings


def shard_assign(spark: SparkSession, root: str, n_shards: int = 2) -> DataFrame:
    """Stable shard of each corpus document from Java's string hash of its id."""
    return _corpus(spark, root).select("doc_id", shard_of(F.col("doc_id"), n_shards).alias("shard"))


def shard_balance(spark: SparkSession, root: str) -> DataFrame:
    """Documents and chunks per shard for 1, 2, 4 and 8 shards.

    Chunks are counted per document once; the four shard layouts are then a
    small expansion of the per-document counts (one ``explode``), not of the
    chunks, so the documents are chunked in a single pass.
    """
    chunks = corpus_chunks(spark, root, source="documents").select(F.col("doc_id").cast("string").alias("doc_id"))
    per_doc = chunks.groupBy("doc_id").agg(F.count("*").alias("c"))
    layouts = per_doc.select("doc_id", "c", F.explode(F.array(*[F.lit(n) for n in (1, 2, 4, 8)])).alias("n_shards"))
    placed = layouts.select("n_shards", shard_of(F.col("doc_id"), F.col("n_shards")).alias("shard"), "c")
    return placed.groupBy("n_shards", "shard").agg(F.count("*").alias("n_docs"), F.sum("c").alias("n_chunks"))


def embed_seeded(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 16-component vector for every corpus chunk."""
    return corpus_chunks(spark, root).select("doc_id", "chunk_id", seeded_embedding(F.col("text")).alias("vec"))


def embed_token_hash(spark: SparkSession, root: str) -> DataFrame:
    """64-component signed word-hash vector for every corpus chunk."""
    return corpus_chunks(spark, root).select("doc_id", "chunk_id", token_hash_embedding(F.col("text")).alias("vec"))

