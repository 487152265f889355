"""Search-log analytics: de-duplication, request validation and traffic summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import fold_query_text, words
from quarry.session import scratch_dir
from quarry.sources.tables import table

INDEX_MODEL = "embed-small-v2"
DEFAULT_K = 5
TOP_QUERIES = 20

_DEDUP_SQL = "(SELECT DISTINCT ON (query_id) * FROM query_log ORDER BY query_id)"
_FOLD_SQL = "trim(regexp_replace(lower(text), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ')"
_REASON_SQL = ("CASE WHEN text IS NULL THEN 'null_text' "
               "WHEN len(regexp_extract_all(lower(text), '[a-z][a-z0-9_''-]+')) = 0 THEN 'no_words' "
               "WHEN k IS NOT NULL AND k < 1 THEN 'bad_k' END")

QUERY_LOG_DEDUPE_SQL = f"SELECT query_id, session_id, text, k, model, issued_at, logged_at FROM {_DEDUP_SQL}"

REQUEST_VALIDATE_SQL = f"""SELECT query_id, reason FROM (SELECT query_id, {_REASON_SQL} AS reason FROM {_DEDUP_SQL})
WHERE reason IS NOT NULL"""

TOP_QUERIES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, query_key) AS INTEGER) AS rank,
       query_key, n_requests, n_sessions FROM (
  SELECT {_FOLD_SQL} AS query_key, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
  FROM {_DEDUP_SQL} WHERE text IS NOT NULL GROUP BY 1 HAVING query_key <> '')
QUALIFY rank <= {TOP_QUERIES}"""

QUERY_VOLUME_HOURLY_SQL = f"""SELECT date_trunc('hour', issued_at) AS hour, model, count(*) AS n_requests,
       count(*) FILTER (WHERE ({_REASON_SQL}) IS NOT NULL) AS n_bad
FROM {_DEDUP_SQL} GROUP BY 1, 2"""

LATE_LOG_ROWS_SQL = f"""SELECT query_id, issued_at, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us(issued_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM {_DEDUP_SQL} WHERE logged_at > issued_at + INTERVAL 1 HOUR"""

SESSION_ACTIVITY_SQL = f"""SELECT session_id, count(*) AS n_requests, min(issued_at) AS first_at,
       max(issued_at) AS last_at,
       count(DISTINCT CASE WHEN text IS NOT NULL AND {_FOLD_SQL} <> '' THEN {_FOLD_SQL} END) AS n_texts
FROM {_DEDUP_SQL} GROUP BY session_id"""

MODEL_MISMATCH_REPORT_SQL = f"""SELECT model, count(*) AS n_requests,
       coalesce(model <> '{INDEX_MODEL}', true) AS mismatch
FROM {_DEDUP_SQL} GROUP BY model"""


def dedupe_requests(log: DataFrame) -> DataFrame:
    """One row per ``query_id``; rows the logger wrote twice are copies of one request."""
    return log.dropDuplicates(["query_id"])


def request_reason(text: Column, k: Column) -> Column:
    """Why a request cannot be answered: ``null_text``, ``no_words`` or ``bad_k``; null when it can."""
    return (F.when(text.isNull(), "null_text")
            .when(F.size(words(text)) == 0, "no_words")
            .when(k.isNotNull() & (k < 1), "bad_k"))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_requests(table(spark, tables_dir, "query_log"))


def query_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search log with each logged request kept once, values unchanged."""
    return requests(spark, tables_dir).select("query_id", "session_id", "text", "k", "model", "issued_at",
                                              "logged_at")


def request_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of requests that cannot be answered, with the first failing reason, written and read back."""
    bad = requests(spark, tables_dir).select("query_id", request_reason(F.col("text"), F.col("k")).alias("reason")) \
        .filter(F.col("reason").isNotNull())
    path = scratch_dir(spark, "request-quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def top_queries(spark: SparkSession, tables_dir: str, n: int = TOP_QUERIES) -> DataFrame:
    """The ``n`` most requested query texts after case and white-space folding."""
    keyed = requests(spark, tables_dir).filter(F.col("text").isNotNull()).select(
        fold_query_text(F.col("text")).alias("query_key"), "session_id").filter(F.col("query_key") != "")
    counts = keyed.groupBy("query_key").agg(F.count("*").alias("n_requests"),
                                            F.countDistinct("session_id").alias("n_sessions"))
    top = counts.orderBy(F.desc("n_requests"), "query_key").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_requests"), "query_key"))
                          .cast("int")).select("rank", "query_key", "n_requests", "n_sessions")


def utc_hour(time: Column) -> Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_seconds(time) - F.pmod(F.unix_seconds(time), F.lit(3600)))


def query_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour of issue and model, with the count that validation rejects."""
    req = requests(spark, tables_dir)
    bad = request_reason(F.col("text"), F.col("k")).isNotNull()
    return req.groupBy(utc_hour(F.col("issued_at")).alias("hour"), "model").agg(
        F.count("*").alias("n_requests"), F.count(F.when(bad, 1)).alias("n_bad"))


def late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests logged more than one hour after they were issued, with the delay in whole seconds."""
    req = requests(spark, tables_dir)
    delay_us = F.unix_micros("logged_at") - F.unix_micros("issued_at")
    return req.filter(delay_us > 3600 * 1_000_000).select(
        "query_id", "issued_at", "logged_at", F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))


def session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: request count, first and last issue time, and distinct folded query texts."""
    req = requests(spark, tables_dir)
    key = fold_query_text(F.col("text"))
    return req.groupBy("session_id").agg(
        F.count("*").alias("n_requests"), F.min("issued_at").alias("first_at"), F.max("issued_at").alias("last_at"),
        F.countDistinct(F.when(key != "", key)).alias("n_texts"))


def model_mismatch_report(spark: SparkSession, tables_dir: str, index_model: str = INDEX_MODEL) -> DataFrame:
    """Requests per asked-for model, flagging those that differ from the index's model (null = default)."""
    req = requests(spark, tables_dir)
    return req.groupBy("model").agg(F.count("*").alias("n_requests")).select(
        "model", "n_requests", F.coalesce(F.col("model") != index_model, F.lit(True)).alias("mismatch"))
