"""Decoding raw bodies returned by an embedding service into vectors.

A body is JSON of one of two shapes: ``{"embedding": [...]}`` or
``{"embeddings": [[...], ...]}``.  Decoding is native (variant type):

* ``embedding`` when it is an array of numbers, even an empty one;
* else the first row of ``embeddings`` when that is a non-empty array of
  number arrays;
* else an empty vector.

A field of the wrong type (including one holding a null component) counts as
absent.  A body that is not JSON is an error: ``ok`` is false, or, in strict
mode, the job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.records import NUMBER_PATTERN, parse_whole_json


def _is_number(x: Column) -> Column:
    return F.coalesce(F.call_function("schema_of_variant", x).rlike(NUMBER_PATTERN), F.lit(False))


def _number_array(arr: Column) -> Column:
    """True when ``arr`` (an ``array<variant>`` or null) is an array whose elements are all numbers."""
    return arr.isNotNull() & F.coalesce(F.forall(arr, _is_number), F.lit(False))


def _vector(v: Column) -> Column:
    """The vector that a parsed body holds, or an empty one."""
    emb = F.call_function("try_variant_get", v, F.lit("$.embedding"), F.lit("array<variant>"))
    rows = F.call_function("try_variant_get", v, F.lit("$.embeddings"), F.lit("array<variant>"))
    rows_ok = rows.isNotNull() & (F.size(rows) > 0) & F.coalesce(
        F.forall(rows, lambda r: _number_array(
            F.call_function("try_variant_get", r, F.lit("$"), F.lit("array<variant>")))), F.lit(False))
    as_floats = F.lit("array<float>")
    return (F.when(_number_array(emb), F.call_function("try_variant_get", v, F.lit("$.embedding"), as_floats))
            .when(rows_ok, F.call_function("try_variant_get", v, F.lit("$.embeddings[0]"), as_floats))
            .otherwise(F.array().cast("array<float>")))


def decoded_vector(body: Column) -> tuple[Column, Column]:
    """``(ok, vec)`` for a raw body: ``ok`` false and ``vec`` null when the body is null or not JSON."""
    # Inside the function the parsed body is a variable, so that Spark doesn't parse it anew for each of its uses.
    decoded = F.get(F.transform(F.array(parse_whole_json(body)), lambda v: F.struct(
        v.isNotNull().alias("ok"), F.when(v.isNotNull(), _vector(v)).alias("vec"))), F.lit(0))
    return decoded["ok"], decoded["vec"]


def load_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """One row per response: ``response_id, doc_id, chunk_id, model, ok, vec`` (plus the other input columns).

    ``strict`` raises on the first body that is null or not JSON.  The check is
    a filter the optimizer may move below filters and joins that produced
    ``responses``, so a caller that selects a subset checkpoints it first.
    """
    ok, vec = decoded_vector(F.col("body"))
    out = responses.withColumn("ok", ok).withColumn("vec", vec)
    if strict:
        failure = F.raise_error(F.concat(F.lit("response "), F.col("response_id").cast("string"),
                                         F.lit(" is not JSON")))
        # A filter, so the check runs for every row and cannot be pruned away.
        out = out.filter(F.when(~F.col("ok"), failure).isNull())
    return out


def usable(decoded: DataFrame) -> Column:
    """A usable response: HTTP 200, JSON body and a non-empty vector."""
    return (F.col("http_status") == 200) & F.col("ok") & (F.size("vec") > 0)


def response_reason() -> Column:
    """First reason a response is unusable: ``no_body``, ``http_error``, ``not_json``, ``empty_vector``."""
    return (F.when(F.col("body").isNull(), "no_body")
            .when(F.col("http_status") != 200, "http_error")
            .when(~F.col("ok"), "not_json")
            .when(F.size("vec") == 0, "empty_vector"))


def latest_usable(decoded: DataFrame) -> DataFrame:
    """Per ``(doc_id, chunk_id, model)``, the usable response with the greatest ``(received_at, response_id)``.

    An ordinary grouped aggregate (``max_by``), so it is combined map-side
    and retries of one chunk never need sorting.
    """
    good = decoded.filter(usable(decoded))
    latest = good.groupBy("doc_id", "chunk_id", "model").agg(F.max_by(
        F.struct("response_id", "received_at", "vec"), F.struct("received_at", "response_id")).alias("r"))
    return latest.select("doc_id", "chunk_id", "model", "r.response_id", "r.received_at",
                         F.size("r.vec").alias("dim"), "r.vec")
