"""Chunk records as JSON Lines: compact export, strict import and line validation.

Parsing uses Spark's variant type (``try_parse_json``), so type checks see the
JSON value types exactly as written: a ``chunk_id`` written as a string is a
string, an integer is an integer, and a missing key differs from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = ("doc_id", "chunk_id", "text", "vec")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def finite_or_null(vec: Column) -> Column:
    """The vector with NaN and infinite components replaced by null."""
    return F.transform(vec, lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(x))


def to_record_json(df: DataFrame) -> Column:
    """Compact JSON object ``{"doc_id","chunk_id","text","vec"}``; non-finite components become null."""
    payload = F.struct(F.col("doc_id").cast("string").alias("doc_id"), F.col("chunk_id").cast("int").alias("chunk_id"),
                       F.col("text").alias("text"), finite_or_null(F.col("vec")).alias("vec"))
    return F.to_json(payload, {"ignoreNullFields": "false"})


def export_records(df: DataFrame, path: str) -> None:
    """Write one JSON line per chunk record into a JSON Lines folder."""
    df.select(to_record_json(df).alias("value")).write.mode("errorifexists").text(path)


def _field(v: Column, name: str) -> Column:
    return F.call_function("variant_get", v, F.lit(f"$.{name}"), F.lit("variant"))


def parse_whole_json(text: Column) -> Column:
    """The text's JSON value, or null if the text is not one JSON value from end to end.

    ``try_parse_json`` stops after the first value.  Text after it breaks at least
    one of the two wrappings.
    """
    listed, named = (F.call_function("try_parse_json", F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}")))
    return F.when(listed.isNotNull() & named.isNotNull(), F.call_function("try_parse_json", text))


def record_reason(json_text: Column) -> Column:
    """First failing check of one line, or null when the line is a valid record.

    ``not_json`` (empty, unparsable or not an object), then ``missing_field``,
    then ``null_field`` (a JSON null field or vector component), then
    ``wrong_type`` (doc_id/text not strings, chunk_id not an integer, vec not
    an array of numbers).  An empty ``vec`` is valid.
    """
    v = parse_whole_json(json_text)
    fields = {name: _field(v, name) for name in RECORD_FIELDS}
    is_object = F.coalesce(F.call_function("schema_of_variant", v).startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    nulls = F.lit(False)
    for col in fields.values():
        missing = missing | col.isNull()
        nulls = nulls | F.coalesce(F.call_function("is_variant_null", col), F.lit(False))
    elements = F.call_function("try_variant_get", v, F.lit("$.vec"), F.lit("array<variant>"))
    null_component = F.coalesce(F.exists(elements, lambda x: F.call_function("is_variant_null", x)), F.lit(False))
    kind = {name: F.call_function("schema_of_variant", col) for name, col in fields.items()}
    wrong = (
        (kind["doc_id"] != "STRING")
        | (kind["text"] != "STRING")
        | ~kind["chunk_id"].isin(*INTEGER_TYPES)
        | F.call_function("try_variant_get", v, F.lit("$.chunk_id"), F.lit("int")).isNull()
        | elements.isNull()
        | ~F.coalesce(F.forall(elements, lambda x: F.call_function("schema_of_variant", x).rlike(NUMBER_PATTERN)),
                      F.lit(False))
    )
    return (F.when(v.isNull() | ~is_object, "not_json")
            .when(missing, "missing_field")
            .when(nulls | null_component, "null_field")
            .when(wrong, "wrong_type"))


def record_values(json_text: Column) -> list[Column]:
    """Typed ``doc_id, chunk_id, text, vec`` of a line already known to be valid."""
    v = parse_whole_json(json_text)
    return [
        F.call_function("try_variant_get", v, F.lit("$.doc_id"), F.lit("string")).alias("doc_id"),
        F.call_function("try_variant_get", v, F.lit("$.chunk_id"), F.lit("int")).alias("chunk_id"),
        F.call_function("try_variant_get", v, F.lit("$.text"), F.lit("string")).alias("text"),
        F.call_function("try_variant_get", v, F.lit("$.vec"), F.lit("array<float>")).alias("vec"),
    ]


def validate_record_lines(lines: DataFrame, id_col: str = "line_id", json_col: str = "json") -> DataFrame:
    """One row per line: ``line_id, valid, reason, doc_id, chunk_id, text, vec`` (values only when valid)."""
    reason = record_reason(F.col(json_col))
    tagged = lines.select(id_col, json_col, reason.alias("reason"))
    values = record_values(F.col(json_col))
    return tagged.select(
        id_col, F.col("reason").isNull().alias("valid"), "reason",
        *[F.when(F.col("reason").isNull(), c).alias(name) for name, c in zip(RECORD_FIELDS, values)])


def import_records_strict(lines: DataFrame, id_col: str = "line_id", json_col: str = "json") -> DataFrame:
    """Parse record lines; the job fails on the first line that is not a valid record.

    The check is a filter, so the optimizer may push it below joins and
    filters that produced ``lines``; a caller that selects a subset of lines
    to import checkpoints or writes that subset first.
    """
    reason = record_reason(F.col(json_col))
    failure = F.raise_error(F.concat(F.lit("invalid record line "), F.col(id_col).cast("string"), F.lit(": "), reason))
    # The check sits in a filter so that it runs for every line and cannot be pruned away.
    checked = lines.filter(F.when(reason.isNotNull(), failure).isNull())
    return checked.select(id_col, *record_values(F.col(json_col)))
