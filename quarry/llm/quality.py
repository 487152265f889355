"""Quality rules whose limits follow the corpus instead of fixed cut-offs.

Each text is measured once.  A quantile sketch of every measure is kept for each
pair of language and source; the sketches of small sources are too thin to judge
by alone, so the fewer documents a source has, the more the quantiles of its language
count, and for small languages those of the whole corpus.  A document is rejected
where a measure lies far above the middle half of its group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import table

#: Least spread taken for each measure, so that a uniform group does not reject small differences.
MEASURES = {"symbol_share": 0.01, "capital_share": 0.02, "repeated_line_share": 0.05, "word_length": 0.5}
#: Spreads above the upper quartile at which a document is rejected.
REACH = 8
#: Documents from which on a group's limits are all its own; with fewer, its quantiles count in proportion.
GROUP_ROWS = 100

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            inside[i:i + 3] = inside[j:j + 3] = b"\1\1\1"
    return sum(inside)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS; a word is a run of characters other than ASCII white space."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()
    solid = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - (len(data) - len(solid)), len(solid) - len(solid.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(solid) - len(solid.translate(None, CAPITALS)))


def count_text(text: Column | str) -> Column:
    """A struct of COUNTS for a text column."""
    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        columns = zip(*map(text_counts, texts.to_pylist())) if len(texts) else [[]] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))

    return counts(text)


def base_failed(counts: str = "counts") -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    words = F.col(f"{counts}.n_words")
    return (words < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * words)


def measure(name: str, counts: str = "counts") -> Column:
    part, whole = {"symbol_share": ("n_symbols", "word_chars"), "capital_share": ("n_capitals", "word_chars"),
                   "repeated_line_share": ("n_dup_lines", "n_lines"), "word_length": ("word_chars", "n_words")}[name]
    return F.try_divide(F.col(f"{counts}.{part}").cast("double"), F.col(f"{counts}.{whole}").cast("double"))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limits of each measure for every ``(lang, source)`` of ``measured(lang, source, counts)``.

    Documents that fail the base rules do not count towards the limits.  Null
    languages and sources form groups of their own.
    """
    rows = measured.filter(~base_failed())
    groups = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(measure(m)).alias(m) for m in MEASURES])
    path = scratch_dir(measured.sparkSession, "quality-sketches")
    groups.write.parquet(path)
    groups = measured.sparkSession.read.parquet(path)

    def quartiles(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
        def both(m: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            return F.struct(low.alias("low"), high.alias("high"))
        return sketches.select(*keys, "n", F.struct(*[both(m).alias(m) for m in MEASURES]).alias(name))

    def blend(narrow: Column, wide: Column, n: str) -> Column:
        share = F.least(F.col(n) / GROUP_ROWS, F.lit(1.0))
        return share * narrow + (1 - share) * wide

    def limit(m: str) -> Column:
        low, high = (blend(F.col(f"own.{m}.{q}"), blend(F.col(f"by_lang.{m}.{q}"), F.col(f"overall.{m}.{q}"), "n_lang"), "n")
                     for q in ("low", "high"))
        return high + REACH * F.greatest(high - low, F.lit(MEASURES[m]))

    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    own = quartiles(groups, ["lang", "source"], "own")
    lang = quartiles(groups.groupBy("lang").agg(*merged), ["lang"], "by_lang").withColumnsRenamed({"n": "n_lang", "lang": "lang_key"})
    every = quartiles(groups.agg(*merged), [], "overall").drop("n")
    return own.join(lang, own.lang.eqNullSafe(lang.lang_key)).join(every, F.lit(True)).select(
        "lang", "source", F.struct(*[limit(m).alias(m) for m in MEASURES]).alias("limits"))


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``measured`` has ``lang``, ``source`` and ``counts``; it should be a stored table, as it is read twice.  Every row
    stays, repeated ones too.  A document is kept if it passes the base rules and
    no measure exceeds the limit of its group.
    """
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    too_high = [F.coalesce(measure(m) > F.col(f"limits.{m}"), F.lit(False)) for m in MEASURES]
    outlier = too_high[0]
    for one in too_high[1:]:
        outlier = outlier | one
    return joined.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~outlier).drop("_lang", "_source", "limits")


def measured_table(docs: DataFrame) -> DataFrame:
    """Measure ``docs`` and store the result without the text in the shared scratch folder."""
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    path = scratch_dir(spark, "quality-counts")
    docs.withColumn("counts", count_text("text")).drop("text").write.parquet(path)
    return spark.read.parquet(path)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge(measured_table(docs)).select(
        "doc_id", *[f"counts.{c}" for c in COUNTS[:5]], "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns unchanged."""
    rows = docs.select("lang", "source", "text", F.struct("*").alias("row"))
    return judge(measured_table(rows)).filter("kept").select("row.*")
