"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Each batch of documents leaves one run: its line keys' hashes in order, with the
number of documents and the largest document id that hold them.  When a level has
``fanout`` runs they are merged into one run of the next level, so the number of
runs stays small as batches arrive.  The lines of documents are joined with the
runs to find those to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import scratch_dir
from quarry.sources.tables import table

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3


def line_array(text: Column) -> Column:
    """The text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def hashed_keys(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by two independent hashes of its key (96 bits in all); short keys are left out."""
    keyed = lines.withColumn("key", line_key(F.col("line"))).filter(F.char_length("key") >= MIN_KEY_CHARS)
    return keyed.withColumn("h", F.xxhash64("key")).withColumn("g", F.hash("key")).drop("key", "line")


class LineRuns:
    """The runs of one corpus, written under ``folder`` (shared storage)."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Add the lines of ``docs(doc_id, text)``, cut into ``batches`` runs by document id in one pass."""
        batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
        # Repeats within a document are dropped before the shuffle, so rows count documents.
        keys = F.transform(line_array(F.col("text")), line_key)
        long_keys = F.array_distinct(F.filter(keys, lambda k: F.char_length(k) >= MIN_KEY_CHARS))
        lines = docs.select("doc_id", batch, F.explode(long_keys).alias("key")).select(
            "batch", F.xxhash64("key").alias("h"), F.hash("key").alias("g"), "doc_id")
        run = lines.groupBy("h", "g", "batch").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        path = self._next_path()
        run.sortWithinPartitions("batch", "h", "g").write.partitionBy("batch").parquet(path)
        for i in range(batches):
            self.levels[0].append(f"{path}#{i}")
            self._compact()

    def keys(self) -> DataFrame:
        """``h, g, docs, last`` of every key over all runs."""
        runs = [path for level in self.levels for path in level]
        merged = self._read(runs)
        return merged if len(runs) == 1 else self._merge(merged)

    def _next_path(self) -> str:
        self.written += 1
        return f"{self.folder}/run-{self.written:05d}"

    def _read(self, runs: list[str]) -> DataFrame:
        frames = []
        for folder in dict.fromkeys(run.partition("#")[0] for run in runs):
            batches = [int(b) for f, _, b in (run.partition("#") for run in runs) if f == folder and b]
            stored = self.spark.read.schema("h long, g int, docs long, last long, batch int").parquet(folder)
            frames.append((stored.filter(F.col("batch").isin(batches)) if batches else stored).select("h", "g", "docs", "last"))
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    @staticmethod
    def _merge(runs: DataFrame) -> DataFrame:
        return runs.groupBy("h", "g").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                path = self._next_path()
                self._merge(self._read(runs)).sortWithinPartitions("h", "g").write.parquet(path)
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(path)


def drop_shared_lines(docs: DataFrame, runs: LineRuns) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, ``n_lines`` (before) and ``n_dropped``.

    A line goes if its key has 20 characters or more and stands in 3 documents or
    more, except in the largest ``doc_id`` that holds it.  Rows are documents: a
    repeated row counts again, and rows that share the largest id all keep the line.
    Null ids are smaller than all others.  Null texts become one empty line.
    Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "shared-lines")
    # Stored first, so that Spark knows the size and broadcasts a short list only.
    runs.keys().filter(F.col("docs") >= MIN_DOCUMENTS).select("h", "g", "last").write.parquet(path)
    shared = spark.read.schema("h long, g int, last long").parquet(path)
    named = docs.select("*", F.xxhash64("text").alias("_text_hash"))
    lines = named.select("doc_id", "_text_hash", F.posexplode(line_array(F.col("text"))).alias("at", "line"))
    drops = hashed_keys(lines).join(shared, ["h", "g"]).filter(~F.col("doc_id").eqNullSafe(F.col("last")))
    cuts = drops.groupBy(F.col("doc_id").alias("_doc"), F.col("_text_hash").alias("_hash")).agg(
        F.array_sort(F.collect_set("at")).alias("_cuts"))
    joined = named.join(cuts, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_hash")), "left")
    all_lines = line_array(F.col("text"))
    # The kept lines are the stretches between neighbouring cuts.
    marks = F.concat(F.array(F.lit(-1)), F.col("_cuts"), F.array(F.size(all_lines)))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("_cuts")), lambda i: F.slice(
        all_lines, F.get(marks, i) + 2, F.get(marks, i + 1) - F.get(marks, i) - 1)))
    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    text = F.when(F.col("_cuts").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in names],
        F.size(all_lines).cast("long").alias("n_lines"), F.when(F.col("_cuts").isNull(), 0).otherwise(F.size("_cuts")).cast("long").alias("n_dropped"))


def dedup_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Build the runs of ``docs`` in ``batches`` and drop the lines that they show to be shared."""
    runs = LineRuns(docs.sparkSession, scratch_dir(docs.sparkSession, "line-runs"))
    runs.add(docs, batches)
    return drop_shared_lines(docs, runs)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the kept text of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
