"""From raw documents to training tokens, one stored stage after another.

Quality rules reject documents, lines that many documents share are dropped, one
document of each near-duplicate class stays, documents that hold benchmark passages
go, and the rest is tokenized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.bpe import round_trip, tokenizer_file
from quarry.llm.decontamination import find_contamination
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.near_duplicates import keep_one_of_each
from quarry.llm.quality import keep_good_documents
from quarry.session import scratch_dir
from quarry.sources.tables import table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without a passage of any benchmark text."""
    found = find_contamination(docs, table(spark, tables_dir, "benchmark"))
    return found.filter(F.size("contamination.items") == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids and the text that they decode to."""
    coded = round_trip(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared scratch folder and read back."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
