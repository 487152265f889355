import os
import random

from pyspark.sql import functions as F

from quarry.functions.text import terms
from quarry.operators import postings as op


def made_up_documents(spark, n, seed):
    chance = random.Random(seed)
    words = [f"w{int(chance.paretovariate(0.8))}" for _ in range(3000)]
    return spark.createDataFrame(
        [(i, " ".join(chance.choices(words, k=chance.randint(1, 400)))) for i in range(n)] + [(n, None), (n + 1, " ")], "doc_id long, text string")


def from_text(index, queries):
    """BM25 and postings straight from the chunk texts."""
    rows = index.select("doc_id", "chunk_id", terms(F.col("text")).alias("terms")).withColumn("len", F.size("terms"))
    one = rows.select("doc_id", "chunk_id", "len", F.posexplode("terms").alias("pos", "term"))
    return op.bm25(op.term_frequencies(one), rows.select("len"), queries), op.build_postings(one)


def test_chunk_postings_equal_grouped_occurrences_and_sort_none_of_them(spark):
    # Made up for the test: a repeated key, an empty chunk, a null one and a null id.
    rows = spark.createDataFrame(
        [(1, 0, ["b", "a", "b"]), (1, 1, ["a"]), (2, 0, []), (3, 0, None), (4, 0, ["c", "a"]), (4, 0, ["a", "c", "c"]),
         (None, 0, ["b", "b"])], "doc_id long, chunk_id int, terms array<string>")
    each = rows.select("doc_id", "chunk_id", F.posexplode("terms").alias("pos", "term"))
    columns = ["term", "doc_id", "chunk_id", "tf", "positions"]
    found = op.chunk_postings(rows)
    assert sorted(found.select(columns).collect(), key=repr) == sorted(op.build_postings(each).select(columns).collect(), key=repr)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
