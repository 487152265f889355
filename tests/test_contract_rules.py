import os

from pyspark.sql import functions as F

from quarry.functions.embedders import token_hash_embedding
from quarry.plans.search import answer_requests
from quarry.sources.responses import load_responses


def test_requests_without_words_are_answered(spark):
    index = spark.createDataFrame([("b", 0, "river bank"), ("a", 1, "stone"), ("a", 0, "tree")], "doc_id string, chunk_id int, text string")
    index = index.withColumn("vec", token_hash_embedding(F.col("text")))
    requests = spark.createDataFrame([(1, "42 !", 2), (2, "", None), (3, None, 5), (4, "tree", 0), (5, "tree", 1)], "query_id long, text string, k int")
    hits, rejected = answer_requests(index, requests)
    got = {(r.query_id, r["rank"]): (r.doc_id, r.chunk_id) for r in hits.collect()}
    assert got == {(1, 1): ("a", 0), (1, 2): ("a", 1), (2, 1): ("a", 0), (2, 2): ("a", 1), (2, 3): ("b", 0), (5, 1): ("a", 0)}
    assert {tuple(r) for r in rejected.collect()} == {(3, "null_text"), (4, "bad_k")}


def test_text_after_a_json_value_is_an_error(spark):
    bodies = ['{"embedding":[1]}', ' {"embedding":[1]} ', '{"embedding":[1]} trailing', '{"embedding":[1]}]', '{"embedding":[1]},2', '1,"w":2', "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id int, body string")
    assert [r.ok for r in load_responses(rows).orderBy("response_id").collect()] == [True, True] + [False] * 6
