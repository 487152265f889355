import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.components import connected_components
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.near_duplicates import keep_one_of_each, near_duplicate_classes
from quarry.llm.sharding import assign_shards, document_shards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_shards_are_even_and_slots_have_no_gaps(spark, small, odd_documents):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_shards(spark, small).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
    sizes = [len(slots[s]) for s in range(8)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = assign_shards(odd_documents.withColumn("slot", F.lit("x")), F.col("text"), 3, tie="doc_id")
    assert sorted(r["count"] for r in odd.groupBy("shard").count().collect()) == [7, 7, 8]
    assert assign_shards(odd_documents.limit(0), F.col("text"), 3, tie="doc_id").count() == 0


def test_a_new_shard_moves_few_keys(spark):
    rows = spark.range(20_000)
    before, after = (assign_shards(rows, F.col("id"), n, tie="id", slack=0.1).withColumnRenamed("shard", f"on_{n}").drop("slot") for n in (8, 9))
    moved = before.join(after, "id").filter("on_8 <> on_9").count()
    assert 20_000 / 9 * 0.8 <= moved <= 20_000 / 9 * 1.5
    assert before.groupBy("on_8").count().agg(F.max("count")).first()[0] <= 2750


def test_one_text_for_a_third_of_the_rows_is_spread(spark):
    rows = spark.range(3000).withColumn("key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")))
    counts = assign_shards(rows, F.col("key"), 8, tie="id").groupBy("shard").count().collect()
    assert {r["count"] for r in counts} == {375}


def test_connected_components(spark):
    chance = random.Random(3)
    edges = [(chance.randrange(400), chance.randrange(400)) for _ in range(250)] + [(1000 + i, 1001 + i) for i in range(40)] + [(7, 7)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_links(rows):
    sets = [shingle_set(t) for _, t in rows]
    return [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]


@pytest.mark.parametrize("block", [1024, 8])  # one block for each neighbourhood, and several
def test_links_match_brute_force(spark, odd_documents, block, monkeypatch):
    """Copies made up for this test: each changes a few words of one of three texts."""
    monkeypatch.setattr("quarry.llm.near_duplicates.BLOCK", block)
    chance = random.Random(11)
    bases = [[f"w{chance.randrange(5000)}" for _ in range(n)] for n in (60, 150, 400)]
    rows = []
    for i in range(120):
        words = list(bases[i % 3])
        for _ in range(chance.randrange(4)):
            words[chance.randrange(len(words))] = "changed%d" % chance.randrange(50)
        rows.append((100 + i, " ".join(words).upper() if i % 7 == 0 else " ".join(words), None, None, 0, 0))
    docs = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    links = brute_links(texts)
    expected = []
    for i, (doc, _) in enumerate(texts):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        ids = [texts[j][0] for j in seen if texts[j][0] is not None]
        expected.append((str(doc), str(min(ids) if ids else None), len(links[i])))
    got = near_duplicate_classes(docs)
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in got.collect()) == sorted(expected)


def test_one_document_of_each_class_stays(spark, odd_documents):
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 3  # one row is there three times, and two texts are null
    assert keep_one_of_each(odd_documents.limit(0)).count() == 0


def test_copies_emptied_by_line_dedup_leave_one_row(spark):
    """Copies made up for this test: all their lines are shared, so only the last copy keeps its text."""
    text = "\n".join(f"This is line number {i} of a text with many copies" for i in range(9))
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    rows = keep_one_of_each(dedup_lines(docs).select("doc_id", "text")).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(0, ""), (39, text)]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns, name
    rows = corpus_pipeline.run(spark, small).collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and 0.4 * docs.count() < len(ids) < docs.count()
    assert all(len(r.token_ids) == r.n_tokens > 0 for r in rows)
