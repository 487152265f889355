import os
import re

import pytest
from pyspark.sql import functions as F

from quarry.plans.index import (
    INDEX_COLUMNS, ModelError, build_index, build_model_index, inspect, reembed_index, search_index, upsert_documents)
from quarry.operators.postings import block_postings
from quarry.plans.search import search_docs
from quarry.sources import index_store as store

# Made-up documents for the test: repeated text, a blank one and an id with an accent.
DOCS = [("a.pdf", "One sentence here. " * 120), ("b.pdf", "Other words entirely, no period"),
        ("é.pdf", "One sentence here. " * 120), ("blank.pdf", "   "), ("n.pdf", None)]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id string, text string")


def test_build_write_scan_status_inspect(spark, docs, tmp_dir):
    root = os.path.join(tmp_dir, "idx")
    rows = build_index(spark, docs, root).collect()
    assert {r.doc_id for r in rows} == {"a.pdf", "b.pdf", "é.pdf"}
    assert all(len(r.vec) == 16 for r in rows)
    assert store.read_meta(spark, root)["dim"] == 16
    status = {r.shard: r for r in store.read_status(spark, root).collect()}
    assert sum(r.n_chunks for r in status.values()) == len(rows)
    assert all(r.location.endswith(f"shard={s}") for s, r in status.items())
    summary = {r.shard: r for r in inspect(store.scan_index(spark, root)).collect()}
    assert summary[None].n_chunks == len(rows) and summary[None].n_docs == 3
    assert summary[None].first_doc_id == "a.pdf" and summary[None].first_chunk_id == 0
    postings = block_postings(store.live_rows(spark, root, store.read_meta(spark, root), "postings")).collect()
    want = {}
    for r in rows:
        for term in re.findall(r"[^\W_]+", r.text.lower()):
            want[(term, r.doc_id, r.chunk_id)] = want.get((term, r.doc_id, r.chunk_id), 0) + 1
    assert {(p.term, p.doc_id, p.chunk_id): p.tf for p in postings} == want
    twice = store.scan_index(spark, [root, root]).count()
    assert twice == 2 * len(rows)
    with pytest.raises(store.IndexStateError):
        build_index(spark, docs, root)


def test_scan_failures(spark, tmp_dir, docs):
    with pytest.raises(store.IndexStateError, match="does not exist"):
        store.scan_index(spark, os.path.join(tmp_dir, "missing"))
    partial = os.path.join(tmp_dir, "partial")
    spark.createDataFrame([("x", 0, 1)], "doc_id string, chunk_id int, shard int").write.partitionBy(
        "shard").parquet(os.path.join(partial, "chunks"))
    with pytest.raises(store.IndexStateError, match="incomplete"):
        store.scan_index(spark, partial)
    empty = os.path.join(tmp_dir, "empty")
    build_index(spark, docs.filter("false"), empty)
    with pytest.raises(store.IndexStateError, match="no shard"):
        store.scan_index(spark, empty)


def test_restart_replaces_partial_output(spark, docs, tmp_dir):
    root = os.path.join(tmp_dir, "restart")
    clean = sorted(build_index(spark, docs, os.path.join(tmp_dir, "clean")).drop("shard").collect())
    stale = spark.createDataFrame([("a.pdf", 0, 0, "stale", [0.0] * 16, 0), ("zz", 5, 0, "old", [1.0] * 16, 1)],
                                  "doc_id string, chunk_id int, start int, text string, vec array<float>, shard int")
    stale.write.partitionBy("shard").parquet(os.path.join(root, "chunks"))
    assert sorted(build_index(spark, docs, root).drop("shard").collect()) == clean


def test_upsert_equals_fresh_build_and_is_repeatable(spark, docs, tmp_dir):
    root = os.path.join(tmp_dir, "up")
    build_index(spark, docs.filter(F.col("doc_id") != "b.pdf"), root)
    updates = spark.createDataFrame([("a.pdf", "short now."), ("b.pdf", "Other words entirely, no period"),
                                     ("é.pdf", None)], "doc_id string, text string")
    once = sorted(upsert_documents(spark, root, updates).drop("shard").collect())
    latest = spark.createDataFrame([("a.pdf", "short now."), ("b.pdf", "Other words entirely, no period")],
                                   "doc_id string, text string")
    fresh = sorted(build_index(spark, latest, os.path.join(tmp_dir, "fresh")).drop("shard").collect())
    assert once == fresh
    assert sorted(upsert_documents(spark, root, updates).drop("shard").collect()) == once


def test_stored_index_search_equals_in_memory(spark, small, tmp_dir):
    from quarry.plans.index import search_stored_index

    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    queries = spark.read.parquet(os.path.join(small, "benchmark.parquet")).select(
        F.col("item_id").alias("query_id"), "text")
    memory = sorted(search_docs(spark, docs, queries).drop("snippet").collect())
    stored = sorted(search_stored_index(spark, small).collect())
    assert [tuple(r) for r in memory] == [tuple(r) for r in stored]


def test_meta_mismatch_is_refused():
    meta = {"embedder": "service", "model": "embed-small-v2", "dim": 16}
    store.check_search_matches(meta, "service", "embed-small-v2", 16)
    for args in [("seeded", "embed-small-v2", 16), ("service", None, 16), ("service", "embed-small-v2", 32)]:
        with pytest.raises(store.IndexStateError):
            store.check_search_matches(meta, *args)



def test_upsert_writes_only_its_own_rows(spark, tmp_dir):
    # Made-up documents for the test, enough ids that each of four shards gets some.
    ids = [f"doc{i}.txt" for i in range(12)]
    docs = spark.createDataFrame([(d, f"Text of {d}. " * 30) for d in ids], "doc_id string, text string")
    shard = {r.doc_id: r.shard for r in store.with_shard(docs, 4).collect()}
    assert set(shard.values()) == {0, 1, 2, 3}
    root = os.path.join(tmp_dir, "partial-upsert")
    build_index(spark, docs, root, n_shards=4)
    before = {r.shard: r.location for r in store.read_status(spark, root).collect()}
    target = next(d for d in ids if shard[d] == 1)
    gone = next(d for d in ids if shard[d] == 2)
    updates = spark.createDataFrame([(target, "Replaced words."), (gone, None)], "doc_id string, text string")
    got = sorted(upsert_documents(spark, root, updates).collect())
    latest = [(d, "Replaced words." if d == target else f"Text of {d}. " * 30) for d in ids if d != gone]
    fresh = build_index(spark, spark.createDataFrame(latest, "doc_id string, text string"),
                        os.path.join(tmp_dir, "partial-fresh"), n_shards=4)
    assert got == sorted(fresh.collect())
    after = {r.shard: r for r in store.read_status(spark, root).collect()}
    assert after[0].location == before[0] and after[3].location == before[3]
    update = store.read_meta(spark, root)["segments"][-1]
    written = spark.read.parquet(os.path.join(root, update, "chunks")).collect()
    assert [r.doc_id for r in written] == [target]
    assert after[1].location.split(",") == [before[1], os.path.join(root, update, "chunks", "shard=1")]
    assert sum(r.n_chunks for r in after.values()) == len(got)
    assert after[2].n_docs == sum(s == 2 for s in shard.values()) - 1
    assert sorted(upsert_documents(spark, root, updates).collect()) == got
    resharded = upsert_documents(spark, root, updates, n_shards=2)
    assert sorted(resharded.drop("shard").collect()) == sorted(fresh.drop("shard").collect())
    assert {r.shard for r in resharded.select("shard").distinct().collect()} <= {0, 1}
    assert store.read_meta(spark, root)["n_shards"] == 2


def test_stopped_upsert_leaves_the_index_as_it_was(spark, docs, tmp_dir, monkeypatch):
    root = os.path.join(tmp_dir, "stopped")
    build_index(spark, docs, root)
    before = sorted(map(str, store.scan_index(spark, root).collect()))
    status = sorted(store.read_status(spark, root).collect())
    updates = spark.createDataFrame([("a.pdf", "New text of the test.")], "doc_id string, text string")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        # The stop comes after the new status, before the new metadata.
        patched.setattr(store.json, "dumps", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_documents(spark, root, updates)
    assert sorted(map(str, store.scan_index(spark, root).collect())) == before
    assert sorted(store.read_status(spark, root).collect()) == status
    upsert_documents(spark, root, updates)
    texts = {r.text for r in store.scan_index(spark, root).filter("doc_id = 'a.pdf'").collect()}
    assert texts == {"New text of the test."}


def test_search_of_an_existing_index(spark, docs, tmp_dir):
    root = os.path.join(tmp_dir, "search")
    build_index(spark, docs, root, embedder="token_hash")
    queries = spark.createDataFrame([(1, "other words entirely, no period"), (2, "")], "query_id long, text string")
    hits = search_index(spark, root, queries, 2).collect()
    assert len(hits) == 4
    best = next(r for r in hits if r.query_id == 1 and r["rank"] == 1)
    assert (best.doc_id, best.snippet) == ("b.pdf", "Other words entirely, no period")
    with pytest.raises(store.IndexStateError, match="embedder_mismatch"):
        search_index(spark, root, queries, embedder="seeded")
    with pytest.raises(store.IndexStateError, match="model_mismatch"):
        search_index(spark, root, queries, model="other")


def test_reembedding_equals_a_build_with_the_new_embedder(spark, docs, tmp_dir):
    root = os.path.join(tmp_dir, "moved")
    build_index(spark, docs, root)
    old = store.scan_index(spark, root)
    moved = sorted(reembed_index(spark, root, "token_hash").select(*INDEX_COLUMNS).collect())
    fresh = build_index(spark, docs, os.path.join(tmp_dir, "fresh"), embedder="token_hash")
    assert moved == sorted(fresh.select(*INDEX_COLUMNS).collect())
    assert {len(r.vec) for r in old.collect()} == {16}
    meta = store.read_meta(spark, root)
    assert (meta["embedder"], meta["dim"]) == ("token_hash", 64)
    reembed_index(spark, root, "token_hash")
    assert store.read_meta(spark, root) == meta
    with pytest.raises(store.IndexStateError, match="embedder_mismatch"):
        search_index(spark, root, spark.createDataFrame([(1, "one")], "query_id long, text string"), embedder="seeded")


def _length_service(dim):
    """A made-up model whose vectors hold the text's length."""
    def connect():
        return lambda text, model: (200, '{"embedding": [%s]}' % ", ".join([str(float(len(text)))] + ["1.0"] * (dim - 1)))

    return connect


def test_model_index_is_searched_with_its_own_model_only(spark, docs, tmp_dir):
    root = os.path.join(tmp_dir, "model")
    queries = spark.createDataFrame([(1, "Other words entirely, no period"), (2, None)], "query_id long, text string")
    with pytest.raises(store.IndexStateError, match="incomplete"):
        search_index(spark, root, queries, client=_length_service(3))
    build_model_index(spark, docs, root, "length-model", _length_service(3))
    meta = store.read_meta(spark, root)
    assert (meta["model"], meta["dim"]) == ("length-model", 3)
    hits = search_index(spark, root, queries, 1, client=_length_service(3)).collect()
    assert {h.query_id for h in hits} == {1, 2} and [h.doc_id for h in hits if h.query_id == 1] == ["b.pdf"]
    with pytest.raises(store.IndexStateError, match="model_mismatch"):
        search_index(spark, root, queries, model="other", client=_length_service(3))
    with pytest.raises(store.IndexStateError, match="dimension_mismatch"):
        search_index(spark, root, queries, client=_length_service(4))


def test_updated_model_index_equals_a_new_one_and_asks_only_for_new_texts(spark, docs, tmp_dir):
    asked = os.path.join(tmp_dir, "asked")
    os.makedirs(asked)

    def counting_service(dim=3):
        # Each made-up answer leaves a file, so that calls from all tasks are counted.
        def connect():
            def call(text, model):
                import tempfile
                with open(tempfile.mkstemp(dir=asked)[1], "w", encoding="utf-8") as file:
                    file.write(text)
                return 200, '{"embedding": [%s]}' % ", ".join([str(float(len(text)))] * dim)
            return call
        return connect

    def texts():
        found = sorted(open(os.path.join(asked, f), encoding="utf-8").read() for f in os.listdir(asked))
        for f in os.listdir(asked):
            os.remove(os.path.join(asked, f))
        return found

    root = os.path.join(tmp_dir, "model-update")
    build_model_index(spark, docs.filter("doc_id <> 'b.pdf'"), root, "m", counting_service())
    texts()
    updates = docs.withColumn("text", F.when(F.col("doc_id") == "a.pdf", "Brand new.").otherwise(F.col("text")))
    got = sorted(upsert_documents(spark, root, updates, client=counting_service()).collect())
    assert texts() == ["Brand new.", "Other words entirely, no period"]
    assert got == sorted(build_model_index(spark, updates, os.path.join(tmp_dir, "clean"), "m", counting_service()).collect())
    texts()
    assert sorted(upsert_documents(spark, root, updates, client=counting_service()).collect()) == got
    assert texts() == []
    with pytest.raises(store.IndexStateError, match="model_mismatch"):
        upsert_documents(spark, root, updates, model="other", client=counting_service())
    new = spark.createDataFrame([("c.pdf", "Never seen.")], "doc_id string, text string")
    with pytest.raises((store.IndexStateError, ModelError)):
        upsert_documents(spark, root, new, client=counting_service(4))
    empty = upsert_documents(spark, root, docs.withColumn("text", F.lit(None).cast("string")), client=counting_service())
    assert empty.count() == 0 and store.scan_index(spark, root).columns == INDEX_COLUMNS


def test_many_updates_are_merged(spark, docs, tmp_dir, monkeypatch):
    monkeypatch.setattr(store, "MOST_SEGMENTS", 2)
    root = os.path.join(tmp_dir, "merged")
    build_index(spark, docs, root)
    for i in range(3):
        upsert_documents(spark, root, spark.createDataFrame([("a.pdf", f"Version {i}.")], "doc_id string, text string"))
    assert len(store.read_meta(spark, root)["segments"]) <= 2
    latest = docs.withColumn("text", F.when(F.col("doc_id") == "a.pdf", "Version 2.").otherwise(F.col("text")))
    fresh = build_index(spark, latest, os.path.join(tmp_dir, "fresh"))
    assert sorted(store.scan_index(spark, root).collect()) == sorted(fresh.collect())
