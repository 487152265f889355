from pyspark.sql import functions as F

from quarry.operators import postings as op

KEYS = ("doc_id", "chunk_id", "len")
ROWS = [("a", 0, ["x", "y", "x"]), ("a", 1, ["y"]), (None, 0, ["x", "z"]), ("b", 0, []), ("c", 0, ["z", "x"])]


def _chunks(spark, rows):
    return spark.createDataFrame([(d, c, len(t), t) for d, c, t in rows], "doc_id string, chunk_id int, len int, terms array<string>")


def test_stored_chunks_are_grouped_where_they_are_read(spark):
    got = op.stored_chunk_postings(_chunks(spark, ROWS), KEYS)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert set(map(str, got.collect())) == set(map(str, op.chunk_postings(_chunks(spark, ROWS), KEYS).collect()))


def test_stored_chunks_that_share_their_keys_are_merged(spark):
    rows = [*ROWS, ROWS[0], ROWS[2]]
    got = sorted(map(str, op.stored_chunk_postings(_chunks(spark, rows), KEYS).collect()))
    assert got == sorted(map(str, op.chunk_postings(_chunks(spark, rows), KEYS).collect()))
    assert any("doc_id=None" in r and "positions=[0, 0]" in r for r in got)


def test_blocks_hold_every_posting_of_every_task(spark, monkeypatch):
    monkeypatch.setattr(op, "BLOCK_POSTINGS", 3)
    rows = [(f"d{i}" if i % 7 else None, i, ["x"] * (1 + i % 3) + ["y", f"w{i % 5}"]) for i in range(40)]
    chunks = _chunks(spark, rows).repartition(4)
    blocks = op.posting_blocks(chunks.drop("len")).cache()
    assert blocks.groupBy("term", "part").count().filter("count > 1").isEmpty()
    assert blocks.filter("term = 'x'").count() > 1 and blocks.filter("n <> size(postings)").isEmpty()
    got = sorted(map(str, op.block_postings(blocks).select(*KEYS, "term", "tf", "positions").collect()))
    assert got == sorted(map(str, op.chunk_postings(_chunks(spark, rows), KEYS).collect()))
    blocks.unpersist()


def test_postings_reach_their_blocks_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(op, "BLOCK_POSTINGS", 2)
    blocks = op.posting_blocks(_chunks(spark, ROWS).drop("len").coalesce(1))
    plan = blocks._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
    # The highest ratios of a frequent term share a block.
    assert sorted(sorted(p.tf for p in r.postings) for r in blocks.filter("term = 'x'").collect()) == [[1], [1, 2]]


def test_a_task_sends_one_row_for_each_block(spark):
    import pyarrow as pa

    rows = {"term": ["x", "y", "x"], "part": pa.array([0, 0, 0], pa.int32()), "ratio": [1.0, 2.0, 3.0], "doc_id": ["a", "a", None],
            "chunk_id": [0, 0, 1], "len": [3, 3, 2], "tf": [2, 1, 1], "positions": [[0, 2], [1], [1]]}
    packed = [r for b in op._packed([pa.RecordBatch.from_pydict(rows)]) for r in b.to_pylist()]
    assert [(r["term"], r["max_ratio"], r["doc_id"], r["tf"], r["positions"]) for r in packed] == [
        ("x", 3.0, ["a", None], [2, 1], [0, 2, 1]), ("y", 2.0, ["a"], [1], [1])]


def test_chunks_are_ranked_without_a_row_for_each_query_that_shares_a_term(spark, monkeypatch):
    # Made up for the test: copies, a repeated key, an empty chunk, a null id, and queries without a term or an id.
    rows = [*ROWS, ROWS[0], *[(f"d{i % 50:02}", i // 50, ["x"] * (1 + i % 3) + ["y", f"w{i % 5}"] * (i % 4)) for i in range(200)]]
    chunks = _chunks(spark, rows).repartition(3).cache()
    queries = spark.createDataFrame([(1, "x"), (2, "y w3 x x"), (3, ""), (4, None), (None, "z unheard")], "query_id long, text string")
    one = chunks.select("doc_id", "chunk_id", "len", F.explode("terms").alias("term"))
    ranked = lambda hits: sorted(((r.query_id, r["rank"], r.doc_id, r.chunk_id, round(r.score, 8)) for r in hits.collect()), key=str)
    expected = ranked(op.bm25(op.term_frequencies(one), chunks.select("len"), queries, 7))
    monkeypatch.setattr(op, "CHUNK_VALUES", 40)
    found = op.bm25_of_chunks(chunks, queries, 7)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert ranked(found) == expected
    assert op.bm25_of_chunks(chunks, queries.filter("query_id = 3")).isEmpty()
    monkeypatch.setattr(op, "MOST_WEIGHTS", 1)
    assert ranked(op.bm25_of_chunks(chunks, queries, 7)) == expected
    chunks.unpersist()
