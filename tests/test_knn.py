import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from quarry.operators import knn
from quarry.operators.knn import DEFAULT_BROADCAST_BYTES, SearchError, choose_search_path, label_pairs, similarity_pairs, top_k


def brute_top_k(stored, queries, k, metric="cosine_score", decimals=5, exclude_self=False):
    out = []
    for qid, q in queries:
        scored = []
        for sid, v in stored:
            if exclude_self and sid == qid:
                continue
            q64, v64 = np.asarray(q, float), np.asarray(v, float)
            if metric == "euclidean":
                s = float(np.sqrt(((q64 - v64) ** 2).sum()))
            else:
                d = float(np.linalg.norm(q64) * np.linalg.norm(v64))
                c = float(q64 @ v64) / d if d > 0 else 0.0
                s = (1 + c) / 2 if metric == "cosine_score" else c
            scored.append((s, sid))
        sign = 1 if metric == "euclidean" else -1
        scored.sort(key=lambda t: (sign * round(t[0], decimals), t[1]))
        out += [(qid, r + 1, sid, s) for r, (s, sid) in enumerate(scored[:k])]
    return out


def _vectors(n, dim, seed, ties=True):
    rnd = np.random.default_rng(seed)
    vecs = rnd.integers(-2, 3, size=(n, dim)).astype(float)
    if ties:
        vecs[5] = vecs[3]
        vecs[7] = 0.0
    return [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]


@pytest.mark.parametrize("metric,decimals", [("cosine_score", 5), ("euclidean", 9), ("cosine", 9)])
@pytest.mark.parametrize("path", [None, "queries", "stored", "blocks"])
def test_top_k_matches_brute_force(spark, metric, decimals, path):
    stored = _vectors(60, 6, 1)
    queries = _vectors(12, 6, 2)
    sdf = spark.createDataFrame(stored, "vec_id long, vec array<double>").repartition(5)
    qdf = spark.createDataFrame(queries, "query_id long, vec array<double>")
    got = top_k(sdf, qdf, 4, key_cols=["vec_id"], metric=metric, decimals=decimals, force_path=path,
                score_col="s").collect()
    got = sorted((r.query_id, r.rank, r.vec_id, round(r.s, 9)) for r in got)
    want = sorted((q, r, v, round(s, 9)) for q, r, v, s in brute_top_k(stored, queries, 4, metric, decimals))
    assert got == want


@pytest.mark.parametrize("path", ["queries", "stored", "blocks"])
def test_a_table_is_searched_for_its_own_rows(spark, path):
    rows = _vectors(50, 6, 3)
    df = spark.createDataFrame(rows, "vec_id long, vec array<double>")
    got = top_k(df, df.select(F.col("vec_id").alias("query_id"), "vec"), 4, key_cols=["vec_id"], exclude_self=True, force_path=path).collect()
    want = brute_top_k(rows, rows, 4, exclude_self=True)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == sorted(w[:3] for w in want)


@pytest.mark.parametrize("exclude_self", [False, True])
def test_best_rows_of_a_large_block_follow_the_order_of_all_scores(exclude_self):
    rows = _vectors(600, 5, 4) + [(600 + i, [1.0, 2.0, 0.0, 1.0, 1.0 + i * 1e-9]) for i in range(5)]
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    asked = [3, 5, 7, 100, 600, 604]
    q, found, _ = knn.block_candidates(ids[asked], x[asked], pd.DataFrame({"vec_id": ids}), x, keep=4, metric="cosine", decimals=9,
                                       exclude_self=exclude_self)
    want = brute_top_k(rows, [rows[i] for i in asked], 4, "cosine", 9, exclude_self)
    assert sorted((asked[i], v) for i, v in zip(q, ids[found])) == sorted((w[0], w[2]) for w in want)


@pytest.mark.parametrize("path", ["queries", "stored", "blocks"])
def test_top_k_probing_cells_matches_brute_force_per_cell(spark, path):
    stored = _vectors(70, 5, 8)
    queries = _vectors(15, 5, 9)
    cell_of = {i: i % 4 - (1 if i % 11 == 0 else 0) for i, _ in stored}
    probes_of = {q: [q % 4, (q + 1) % 4] for q, _ in queries}
    sdf = spark.createDataFrame([(i, v, cell_of[i]) for i, v in stored], "vec_id long, vec array<double>, cell int")
    qdf = spark.createDataFrame([(q, v, probes_of[q]) for q, v in queries],
                                "query_id long, vec array<double>, probes array<int>")
    got = top_k(sdf, qdf, 3, key_cols=["vec_id"], stored_cell="cell", query_cells="probes",
                force_path=path).collect()
    got = sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got)
    want = []
    for q, qv in queries:
        allowed = [(i, v) for i, v in stored if cell_of[i] in probes_of[q]]
        want += [(qq, r, v, round(s, 9)) for qq, r, v, s in brute_top_k(allowed, [(q, qv)], 3, "cosine_score", 5)]
    assert got == sorted(want)


def test_many_queries_with_large_k_broadcast_the_stored_side(spark):
    stored = _vectors(40, 4, 10)
    queries = _vectors(30, 4, 11)
    sdf = spark.createDataFrame(stored, "vec_id long, vec array<double>").repartition(6)
    qdf = spark.createDataFrame(queries, "query_id long, vec array<double>")
    assert choose_search_path(sdf, 5000, 4 * 8 + 64, 40, DEFAULT_BROADCAST_BYTES) == "stored"
    assert choose_search_path(sdf, 10, 4 * 8 + 64, 40, DEFAULT_BROADCAST_BYTES) == "queries"
    assert choose_search_path(sdf, 5000, 4 * 8 + 64, 40, 1000) == "blocks"
    got = top_k(sdf, qdf, 40, key_cols=["vec_id"], force_path="stored").collect()
    want = brute_top_k(stored, queries, 40, "cosine_score", 5)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == sorted((q, r, v) for q, r, v, _ in want)


def test_top_k_does_not_depend_on_partitioning(spark):
    stored = _vectors(80, 5, 4)
    sdf = spark.createDataFrame(stored, "vec_id long, vec array<double>")
    qdf = sdf.select(F.col("vec_id").alias("query_id"), "vec")
    a = top_k(sdf.repartition(1), qdf, 5, key_cols=["vec_id"]).collect()
    b = top_k(sdf.repartition(7), qdf, 5, key_cols=["vec_id"]).collect()
    assert sorted(a) == sorted(b)


def test_top_k_exclude_self_and_fewer_rows_than_k(spark):
    stored = _vectors(3, 4, 5, ties=False)
    sdf = spark.createDataFrame(stored, "vec_id long, vec array<double>")
    qdf = sdf.select(F.col("vec_id").alias("query_id"), "vec")
    got = top_k(sdf, qdf, 5, key_cols=["vec_id"], exclude_self=True).collect()
    assert len(got) == 6 and all(r.query_id != r.vec_id for r in got)


def test_top_k_errors(spark):
    sdf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0, 1.0])], "vec_id long, vec array<double>")
    qdf = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, vec array<double>")
    with pytest.raises(SearchError):
        top_k(sdf, qdf, 0, key_cols=["vec_id"])
    with pytest.raises(Exception, match="differs from the query dimension"):
        top_k(sdf, qdf, 1, key_cols=["vec_id"]).collect()
    empty_q = spark.createDataFrame([(1, [])], "query_id long, vec array<double>")
    with pytest.raises(SearchError):
        top_k(sdf, empty_q, 1, key_cols=["vec_id"])


@pytest.mark.parametrize("force_blocks", [False, True])
def test_similarity_pairs_match_brute_force(spark, force_blocks):
    vecs = _vectors(50, 3, 9)
    df = spark.createDataFrame(vecs, "vec_id long, vec array<double>")
    got = sorted((r.left_id, r.right_id) for r in
                 similarity_pairs(df, 0.8, id_col="vec_id", force_blocks=force_blocks, rows_per_block=12).collect())
    want = []
    for i, a in vecs:
        for j, b in vecs:
            if i < j:
                d = np.linalg.norm(a) * np.linalg.norm(b)
                c = float(np.dot(a, b)) / d if d > 0 else 0.0
                if c >= 0.8:
                    want.append((i, j))
    assert got == sorted(want)


def test_knn_exact_fixture(spark, medium):
    from quarry.plans.search import knn_exact

    rows = knn_exact(spark, medium).filter("query_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 5)) for r in rows] == [
        (0, 1.0), (365, 0.685), (334, 0.68136), (387, 0.66557), (423, 0.64847)]


def test_search_text_fixture(spark, medium):
    from quarry.plans.search import search_text

    rows = search_text(spark, medium).filter("query_id = 0").orderBy("rank").collect()
    assert [(r.doc_id, r.chunk_id, round(r.score, 5)) for r in rows] == [
        (291, 0, 0.85709), (710, 1, 0.8444), (13, 1, 0.84374), (983, 1, 0.84374), (718, 4, 0.83914)]
    assert all(len(r.snippet) <= 160 for r in rows)


@pytest.mark.parametrize("max_held,emitted", [(10**6, 12 * 3), (20, None)])
def test_candidates_do_not_grow_with_the_number_of_batches(spark, monkeypatch, max_held, emitted):
    monkeypatch.setattr(knn, "MAX_HELD_CANDIDATES", max_held)
    stored, queries = _vectors(200, 6, 1), _vectors(12, 6, 2)
    sdf = spark.createDataFrame(stored, "vec_id long, vec array<double>").coalesce(1)
    qdf = spark.createDataFrame(queries, "query_id long, vec array<double>")
    schema = StructType().add("query_id", LongType()).add("vec_id", LongType()).add("score", DoubleType())
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = knn._broadcast_candidates(
            sdf, qdf, keep=3, key_cols=["vec_id"], vec_col="vec", query_col="query_id", query_vec="vec",
            metric="cosine_score", decimals=5, exclude_self=False, stored_cell=None, query_cells=None, dim=6,
            out_schema=schema, score_col="score").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    found = {(r.query_id, r.vec_id) for r in rows}
    assert {(q, v) for q, _, v, _ in brute_top_k(stored, queries, 3)} <= found
    assert emitted is None or len(rows) == emitted


def test_deep_searches_pass_candidates_on_in_bounded_batches(spark, monkeypatch):
    import pyarrow as pa

    class OneTask:
        """Stored rows whose search runs here, to see the batches that a task returns."""

        sparkSession = spark

        def mapInArrow(self, run, schema):
            rows = pa.table({"vec_id": [i for i, _ in stored], "vec": [v for _, v in stored]})
            return list(run(iter(rows.to_batches(max_chunksize=50))))

    monkeypatch.setattr(knn, "MAX_HELD_CANDIDATES", 400)
    stored, queries = _vectors(200, 6, 1), _vectors(40, 6, 2)
    schema = StructType().add("query_id", LongType()).add("vec_id", LongType()).add("score", DoubleType())
    batches = knn._broadcast_candidates(
        OneTask(), spark.createDataFrame(queries, "query_id long, vec array<double>"), keep=50, key_cols=["vec_id"],
        vec_col="vec", query_col="query_id", query_vec="vec", metric="cosine_score", decimals=5, exclude_self=False,
        stored_cell=None, query_cells=None, dim=6, out_schema=schema, score_col="score")
    assert max(b.num_rows for b in batches) <= 400
    found = {(q, v) for b in batches for q, v in zip(b["query_id"].to_pylist(), b["vec_id"].to_pylist())}
    assert {(q, v) for q, _, v, _ in brute_top_k(stored, queries, 50)} <= found


@pytest.mark.parametrize("exclude_self", [False, True])
def test_a_deep_search_passes_on_little_more_than_it_returns(spark, monkeypatch, exclude_self):
    rnd = np.random.default_rng(8)
    vecs = rnd.normal(size=(4000, 6)).round(2) + 1
    # Made up for the test: copies, a vector and a query of length zero, and one that nothing resembles.
    vecs[100:200], vecs[7], vecs[8] = vecs[99], 0.0, -9.0
    stored = [(i, v.tolist()) for i, v in enumerate(vecs)]
    queries = [*stored[:20], stored[150]]
    sdf = spark.createDataFrame(stored, "vec_id long, vec array<double>").repartition(20)
    qdf = spark.createDataFrame(queries, "query_id long, vec array<double>")
    monkeypatch.setattr(knn, "MAX_HELD_CANDIDATES", 2000)
    passed, final = [], knn._final_rank
    monkeypatch.setattr(knn, "_final_rank", lambda cands, *a: passed.append(cands.filter("query_id not in (7, 8)").count()) or final(cands, *a))
    found = top_k(sdf, qdf, 120, key_cols=["vec_id"], exclude_self=exclude_self, force_path="queries").collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == sorted(
        r[:3] for r in brute_top_k(stored, queries, 120, exclude_self=exclude_self))
    assert passed[0] < 2 * 120 * 19


def test_pairs_with_a_label_come_from_blocks(spark):
    # Made up for the test: a null vector, a null number, another length, a zero vector, no label and a repeated id.
    chance = np.random.default_rng(3)
    rows = [(i, i % 2, chance.integers(-5, 5, 3).astype(float).tolist()) for i in range(20)]
    rows += [(20, 0, None), (21, 0, [1.0, None, 2.0]), (22, 0, [1.0, 2.0]), (23, 0, [0.0, 0.0, 0.0]), (24, None, [1.0, 1.0, 1.0]), (2, 0, [1.0, 0.0, 0.0])]
    found = label_pairs(spark.createDataFrame(rows, "vec_id long, label int, vec array<float>"), id_col="vec_id", rows_per_block=4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "zip_with" not in plan

    def cosine(a, b):
        if a is None or b is None or None in a or None in b:
            return None
        norms = np.linalg.norm(a) * np.linalg.norm(b)
        return 0.0 if norms == 0 else None if len(a) != len(b) else round(float(np.dot(a, b) / norms), 9)

    expected = [(i, j, k, cosine(a, b)) for i, k, a in rows for j, other, b in rows if i < j and k is not None and k == other]
    got = [(r.left_id, r.right_id, r.label, None if r.cosine is None else round(r.cosine, 9)) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
