import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import codes
from quarry.operators.knn import SearchError, top_k
from quarry.plans import search


def _table(spark, rows, dim=9, seed=3):
    rng = np.random.default_rng(seed)
    values = [(i, [float(x) for x in rng.normal(size=dim)]) for i in range(rows)]
    values[4] = (4, values[3][1])
    values[5] = (5, [0.0] * dim)
    values[6] = (6, None)
    return spark.createDataFrame(values, "vec_id long, vec array<float>").repartition(3)


def test_codes_take_an_eighth_and_stand_for_near_vectors(spark):
    table = _table(spark, 600)
    points = codes.train_points(table)
    rows = {r.vec_id: r for r in codes.with_codes(table, points).collect()}
    assert rows[6].code is None and rows[4].code == rows[3].code
    assert all(len(r.code) <= 9 * 4 / 8 for r in rows.values() if r.code is not None)
    import pyarrow as pa
    kept = [r for r in rows.values() if r.code is not None]
    back = codes.decode(pa.array([r.code for r in kept]), points)
    for r, near in zip(kept, back):
        full = np.array(r.vec)
        if not full.any():
            assert not near.any()
        else:
            assert near @ full / np.linalg.norm(near) / np.linalg.norm(full) > 0.97


@pytest.mark.parametrize("path", ["queries", "stored", "blocks"])
def test_top_k_over_codes_equals_top_k_over_what_they_stand_for(spark, path):
    table = _table(spark, 80).filter(F.col("vec").isNotNull())
    points = codes.train_points(table)
    coded = codes.with_codes(table, points)
    queries = table.select(F.col("vec_id").alias("query_id"), "vec")
    got = top_k(coded, queries, 3, key_cols=["vec_id"], vec_col="code", force_path=path, decode=lambda c: codes.decode(c, points))
    # So few vectors are all points themselves, so codes lose nothing.
    want = top_k(table, queries, 3, key_cols=["vec_id"])
    order = ["query_id", "rank", "vec_id"]
    assert got.select(order).orderBy(order).collect() == want.select(order).orderBy(order).collect()


def test_bad_searches_are_refused_and_empty_tables_answered(spark):
    from quarry.session import scratch_dir

    table = _table(spark, 20)
    queries = table.select(F.col("vec_id").alias("query_id"), "vec")
    root = scratch_dir(spark, "codes")
    with pytest.raises(SearchError):
        codes.search_codes(root, table, queries, 0, key_cols=["vec_id"])
    with pytest.raises(SearchError):
        codes.write_codes(table.union(spark.createDataFrame([(90, [1.0])], table.schema)), root, ["vec_id"])
    empty = table.filter("vec_id < 0")
    codes.write_codes(empty, root, ["vec_id"])
    assert codes.search_codes(root, empty, queries.filter("query_id < 0"), 5, key_cols=["vec_id"]).count() == 0
