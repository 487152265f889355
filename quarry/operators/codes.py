"""Short codes for vectors (product quantisation), and search over them with exact re-ranking.

A vector is scaled to unit length and cut into groups of two numbers (three in
places, if the length is odd).  Each group is replaced by the number of the nearest
of 256 stored points, so a code takes one byte a group: an eighth of the
vector's 32-bit numbers.  The points are shared by all codes.  A search compares
queries with what the codes stand for, and reads the full vectors of the best
candidates only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from quarry.operators.ivf import SAMPLE_ROWS, sampled_units
from quarry.operators.knn import SearchError, arrow_matrix, check_vectors, exact_pair_scores, top_k
from quarry.session import ship_package

POINTS = 256
CANDIDATES = 50


def train_points(vectors: DataFrame, vec_col: str = "vec", rows: int = SAMPLE_ROWS, rounds: int = 12,
                 seed: int = 7) -> list[np.ndarray]:
    """The points of every group, from k-means over at most ``rows`` vectors, whatever the table's size.

    Point 0 of each group is the origin, so a zero vector keeps its zeros.  A table
    without vectors gives no groups.
    """
    count, dim = check_vectors(vectors.filter(F.col(vec_col).isNotNull()), vec_col)
    if not count:
        return []
    sample = sampled_units(vectors, vec_col, rows).reshape(-1, dim)
    rng = np.random.default_rng(seed)
    groups = []
    for part in np.array_split(sample, max(1, dim // 2), axis=1):
        distinct = np.unique(part, axis=0)
        points = distinct[rng.permutation(len(distinct))[:POINTS - 1]]
        for _ in range(rounds if len(points) < len(distinct) else 0):
            nearest = _nearest(part, points)
            size = np.bincount(nearest, minlength=len(points))
            sums = np.stack([np.bincount(nearest, part[:, i], len(points)) for i in range(part.shape[1])], axis=1)
            points = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], points)
        groups.append(np.vstack([np.zeros((1, part.shape[1])), points]))
    return groups


def _nearest(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The number of the nearest point of every row; single precision is enough for it and several times faster."""
    rows, points = rows.astype(np.float32), points.astype(np.float32)
    return np.argmax(rows @ points.T - np.einsum("ij,ij->i", points, points) / 2, axis=1)


def with_codes(vectors: DataFrame, points: list[np.ndarray], vec_col: str = "vec") -> DataFrame:
    """Add each vector's ``code``; a null vector has a null code."""
    ship_package(vectors.sparkSession)
    shipped = vectors.sparkSession.sparkContext.broadcast(points)

    def encode(batches):
        groups = shipped.value
        cuts = np.cumsum([g.shape[1] for g in groups])
        for batch in batches:
            column = batch.column(vec_col)
            codes = np.full(batch.num_rows, None, dtype=object)
            valid = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
            if len(valid):
                x = arrow_matrix(column.take(pa.array(valid)), int(cuts[-1]))
                norms = np.linalg.norm(x, axis=1, keepdims=True)
                parts = np.split(x / np.where(norms > 0, norms, 1.0), cuts[:-1], axis=1)
                packed = np.stack([_nearest(part, g) for part, g in zip(parts, groups)], axis=1).astype(np.uint8)
                codes[valid] = [row.tobytes() for row in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], names=[*batch.schema.names, "code"])

    return vectors.mapInArrow(encode, StructType([*vectors.schema.fields, StructField("code", BinaryType())]))


def decode(codes: pa.Array, points: list[np.ndarray]) -> np.ndarray:
    """The vectors that an array of codes stands for."""
    packed = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(codes), len(points))
    return np.hstack([group[packed[:, i]] for i, group in enumerate(points)])


def write_codes(vectors: DataFrame, path: str, key_cols: list[str], vec_col: str = "vec") -> None:
    """Store the points under ``path``/points and every vector's key and code under ``path``/codes."""
    points = train_points(vectors, vec_col)
    rows = [(g, i, [float(v) for v in point]) for g, group in enumerate(points) for i, point in enumerate(group)]
    vectors.sparkSession.createDataFrame(rows, "group int, number int, point array<double>").coalesce(1).write.parquet(f"{path}/points")
    coded = with_codes(vectors.select(*key_cols, vec_col).filter(F.col(vec_col).isNotNull()), points, vec_col)
    coded.select(*key_cols, "code").write.parquet(f"{path}/codes")


def read_points(spark: SparkSession, path: str) -> list[np.ndarray]:
    """The stored points of every group: at most 256 for two numbers of a vector."""
    groups: dict[int, list[list[float]]] = {}
    for row in spark.read.parquet(f"{path}/points").orderBy("group", "number").collect():
        groups.setdefault(row["group"], []).append(row["point"])
    return [np.array(group) for group in groups.values()]


def pair_scores(pairs: DataFrame, left: str, right: str, metric: str = "cosine_score") -> DataFrame:
    """Replace the vector columns ``left`` and ``right`` by the exact ``score`` of each row's pair."""
    ship_package(pairs.sparkSession)
    kept = [f for f in pairs.schema.fields if f.name not in (left, right)]

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                dim = len(batch.column(left)[0])
                scores = exact_pair_scores(arrow_matrix(batch.column(left), dim), arrow_matrix(batch.column(right), dim), metric)
                yield batch.select([f.name for f in kept]).append_column("score", pa.array(scores))

    return pairs.mapInArrow(score, StructType([*kept, StructField("score", DoubleType())]))


def search_codes(path: str, vectors: DataFrame, queries: DataFrame, k: int, *, key_cols: list[str], vec_col: str = "vec",
                 candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` stored vectors most like each ``(query_id, vec)``: ``query_id, rank, *key_cols, score``.

    Codes under ``path`` choose ``candidates`` vectors for each query; their full
    vectors, read from ``vectors``, give the exact scores and the order.  Scores and ties are
    those of ``top_k``.  A better vector can be missed only if its code is not among the candidates.
    """
    if not 1 <= k <= candidates:
        raise SearchError(f"k must lie between 1 and the number of candidates, {candidates}")
    spark = vectors.sparkSession
    points = read_points(spark, path)
    codes = spark.read.parquet(f"{path}/codes")
    found = top_k(codes, queries, candidates, key_cols=key_cols, vec_col="code", decode=lambda column: decode(column, points))
    pairs = found.select("query_id", *key_cols).join(vectors.select(*key_cols, F.col(vec_col).alias("stored")), key_cols).join(
        queries.select("query_id", F.col("vec").alias("asked")), "query_id")
    scored = pair_scores(pairs, "asked", "stored")
    best = Window.partitionBy("query_id").orderBy(F.round("score", 5).desc(), *key_cols)
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", *key_cols, "score")
