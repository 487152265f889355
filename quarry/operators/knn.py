"""Exact and cell-probing top-k vector search, and similarity joins, without cross joins.

Scoring runs in NumPy on Arrow batches (a matrix product per block), and only
a bounded number of candidates per query leaves each block:

* **Broadcast path** – when the query side fits a size limit (checked with a
  count before anything is collected), the queries are broadcast and the
  stored table is scanned once with ``mapInArrow``.  The stored side is never
  shuffled.
* **Stored-broadcast path** – when there are many queries but the stored
  side fits the size limit (again checked with a count), the stored vectors
  are broadcast and the queries are scanned.  Each query then meets every
  stored row in one task and yields only ``k + margin`` candidates, however
  large ``k`` is relative to a stored partition.
* **Block path** – beyond both limits, stored rows and queries are split into
  blocks, each stored block is paired with each query block through a
  ``cogroup`` on the block key, and each pair is scored in one task.  Both
  sides are replicated only by the number of blocks of the other side.

A task that scans stored rows keeps a running best of ``k + margin`` candidates per
query over all its batches, or passes them on block by block where that would not fit in
memory; block pairs emit as many each.  A deep search of many queries first counts, for each
query, how many stored rows reach which cosine, so that all blocks together pass on
little more than ``k`` candidates.  Queries are scored in slices, so that what a task
holds does not grow with their number times ``k``.  A
window ``row_number`` (planned as a partial top-k before the exchange) picks
the final ``k`` with the exact tie order.

Metrics:

* ``cosine_score`` – ``(1 + cosine) / 2``, higher first
* ``cosine`` – raw cosine, higher first
* ``dot`` – dot product, higher first
* ``euclidean`` – distance, lower first

The cosine is ``dot / (|a| |b|)`` in double and 0 when either norm is zero.
Ties are ordered by the score rounded to ``decimals``, then by the stored key
columns ascending.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.session import ship_package

DEFAULT_BROADCAST_BYTES = 256 << 20
QUERY_BLOCK = 256
# Upper bound on the cells of one score matrix (queries x stored rows), about 32 MB of doubles.
SCORE_CELLS = 4 << 20
# Query counts up to this are broadcast without counting the stored side.
SMALL_QUERY_ROWS = 4096
# Queries per task on the stored-broadcast path.
QUERIES_PER_TASK = 2048
# Candidates that a task holds at a time; beyond it they go to the final ranking early.
MAX_HELD_CANDIDATES = 500_000
# Numbers in the stored vectors that a task scores together, 32 MB of doubles.
BLOCK_VALUES = 4 << 20
# Candidates per query from which a search of many queries first finds out which scores are worth passing on.
DEEP_SEARCH = 100
# Steps between cosine 0 and 1 in which such a search counts stored rows; fewer where a task would hold more than COUNT_CELLS counts.
COSINE_LEVELS = 512
COUNT_CELLS = 16 << 20
# Scores of a query are compared in groups of this many to find out which of them can be among its best.
SCREEN_GROUP = 32
HIGHER_FIRST = {"cosine_score": True, "cosine": True, "dot": True, "euclidean": False}


class SearchError(ValueError):
    """Raised for searches that cannot be answered (bad k, empty or mismatched vectors)."""


# ------------------------------------------------------------------ numpy kernels


def _matrix(vectors, dim: int | None) -> np.ndarray:
    """Stack a sequence of equal-length vectors into a float64 matrix, checking lengths."""
    lengths = np.fromiter((0 if v is None else len(v) for v in vectors), dtype=np.int64, count=len(vectors))
    if len(vectors) == 0:
        return np.zeros((0, dim or 0))
    if (lengths == 0).any():
        raise SearchError("empty or null vector")
    want = dim if dim is not None else int(lengths[0])
    if (lengths != want).any():
        raise SearchError(f"mixed vector lengths: expected {want}, found {sorted(set(lengths.tolist()))[:5]}")
    return np.asarray(np.concatenate([np.asarray(v, dtype=np.float64) for v in vectors]).reshape(-1, want))


def arrow_matrix(col: pa.Array, dim: int) -> np.ndarray:
    """Float64 matrix from an Arrow list<float> column, checking that every row has ``dim`` values."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    if n == 0:
        return np.zeros((0, dim))
    if col.null_count:
        raise SearchError("null vector")
    offsets = col.offsets.to_numpy()
    lengths = np.diff(offsets)
    if (lengths != dim).any():
        bad = sorted(set(lengths[lengths != dim].tolist()))[:5]
        raise SearchError(f"vector length {bad} differs from the query dimension {dim}")
    values = col.flatten()
    if values.null_count:
        raise SearchError("null vector component")
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, dim)


def _norms(m: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", m, m))


def score_matrix(q: np.ndarray, x: np.ndarray, metric: str, q_norm=None, x_norm=None) -> np.ndarray:
    """Scores of every query row against every stored row, shape ``(len(q), len(x))``."""
    if metric == "euclidean":
        qq = np.einsum("ij,ij->i", q, q)[:, None]
        xx = np.einsum("ij,ij->i", x, x)[None, :]
        return np.sqrt(np.maximum(qq + xx - 2.0 * (q @ x.T), 0.0))
    dots = q @ x.T
    if metric == "dot":
        return dots
    qn = _norms(q) if q_norm is None else q_norm
    xn = _norms(x) if x_norm is None else x_norm
    denom = qn[:, None] * xn[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
    return (1.0 + cos) / 2.0 if metric == "cosine_score" else cos


def exact_pair_scores(q: np.ndarray, x: np.ndarray, metric: str) -> np.ndarray:
    """Row-wise scores of aligned pairs ``q[i]`` and ``x[i]`` computed directly."""
    if metric == "euclidean":
        return np.sqrt(np.sum((q - x) ** 2, axis=1))
    dots = np.sum(q * x, axis=1)
    if metric == "dot":
        return dots
    denom = np.sqrt(np.sum(q * q, axis=1)) * np.sqrt(np.sum(x * x, axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
    return (1.0 + cos) / 2.0 if metric == "cosine_score" else cos


def _key_rank(keys: pd.DataFrame) -> np.ndarray:
    """Rank of each stored row by its key columns ascending (code-point order for strings)."""
    order = np.lexsort([keys[c].to_numpy() for c in reversed(keys.columns)]) if len(keys.columns) > 1 \
        else np.argsort(keys[keys.columns[0]].to_numpy(), kind="stable")
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return rank


class _CosineScreen:
    """Finds the best stored rows of queries by cosine without putting all their scores in order.

    Scores are first computed in single precision.  The maxima of groups of them belong to
    different rows, so the ``take``-th best maximum is never above the ``take``-th best score.
    Only rows that reach it, less what rounding can change, are scored again in double
    and ordered: by rounded score, then by ``rank``.
    """

    def __init__(self, x: np.ndarray, x_norm: np.ndarray, rank: np.ndarray, take: int, metric: str, decimals: int, rows: int):
        self.x, self.rank, self.take, self.metric, self.scale = x, rank, take, metric, 10.0 ** decimals
        self.slack = 2.0 / self.scale + 2 * (x.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self.unit = (x / np.where(x_norm > 0, x_norm, 1.0)[:, None]).astype(np.float32)
        self.scores = np.empty((rows, len(x)), dtype=np.float32)

    def best(self, q: np.ndarray, is_self=None, least: np.ndarray | None = None):
        """``(query, stored row, score)`` of the best rows, or None where whole rows must be ordered.

        ``is_self(query, stored row)`` tells which pairs don't count.  With ``least``, a cosine for
        each query, rows below it are left out, even if fewer than ``take`` remain.
        """
        n, want, norm = len(self.x), self.take + (is_self is not None), _norms(q)
        if not np.isfinite(norm).all():
            return None
        s = np.matmul((q / np.where(norm > 0, norm, 1.0)[:, None]).astype(np.float32), self.unit.T, out=self.scores[:len(q)])
        known = least is not None
        if not known:
            tops = s[:, :n // SCREEN_GROUP * SCREEN_GROUP].reshape(len(q), SCREEN_GROUP, -1).max(axis=1)
            least = np.partition(tops, tops.shape[1] - want, axis=1)[:, tops.shape[1] - want]
        reach = s >= (least - np.float32(self.slack))[:, None]
        # Many equal scores.
        if np.count_nonzero(reach) > len(q) * max(4 * want, n // 64):
            return None
        row, col = np.divmod(np.flatnonzero(reach), n)
        if is_self is not None:
            other = ~is_self(row, col)
            row, col = row[other], col[other]
        counts = np.bincount(row, minlength=len(q))
        if not known and (counts < self.take).any():
            return None
        score = exact_pair_scores(q[row], self.x[col], self.metric)
        order = np.lexsort((self.rank[col], -np.rint(score * self.scale), row))
        best = order[np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) < self.take]
        return row[best], col[best], score[best]


def block_candidates(q_ids: np.ndarray, q: np.ndarray, keys: pd.DataFrame, x: np.ndarray, *, keep: int,
                     metric: str, decimals: int, exclude_self: bool = False, rank: np.ndarray | None = None,
                     x_norm: np.ndarray | None = None, least: np.ndarray | None = None):
    """Best ``keep`` stored rows per query of one (query block, stored block) pair.

    Returns ``(query_index, stored_index, score)`` arrays.  Selection follows
    the final order (rounded score, then key), so any row of the global top-k
    that lies in this block is among the returned candidates.  ``rank`` (the
    key order of the stored rows) and ``x_norm`` may be passed in when the
    same stored rows are scored against many query batches.  ``least`` holds a cosine
    for each query below which a row cannot be among its best.
    """
    n = len(x)
    if n == 0 or len(q) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    rank = _key_rank(keys) if rank is None else rank
    x_norm = _norms(x) if x_norm is None else x_norm
    higher = HIGHER_FIRST[metric]
    step = max(1, min(QUERY_BLOCK, SCORE_CELLS // n))
    if exclude_self:
        # Integer codes shared by stored keys and query ids, so the self test compares integers.
        codes, _ = pd.factorize(np.concatenate([keys[keys.columns[0]].to_numpy(dtype=object),
                                                np.asarray(q_ids, dtype=object)]))
        key_codes, q_codes = codes[:n], codes[n:]
    cosine_family = metric in ("cosine", "cosine_score")
    x_unit = None
    scale = 10.0 ** decimals
    tie_break = (n - rank).astype(np.float64)[None, :]
    take = min(keep, n)
    out_q, out_x, out_s = [], [], []
    # A deep search keeps so many scores that ordering them all is as cheap.
    screen = _CosineScreen(x, x_norm, rank, take, metric, decimals, min(step, len(q))) \
        if cosine_family and (least is not None or n >= 2 * SCREEN_GROUP * (take + 1)) and np.isfinite(x_norm).all() else None
    for lo in range(0, len(q), step):
        qb = q[lo:lo + step]
        found = screen and screen.best(qb, None if not exclude_self else (
            lambda row, col, own=q_codes[lo:lo + step]: own[row] == key_codes[col]), None if least is None else least[lo:lo + step])
        if found:
            for out, part in zip((out_q, out_x, out_s), (found[0] + lo, *found[1:])):
                out.append(part)
            continue
        if cosine_family:
            if x_unit is None:
                # Unit rows (zero rows stay zero, giving cosine 0): one product gives the cosines.
                x_unit = x / np.where(x_norm > 0, x_norm, 1.0)[:, None]
            qn = _norms(qb)
            s = (qb / np.where(qn > 0, qn, 1.0)[:, None]) @ x_unit.T
            if metric == "cosine_score":
                s += 1.0
                s *= 0.5
            bound = 1.0 + 1e-6
        else:
            s = score_matrix(qb, x, metric, x_norm=x_norm)
            finite = np.isfinite(s)
            bound = float(np.abs(s[finite]).max()) if finite.any() else 0.0
        # Composite order key, built in place: rounded score first, key rank as the tie-break
        # (smaller key wins); exact in float64 while it stays below 2**52.
        s *= scale
        np.rint(s, out=s)
        if not higher:
            np.negative(s, out=s)
        if (bound * scale + 1.0) * (n + 1) < 2.0 ** 52:
            s *= (n + 1)
            s += tie_break
            s[np.isnan(s)] = -np.inf
            if exclude_self:
                s[q_codes[lo:lo + step][:, None] == key_codes[None, :]] = -np.inf
            if take < n:
                part = np.argpartition(s, n - take, axis=1)[:, n - take:]
            else:
                part = np.broadcast_to(np.arange(n), (len(qb), n))
            rows = np.arange(len(qb))[:, None]
            valid = np.isfinite(s[rows, part])
        else:
            s[np.isnan(s)] = -np.inf
            if exclude_self:
                s[q_codes[lo:lo + step][:, None] == key_codes[None, :]] = -np.inf
            part = np.lexsort((np.broadcast_to(rank, s.shape), -s), axis=1)[:, :take]
            rows = np.arange(len(qb))[:, None]
            valid = np.isfinite(s[rows, part])
        qi = np.broadcast_to(np.arange(lo, lo + len(qb))[:, None], part.shape)[valid]
        xi = part[valid]
        out_q.append(qi)
        out_x.append(xi)
        out_s.append(exact_pair_scores(q[qi], x[xi], metric))
    return np.concatenate(out_q), np.concatenate(out_x), np.concatenate(out_s)


# ------------------------------------------------------------------ plan helpers


def check_vectors(queries: DataFrame, qvec: str):
    """The number of vectors and their common length; empty vectors and mixed lengths raise ``SearchError``."""
    stats = queries.agg(F.count("*").alias("n"), F.min(F.size(qvec)).alias("lo"),
                        F.max(F.size(qvec)).alias("hi")).collect()[0]
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if n and (lo is None or lo < 1):
        raise SearchError("empty or null query vector")
    if n and lo != hi:
        raise SearchError(f"mixed query vector lengths {lo}..{hi}")
    return n, hi


def _final_rank(cands: DataFrame, k: int, key_cols: list[str], metric: str, decimals: int,
                score_col: str, query_col: str) -> DataFrame:
    rounded = F.round(F.col(score_col), decimals)
    order = [rounded.desc() if HIGHER_FIRST[metric] else rounded.asc()] + [F.col(c).asc() for c in key_cols]
    w = Window.partitionBy(query_col).orderBy(*order)
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(query_col, F.col("rank").cast("int"), *key_cols, score_col)


def top_k(stored: DataFrame, queries: DataFrame, k: int, *, key_cols: list[str], vec_col: str = "vec",
          query_col: str = "query_id", query_vec: str = "vec", metric: str = "cosine_score",
          decimals: int = 5, score_col: str = "score", exclude_self: bool = False,
          stored_cell: str | None = None, query_cells: str | None = None,
          max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, force_blocks: bool = False,
          margin: int | None = None, force_path: str | None = None,
          decode: Callable[[pa.Array], np.ndarray] | None = None) -> DataFrame:
    """The ``k`` best stored rows for every query: ``query_col, rank, *key_cols, score_col``.

    ``stored_cell``/``query_cells`` restrict each query to stored rows whose
    cell is in the query's probe list (an array column); rows of cell -1 are
    never probed unless listed.  Rows and queries with a null vector are
    skipped; ``k < 1``, empty vectors and mismatched lengths raise
    ``SearchError``.  ``force_path`` (``queries``, ``stored`` or ``blocks``)
    overrides the size-based choice of what to broadcast.  ``decode`` turns stored
    values that are not lists of numbers into a matrix, inside the task that scores them.
    """
    if not isinstance(k, int) or k < 1:
        raise SearchError("k must be a positive integer")
    if metric not in HIGHER_FIRST:
        raise SearchError(f"unknown metric {metric!r}")
    # A few extra candidates per block absorb rounding differences at the rank-k boundary.
    keep = k + (margin if margin is not None else min(max(k, 4), 16))
    stored = stored.filter(F.col(vec_col).isNotNull())
    queries = queries.filter(F.col(query_vec).isNotNull())
    n_q, dim = check_vectors(queries, query_vec)
    spark = stored.sparkSession
    ship_package(spark)
    key_fields = [stored.schema[c] for c in key_cols]
    qfield = queries.schema[query_col]
    out_schema = StructType([StructField(query_col, qfield.dataType), *key_fields,
                             StructField(score_col, DoubleType())])
    if n_q == 0:
        return spark.createDataFrame([], out_schema).withColumn("rank", F.lit(1)).select(
            query_col, "rank", *key_cols, score_col)
    stored_cols = key_cols + [vec_col] + ([stored_cell] if stored_cell else [])
    query_cols = [query_col, query_vec] + ([query_cells] if query_cells else [])
    common = dict(keep=keep, key_cols=key_cols, vec_col=vec_col, query_col=query_col, query_vec=query_vec,
                  metric=metric, decimals=decimals, exclude_self=exclude_self, stored_cell=stored_cell,
                  query_cells=query_cells, dim=dim, out_schema=out_schema, score_col=score_col,
                  decode=decode or partial(arrow_matrix, dim=dim))
    stored, queries = stored.select(*stored_cols), queries.select(*query_cols)
    path = force_path or ("blocks" if force_blocks else None)
    if path is None:
        path = choose_search_path(stored, n_q, dim * 8 + 64, keep, max_broadcast_bytes)
    if path == "queries":
        cands = _broadcast_candidates(stored, queries, **common)
    elif path == "stored":
        cands = _stored_broadcast_candidates(stored, queries, n_q=n_q, **common)
    elif path == "blocks":
        cands = _block_candidates(stored, queries, **common)
    else:
        raise SearchError(f"unknown search path {path!r}")
    return _final_rank(cands, k, key_cols, metric, decimals, score_col, query_col)


def choose_search_path(stored: DataFrame, n_q: int, row_bytes: int, keep: int, max_bytes: int) -> str:
    """Pick the side to broadcast from checked row counts; ``blocks`` when neither fits."""
    queries_fit = n_q * row_bytes <= max_bytes
    if queries_fit and n_q <= SMALL_QUERY_ROWS:
        return "queries"
    # Many queries: count the stored side and broadcast it if it is bounded and worth it.
    n_s = stored.count()
    # Every task holds the broadcast rows and works on copies of them, which a deep search over the stored rows does without.
    room = max_bytes // 4 if queries_fit and keep >= DEEP_SEARCH else max_bytes
    if n_s * row_bytes <= room and n_s <= n_q * keep:
        return "stored"
    return "queries" if queries_fit else "blocks"


def _best_of(cands: pd.DataFrame, keep: int, query_col: str, key_cols: list[str], score_col: str, metric: str,
             decimals: int) -> pd.DataFrame:
    """The ``keep`` best candidates of each query, in the order of the final ranking."""
    order = cands[score_col].round(decimals)
    ranked = cands.assign(_order=-order if HIGHER_FIRST[metric] else order).sort_values(["_order", *key_cols])
    return ranked.groupby(query_col, sort=False, dropna=False).head(keep).drop(columns="_order")


def _joined_batches(batches, max_rows: int):
    """The same rows in batches of up to about ``max_rows``."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if n and n + batch.num_rows > max_rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, n = [], 0
        held.append(batch)
        n += batch.num_rows
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _query_slices(q_idx: np.ndarray, per_query: int):
    """Slices of queries whose candidates, up to ``per_query`` each, a task can hold."""
    step = max(1, MAX_HELD_CANDIDATES // (2 * per_query))
    return (q_idx[lo:lo + step] for lo in range(0, len(q_idx), step))


def _least_cosines(stored: DataFrame, q: np.ndarray, keep: int, vec_col: str, decode) -> np.ndarray:
    """For each query, a cosine that at least ``keep`` stored rows reach, or -inf where none above 0 is known.

    Of every few stored rows only the best is counted, which finds nearly the highest such level.
    """
    spark = stored.sparkSession
    shipped = spark.sparkContext.broadcast(_unit_rows(q))
    steps = max(16, min(COSINE_LEVELS, COUNT_CELLS // len(q)))

    def count(batches):
        queries = shipped.value
        counts = np.zeros((len(queries), steps + 1), dtype=np.int32)
        for batch in _joined_batches(batches, max(1, BLOCK_VALUES // queries.shape[1])):
            x = _unit_rows(decode(batch.column(vec_col)))
            group = 8 if len(x) >= 8 else 1
            x = x[:len(x) // group * group]
            step = max(1, min(QUERY_BLOCK, SCORE_CELLS // len(x)))
            for lo in range(0, len(queries), step):
                part = queries[lo:lo + step]
                tops = (part @ x.T).reshape(len(part), group, -1).max(axis=1)
                level = (np.clip(tops, 0, 1) * steps).astype(np.int64) + np.arange(len(part))[:, None] * (steps + 1)
                counts[lo:lo + step] += np.bincount(level.ravel(), minlength=len(part) * (steps + 1)).reshape(len(part), -1)
        for lo in range(0, len(counts), QUERIES_PER_TASK):
            part = counts[lo:lo + QUERIES_PER_TASK]
            above = np.cumsum(part[:, ::-1], axis=1)[:, ::-1] - part
            row, level = np.nonzero((part > 0) & (above < keep))
            yield pa.RecordBatch.from_arrays([pa.array((row + lo).astype(np.int32)), pa.array(level.astype(np.int32)),
                                              pa.array(part[row, level].astype(np.int64))], ["query", "level", "n"])

    levels = stored.select(vec_col).mapInArrow(count, "query int, level int, n bigint").groupBy("query", "level").agg(F.sum("n").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("level")))
    found = levels.withColumn("reached", reached).filter((F.col("reached") >= keep) & (F.col("level") > 0)).groupBy("query").agg(
        F.max("level").alias("level")).toPandas()
    least = np.full(len(q), -np.inf, dtype=np.float32)
    least[found["query"].to_numpy()] = found["level"].to_numpy() / steps
    return least


def _unit_rows(m: np.ndarray) -> np.ndarray:
    """Rows of length 1 in single precision; rows without a finite length above 0 become zeros."""
    norm = _norms(m)
    usable = (np.isfinite(norm) & (norm > 0))[:, None]
    return np.where(usable, m / np.where(usable, norm[:, None], 1.0), 0.0).astype(np.float32)


def _broadcast_candidates(stored, queries, *, keep, key_cols, vec_col, query_col, query_vec, metric,
                          decimals, exclude_self, stored_cell, query_cells, dim, out_schema, score_col, decode=None):
    spark = stored.sparkSession
    decode = decode or partial(arrow_matrix, dim=dim)
    qpdf = queries.toPandas()
    q_ids = qpdf[query_col].to_numpy()
    q = _matrix(list(qpdf[query_vec]), dim)
    probe_map = None
    if stored_cell:
        probe_map = {}
        for i, cells in enumerate(qpdf[query_cells]):
            for c in (cells if cells is not None else []):
                probe_map.setdefault(int(c), []).append(i)
        probe_map = {c: np.asarray(v, dtype=np.int64) for c, v in probe_map.items()}
        # Only probed cells are read; a table partitioned by cell skips the other folders.
        stored = stored.filter(F.col(stored_cell).isin(sorted(probe_map)))
    deep = keep >= DEEP_SEARCH and 2 * keep * len(q) > MAX_HELD_CANDIDATES and metric in ("cosine", "cosine_score")
    least = _least_cosines(stored, q, keep + exclude_self, vec_col, decode) if deep and not stored_cell else None
    shipped = spark.sparkContext.broadcast((q_ids, q, probe_map, least))

    def run(batches):
        b_ids, b_q, b_map, b_least = shipped.value
        # The task's best candidates so far, cut back to ``keep`` a query whenever they fill the room.
        held, n_held, room = [], 0, min(4 * keep * len(b_q), MAX_HELD_CANDIDATES)
        holds = 2 * keep * len(b_q) <= MAX_HELD_CANDIDATES
        for batch in _joined_batches(batches, max(1, BLOCK_VALUES // dim)):
            keys = batch.select(key_cols).to_pandas()
            x = decode(batch.column(vec_col))
            if b_map is None:
                groups = [(np.arange(len(b_q)), np.arange(batch.num_rows))]
            else:
                cells = batch.column(stored_cell).to_numpy(zero_copy_only=False)
                groups = [(b_map[c], np.flatnonzero(cells == c)) for c in np.unique(cells) if c in b_map]
            for q_idx, x_idx in groups:
                group_keys, group_x = keys.iloc[x_idx].reset_index(drop=True), x[x_idx]
                rank, norms = _key_rank(group_keys), _norms(group_x)
                for part in _query_slices(q_idx, min(keep, len(x_idx))):
                    qi, xi, sc = block_candidates(b_ids[part], b_q[part], group_keys, group_x, keep=keep,
                                                  metric=metric, decimals=decimals, exclude_self=exclude_self,
                                                  rank=rank, x_norm=norms, least=None if b_least is None else b_least[part])
                    if len(qi) == 0:
                        continue
                    data = {query_col: b_ids[part][qi]}
                    for c in key_cols:
                        data[c] = group_keys[c].to_numpy()[xi]
                    data[score_col] = sc
                    found = pd.DataFrame(data)
                    if not holds:
                        yield pa.RecordBatch.from_pandas(found, schema=_arrow_schema(out_schema), preserve_index=False)
                        continue
                    held.append(found)
                    n_held += len(sc)
                    if n_held > room:
                        held = [_best_of(pd.concat(held), keep, query_col, key_cols, score_col, metric, decimals)]
                        n_held = len(held[0])
        if held:
            best = _best_of(pd.concat(held), keep, query_col, key_cols, score_col, metric, decimals)
            yield pa.RecordBatch.from_pandas(best, schema=_arrow_schema(out_schema), preserve_index=False)

    return stored.mapInArrow(run, out_schema)


def _stored_broadcast_candidates(stored, queries, *, keep, key_cols, vec_col, query_col, query_vec, metric,
                                 decimals, exclude_self, stored_cell, query_cells, dim, out_schema, score_col,
                                 decode, n_q):
    """Broadcast the (size-checked) stored rows and scan the queries.

    The key order and norms of the stored rows are computed once on the
    driver; every query meets all stored rows (or those of its probed cells)
    in one task, so it yields at most ``keep`` candidates per cell group.
    """
    spark = stored.sparkSession
    spdf = stored.toPandas()
    keys = spdf[key_cols].reset_index(drop=True)
    x = decode(pa.array(spdf[vec_col]))
    cells = spdf[stored_cell].to_numpy() if stored_cell else None
    if cells is None:
        groups = {None: np.arange(len(x))}
    else:
        groups = {int(c): np.flatnonzero(cells == c) for c in np.unique(cells[~pd.isna(cells)])}
    prepared = {}
    for c, idx in groups.items():
        sub = keys.iloc[idx].reset_index(drop=True)
        prepared[c] = (sub, x[idx], _key_rank(sub), _norms(x[idx]))
    shipped = spark.sparkContext.broadcast(prepared)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n_q / QUERIES_PER_TASK))
    arrow_schema = _arrow_schema(out_schema)

    def run(batches):
        parts = shipped.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            q_ids = batch.column(query_col).to_numpy(zero_copy_only=False)
            q = arrow_matrix(batch.column(query_vec), dim)
            if query_cells is None:
                plan = [(None, np.arange(len(q)))]
            else:
                probe_lists = batch.column(query_cells).to_pylist()
                members = {}
                for i, probe in enumerate(probe_lists):
                    for c in (probe or []):
                        members.setdefault(int(c), []).append(i)
                plan = [(c, np.asarray(v, dtype=np.int64)) for c, v in sorted(members.items()) if c in parts]
            for c, members_idx in plan:
                sub_keys, sub_x, rank, norms = parts[c]
                for q_idx in _query_slices(members_idx, min(keep, len(sub_x))):
                    qi, xi, sc = block_candidates(q_ids[q_idx], q[q_idx], sub_keys, sub_x, keep=keep, metric=metric,
                                                  decimals=decimals, exclude_self=exclude_self, rank=rank,
                                                  x_norm=norms)
                    if len(qi) == 0:
                        continue
                    data = {query_col: q_ids[q_idx][qi]}
                    for col in key_cols:
                        data[col] = sub_keys[col].to_numpy()[xi]
                    data[score_col] = sc
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(data), schema=arrow_schema, preserve_index=False)

    return queries.repartition(tasks).mapInArrow(run, out_schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _block_candidates(stored, queries, *, keep, key_cols, vec_col, query_col, query_vec, metric, decimals,
                      exclude_self, stored_cell, query_cells, dim, out_schema, score_col, decode,
                      rows_per_block: int = 50_000, queries_per_block: int | None = None):
    """Cogroup (stored block, query block) pairs of each cell; each pair is scored in one task.

    The numbers of blocks follow from the rows and queries of the cell, so small
    cells are not copied; cells that no query probes drop out.  The deeper the search, the
    fewer queries share a block, since a task returns all candidates of a pair at once.
    """
    queries_per_block = queries_per_block or max(1000, min(50_000, 2 * MAX_HELD_CANDIDATES // keep))
    s_cell = stored.withColumn("__cell", F.col(stored_cell) if stored_cell else F.lit(0))
    q_cell = queries.withColumn("__cell", F.explode(query_cells) if query_cells else F.lit(0))
    # One row per cell.
    shape = F.broadcast(
        s_cell.groupBy("__cell").agg(F.ceil(F.count("*") / rows_per_block).alias("__p")).join(
            q_cell.groupBy("__cell").agg(F.ceil(F.count("*") / queries_per_block).alias("__r")), "__cell"))
    s_blk = s_cell.join(shape, "__cell").withColumn("__sb", F.pmod(F.xxhash64(*key_cols), "__p")).withColumn(
        "__qb", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__r") - 1)))
    q_blk = q_cell.join(shape, "__cell").withColumn("__qb", F.pmod(F.xxhash64(query_col), "__r")).withColumn(
        "__sb", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__p") - 1)))
    # A table may be searched for its own rows; the new name tells the two vector columns apart.
    q_blk = q_blk.select("__cell", "__sb", "__qb", F.col(query_col).alias("__query"), F.col(query_vec).alias("__vector"))
    s_blk = s_blk.select("__cell", "__sb", "__qb", *key_cols, vec_col)

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in out_schema.fields})
        x = decode(pa.array(left[vec_col]))
        q = _matrix(list(right["__vector"]), dim)
        q_ids = right["__query"].to_numpy()
        keys = left[key_cols].reset_index(drop=True)
        qi, xi, sc = block_candidates(q_ids, q, keys, x, keep=keep, metric=metric, decimals=decimals,
                                      exclude_self=exclude_self)
        data = {query_col: q_ids[qi]}
        for c in key_cols:
            data[c] = keys[c].to_numpy()[xi]
        data[score_col] = sc
        return pd.DataFrame(data)

    grouped_s = s_blk.groupBy("__cell", "__sb", "__qb")
    grouped_q = q_blk.groupBy("__cell", "__sb", "__qb")
    return grouped_s.cogroup(grouped_q).applyInPandas(run, out_schema)


# ------------------------------------------------------------------ similarity joins


def similarity_pairs(vectors: DataFrame, threshold: float, *, id_col: str, vec_col: str = "vec",
                     max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                     rows_per_block: int = 20_000, force_blocks: bool = False) -> DataFrame:
    """Unordered pairs ``left_id < right_id`` whose cosine (double) is at least ``threshold``.

    Small inputs are broadcast against a scan of themselves; larger ones are
    split into blocks and only block pairs ``i <= j`` are scored.  Only
    qualifying pairs are ever emitted.
    """
    vectors = vectors.filter(F.col(vec_col).isNotNull())
    n, dim = check_vectors(vectors, vec_col)
    spark = vectors.sparkSession
    ship_package(spark)
    id_type = vectors.schema[id_col].dataType
    schema = StructType([StructField("left_id", id_type), StructField("right_id", id_type),
                         StructField("cosine", DoubleType())])
    if n == 0:
        return spark.createDataFrame([], schema)
    base = vectors.select(id_col, vec_col)

    def pairs_of(ids_a, a, ids_b, b, ordered=True):
        # ordered: every pair is seen from both sides, keep the one with the smaller id on the left;
        # otherwise (two different blocks) each pair is seen once and is put in id order.
        s = score_matrix(a, b, "cosine")
        rel = (ids_a[:, None] < ids_b[None, :]) if ordered else (ids_a[:, None] != ids_b[None, :])
        ia, ib = np.nonzero((s >= threshold - 1e-9) & rel)
        if len(ia) == 0:
            return None
        exact = exact_pair_scores(a[ia], b[ib], "cosine")
        ok = exact >= threshold
        la, lb = ids_a[ia][ok], ids_b[ib][ok]
        swap = lb < la
        return pd.DataFrame({"left_id": np.where(swap, lb, la), "right_id": np.where(swap, la, lb),
                             "cosine": exact[ok]})

    if n * (dim * 8 + 64) <= max_broadcast_bytes and not force_blocks:
        pdf = base.toPandas()
        shipped = spark.sparkContext.broadcast((pdf[id_col].to_numpy(), _matrix(list(pdf[vec_col]), dim)))

        def run(batches):
            all_ids, all_vecs = shipped.value
            for batch in batches:
                ids = batch.column(id_col).to_numpy(zero_copy_only=False)
                x = arrow_matrix(batch.column(vec_col), dim)
                for lo in range(0, len(all_ids), QUERY_BLOCK * 8):
                    out = pairs_of(ids, x, all_ids[lo:lo + QUERY_BLOCK * 8], all_vecs[lo:lo + QUERY_BLOCK * 8])
                    if out is not None:
                        yield pa.RecordBatch.from_pandas(out, schema=_arrow_schema(schema), preserve_index=False)

        return base.mapInArrow(run, schema)

    p = max(1, math.ceil(n / rows_per_block))
    blk = base.withColumn("__b", F.pmod(F.xxhash64(id_col), F.lit(p)))
    # Left copies pair block i with every j >= i; right copies pair block j with every i <= j.
    left = blk.withColumn("__j", F.explode(F.sequence(F.col("__b"), F.lit(p - 1)))).select(
        F.col("__b").alias("__i"), "__j", id_col, vec_col)
    right = blk.withColumn("__i", F.explode(F.sequence(F.lit(0), F.col("__b")))).select(
        "__i", F.col("__b").alias("__j"), id_col, vec_col)

    def run_pair(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        same_block = int(a["__i"].iloc[0]) == int(a["__j"].iloc[0])
        ids_a, vecs_a = a[id_col].to_numpy(), _matrix(list(a[vec_col]), dim)
        ids_b, vecs_b = b[id_col].to_numpy(), _matrix(list(b[vec_col]), dim)
        # Scored in slices, so that a task never holds the scores of two whole blocks.
        step = max(1, SCORE_CELLS // len(ids_a))
        found = [pairs_of(ids_a, vecs_a, ids_b[lo:lo + step], vecs_b[lo:lo + step], ordered=same_block)
                 for lo in range(0, len(ids_b), step)]
        found = [f for f in found if f is not None]
        return pd.concat(found) if found else pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})

    return left.groupBy("__i", "__j").cogroup(right.groupBy("__i", "__j")).applyInPandas(run_pair, schema)


def label_pairs(vectors: DataFrame, *, id_col: str, label_col: str = "label", vec_col: str = "vec",
                rows_per_block: int = 1024) -> DataFrame:
    """``left_id, right_id, label, cosine`` of every unordered pair of vectors with the same non-null label.

    The vectors of a label are cut into blocks, and each pair of blocks is one product of
    matrices in one group, so no task depends on the size of a label.  The cosine is null where
    a vector is null, has a null in it, or differs in length from the other.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vec_col).alias("v")).filter(F.col("label").isNotNull())
    blocks = rows.groupBy("label").agg(F.ceil(F.count("*") / rows_per_block).alias("p"))
    rows = rows.join(F.broadcast(blocks), "label").withColumn("b", F.pmod(F.xxhash64("id"), "p"))
    # Block i meets every block j >= i of its label once.
    left = rows.select("label", F.col("b").alias("i"), F.explode(F.sequence("b", F.col("p") - 1)).alias("j"), "id", "v")
    right = rows.select(F.col("label").alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), "b")).alias("i"), F.col("b").alias("k"),
                        F.col("id").alias("other_id"), F.col("v").alias("other_v"))
    schema = StructType([StructField("left_id", vectors.schema[id_col].dataType), StructField("right_id", vectors.schema[id_col].dataType),
                         StructField("label", vectors.schema[label_col].dataType), StructField("cosine", DoubleType())])

    def run(key: tuple, a: pa.Table, b: pa.Table) -> pa.Table:
        ids_a, ids_b = a.column("id").to_numpy(), b.column("other_id").to_numpy()
        ia, ib = np.nonzero(ids_a[:, None] < ids_b[None, :] if key[1] == key[2] else ids_a[:, None] != ids_b[None, :])
        cosine, known = _all_cosines(a.column("v").combine_chunks(), b.column("other_v").combine_chunks())
        one, other = ids_a[ia], ids_b[ib]
        swap = other < one
        return pa.table([np.where(swap, other, one), np.where(swap, one, other), pa.repeat(key[0], len(ia)),
                         pa.array(cosine[ia, ib], mask=~known[ia, ib])], schema=_arrow_schema(schema))

    return left.groupBy("label", "i", "j").cogroup(right.groupBy("own", "i", "k")).applyInArrow(run, schema)


def _all_cosines(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of all vectors of ``a`` with all of ``b``, 0 if a norm is zero, and which of them are defined."""
    sides = []
    for lists in (a, b):
        sizes = np.array([-1 if v is None or None in v else len(v) for v in lists.to_pylist()]) \
            if lists.null_count or lists.flatten().null_count else np.diff(lists.offsets.to_numpy())
        sides.append({n: (np.flatnonzero(sizes == n), np.array(lists.filter(pa.array(sizes == n)).flatten(), dtype=np.float64).reshape(-1, n))
                      for n in np.unique(sizes[sizes > 0])} | {0: (np.flatnonzero(sizes == 0), np.zeros((np.sum(sizes == 0), 0)))})
    cosine, known = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)), dtype=bool)
    for n, (rows, x) in sides[0].items():
        for m, (cols, y) in sides[1].items():
            norms = _norms(x)[:, None] * _norms(y)[None, :]
            if n == m:
                cosine[np.ix_(rows, cols)] = np.divide(x @ y.T, norms, out=np.zeros_like(norms), where=norms != 0)
            known[np.ix_(rows, cols)] = (norms == 0) | (n == m)
    return cosine, known
