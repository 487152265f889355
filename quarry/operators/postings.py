"""Term postings and keyword retrieval over them: conjunctive lookup, phrases and BM25."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, StringType, StructField, StructType

from quarry.functions.text import terms
from quarry.session import scratch_dir, ship_package

#: Chunks whose postings a task makes at a time.
CHUNKS_AT_ONCE = 1000


def build_postings(term_rows: DataFrame) -> DataFrame:
    """``term, doc_id, chunk_id, tf, positions`` from ``(doc_id, chunk_id, pos, term)`` rows.

    A group is one term in one chunk, so its position list is bounded by the
    chunk length however frequent the term is overall.
    """
    return term_rows.groupBy("term", "doc_id", "chunk_id").agg(
        F.count("*").cast("int").alias("tf"), F.sort_array(F.collect_list("pos")).alias("positions"))


def term_frequencies(term_rows: DataFrame) -> DataFrame:
    """``term, doc_id, chunk_id, len, tf`` from ``(doc_id, chunk_id, len, term)`` rows, without positions."""
    return term_rows.groupBy("term", "doc_id", "chunk_id", "len").agg(F.count("*").cast("int").alias("tf"))


def _group_terms(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Postings of rows whose last column, ``texts``, lists the term lists of one chunk."""
    texts = batch.column(batch.num_columns - 1)
    lists = texts.flatten()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.repeat(np.arange(len(texts)), pc.list_value_length(texts).to_numpy(zero_copy_only=False)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = lists.flatten().dictionary_encode()
    code = found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    order = np.lexsort((place, code, row))
    row, code = row[order], code[order]
    first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(code, prepend=-1))
    ends = np.append(first, len(row))
    keys = batch.take(pa.array(row[first]))
    return pa.RecordBatch.from_arrays(
        [*keys.columns[:-1], found.dictionary.take(pa.array(code[first])), pa.array(np.diff(ends).astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(place[order].astype(np.int32)))], schema.names)


def chunk_postings(chunk_terms: DataFrame, keys: tuple[str, ...] = ("doc_id", "chunk_id")) -> DataFrame:
    """``*keys, term, tf, positions`` from rows with ``keys`` and the ``terms`` of a chunk in order.

    A chunk's terms travel together as one row and are grouped where they arrive, so
    no occurrence of a term is shuffled or sorted by itself.  Rows with the same keys are merged.
    """
    rows = chunk_terms.filter(F.size("terms") > 0)
    return _postings_in_place(rows.groupBy(*keys).agg(F.collect_list("terms").alias("texts")), keys)


def stored_chunk_postings(chunk_terms: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``chunk_postings`` of rows that are cheap to read twice: only rows that share their keys are shuffled."""
    path = scratch_dir(chunk_terms.sparkSession, "repeated-chunks")
    ids = [c for c in keys if c != "len"]
    chunk_terms.groupBy(*ids).agg(F.count("*").alias("copies")).filter("copies > 1").write.parquet(path)
    repeated = chunk_terms.sparkSession.read.parquet(path)
    single = chunk_terms.filter(F.size("terms") > 0)
    if repeated.isEmpty():
        return _postings_in_place(single.select(*keys, F.array("terms").alias("texts")), keys)
    own = repeated.select(*[F.col(c).alias(f"r_{c}") for c in ids])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in ids])
    return _postings_in_place(single.join(own, same, "left_anti").select(*keys, F.array("terms").alias("texts")), keys).unionByName(
        chunk_postings(single.join(own, same, "left_semi"), keys))


def _postings_in_place(chunk_terms: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``*keys, term, tf, positions`` from rows whose ``texts`` lists the term lists of one chunk."""
    ship_package(chunk_terms.sparkSession)
    schema = StructType([*[chunk_terms.schema[c] for c in keys], StructField("term", StringType()),
                         StructField("tf", IntegerType()), StructField("positions", ArrayType(IntegerType()))])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for batch in batches:
            for lo in range(0, batch.num_rows, CHUNKS_AT_ONCE):
                yield _group_terms(batch.slice(lo, CHUNKS_AT_ONCE), to_arrow_schema(schema))

    return chunk_terms.mapInArrow(group, schema)


#: Postings of one term that share a block, at most.
BLOCK_POSTINGS = 4096
#: Postings that a task puts into blocks at a time.
POSTINGS_AT_ONCE = 500_000
POSTING = ["doc_id", "chunk_id", "len", "tf", "positions"]
K1, B = 1.2, 0.75
BLOCKS = ("term string, part bigint, n int, max_ratio double, typical double, "
          "postings array<struct<doc_id: {ids}, chunk_id: int, len: int, tf: int, positions: array<int>>>")


def posting_blocks(chunk_terms: DataFrame) -> DataFrame:
    """Postings of ``(doc_id, chunk_id, terms)`` rows in blocks (columns: BLOCKS).

    A block holds postings of one term from chunks that a task read together, so no posting is
    shuffled, sorted or written before it reaches its block.  ``part`` numbers the blocks.

    A block carries the highest ratio of term frequency to chunk length in it, taken at the
    average length of these rows (``typical``).  That bounds the BM25 weight of its postings whatever the average
    is later.  Postings of a frequent term are dealt into blocks by this ratio, so that few
    blocks hold all good ones.
    """
    typical = float(chunk_terms.agg(F.avg(F.size("terms"))).first()[0] or 1.0)
    flat = stored_chunk_postings(chunk_terms.withColumn("len", F.size("terms")), ("doc_id", "chunk_id", "len"))
    ratio = F.col("tf") / (1 - B + B * F.col("len") / F.lit(typical))
    ids, size = flat.schema["doc_id"].dataType.simpleString(), BLOCK_POSTINGS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= POSTINGS_AT_ONCE:
                yield from map(_as_blocks, _packed(_in_parts(held, size)))
                held, n = [], 0
        if n:
            yield from map(_as_blocks, _packed(_in_parts(held, size)))

    found = flat.select("term", ratio.alias("ratio"), *POSTING).mapInArrow(
        pack, "term string, n int, max_ratio double, " + BLOCKS.format(ids=ids).partition("typical double, ")[2])
    return found.select("term", F.monotonically_increasing_id().alias("part"), "n", "max_ratio", F.lit(typical).alias("typical"), "postings")


def _in_parts(batches: list[pa.RecordBatch], size: int) -> list[pa.RecordBatch]:
    """Add ``part``, which deals the postings of each term into blocks of ``size``, the highest ratios first."""
    rows = pa.Table.from_batches(batches).combine_chunks()
    term = rows.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((-rows.column("ratio").to_numpy(), term))
    part = np.empty(len(order), dtype=np.int32)
    part[order] = (np.arange(len(order)) - np.searchsorted(term[order], term[order])) // size
    return rows.append_column("part", pa.array(part)).to_batches()


def _as_blocks(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of ``_packed`` with their lists made into one list of postings."""
    n = pc.list_value_length(packed.column("tf"))
    own = {c: packed.column(c).flatten() for c in POSTING}
    own["positions"] = pa.ListArray.from_arrays(_ends(own["tf"]), own["positions"])
    postings = pa.ListArray.from_arrays(_ends(n), pa.StructArray.from_arrays([own[c] for c in POSTING], POSTING))
    return pa.RecordBatch.from_arrays([packed.column("term"), n, packed.column("max_ratio"), postings], ["term", "n", "max_ratio", "postings"])


def _ends(sizes: pa.Array) -> pa.Array:
    """Where lists of these sizes begin and end when they stand one after another."""
    return pa.array(np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False))]).astype(np.int32))


def _packed(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with one row, and lists of their values, for each ``term, part``."""
    rows = pa.Table.from_batches(batches).sort_by([("term", "ascending"), ("part", "ascending")]).combine_chunks().to_batches()[0]
    term, part = rows.column("term").dictionary_encode().indices.to_numpy(), rows.column("part").to_numpy()
    first = np.flatnonzero(np.diff(term, prepend=-1).astype(bool) | np.diff(part, prepend=part[0]).astype(bool))
    ends = pa.array(np.append(first, len(term)).astype(np.int32))
    place = np.concatenate([[0], np.cumsum(rows.column("tf").to_numpy())])
    keys = rows.select(["term", "part"]).take(pa.array(first))
    best = np.maximum.reduceat(rows.column("ratio").to_numpy(), first)
    lists = [pa.ListArray.from_arrays(ends, rows.column(c)) for c in POSTING[:-1]]
    positions = pa.ListArray.from_arrays(pa.array(place[ends.to_numpy()].astype(np.int32)), rows.column("positions").flatten())
    packed = pa.RecordBatch.from_arrays([*keys.columns, pa.array(best), *lists, positions], ["term", "part", "max_ratio", *POSTING])
    return (packed.slice(lo, 10_000) for lo in range(0, packed.num_rows, 10_000))


def block_postings(blocks: DataFrame) -> DataFrame:
    """The postings of blocks as rows; other columns than those of a block are kept."""
    others = [c for c in blocks.columns if c not in ("part", "n", "max_ratio", "typical", "postings")]
    return blocks.select(*others, F.explode("postings").alias("p")).select(*others, "p.*")


def query_terms(queries: DataFrame, distinct: bool = True) -> DataFrame:
    """``query_id, qpos, term`` for a ``(query_id, text)`` table; ``distinct`` keeps each term once."""
    rows = queries.select("query_id", F.posexplode_outer(terms(F.col("text"))).alias("qpos", "term")) \
        .filter(F.col("term").isNotNull())
    if distinct:
        rows = rows.groupBy("query_id", "term").agg(F.min("qpos").alias("qpos"))
    return rows


def _only_terms(postings: DataFrame, terms_used: DataFrame) -> DataFrame:
    """Postings of the given terms; others are dropped before the shuffle that builds postings from text."""
    return postings.join(terms_used.select("term"), "term", "left_semi")


def term_lookup(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Chunks holding every distinct term of each query: ``query_id, doc_id, chunk_id, matched_tf``.

    Only chunks with the query's rarest term can match, so the other terms are
    looked up in these alone: per (query, chunk) the matched terms are counted and
    compared with the query's term count.  A query without terms matches nothing.
    """
    qt = query_terms(queries)
    need = qt.groupBy("query_id").agg(F.count("*").alias("n_terms"))
    path = scratch_dir(postings.sparkSession, "query-term-postings")
    _only_terms(postings, qt).select("term", "doc_id", "chunk_id", "tf").write.parquet(path)
    held = postings.sparkSession.read.parquet(path)
    counts = held.groupBy("term").agg(F.count("*").alias("n"))
    rarest = qt.join(counts, "term", "left").groupBy("query_id").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)), "term"))["term"].alias("term"))
    possible = held.join(rarest, "term").select("query_id", "doc_id", "chunk_id").distinct()
    hits = held.join(possible, ["doc_id", "chunk_id"]).join(qt.select("query_id", "term"), ["query_id", "term"])
    per_chunk = hits.groupBy("query_id", "doc_id", "chunk_id").agg(
        F.count("*").alias("n_matched"), F.sum("tf").cast("bigint").alias("matched_tf"))
    return per_chunk.join(need, "query_id").filter(F.col("n_matched") == F.col("n_terms")).select(
        "query_id", "doc_id", "chunk_id", "matched_tf")


def phrase_search(postings: DataFrame, queries: DataFrame, n_terms: int = 3) -> DataFrame:
    """Places where the first ``n_terms`` terms of each query occur consecutively.

    Each query term at offset ``i`` turns its postings' positions into
    candidate starts ``pos - i``; a start is a match when all offsets agree
    on it.  Rows: ``query_id, doc_id, chunk_id, start_pos``.
    """
    qt = query_terms(queries, distinct=False).filter(F.col("qpos") < n_terms)
    need = qt.groupBy("query_id").agg(F.count("*").alias("n_need"))
    cand = qt.join(_only_terms(postings, qt).select("term", "doc_id", "chunk_id", "positions"), "term").select(
        "query_id", "qpos", "doc_id", "chunk_id", F.explode("positions").alias("pos"))
    starts = cand.select("query_id", "doc_id", "chunk_id", "qpos", (F.col("pos") - F.col("qpos")).alias("start_pos"))
    agreed = starts.groupBy("query_id", "doc_id", "chunk_id", "start_pos").agg(
        F.countDistinct("qpos").alias("n_ok"))
    return agreed.join(need, "query_id").filter((F.col("n_ok") == F.col("n_need")) & (F.col("start_pos") >= 0)) \
        .select("query_id", "doc_id", "chunk_id", F.col("start_pos").cast("int"))


def bm25(postings: DataFrame, chunk_lengths: DataFrame, queries: DataFrame, k: int = 10,
         k1: float = K1, b: float = B) -> DataFrame:
    """BM25 top-``k`` chunks per query: ``query_id, rank, doc_id, chunk_id, score``.

    ``postings`` carry the length of their chunk in terms; ``chunk_lengths`` holds the
    ``len`` of every chunk, zero included.  Corpus statistics (N, average length, document
    frequency per term) are aggregates; only the query terms' postings are
    scored, and chunks without any query term are never produced.
    """
    stats = chunk_lengths.agg(F.count("*").alias("N"), F.avg("len").alias("avglen")).collect()[0]
    n_chunks, avglen = int(stats["N"]), float(stats["avglen"] or 0.0)
    qt = query_terms(queries).select("query_id", "term")
    matched = _only_terms(postings.select("term", "doc_id", "chunk_id", "len", "tf"), qt)
    df_t = matched.groupBy("term").agg(F.count("*").alias("n_t"))
    scored = qt.join(df_t, "term").join(matched, "term")
    contrib = bm25_weight(n_chunks, avglen, k1, b)
    per_chunk = scored.groupBy("query_id", "doc_id", "chunk_id").agg(F.sum(contrib).alias("score"))
    return best_chunks(per_chunk, k)


#: Terms times queries up to which whole chunks are scored where they are read, 32 MB of doubles.
MOST_WEIGHTS = 4 << 20
#: Numbers in the largest matrix that a task makes of its chunks.
CHUNK_VALUES = 1 << 20


def bm25_of_chunks(chunk_terms: DataFrame, queries: DataFrame, k: int = 10, k1: float = K1, b: float = B) -> DataFrame:
    """``bm25`` straight from ``(doc_id, chunk_id, terms)`` rows, without a row for each query and chunk that share a term.

    Only the asked terms of a chunk are kept, as numbers, in a scratch table.  A task scores its
    chunks for all queries at once and passes on the best ``k`` of each.  With too many
    queries for that, postings are joined to them instead.
    """
    spark = chunk_terms.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "bm25-chunk-terms")
    asked = query_terms(queries).select("query_id", "term").persist()
    sizes = asked.agg(F.count_distinct("term"), F.count_distinct(F.struct("query_id"))).first()
    if sizes[0] * sizes[1] > MOST_WEIGHTS:
        chunk_terms.withColumn("len", F.size("terms")).write.parquet(path)
        rows = spark.read.parquet(path)
        tf = term_frequencies(rows.select("doc_id", "chunk_id", "len", F.explode("terms").alias("term")))
        return bm25(tf, rows.select("len"), queries, k, k1, b)
    pairs = asked.collect()
    asked.unpersist()
    _asked_terms(chunk_terms, asked_words(pairs)).write.parquet(path)
    chunks = spark.read.parquet(path)
    stats = chunks.agg(F.sum("copies").alias("N"), (F.sum(F.col("copies") * F.col("len")) / F.sum("copies")).alias("avglen")).first()
    return bm25_of_codes(chunks, pairs, queries.schema["query_id"].dataType, int(stats["N"] or 0), float(stats["avglen"] or 1.0), k, k1, b)


def asked_words(pairs: list[Row]) -> list[str]:
    """The terms of ``(query_id, term)`` rows; a term's place in this list is its code."""
    return sorted({r["term"] for r in pairs})


def bm25_of_codes(chunks: DataFrame, pairs: list[Row], id_type: DataType, n_chunks: int, avglen: float, k: int = 10,
                  k1: float = K1, b: float = B) -> DataFrame:
    """``bm25`` from stored ``(doc_id, chunk_id, len, codes)`` rows for ``(query_id, term)`` pairs.

    ``codes`` has the code of an asked term once for each time that the term stands in the chunk.
    """
    spark = chunks.sparkSession
    words, ids = asked_words(pairs), list(dict.fromkeys(r["query_id"] for r in pairs))
    found = chunks.select(F.explode(F.array_distinct("codes")).alias("code")).groupBy("code").agg(F.count("*").alias("n_t"))
    idf = {r["code"]: r["idf"] for r in found.select("code", inverse_frequency(n_chunks).alias("idf")).collect()}
    place, number = {w: i for i, w in enumerate(words)}, {q: i for i, q in enumerate(ids)}
    weights = np.zeros((len(words), len(ids)))
    for r in pairs:
        weights[place[r["term"]], number[r["query_id"]]] = idf.get(place[r["term"]], 0.0) * (k1 + 1)
    shipped = spark.sparkContext.broadcast(weights)
    schema = StructType([StructField("query_id", id_type), chunks.schema["doc_id"], chunks.schema["chunk_id"],
                         StructField("score", DoubleType())])
    # Some more than k, as sums that differ in their last bits may be rounded apart.
    keep, typical = k + 16, avglen or 1.0

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        weights = shipped.value
        best, least = None, np.zeros(weights.shape[1])
        step = max(1, CHUNK_VALUES // max(1, *weights.shape))
        for batch in batches:
            for lo in range(0, batch.num_rows, step):
                rows = batch.slice(lo, step)
                tf = _term_counts(rows.column("codes"), len(weights))
                own = k1 * (1 - b + b * rows.column("len").to_numpy() / typical)
                scores = (tf / (tf + own[:, None])) @ weights
                row, query = np.nonzero((scores > 0) & (scores >= least - 1e-8))
                if len(row):
                    new = pa.table({"query": query, "score": scores[row, query], **{c: rows.column(c).take(pa.array(row)) for c in ("doc_id", "chunk_id")}})
                    best = _best_rows(new if best is None else pa.concat_tables([best, new]), keep)
                    last = best.column("query").to_numpy()
                    full = np.bincount(last, minlength=len(least)) == keep
                    lowest = np.full(len(least), np.inf)
                    np.minimum.at(lowest, last, best.column("score").to_numpy())
                    least = np.where(full, lowest, 0.0)
        if best is not None:
            asked = pa.array(ids, to_arrow_schema(schema).field(0).type).take(best.column("query").combine_chunks())
            yield from pa.table([asked, *best.select(["doc_id", "chunk_id", "score"]).columns], schema=to_arrow_schema(schema)).combine_chunks().to_batches()

    return best_chunks(chunks.select("doc_id", "chunk_id", "len", "codes").mapInArrow(rank, schema), k)


def _asked_terms(chunk_terms: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id, chunk_id, len, copies, codes``: places in ``words`` of the terms of each chunk; rows with equal keys are merged."""
    schema = StructType([chunk_terms.schema["doc_id"], chunk_terms.schema["chunk_id"], StructField("len", IntegerType()),
                         StructField("codes", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            sizes = pc.fill_null(pc.list_value_length(lists), 0)
            flat = lists.flatten()
            codes = pc.index_in(flat, value_set=pa.array(words, flat.type))
            row = np.repeat(np.arange(len(lists)), sizes.to_numpy())[codes.is_valid().to_numpy(zero_copy_only=False)]
            ends = _ends(pa.array(np.bincount(row, minlength=len(lists))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("chunk_id"), sizes.cast(pa.int32()),
                                              pa.ListArray.from_arrays(ends, codes.drop_null())], schema.names)

    return chunk_terms.select("doc_id", "chunk_id", "terms").mapInArrow(encode, schema).groupBy("doc_id", "chunk_id", "len").agg(
        F.count("*").alias("copies"), F.flatten(F.collect_list("codes")).alias("codes"))


def block_codes(blocks: DataFrame, words: list[str]) -> DataFrame:
    """``segment, doc_id, chunk_id, len, codes`` from blocks with their ``segment``: places in ``words`` of the terms of each chunk.

    Blocks that were made together lie together, so most chunks get one row; others get a few.
    """
    posting = blocks.schema["postings"].dataType.elementType
    schema = StructType([blocks.schema["segment"], posting["doc_id"], posting["chunk_id"], posting["len"], StructField("codes", ArrayType(IntegerType()))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            lists = batch.column("postings")
            code = pc.index_in(batch.column("term"), value_set=pa.array(words, batch.column("term").type)).to_numpy()
            sizes, rows = pc.list_value_length(lists).to_numpy(), lists.flatten()
            held.append(pa.table({"segment": np.repeat(batch.column("segment").to_numpy(), sizes), **{c: rows.field(c) for c in POSTING[:4]},
                                  "code": np.repeat(code, sizes)}))
            n += len(rows)
            if n >= POSTINGS_AT_ONCE:
                yield from _codes_of_chunks(held, schema.names)
                held, n = [], 0
        if n:
            yield from _codes_of_chunks(held, schema.names)

    return blocks.select("segment", "term", F.transform("postings", lambda p: F.struct(*[p[c].alias(c) for c in POSTING[:4]])).alias("postings")) \
        .mapInArrow(gather, schema)


def _codes_of_chunks(held: list[pa.Table], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Postings with their ``code`` as one row for each chunk."""
    rows = pa.concat_tables(held)
    keys = names[:-1]
    rows = rows.sort_by([(c, "ascending") for c in keys]).combine_chunks()
    new = np.zeros(len(rows), dtype=bool)
    new[0] = True
    for c in keys:
        value = rows.column(c).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= value[1:] != value[:-1]
    first, tf = np.flatnonzero(new), rows.column("tf").to_numpy()
    ends = np.concatenate([[0], np.cumsum(tf)])[np.append(first, len(rows))]
    codes = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.repeat(rows.column("code").to_numpy(), tf).astype(np.int32)))
    return iter(rows.select(keys).take(pa.array(first)).append_column("codes", codes).combine_chunks().to_batches())


def _term_counts(codes: pa.Array, n_terms: int) -> np.ndarray:
    """How often each term stands in each chunk, one row for each list of codes."""
    row = np.repeat(np.arange(len(codes)), pc.list_value_length(codes).to_numpy())
    cells = np.bincount(row * n_terms + codes.flatten().to_numpy(), minlength=len(codes) * n_terms)
    return cells.reshape(len(codes), n_terms).astype(np.float64)


def _best_rows(hits: pa.Table, keep: int) -> pa.Table:
    """The first ``keep`` rows of each query, in the order of ``best_chunks``."""
    rounded = hits.append_column("order", pc.round(hits.column("score"), 9))
    order = pc.sort_indices(rounded, [("query", "ascending"), ("order", "descending"), ("doc_id", "ascending"), ("chunk_id", "ascending")],
                            null_placement="at_start")
    ranked = hits.take(order)
    query = ranked.column("query").to_numpy()
    first = np.searchsorted(query, query)
    return ranked.filter(pa.array(np.arange(len(query)) - first < keep))


def inverse_frequency(n_chunks: int) -> Column:
    """The weight of a term that ``n_t`` of all chunks hold."""
    return F.log(1 + (F.lit(n_chunks) - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5))


def bm25_weight(n_chunks: int, avglen: float, k1: float = K1, b: float = B) -> Column:
    """What a term with frequency ``tf`` adds to the score of a chunk of ``len`` terms."""
    return inverse_frequency(n_chunks) * F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("len") / F.lit(avglen)))


def block_bound(n_chunks: int, avglen: float) -> Column:
    """The most that a posting of a block can add to a score."""
    # With another average length, a ratio grows by no more than the average itself.
    ratio = F.col("max_ratio") * F.greatest(F.lit(1.0), F.lit(avglen) / F.col("typical"))
    return inverse_frequency(n_chunks) * (K1 + 1) * ratio / (ratio + K1)


def best_chunks(per_chunk: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, doc_id, chunk_id, score`` of each query's ``k`` best chunks."""
    # Equal scores summed in a different order differ in the last bits; rank on 9 decimals.
    w = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id", "chunk_id")
    return per_chunk.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "doc_id", "chunk_id", "score")
