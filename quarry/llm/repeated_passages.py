"""Removing passages that stand earlier in the corpus, with longest-previous-factor arrays.

A window is any WINDOW consecutive bytes of a text.  Windows that equal an earlier
one are covered bytes, and covered bytes go.  The corpus is too large for one suffix
array, so windows that might be equal are brought together first:

1. Every window is owned by its anchor: the 32 bytes in it with the smallest hash.
   Equal windows have equal anchors.  Neighbouring windows mostly share theirs, so a
   text falls into segments, about one for every 35 bytes.
2. Segments that are equal as a whole keep their first copy only.
3. Where one anchor has different segments, their windows are put in suffix order.
   The nearest smaller positions before and after each window give the longest match
   with anything earlier, its longest previous factor.
4. An anchor with very many different segments is dealt out window by window instead,
   and equal windows are found by grouping them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import table

#: Bytes that must repeat.
WINDOW = 100
ANCHOR = 32
#: Text bytes whose hashes are held at once.
PIECE = 1 << 20
#: Different segments of one anchor that are compared in one task; beyond it windows are dealt out one by one.
GROUP = 2_000
#: Windows that are put in suffix order at once, unless one anchor has more.
ORDERED = 1 << 17

#: Different segments of one anchor in one batch that mark the anchor as frequent, and most anchors treated as such.
FREQUENT, MOST_FREQUENT = 64, 100_000

KEY = ["doc", "copy"]
SEGMENTS = "anchor long, body long, doc long, copy int, at int, size int, variants int"
#: ``variants`` of a segment that equals an earlier one as a whole, and of one whose anchor is frequent.
COPIED, DEALT_OUT = 0, 1 << 30
_BYTES = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64, endpoint=False)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two hashes, element by element."""
    out = (a ^ (a >> np.uint64(29))) * _ODD + b
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the ANCHOR bytes from each position on."""
    out = _BYTES[data]
    width = 1
    while width < ANCHOR:
        out = _mix(out[:-width], out[width:])
        width *= 2
    return out


def _range_hashes(grams: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of whole byte ranges from the grams that cover them."""
    out = lengths.astype(np.uint64)
    for step in range(0, int(lengths.max(initial=0)), ANCHOR):
        out = _mix(out, grams[starts + np.minimum(step, lengths - ANCHOR)])
    return out


def segments_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """``text, start, size, anchor, body`` of each segment of texts laid end to end in ``data``.

    ``ends`` holds where each text ends; ``size`` counts windows.
    """
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none, none
    grams = gram_hashes(data)
    place = np.uint64((1 << 24) - 1)
    # The position breaks ties, so that the first of equal grams owns the window.
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width, held = 1, WINDOW - ANCHOR + 1
    while width * 2 <= held:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if held > width:
        least = np.minimum(least[:width - held], least[held - width:])
    owner = (least & place).astype(np.int64)
    inside = np.ones(len(owner) + 1, bool)
    inside[-1] = False
    starts = np.concatenate([[0], ends[:-1]])
    for end, size in zip(ends.tolist(), (ends - starts).tolist()):
        inside[max(end - min(size, WINDOW - 1), 0):end] = False
    changes = np.ones(len(owner) + 1, bool)
    changes[1:-1] = owner[1:] != owner[:-1]
    first = np.flatnonzero(inside[:-1] & (changes[:-1] | ~np.concatenate([[False], inside[:-2]])))
    last = np.flatnonzero(inside[:-1] & (changes[1:] | ~inside[1:]))
    size = last + 1 - first
    return (np.searchsorted(ends, first, "right"), first, size, grams[owner[first]].view(np.int64),
            _range_hashes(grams, first, size + WINDOW - 1).view(np.int64))


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``rows, offsets, data, ends``: texts, or overlapping parts of long ones, of about PIECE bytes together."""
    rows, offsets, parts, held = [], [], [], 0

    def full():
        return (np.array(rows), np.array(offsets), np.frombuffer(b"".join(parts), np.uint8),
                np.cumsum([len(p) for p in parts]))

    for row, text in enumerate(texts):
        data = text.as_buffer() if text.is_valid else b""
        for at in range(0, max(len(data) - WINDOW + 1, 0), PIECE):
            part = memoryview(data)[at:at + PIECE + WINDOW - 1]
            rows.append(row)
            offsets.append(at)
            parts.append(part)
            held += len(part)
            if held >= PIECE:
                yield full()
                rows, offsets, parts, held = [], [], [], 0
    if rows:
        yield full()


def settle(anchor: np.ndarray, body: np.ndarray, doc: np.ndarray, copy: np.ndarray, at: np.ndarray) -> np.ndarray:
    """COPIED for segments that equal an earlier one of the same arrays, else the number of different segments with their anchor."""
    order = np.lexsort((at, copy, doc, body, anchor))
    anchor, body, doc, copy, at = (x[order] for x in (anchor, body, doc, copy, at))
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(order)]
    new = new_anchor | np.concatenate([[True], body[1:] != body[:-1]])[:len(order)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    # Rows that repeat a document repeat its segments at the same place; none of them is later.
    later = (doc != doc[first]) | (copy != copy[first]) | (at != at[first])
    group = np.cumsum(new_anchor) - 1
    out = np.empty(len(order), np.int64)
    out[order] = np.where(later, COPIED, np.bincount(group, new)[group])
    return out


def _segments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """``anchor, body, doc, copy, at, size`` of all segments of a batch of ``doc, copy, text``."""
    docs, copies = (batch.column(i).to_numpy() for i in (0, 1))
    found = [[np.zeros(0, np.int64)] * 6]
    for rows, offsets, data, ends in _pieces(batch.column(2)):
        text, start, size, anchor, body = segments_of(data, ends)
        begins = np.concatenate([[0], ends[:-1]])
        row = rows[text]
        found.append([anchor, body, docs[row], copies[row], start - begins[text] + offsets[text], size])
    return tuple(map(np.concatenate, zip(*found)))


def _frequent_anchors(keyed: DataFrame) -> np.ndarray:
    """Anchors with so many different segments that one task should not get them all, in order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, *others, _ = _segments(batch)
            variants = settle(anchor, *others)
            chosen, first = np.unique(anchor[variants >= FREQUENT], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(variants[variants >= FREQUENT][first])], ["anchor", "n"])

    top = keyed.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "anchor")
    return np.array(sorted(r["anchor"] for r in top.limit(MOST_FREQUENT).collect()), np.int64)


def _cut(frequent: np.ndarray):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, body, doc, copy, at, size = _segments(batch)
            variants = settle(anchor, body, doc, copy, at)
            variants[(variants != COPIED) & np.isin(anchor, frequent)] = DEALT_OUT
            # Segments that need no comparison with others are spread evenly.
            done = (variants == COPIED) | (variants == DEALT_OUT)
            anchor[done] = _mix(body[done].view(np.uint64), (doc[done] + at[done]).view(np.uint64)).view(np.int64)
            variants[~done] = 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(body), pa.array(doc), *[pa.array(x.astype(np.int32)) for x in (copy, at, size, variants)]],
                ["anchor", "body", "doc", "copy", "at", "size", "variants"])
    return cut


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments that are copies or differ from others of their anchor; rows come ordered by anchor."""
    def result(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, body, doc, copy, at, _, known = (c.to_numpy() for c in table.columns)
        variants = np.where(known == 1, settle(anchor, body, doc, copy, at), known)
        chosen = table.filter(pa.array(variants != 1)).drop_columns(["body", "variants"])
        yield from chosen.append_column("variants", pa.array(variants[variants != 1].astype(np.int32))).to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchors = batch.column(0).to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if last:  # All segments of the anchors before the batch's last one are here.
            yield from result(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from result(pa.Table.from_batches(held))


def longest_previous(data: np.ndarray, starts: np.ndarray, limit: int = WINDOW) -> np.ndarray:
    """For each of the ascending ``starts``, the longest match of its suffix with one that starts earlier.

    Only suffixes at ``starts`` are compared, over ``limit`` bytes; longer matches count as ``limit``.
    """
    count = len(starts)
    views = np.lib.stride_tricks.sliding_window_view(data, limit)
    # A closing byte keeps trailing zero bytes, which this type would drop.
    held = np.ones((count, limit + 1), np.uint8)
    held[:, :limit] = views[starts]
    order = np.argsort(held.view(f"S{limit + 1}").ravel(), kind="stable")
    ordered = held[order]
    differs = ordered[1:] != ordered[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), limit)

    def nearest_smaller(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """The match with the nearest suffix before each in ``order`` that starts earlier in the text."""
        # Place 0 stands for "none"; its start is smaller than all others and nothing matches it.
        begins = np.concatenate([[-1], order])
        before = np.concatenate([[0], np.arange(count)])
        match = np.concatenate([[0, 0], shared])[:count + 1]
        while len(open_ := np.flatnonzero(begins[before] > begins)):
            over = before[open_]
            match[open_] = np.minimum(match[open_], match[over])
            before[open_] = before[over]
        return match[1:]

    out = np.zeros(count, np.int64)
    out[order] = np.maximum(nearest_smaller(order, shared), nearest_smaller(order[::-1], shared[::-1])[::-1])
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with an earlier equal one among the segments of their anchor, as runs of neighbours.

    Rows come ordered by anchor, then by place in the corpus.
    """
    held: list[dict] = []

    def result() -> pa.RecordBatch:
        size = np.array([r["size"] for r in held])
        data = np.frombuffer(b"".join(r["bytes"] for r in held), np.uint8)
        begins = np.cumsum(size + WINDOW - 1) - (size + WINDOW - 1)
        row = np.repeat(np.arange(len(held)), size)
        within = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        found = longest_previous(data, begins[row] + within) == WINDOW
        row, within = row[found], within[found]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (np.diff(row) != 0) | (np.diff(within) != 1)
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        at = np.array([r["at"] for r in held])
        return pa.RecordBatch.from_arrays(
            [pa.array([held[i]["doc"] for i in row[first]], pa.int64()), pa.array([held[i]["copy"] for i in row[first]], pa.int32()),
             pa.array((at[row[first]] + within[first]).astype(np.int32)), pa.array((within[last] + 1 - within[first]).astype(np.int32))],
            ["doc", "copy", "at", "size"])

    windows = 0
    for batch in batches:
        for r in batch.to_pylist():
            if windows >= ORDERED and r["anchor"] != held[-1]["anchor"]:
                yield result()
                held.clear()
                windows = 0
            held.append(r)
            windows += r["size"]
    if held:
        yield result()


def _packed(text: str) -> Column:
    """Compressed texts, which take half the room when they are shuffled."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(t.as_buffer(), 1) if t.is_valid else None for t in texts], pa.binary())

    return pack(text)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted segments of each text."""
    for batch in batches:
        for doc, copy, text, wanted in zip(*map(batch.column, range(4))):
            data, rows = memoryview(zlib.decompress(text.as_buffer())), wanted.as_py()
            cut = [data[r["at"]:r["at"] + r["size"] + WINDOW - 1] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc.as_py()] * len(rows), pa.int64()), pa.array([copy.as_py()] * len(rows), pa.int32()),
                 *[pa.array([r[c] for r in rows], kind) for c, kind in
                   (("anchor", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("variants", pa.int32()))],
                 pa.array(cut, pa.binary())],
                ["doc", "copy", "anchor", "at", "size", "variants", "bytes"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each single window."""
    for batch in batches:
        for r in batch.to_pylist():
            grams = gram_hashes(np.frombuffer(r["bytes"], np.uint8))
            starts = np.arange(r["size"])
            body = _range_hashes(grams, starts, np.full(r["size"], WINDOW))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_mix(body, grams[starts]).view(np.int64)), pa.array(body.view(np.int64)),
                 pa.array([r["doc"]] * r["size"], pa.int64()), pa.array([r["copy"]] * r["size"], pa.int32()),
                 pa.array((starts + r["at"]).astype(np.int32))],
                ["anchor", "body", "doc", "copy", "at"])


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repeated_windows(keyed: DataFrame) -> DataFrame:
    """``doc, copy, at, size``: runs of windows in ``keyed(doc, copy, text)`` that equal an earlier window."""
    cut = keyed.mapInArrow(_cut(_frequent_anchors(keyed)), SEGMENTS)
    met = _stored(cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _meet, "anchor long, doc long, copy int, at int, size int, variants int"), "met-segments")

    wanted = met.filter(F.col("variants") != COPIED).groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "at", "size", "variants")).alias("wanted"))
    differing = _stored(keyed.select(*KEY, _packed("text").alias("text")).join(wanted, KEY).select(*KEY, "text", "wanted").mapInArrow(
        _slices, "doc long, copy int, anchor long, at int, size int, variants int, bytes binary"), "differing-segments")

    compared = differing.filter(F.col("variants") <= GROUP).select("anchor", *KEY, "at", "size", "bytes").repartition(
        "anchor").sortWithinPartitions("anchor", *KEY, "at").mapInArrow(_compare, "doc long, copy int, at int, size int")
    single = differing.filter(F.col("variants") > GROUP).mapInArrow(_windows, "anchor long, body long, doc long, copy int, at int")
    place = F.struct(*KEY, "at")
    firsts = single.groupBy("anchor", "body").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    dealt = single.join(firsts, ["anchor", "body"]).filter(place != F.col("first")).select(*KEY, "at", F.lit(1).alias("size"))
    return met.filter(F.col("variants") == COPIED).select(*KEY, "at", "size").unionByName(compared).unionByName(dealt)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their covered bytes."""
    for batch in batches:
        kept, counts = [], []
        for text, runs in zip(batch.column("_text"), batch.column("_runs")):
            data = zlib.decompress(text.as_buffer()) if text.is_valid else b""
            parts, end, removed, spans = [], 0, 0, 0
            for run in sorted((r["at"], r["at"] + r["size"] + WINDOW - 1) for r in runs.as_py() or ()):
                if run[0] > end or not spans:
                    parts.append(data[end:run[0]])
                    spans += 1
                    end = run[0]
                removed += max(run[1] - end, 0)
                end = max(end, run[1])
            kept.append(b"".join([*parts, data[end:]]))
            counts.append((len(data), removed, spans))
        others = batch.drop_columns(["_text", "_runs"])
        columns = zip(*counts) if counts else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [*others.columns, pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in columns]],
            [*others.schema.names, "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if it lies in WINDOW bytes that also start earlier: in a smaller
    ``doc_id``, or before in the same text.  Removed runs may cut a character, so
    ``kept`` is binary.  Every row stays.  Null texts are empty.  Null ids come first;
    different texts with one id are different documents, and rows that repeat both id
    and text are one document, treated alike.  Columns named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"), F.hash("text").alias("copy")]
    runs = repeated_windows(docs.filter(F.octet_length("text") >= WINDOW).select(*key, "text"))
    # Rows that repeat id and text give each run twice.
    by_text = runs.groupBy(F.col("doc").alias("_doc"), F.col("copy").alias("_copy")).agg(
        F.collect_set(F.struct("at", "size")).alias("_runs"))
    names = [c for c in docs.columns if c.lower() not in ("text", "kept", "n_bytes", "n_removed", "n_spans")]
    packed = docs.select(*names, key[0].alias("_doc"), key[1].alias("_copy"), _packed("text").alias("_text"))
    joined = packed.join(by_text, ["_doc", "_copy"], "left").select(*names, "_text", "_runs")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.select(*names).schema)
    return joined.mapInArrow(_remove, f"{kinds}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and runs removed from every document, with a digest of what is left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
