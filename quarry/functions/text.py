"""Native text expressions: normalisation, sentence-aware chunk spans and word patterns.

Everything here is a Catalyst expression, so it runs inside the JVM and is
evaluated next to the scan without a trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, LF, VT, FF, CR (Java's \s).
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Every character from U+0000 to U+0020 at either end of the text.
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# Vocabulary words: lower-cased ASCII, two characters or more.
WORD_PATTERN = r"[a-z][a-z0-9_'-]+"
# Index terms: maximal runs of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"

DEFAULT_SIZE = 1200
DEFAULT_OVERLAP = 240


def normalize(text: Column) -> Column:
    """Collapse each run of ASCII white space to one space, then strip U+0000..U+0020 at both ends.

    Null stays null; other Unicode spaces (U+00A0, U+3000) are kept as they are.
    """
    return F.regexp_replace(F.regexp_replace(text, WHITESPACE_RUN, " "), EDGE_CONTROL, "")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII white space by one space, without trimming."""
    return F.regexp_replace(text, WHITESPACE_RUN, " ")


# Texts are cut into pieces of this many code points (or the chunk size, if larger) before
# chunking, so every chunk window is read from two adjacent pieces and costs O(size), not O(text).
PIECE_CHARS = 4096


def piece_width(size: int) -> int:
    return max(PIECE_CHARS, size)


def text_pieces(text: Column, size: int = DEFAULT_SIZE) -> Column:
    """The text as consecutive pieces of ``piece_width(size)`` code points (the last one shorter)."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{piece_width(size)}}}"), 0)


def _window_sql(pieces: str, start: str, length: str, width: int) -> str:
    """SQL for the ``length`` code points at 0-based ``start``; ``length <= width`` always holds."""
    return (f"substring(concat(get({pieces}, ({start}) div {width}), "
            f"coalesce(get({pieces}, ({start}) div {width} + 1), '')), ({start}) % {width} + 1, {length})")


def piece_window(pieces: Column, start: Column, length: Column, size: int = DEFAULT_SIZE) -> Column:
    """The ``length`` code points at 0-based ``start`` of a text given as ``text_pieces``."""
    width = piece_width(size)
    block = (start / F.lit(width)).cast("int")
    joined = F.concat(F.get(pieces, block), F.coalesce(F.get(pieces, block + 1), F.lit("")))
    return F.substring(joined, start % F.lit(width) + 1, length)


def chunk_spans(pieces_col: str, length_col: str, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP,
                tail: str = "stop") -> Column:
    """Array of ``struct(start, length)`` chunk spans of a normalised text.

    The text is given as ``text_pieces`` in column ``pieces_col`` and its
    length in code points in ``length_col``.  A chunk is the next ``size``
    characters, cut just after the window's last '.' when that period sits at
    0-based index ``floor(0.6 * size)`` or later.  The next chunk starts
    ``max(length - overlap, 1)`` characters later.  ``tail='stop'`` ends
    after the first chunk that reaches the end of the text;
    ``tail='suffixes'`` goes on as the original loop does, emitting every
    remaining suffix one character apart.

    The loop is a fold over a bounded ``sequence``: every chunk that does not
    reach the end advances by at least ``threshold + 1 - overlap`` characters,
    so ``length div (threshold + 1 - overlap) + 1`` steps always suffice.
    One-element ``aggregate`` calls act as let-bindings inside the step.
    Each step reads its window from two pieces, so a document costs time
    linear in its length.  Lengths and offsets count code points.
    """
    if tail not in ("stop", "suffixes"):
        raise ValueError("tail must be 'stop' or 'suffixes'")
    if not 0 <= overlap < size:
        raise ValueError("overlap must satisfy 0 <= overlap < size")
    threshold = int(size * 0.6)
    if overlap > threshold:
        raise ValueError("overlap above floor(0.6 * size) is not supported")
    stride = threshold + 1 - overlap
    p, n = f"`{pieces_col}`", f"`{length_col}`"
    window = _window_sql(p, "s.off", f"least({size}, {n} - s.off)", piece_width(size))
    empty = "cast(array() as array<struct<start:int,length:int>>)"
    stop_spans = f"""
        aggregate(
          sequence(0, {n} div {stride}),
          named_struct('off', 0, 'spans', {empty}),
          (s, i) -> IF(s.off < 0 OR s.off >= {n}, s,
            aggregate(array(least({size}, {n} - s.off)), s,
              (u, wl) -> aggregate(array(instr(reverse({window}), '.')), u,
                (v, p) -> aggregate(array(IF(p > 0 AND wl - p >= {threshold}, wl - p + 1, wl)), v,
                  (w, len) -> named_struct(
                    'off', IF(s.off + len >= {n}, -1, s.off + greatest(len - {overlap}, 1)),
                    'spans', array_append(s.spans, named_struct('start', s.off, 'length', len))))))),
          s -> s.spans)"""
    if tail == "stop":
        spans = stop_spans
    else:
        # Suffix chunks start at max(L - overlap, 1) .. L - 1, each the whole rest of the text.
        first = f"greatest({n} - {overlap}, 1)"
        spans = f"""concat({stop_spans},
          IF({n} - 1 >= {first},
             transform(sequence({first}, {n} - 1),
                       x -> named_struct('start', x, 'length', {n} - x)),
             {empty}))"""
    return F.expr(f"IF(coalesce({n}, 0) > 0, {spans}, {empty})")


def words(text: Column) -> Column:
    """Array of vocabulary words: lower-case the text, then take every match of ``WORD_PATTERN``."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def terms(text: Column) -> Column:
    """Array of index terms: maximal Unicode letter/digit runs, each lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda x: F.lower(x))


def fold_query_text(text: Column) -> Column:
    """Grouping key for query texts: lower-cased, ASCII white-space runs collapsed, trimmed."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), WHITESPACE_RUN, " "), r"^ +| +$", "")
