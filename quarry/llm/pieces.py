"""Looking at each different space-separated piece of many texts only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters that count as white space after a space; such a space does not end a piece.
_VISIBLE = r"[^\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def distinct_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different pieces of ``texts``, the place of each piece among them, and where each text's pieces end.

    Texts are cut at spaces that a visible character follows, and these spaces are left out.
    Ends begin with 0.  A null text has no pieces, an empty one has an empty piece.
    """
    # The mark is visible itself, so one that follows a space in the text gets a mark of its own.
    marked = pc.replace_substring_regex(texts.cast(pa.string()), f" ({_VISIBLE})", " \x01\\1")
    lists = pc.split_pattern(marked, " \x01")
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    return (coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64),
            np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``size`` bytes together, so that work on them needs little memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, size + (ends[first - 1] if first else 0), "right")))
        yield texts.slice(first, last - first)
        first = last


def gather(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at the places ``chosen``, one after another, and their sizes; ``values`` holds all lists of ``sizes``."""
    begins = (np.cumsum(sizes) - sizes)[chosen]
    sizes = sizes[chosen]
    ends = np.cumsum(sizes)
    return values[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes
