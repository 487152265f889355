"""Counting word pieces without building them.

A word piece tokenizer takes the longest vocabulary entry at the start of a word,
then the longest continuing entry, and so on.  The vocabulary is kept as a trie
whose nodes know where matching goes on when no longer entry fits (the failure
link) and how many pieces that step completes.  Adding up those counts gives the
number of pieces in one pass over the word's UTF-8 bytes.  Entries may be single
bytes or end within a character, so a vocabulary with every byte spells any word.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.bpe import byte_alphabet, tokenizer_file
from quarry.session import ship_package
from quarry.sources.tables import table


class PieceCounter(dict):
    """Number of pieces by word (UTF-8 bytes); counted on first use and kept within a bounded size."""

    START, INSIDE = 0, 1

    def __init__(self, opening: frozenset[bytes], continuing: frozenset[bytes]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}, {}]
        whole = [False, False]
        for root, entries in ((self.START, opening), (self.INSIDE, continuing)):
            for entry in entries:
                node = root
                for byte in entry:
                    if byte not in self.next[node]:
                        self.next[node][byte] = len(self.next)
                        self.next.append({})
                        whole.append(False)
                    node = self.next[node][byte]
                whole[node] = node > 1
        self.fail: list[int | None] = [None] * len(whole)
        self.popped = [0] * len(whole)
        level = [self.START, self.INSIDE]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.fail[node], self.popped[node] = self.INSIDE, 1
                        continue
                    back, count = self.fail[parent], self.popped[parent]
                    while back is not None and byte not in self.next[back]:
                        count += self.popped[back]
                        back = self.fail[back]
                    if back is not None:
                        self.fail[node], self.popped[node] = self.next[back][byte], count
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of a word; a word that the vocabulary can't spell is one unknown piece."""
        node, count = self.START, 0
        for byte in word:
            while byte not in self.next[node]:
                if self.fail[node] is None:
                    return 1
                count += self.popped[node]
                node = self.fail[node]
            node = self.next[node][byte]
        while node > 1:
            if self.fail[node] is None:
                return 1
            count += self.popped[node]
            node = self.fail[node]
        return count

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        found = self.count(word)
        if len(word) < 200:
            self[word] = found
        return found


def vocabulary(definition: str) -> tuple[frozenset[bytes], frozenset[bytes]]:
    """Opening and continuing pieces from a byte-level vocabulary: entries with a leading space only open words."""
    alphabet = byte_alphabet()
    opening, continuing = set(), set()
    for token in json.loads(definition)["model"]["vocab"]:
        entry = bytes(map(alphabet.__getitem__, token))
        if entry.strip():
            opening.add(entry.removeprefix(b" "))
            if not entry.startswith(b" "):
                continuing.add(entry)
    return frozenset(opening), frozenset(continuing)


@lru_cache(maxsize=2)
def piece_counter(definition: str) -> PieceCounter:
    return PieceCounter(*vocabulary(definition))


def count_pieces(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` (runs of characters other than ASCII white space) and ``n_pieces`` of each text.

    Null and empty texts have none of either.  Every row stays; columns named like
    the two new ones are replaced.
    """
    ship_package(docs.sparkSession)
    @F.arrow_udf("struct<n_words: bigint, n_pieces: bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        pieces = piece_counter(definition)
        words = [t.encode().split() if t else [] for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([len(w) for w in words], pa.int64()),
             pa.array([sum(map(pieces.__getitem__, w)) for w in words], pa.int64())], ["n_words", "n_pieces"])

    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_pieces")]
    return docs.select(*[docs[c] for c in kept], counts(docs[text]).alias("_pieces")).select(
        *kept, "_pieces.n_words", "_pieces.n_pieces")


def document_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word pieces of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_pieces(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", "n_words", "n_pieces")
