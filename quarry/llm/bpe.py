"""Byte-pair encoding with a deterministic automaton compiled from the merge list.

The automaton reads tokens and accepts exactly the sequences that byte-pair
merging can produce.  It starts with one state that loops over every byte.  Each
merge ``left right -> token`` then adds one gadget: the arc ``token`` runs
beside the path ``left right``, and the state after ``left`` is replaced by a copy
without the arc ``right``.  A copy stores only its parent and the arc it lost, so
50,000 merges compile to 50,000 small records.

Each prefix of a word has exactly one accepted reading, so words are encoded byte by
byte: of the arcs that end here, one leaves the state of an earlier prefix.  Many words
take each step together.  Whether a state has an arc is read from a transition table,
which is filled as arcs are asked for.  Decoding emits the bytes that label each id's arc.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.pieces import distinct_pieces, gather, slices
from quarry.session import ship_package
from quarry.sources.tables import table


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as themselves keep their character; the others take the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """The tokenization automaton of one merge list (see the module text)."""

    def __init__(self, labels: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.left: dict[int, int] = {}
        self.born: dict[int, int] = {}
        # A state is (parent state, arc it lost, step at which it was copied); state 0 has every arc.
        self.parent, self.lost, self.copied = [0], [-1], [-1]
        self.after: dict[int, int] = {}
        for step, (a, b) in enumerate(merges):
            left, right, token = labels[a], labels[b], labels[a + b]
            self.left[token], self.born[token] = left, step
            self.after[token] = self.after.get(right, 0)
            self.parent.append(self.after.get(left, 0))
            self.lost.append(right)
            self.copied.append(step)
            self.after[left] = len(self.parent) - 1
        # The trie that spells the arcs: next node by node and byte (0: none), and the token that ends at each node.
        rows, tokens, nodes = [[0] * 256], [-1], {b"": 0}
        for label in sorted({x for pair in merges for x in (*pair, b"".join(pair))} | {x for x in labels if len(x) == 1}):
            for end in range(1, len(label) + 1):
                part = label[:end]
                if part not in nodes:
                    nodes[part] = len(tokens)
                    tokens.append(labels.get(part, -1))
        inner = {part[:-1] for part in nodes if part}
        # Only nodes with followers have a row.
        self.row_of = np.zeros(len(tokens), np.int32)
        self.next = np.zeros((len(inner) + 1, 256), np.int32)
        for row, part in enumerate(sorted(inner), 1):
            self.row_of[nodes[part]] = row
        for part, node in nodes.items():
            if part:
                self.next[self.row_of[nodes[part[:-1]]], part[-1]] = node
        self.ends_here = np.array(tokens, np.int32)
        self.pairs, self.allowed = np.array([-1], np.int64), np.array([False])

    def arcs_after(self, before: int, tokens: list[int]) -> list[bool]:
        """Whether each of ``tokens`` may follow the token ``before`` (-1: the start)."""
        lost: dict[int, int] = {}
        at = self.after.get(before, 0)
        while at:
            lost[self.lost[at]] = self.copied[at]
            at = self.parent[at]
        found = []
        for token in tokens:
            # An arc exists unless it was lost, or its left part was lost before the arc was added.
            part, added = token, len(self.born)
            while (step := lost.get(part)) is None or step > added:
                if part not in self.left:
                    break
                part, added = self.left[part], self.born[part]
            else:
                part = None
            found.append(part is not None)
        return found

    def transitions(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each token may follow the one before it (-1: the start), from the transition table."""
        pairs = (before.astype(np.int64) + 1) << 32 | tokens
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        if len(missing := np.unique(pairs[self.pairs[at] != pairs])):
            if len(self.pairs) > TRANSITIONS:
                self.pairs, self.allowed = self.pairs[:1], self.allowed[:1]
                missing = np.unique(pairs)
            groups = np.split(missing, np.flatnonzero(np.diff(missing >> 32)) + 1)
            found = np.concatenate([self.arcs_after(int(g[0] >> 32) - 1, (g & 0xFFFFFFFF).tolist()) for g in groups])
            places = np.searchsorted(self.pairs, missing)
            self.pairs, self.allowed = np.insert(self.pairs, places, missing), np.insert(self.allowed, places, found)
            at = np.searchsorted(self.pairs, pairs)
        return self.allowed[at]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pre-split words, one after another, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(sizes) - sizes
        word_end = np.repeat(begins + sizes, sizes)
        # Every arc that spells a part of a word, as start, end and token.
        starts, at = np.arange(len(data)), np.arange(len(data))
        row, arcs = np.full(len(data), self.row_of[0]), []
        while len(starts):
            node = self.next[row, data[at]]
            token = self.ends_here[node]
            ends = np.flatnonzero((token >= 0) & (node > 0))
            at += 1
            arcs.append((starts[ends], at[ends], token[ends]))
            row = self.row_of[node]
            more = np.flatnonzero((row > 0) & (node > 0) & (at < word_end[starts]))
            starts, at, row = starts[more], at[more], row[more]
        starts, ends, tokens = map(np.concatenate, zip(*arcs)) if arcs else [np.zeros(0, np.int64)] * 3
        # Prefixes of equal length take their step together.  A prefix is known by the place of its last byte plus one.
        begin = np.repeat(begins, sizes)
        length = (ends - begin[starts]).astype(np.int32)
        order = np.argsort(length, kind="stable")
        starts, ends, tokens = starts[order], ends[order], tokens[order]
        last, start_of = np.full(len(data) + 1, -1, np.int32), np.zeros(len(data) + 1, np.int64)
        bounds = np.flatnonzero(np.diff(length[order], prepend=0, append=1 << 30))
        for low, high in zip(bounds[:-1], bounds[1:]):
            own = starts[low:high]
            before = np.where(own == begin[own], -1, last[own])
            fits = np.flatnonzero(self.transitions(before, tokens[low:high])) + low
            last[ends[fits]], start_of[ends[fits]] = tokens[fits], starts[fits]
        # Back from the end of each word.
        found, word, end = [], np.flatnonzero(sizes), (begins + sizes)[sizes > 0]
        while len(word):
            found.append((word, end, last[end]))
            end = start_of[end]
            more = end > begins[word]
            word, end = word[more], end[more]
        if not found:
            return np.zeros(0, np.uint32), sizes
        word, end, ids = map(np.concatenate, zip(*found))
        return ids[np.argsort(end)].astype(np.uint32), np.bincount(word, minlength=len(words))


#: Entries that the transition table may hold.
TRANSITIONS = 1_000_000

#: How the byte-level pre-tokenizer cuts words out of a text.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
#: The same for ASCII texts, with white space as the pattern above knows it.
ASCII_WORDS = re.compile(r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+").findall
#: Words that are encoded in one go, and known words after which a new list is begun.
WORDS_AT_ONCE, KNOWN_WORDS = 20_000, 400_000


class WordNumbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class ByteBpe:
    """Encode and decode whole texts with a byte-level BPE definition in the tokenizers JSON format."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self.alphabet = byte_alphabet()
        vocab = {self.as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(vocab, [(self.as_bytes(a), self.as_bytes(b)) for a, b in pairs])
        self.library_split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        self.forget()
        self.labels = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for label, i in vocab.items():
            self.labels[i] = label
        for token, i in self.special.items():
            self.labels[i] = token.encode()

    def forget(self) -> None:
        """Start without known words; the ids of each known word lie in ``pool``."""
        self.numbers = WordNumbers()
        self.pool, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def as_bytes(self, token: str) -> bytes:
        return bytes(map(self.alphabet.__getitem__, token))

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens.

        The pattern and the tokenizers library agree on all characters below
        U+0530; letters that newer Unicode versions added are split by the library.
        """
        if text.isascii():
            return ASCII_WORDS(text)
        if max(text) < "\u0530":
            return WORDS(text)
        words = []
        # A space before a visible character always starts a word, so texts may be cut there.
        for piece in re.split(r"(?= \S)", text):
            if piece and max(piece) < "\u0530":
                words += WORDS(piece)
            elif piece:
                words += [self.as_bytes(word).decode("utf-8", "surrogateescape") for word, _ in self.library_split(piece)]
        return words

    def words(self, text: str) -> list[str]:
        """The words of a text; no word is spelled like a special token, so these stand for themselves."""
        out = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            out += [part] if part in self.special else self.split(part) if part else []
        return out

    def piece_words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of pieces that each follow a space, and how many words each piece has."""
        special = self.special_pattern and self.special_pattern.search(" ".join(pieces))
        groups: tuple[list[int], ...] = ([], [], [])
        for i, piece in enumerate(pieces):
            if " " in piece or not piece or piece[0].isspace() or special and self.special_pattern.search(piece):
                groups[2].append(i)
            else:
                groups[0 if piece.isascii() else 1 if max(piece) < "\u0530" else 2].append(i)
        numbers, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for group, split in zip(groups, (ASCII_WORDS, WORDS)):
            # These pieces begin with a visible character and are split in one go: only the first word of each begins with a space.
            words = split(" " + " ".join(map(pieces.__getitem__, group))) if group else []
            starts = np.flatnonzero(np.fromiter((w[0] == " " for w in words), bool, len(words)))
            counts.append(np.diff(starts, append=len(words)))
            numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        for i in groups[2]:
            words = self.words(" " + pieces[i])
            counts.append(np.array([len(words)]))
            numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        back = np.argsort(np.concatenate(groups).astype(np.int64))
        return gather(np.concatenate(numbers), np.concatenate(counts), back)

    def learn(self) -> None:
        """Encode the words that were numbered since the last call."""
        fresh = list(islice(self.numbers, len(self.sizes), None))
        for first in range(0, len(fresh), WORDS_AT_ONCE):
            chosen = fresh[first:first + WORDS_AT_ONCE]
            ids, sizes = self.automaton.encode([b"" if w in self.special else w.encode("utf-8", "surrogateescape") for w in chosen])
            if places := [i for i, w in enumerate(chosen) if w in self.special]:
                ids = np.insert(ids, (np.cumsum(sizes) - sizes)[places], [self.special[chosen[i]] for i in places])
                sizes[places] = 1
            self.pool, self.sizes = np.concatenate([self.pool, ids]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each; strings of special tokens become their ids."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        # Special tokens hold no spaces, so pieces may be cut at them, too; only each different piece is looked at.
        pieces, index, ends = distinct_pieces(texts)
        if not len(index):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        # The first piece of a text follows no space.
        opening = ends[:-1][np.diff(ends) > 0]
        own = [self.words(pieces[i]) for i in index[opening].tolist()]
        numbers, counts = self.piece_words(pieces)
        index[opening] = np.arange(len(own)) + len(pieces)
        numbers = np.concatenate([numbers, np.fromiter((self.numbers[w] for ws in own for w in ws), np.int64)])
        counts = np.concatenate([counts, np.fromiter(map(len, own), np.int64)])
        self.learn()
        ids, sizes = gather(self.pool, self.sizes, numbers)
        totals = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        ids, sizes = gather(ids, np.diff(totals), index)
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends])

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(definition: str) -> ByteBpe:
    """The compiled coder of a definition, built once per Python worker."""
    return ByteBpe(definition)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer definition in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_encode(text: Column | str, definition: str) -> Column:
    """``array<int>`` ids of a text column; null and empty texts have no ids."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = coder(definition)
        ids, counts = map(np.concatenate, zip((np.zeros(0, np.uint32), np.zeros(0, np.int64)), *map(own.encode, slices(texts))))
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))

    return encode(text)


def bpe_decode(ids: Column | str, definition: str) -> Column:
    """The text that a column of ids stands for; bytes that are not UTF-8 become U+FFFD; null ids give null."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own = coder(definition)
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([own.decode(values[a:b].tolist()) if valid else None for a, b, valid in
                         zip(ends[:-1], ends[1:], lists.is_valid().to_pylist())], pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with the ids of each text (``token_ids``) and the text decoded from them (``decoded``).

    Every row stays, repeated ones too.  Null and empty texts have no ids and
    decode to an empty text.  Columns named like the two new ones are replaced.
    """
    ship_package(docs.sparkSession)
    encoded = docs.withColumn("token_ids", bpe_encode(text, definition))
    return encoded.withColumn("decoded", bpe_decode("token_ids", definition))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = round_trip(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
