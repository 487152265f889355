import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from quarry.llm.bpe import byte_alphabet, coder, document_tokens, round_trip, tokenizer_file
from quarry.llm.pieces import distinct_pieces, slices
from quarry.llm.token_files import pack, read_token_file, token_file_checksums, unpack, write_token_file
from quarry.llm.word_pieces import PieceCounter, count_pieces, piece_counter, vocabulary
from quarry.session import scratch_dir

PARTS = ["the", " ", "  ", " \x01", "\n", "\t", "a", "er", "in", "'s", "é", "日本", "😀", "12", "!!", "<|endoftext|>", "\x1c", "aaaa",
         "ing", "\x00", "\x85", "\u0558", "-", "Th", "\r\n", "\u0301", "LE"]


def random_texts(n):
    chance = random.Random(5)
    return ["".join(chance.choice(PARTS) for _ in range(chance.randint(0, 15))) for _ in range(n)]


def test_automaton_gives_the_librarys_ids_and_text():
    definition = tokenizer_file("byte_bpe_50k.json")
    own, library = coder(definition), Tokenizer.from_str(definition)
    texts = random_texts(3000) + ["ab" * 3000, *(f"a{chr(i)}b {chr(i)}{chr(i)}1" for i in range(0x700))]
    found, counts = own.encode(pa.array(texts))
    for text, found in zip(texts, np.split(found, np.cumsum(counts)[:-1])):
        ids = library.encode(text, add_special_tokens=False).ids
        assert found.tolist() == ids, repr(text)
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_keeps_every_row(odd_documents):
    rows = round_trip(odd_documents, tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.decoded == (r.text or "") and bool(r.token_ids) == bool(r.text) for r in rows)


def test_empty_table(spark, odd_documents, tmp_dir):
    os.makedirs(f"{tmp_dir}/tables")
    odd_documents.limit(0).write.parquet(f"{tmp_dir}/tables/documents.parquet")
    assert document_tokens(spark, f"{tmp_dir}/tables").count() == 0


def test_pieces_of_slices_give_back_the_texts():
    texts = [*random_texts(500), None, "", *random_texts(500)]
    found = []
    for part in slices(pa.array(texts), 300):
        pieces, index, ends = distinct_pieces(part)
        found += [" ".join(pieces[i] for i in index[a:b]) for a, b in zip(ends, ends[1:])]
    assert found == [t or "" for t in texts]


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
def test_blocks_give_back_all_ids(size):
    chance = np.random.default_rng(size)
    for top in (1, 2, 50_000, 1 << 32):
        ids = chance.integers(0, top, size, np.uint32)
        ids[chance.random(size) < 0.05] = 0xFFFFFFFF
        packed = pack(ids)
        assert (unpack(packed) == ids).all()
        assert (unpack(packed, 1, 3) == ids[128:384]).all()


def test_token_file_matches_the_library(spark, odd_documents):
    definition = tokenizer_file("word_bpe_49k.json")
    letters = [f"a{chr(i)}b {chr(i)} {chr(i)}1" for i in range(0x700)]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(random_texts(400) + letters)], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").unionByName(more)
    path = scratch_dir(spark, "token-file-check")
    write_token_file(docs, path, definition, end_id=1)
    rows = read_token_file(spark, path).orderBy("start").collect()
    library = Tokenizer.from_str(definition)
    expected = sorted((r.doc_id or -1, library.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.token_ids) for r in rows) == expected
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    assert [r.start for r in rows] == np.cumsum([0, *[len(r.token_ids) for r in rows]])[:-1].tolist()
    digests = [(r.start, len(r.token_ids), zlib.crc32(np.array(r.token_ids, "<u4").tobytes())) for r in rows]
    assert [tuple(r)[1:] for r in token_file_checksums(spark, path).orderBy("start").collect()] == digests


def test_document_digests_match_the_library(spark, odd_documents, tmp_dir):
    os.makedirs(f"{tmp_dir}/tables")
    odd_documents.write.parquet(f"{tmp_dir}/tables/documents.parquet")
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for r in odd_documents.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected.append((r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, document_tokens(spark, f"{tmp_dir}/tables").collect()), key=str) == sorted(expected, key=str)


def test_piece_counts_match_a_word_piece_tokenizer(odd_documents):
    definition = tokenizer_file("byte_bpe_50k.json")
    opening, continuing = vocabulary(definition)
    # The library matches characters, so each byte is shown to it as one printable character.
    shown = {byte: char for char, byte in byte_alphabet().items()}
    spell = lambda data: "".join(map(shown.__getitem__, data))
    entries = ["[UNK]", *map(spell, opening), *("##" + spell(p) for p in continuing)]
    library = Tokenizer(models.WordPiece({p: i for i, p in enumerate(entries)}, unk_token="[UNK]", max_input_chars_per_word=10**6))
    library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    counter = piece_counter(definition)
    for text in random_texts(3000):
        for word in text.encode().split():
            assert counter[word] == len(library.encode(spell(word)).ids), word
    for r in count_pieces(odd_documents, definition).collect():
        assert r.n_words == len((r.text or "").encode().split()) and r.n_pieces >= r.n_words


def test_unspelled_word_is_one_piece():
    counter = PieceCounter(frozenset([b"ab", b"a"]), frozenset([b"b", b"cd"]))
    assert [counter[w] for w in (b"ab", b"abb", b"abcd", b"abc", b"zz", b"a")] == [1, 2, 2, 1, 1, 1]


def test_characters_without_an_entry_are_spelled_in_bytes():
    counter = piece_counter(tokenizer_file("byte_bpe_50k.json"))
    plain = counter[b"internationalization" * 10]
    for char in "ÈÑ龘🦜":
        assert counter[("internationalization" * 10 + char).encode()] > plain > 1, char
