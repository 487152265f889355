import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import normalize, words
from quarry.operators.chunking import chunk_documents
from tests_support import assert_chunk_rules


def _spans(spark, text, size, overlap, tail="stop"):
    df = spark.createDataFrame([("d", text)], "doc_id string, text string")
    rows = chunk_documents(df, size=size, overlap=overlap, tail=tail).orderBy("chunk_id").collect()
    assert [r.chunk_id for r in rows] == list(range(len(rows)))
    return [(r.start, r.length) for r in rows], rows


def test_normalize_fixture(spark):
    df = spark.createDataFrame([("\x01 a\t\n b\x0bc\xa0d ",), (None,), (" \t ",)], "t string")
    got = [r[0] for r in df.select(normalize(F.col("t"))).collect()]
    assert got == ["a b c\xa0d", None, ""]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([("  x 　 y\r\n\fz ",)], "t string")
    once = df.select(normalize(F.col("t")).alias("t"))
    twice = once.select(normalize(F.col("t")).alias("t"))
    assert once.collect() == twice.collect()


def test_words_fixture(spark):
    text = "A cat's state-of-the-art x1 2nd foo_bar end- canción I"
    got = spark.createDataFrame([(text,)], "t string").select(words(F.col("t"))).collect()[0][0]
    assert got == ["cat's", "state-of-the-art", "x1", "nd", "foo_bar", "end-", "canci"]


CHUNK_CASES = [
    ("abc", 1200, 240, [(0, 3)], 3),
    ("a" * 1000, 1200, 240, [(0, 1000)], 241),
    ("a" * 2500, 1200, 240, [(0, 1200), (960, 1200), (1920, 580)], 243),
    ("abcdef.hijklmn", 10, 2, [(0, 7), (5, 9)], 4),
    ("abcde.ghijklmn", 10, 2, [(0, 10), (8, 6)], 4),
    ("abcdef.hi", 10, 2, [(0, 7), (5, 4)], 4),
    ("Sentence one. Sentence two. Sentence three. " * 50, 300, 60,
     [(0, 291), (231, 296), (467, 294), (701, 294), (935, 296), (1171, 294), (1405, 294), (1639, 296),
      (1875, 294), (2109, 90)], 70),
]


@pytest.mark.parametrize("text,size,overlap,stop,n_suffixes", CHUNK_CASES)
def test_chunk_fixtures(spark, text, size, overlap, stop, n_suffixes):
    spans, _ = _spans(spark, text, size, overlap)
    assert spans == stop
    all_spans, _ = _spans(spark, text, size, overlap, tail="suffixes")
    assert len(all_spans) == n_suffixes
    assert all_spans[: len(stop)] == stop


def test_empty_and_null_texts_give_no_chunks(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", " \n\t ")], "doc_id string, text string")
    assert chunk_documents(df).count() == 0
    assert chunk_documents(df, tail="suffixes").count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab. \n", min_size=0, max_size=120), min_size=1, max_size=6),
       st.integers(min_value=5, max_value=40), st.data())
def test_chunks_follow_the_rules(spark, texts, size, data):
    overlap = data.draw(st.integers(min_value=0, max_value=int(size * 0.6)))
    if overlap >= size:
        return
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, text string")
    for tail in ("stop", "suffixes"):
        rows = chunk_documents(df, size=size, overlap=overlap, tail=tail).collect()
        for i, t in enumerate(texts):
            assert_chunk_rules(" ".join(t.split()), [r for r in rows if r.doc_id == str(i)], size, overlap, tail)


def test_chunks_cover_text(spark):
    rnd = random.Random(3)
    text = "".join(rnd.choice("abc. ") for _ in range(5000)).strip()
    _, rows = _spans(spark, text, 300, 60)
    covered = set()
    for r in rows:
        assert len(r.text) <= 300
        covered.update(range(r.start, r.start + r.length))
    assert covered == set(range(len(" ".join(text.split()))))


def test_too_large_overlap_is_refused(spark):
    df = spark.createDataFrame([("d", "abcdefghij" * 5)], "doc_id string, text string")
    with pytest.raises(ValueError):
        chunk_documents(df, size=10, overlap=8)


def test_chunks_of_long_texts_follow_the_rules(spark):
    # Texts of several pieces, with characters outside the Basic Multilingual Plane that take
    # two UTF-16 units and four UTF-8 bytes but count as one code point.
    rnd = random.Random(11)
    alphabet = ["a", "b", "é", "\U0001F600", "中", ". ", " "]
    texts = ["".join(rnd.choice(alphabet) for _ in range(n)) for n in (4095, 4097, 9000, 21000)]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, text string")
    for size, overlap in ((1200, 240), (5000, 600)):
        for tail in ("stop", "suffixes"):
            rows = chunk_documents(df, size=size, overlap=overlap, tail=tail).collect()
            for i, t in enumerate(texts):
                norm = " ".join(part for part in t.split(" ") if part)
                assert_chunk_rules(norm, [r for r in rows if r.doc_id == str(i)], size, overlap, tail)


def test_hours_are_utc_in_any_time_zone(spark):
    from quarry.plans.querylog import utc_hour

    times = spark.createDataFrame([(7199,), (7200,), (-1,)], "at long").select(F.timestamp_seconds("at").alias("at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert [r[0] for r in times.select(F.unix_seconds(utc_hour(F.col("at")))).collect()] == [3600, 7200, -3600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
