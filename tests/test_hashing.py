import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.embedders import murmur3_string_hash, seeded_vectors, token_hash_embedding
from quarry.functions.hashing import java_string_hash, shard_of


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


SHARD_CASES = [
    ("docA.pdf", 811831181, 1, 2),
    ("docB.pdf", 812754702, 0, 0),
    ("1083142.1083143.pdf", -1009750975, 1, 1),
    ("é.pdf", 216661613, 1, 2),
    ("polygenelubricants", -2147483648, 0, 2),
]


def test_shard_fixtures(spark):
    df = spark.createDataFrame([(c[0],) for c in SHARD_CASES], "d string")
    got = df.select("d", java_string_hash(F.col("d")).alias("h"), shard_of(F.col("d"), 2).alias("s2"),
                    shard_of(F.col("d"), 3).alias("s3")).collect()
    assert [(r.d, r.h, r.s2, r.s3) for r in got] == SHARD_CASES


def test_java_hash_matches_python_on_odd_strings(spark):
    values = ["", "a", "a\U0001F600b", "\U0001F600", "x" * 300, "É tude ü", "\x00\x1f"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(java_string_hash(F.col("d"))).collect()]
    assert got == [java_hash(v) for v in values]


def test_seeded_fixtures():
    texts = ["hello", "world", "king", "", "é\U0001F600"]
    assert murmur3_string_hash(texts).tolist() == [469940726, -1967831175, -1598293452, 377927480, 1944623984]
    first4 = (seeded_vectors(texts)[:, :4] * (1 << 24)).astype(int).tolist()
    assert first4 == [[7882166, 1914797, 3270355, 11117398], [8852039, 2791204, 5932709, 51531],
                      [10209886, 16099074, 9939754, 12490345], [12564874, 6758962, 8182620, 7607732],
                      [15863856, 1547782, 13035108, 10443415]]


def _token_hash(text: str) -> list[float]:
    import re

    vec = [0.0] * 64
    for w in re.findall(r"[a-z][a-z0-9_'-]+", text.lower()):
        h = int(hashlib.md5(w.encode("utf-8")).hexdigest()[:8], 16)
        vec[h % 64] += 1.0 if (h // 64) % 2 == 0 else -1.0
    return vec


def test_token_hash_matches_brute_force(spark):
    # Made-up texts for the test, including one without any word.
    texts = ["The cat's state-of-the-art cat", "", "42 !!", "Ünïcode words and MORE words", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", token_hash_embedding(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(_token_hash(t or ""))
    assert np.count_nonzero(got[1]) == 0



def test_shard_balance_matches_brute_force(spark, small):
    from quarry.plans.corpus import corpus_chunks, shard_balance

    per_doc = {}
    for r in corpus_chunks(spark, small, source="documents").select(
            F.col("doc_id").cast("string").alias("doc_id")).collect():
        per_doc[r.doc_id] = per_doc.get(r.doc_id, 0) + 1
    want = {}
    for n in (1, 2, 4, 8):
        for doc_id, c in per_doc.items():
            key = (n, abs(java_hash(doc_id)) % n)
            docs_n, chunks_n = want.get(key, (0, 0))
            want[key] = (docs_n + 1, chunks_n + c)
    got = {(r.n_shards, r.shard): (r.n_docs, r.n_chunks) for r in shard_balance(spark, small).collect()}
    assert got == want


def test_few_texts_hash_as_in_a_batch_without_steps_over_arrays(monkeypatch):
    from quarry.functions import embedders

    texts = ["", "a", "ab", "é\U0001F600x", "word " * 240, "odd" * 33]
    monkeypatch.setattr(embedders, "FEW_TEXTS", 0)
    together = embedders.murmur3_string_hash(texts).tolist()
    monkeypatch.undo()
    rotations = []
    rotate = embedders._rotl
    monkeypatch.setattr(embedders, "_rotl", lambda x, r: rotations.append(r) or rotate(x, r))
    assert [int(embedders.murmur3_string_hash([t])[0]) for t in texts] == together
    assert len(rotations) <= 2 * len(texts)
