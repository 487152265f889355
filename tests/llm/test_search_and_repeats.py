import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import repeated_passages
from quarry.llm.periodic_runs import collapse_runs, find_runs, run_report, without_repeats
from quarry.llm.ranked_search import rank_documents
from quarry.llm.repeated_passages import longest_previous, remove_repeats


def shared_texts():
    """Texts made up for these tests, which share passages of many lengths, also within one text."""
    chance = random.Random(3)
    prose = lambda n: "".join(chance.choice("abcdefgh é\x00") for _ in range(n))
    passages = [prose(n) for n in (60, 99, 100, 101, 150, 400)]
    texts = ["".join(part for _ in range(4) for part in (prose(chance.randint(0, 80)), chance.choice(passages))) for _ in range(60)]
    return texts + [texts[3]] * 4 + ["x" * 500, "ab" * 300, "x" * 99, "", None, "x" * 100]


def kept_bytes(documents):
    """Bytes that stay, by brute force; ``documents`` are texts in order."""
    seen, out = set(), []
    for text in documents:
        data = (text or "").encode()
        covered = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        out.append((bytes(b for i, b in enumerate(data) if i not in covered), len(covered),
                    len([i for i in covered if i - 1 not in covered])))
    return out


@pytest.mark.parametrize("frequent", [[], "all"])
@pytest.mark.parametrize("group", [repeated_passages.GROUP, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, group, frequent):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    if frequent:  # Every anchor counts as frequent.
        every = lambda keyed: np.unique(np.concatenate([repeated_passages._segments(b)[0] for b in keyed.toArrow().to_batches()]))
        monkeypatch.setattr(repeated_passages, "_frequent_anchors", every)
    texts = shared_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, at string")
    rows = sorted(remove_repeats(docs.repartition(5)).collect())
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in rows] == kept_bytes(texts)
    assert {r["at"] for r in rows} == {"own"}


def test_parts_of_a_long_text_lose_no_window(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(repeated_passages, "PIECE", 300)
    texts = [t for t in shared_texts() if t]
    windows = Counter()
    for rows, offsets, data, ends in repeated_passages._pieces(pa.array(texts)):
        text, start, size, *_ = repeated_passages.segments_of(data, ends)
        for i, at, n in zip(text, start - np.concatenate([[0], ends[:-1]])[text], size):
            windows.update((rows[i], offsets[i] + at + j) for j in range(n))
    assert windows == Counter((i, at) for i, t in enumerate(texts) for at in range(len(t.encode()) - 99))


def test_longest_previous_factors():
    chance = np.random.default_rng(2)
    data = chance.integers(0, 2, 400).astype(np.uint8)
    starts = np.arange(0, 380, 3)
    found = longest_previous(data, starts, 20)
    text = data.tobytes()
    match = lambda a, b: next((n for n in range(20) if text[a + n] != text[b + n]), 20)
    assert found.tolist() == [max((match(a, b) for b in starts[:i]), default=0) for i, a in enumerate(starts)]


def test_repeats_in_odd_documents(odd_documents):
    rows = remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    repeated = [r for r in rows if r.doc_id == 5]
    assert len(repeated) == 3 and all(r.n_removed == 0 for r in repeated)
    assert remove_repeats(odd_documents.limit(0)).count() == 0


def ranking(documents, items, best):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(words(t)) for i, t in documents if words(t)}
    n, size = len(counts), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = Counter()
        for term in words(text):
            for i, c in counts.items():
                if c[term]:
                    m = 75 + 25 * sum(c.values()) * n // size
                    scores[i] += math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * m))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:best]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    return sorted(out)


def test_ranking_matches_brute_force(spark, monkeypatch):
    from quarry.llm import ranked_search

    chance = random.Random(8)
    words = ["w%d" % int(chance.paretovariate(0.6)) for _ in range(4000)] + ["Été", "A", "9"]
    documents = [(i, " ".join(chance.choices(words, k=chance.randint(0, 60)))) for i in range(900)] + [(900, None), (901, ""), (902, "A-a;9")]
    items = [(i, " ".join(chance.choices(words, k=size))) for i, size in enumerate([1, 3, 20, 70, 150, 0])] + [(7, None), (8, "unheard of")]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = ranking(documents, items, 7)
    assert sorted(map(tuple, rank_documents(docs.repartition(3), asked, 7).collect())) == expected
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 50)
    assert sorted(map(tuple, rank_documents(docs, asked, 7).collect())) == expected
    assert rank_documents(docs.limit(0), asked).count() == rank_documents(docs, asked.limit(0)).count() == 0


def test_few_masks_are_evaluated():
    from quarry.llm.ranked_search import Block, Searched

    chance = np.random.default_rng(4)
    held = chance.random((2000, 12)) < 0.3
    documents, terms = np.nonzero(held)
    block = Block(np.arange(2000), documents, terms, chance.integers(900, 1000, len(terms)), 12)
    item = Searched(list(range(12)), [10] * 12, 5)
    assert block.search(item) < 200
    assert set(held[item.ids].sum(1)) <= {held.sum(1).max(), held.sum(1).max() - 1}


def runs_by_comparison(words):
    out = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            part = words[start:start + period]
            whole = any(period % n == 0 and part == part[:n] * (period // n) for n in range(1, period))
            if end - start >= max(6, 4 * period) and not whole:
                out.append((start, end - start, period))
            start = end - period + 1
    return sorted(out)


def test_runs_match_comparison_of_all_periods():
    chance = random.Random(1)
    for _ in range(3000):
        words, letters = [], chance.randint(1, 4)
        for _ in range(chance.randint(0, 6)):
            part = [b"%d" % chance.randint(0, letters) for _ in range(chance.randint(1, 12))]
            words += part * chance.randint(1, 7) + part[:chance.randint(0, len(part))]
        assert find_runs(words) == runs_by_comparison(words), words


def test_repeated_periods_are_collapsed(spark, odd_documents):
    words = b"a b c a b c a b c a b c a d d d d d d d e".split()
    assert without_repeats(words, find_runs(words)) == b"a b c d e".split()
    rows = {r.doc_id: r for r in run_report(odd_documents).collect()}
    assert rows[0].n_runs == 0 and rows[0].start is None and rows[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert (rows[11].start, rows[11].length, rows[11].period, rows[11].exponent_milli) == (0, 4000, 2, 2_000_000)
    assert rows[11].collapsed_sha256 == hashlib.sha256(b"x y").hexdigest()
    clash = odd_documents.withColumnRenamed("lang", "runs")
    assert collapse_runs(clash).count() == odd_documents.count() and collapse_runs(odd_documents.limit(0)).count() == 0
