import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_overlap, find_contamination, words_of
from quarry.llm.licences import find_licences
from quarry.llm.line_dedup import LineRuns, dedup_lines, drop_shared_lines
from quarry.llm.quality import COUNTS, adaptive_limits, judge, keep_good_documents, measured_table, text_counts
from quarry.llm.urls import RULES, filter_urls, label_by_words, split_url, train_url_model
from quarry.session import scratch_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_lines(rows):
    """Brute force: the kept text and dropped lines of (doc_id, text) rows."""
    holders = defaultdict(list)
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        gone = [len(k := key(x)) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != (-1 if doc is None else doc) for x in lines]
        out.append((-1 if doc is None else doc, "\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone)))
    return sorted(out)


def test_shared_lines_match_brute_force(spark, small, odd_documents):
    shared = [(100 + i, f"own {i}\n  Shared LINE of the page footer\t\nend" + "\nShared line of the page footer" * (i % 2), "en", "web", 0, 1)
              for i in range(5)] + [(200, "twenty characters ÀÉ", "en", "web", 0, 1)]
    docs = odd_documents.unionByName(spark.createDataFrame(shared, odd_documents.schema))
    for table in (docs, spark.read.parquet(f"{small}/documents.parquet"), docs.limit(0)):
        got = sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in dedup_lines(table).collect())
        assert got == expected_lines([(r.doc_id, r.text) for r in table.collect()])


def test_later_batches_use_and_extend_the_runs(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    runs = LineRuns(spark, scratch_dir(spark, "line-runs-check"), fanout=2)
    for part in range(5):
        runs.add(docs.filter(F.col("doc_id") % 5 == part))
    assert sum(map(len, runs.levels)) < 5
    assert sorted(drop_shared_lines(docs, runs).collect()) == sorted(dedup_lines(docs).collect())


def brute_contamination(text, items):
    words, hit, found = WORD.findall(lowered(text)), set(), set()
    for item, passage in items:
        own = WORD.findall(lowered(passage))
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item) if item is not None else "null")
    return len(hit), sorted(found)


def test_contamination_matches_brute_force(spark, odd_documents, monkeypatch):
    passage = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = [(1, passage), (2, "one"), (10, "I'd like"), (None, "x y x"), (3, None), (4, "!!"), (5, passage), (6, "beta gamma")]
    texts = [(50, "so " + passage.upper() + " end", None, None, 0, 0), (51, passage.replace("zeta", "z"), None, None, 0, 0),
             (52, " ".join(passage.split()[1:11]), None, None, 0, 0), (53, "i d like one beta, gamma", None, None, 0, 0)]
    docs = odd_documents.unionByName(spark.createDataFrame(texts, odd_documents.schema)).withColumn("contamination", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (200_000, 2):  # one block of patterns, and several
        monkeypatch.setattr("quarry.llm.decontamination.pattern_blocks.__defaults__", (limit,))
        for r in find_contamination(docs, benchmark).collect():
            hit = int.from_bytes(r.contamination["hit"], "big").bit_count()
            assert (hit, sorted(r.contamination["items"])) == brute_contamination(r.text, items), r.text
    assert all(not r.contamination["items"] for r in find_contamination(docs, benchmark.limit(0)).collect())


def test_overlap_counts(spark, small):
    rows = benchmark_overlap(spark, small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    windows = {tuple(w[i:i + 10]) for _, t in items for w in [words_of(t)] for i in range(len(w) - 9)}
    for r in rows:
        words = words_of(texts[r.doc_id])
        hit = {k for i in range(len(words)) if tuple(words[i:i + 10]) in windows for k in range(i, i + 10)}
        assert (r.n_words, r.n_hit, r.contaminated) == (len(words), len(hit), bool(hit))


def test_text_counts_match_their_definitions(odd_documents):
    texts = [r.text for r in odd_documents.collect()] + ["a b c a b c d", "x x x x", "# $a\n# $a\n\n\nB|C <d>&%*"]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = dict(zip(COUNTS, text_counts(text)))
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or "")) and got["n_dup_lines"] == len(lines) - len(set(lines))


def test_quality_limits_follow_each_group(spark, odd_documents):
    """Made-up groups: a symbol share that is normal in one source is an outlier in another."""
    prose = " ".join(f"word{i}" for i in range(80))
    rows = [(i, prose + " #" * (i % 3), "en", "plain", 0, 0) for i in range(150)]
    rows += [(1000 + i, prose + " ##########" * (i % 20), "en", "code", 0, 0) for i in range(150)]
    rows += [(5000, prose + " ##########" * 15, "en", "plain", 0, 0), (5001, prose + " ##########" * 15, "en", "code", 0, 0)]
    docs = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    kept = {r.doc_id for r in judge(measured_table(docs)).filter("kept").collect()}
    assert kept == {r[0] for r in rows} - {5000}
    assert adaptive_limits(measured_table(docs)).count() == 2
    assert judge(measured_table(docs.limit(0))).count() == 0


def test_quality_limits_move_little_with_one_more_document(spark):
    """Made-up groups: a small source of texts full of symbols in a language of plain prose."""
    prose = " ".join(f"word{i}" for i in range(80))
    limits = []
    for n in (99, 100):
        rows = [(i, prose, "en", "plain") for i in range(400)] + [(1000 + i, prose + " ##########" * 15, "en", "code") for i in range(n)]
        measured = measured_table(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
        assert judge(measured).filter("kept").count() == len(rows)
        limits.append(adaptive_limits(measured).filter("source = 'code'").first().limits.symbol_share)
    assert abs(limits[0] - limits[1]) < 0.05 * limits[1]


def test_quality_rules_keep_good_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    verdicts = judge(measured_table(docs)).filter("not base_failed").groupBy("quality", "kept").count().collect()
    counts = {(r.quality, r.kept): r["count"] for r in verdicts}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts.get((0, False), 0) >= counts.get((0, True), 0)


def test_licence_notices(spark, odd_documents):
    texts = {60: "Text. Licensed under the Apache License, Version 2.0. More", 61: "the MIT license and an mit License", 62: "mit. x license",
             63: "GNU General Public License, version 3.", 64: "Licensed under CC BY-NC 4.0.", 65: "license " * 3000,
             66: "Redistribution and use in source and binary forms, with or without modification, are permitted"}
    more = spark.createDataFrame([(i, t, None, None, 0, 0) for i, t in texts.items()], odd_documents.schema)
    rows = find_licences(odd_documents.unionByName(more).withColumn("score", F.lit("x"))).collect()
    assert len(rows) == odd_documents.count() + len(texts)
    got = {r.doc_id: ([(p["at"], p["label"]) for p in r.places], r.notices) for r in rows}
    assert got[60] == ([(4, "apache")], ["apache"]) and got[61] == ([(1, "mit"), (5, "mit")], ["mit"])
    assert got[62] == ([], []) and got[63] == ([(1, "gpl")], ["gpl"]) and got[64] == ([], ["cc-by-nc"])
    assert got[65] == ([], []) and got[66] == ([], ["bsd"])
    texts |= {r.doc_id: r.text for r in odd_documents.collect()}
    assert all(r.n_words == len(WORD.findall(lowered(texts[r.doc_id]))) and 0 <= r.score <= 1 for r in rows if r.doc_id is not None)
    assert find_licences(odd_documents.limit(0)).count() == 0


def test_every_notice_of_a_text_is_found(spark):
    """Texts made up for this test: the words of the short notice are common, those of the long ones are rare."""
    short = "Licensed under CC BY-NC 4.0."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files")
    texts = [f"{bsd}. {short}", f"{mit}. {short}", f"{short} {mit}. {bsd}.", *[short] * 20]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    labels = {r.doc_id: r.notices for r in found.collect()}
    assert [labels[i] for i in range(4)] == [["bsd", "cc-by-nc"], ["cc-by-nc", "mit"], ["bsd", "cc-by-nc", "mit"], ["cc-by-nc"]]


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://net/", "http://example.net", "x.net/en/", None, "", "ftp://b.org/fr/#a", "http://notnet/",
            "http://example.com/de/9", "http://example.com?/de/", "a://b://c/d", "http://www.casino-x.com/a"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages, train_url_model(label_by_words(pages).limit(0)), RULES).collect()}
    assert [(rows[i].host, rows[i].path) for i in (0, 2, 3, 4, 10)] == [("a.example.net", "/en/1"), ("example.net", ""), ("", ""), ("", ""), ("b:", "//c/d")]
    assert [rows[i].rule for i in range(12)] == ["example.net/en/", "net/", None, None, None, None, "org/fr/", None, "example.com/de/", None, None, None]
    assert [rows[i].verdict for i in range(12)] == ["allow", "block", "allow", "allow", "allow", "allow", "allow", "allow", "block", "allow", "allow", "allow"]


def test_url_model_on_held_out_addresses(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").select("url")
    labelled = label_by_words(pages).withColumn("held", F.pmod(F.hash("url"), F.lit(3)) == 0)
    model = train_url_model(labelled.filter("not held").drop("held"))
    judged = model.is_bad(split_url(labelled.filter("held").withColumnRenamed("bad", "label"))).groupBy("label", "bad").count().collect()
    counts = {(r.label, r.bad): r["count"] for r in judged}
    right = counts.get((1.0, 1.0), 0) / max(1, counts.get((1.0, 1.0), 0) + counts.get((1.0, 0.0), 0))
    wrong = counts.get((0.0, 1.0), 0) / (counts[0.0, 0.0] + counts.get((0.0, 1.0), 0))
    assert right >= 0.8 and wrong <= 0.05, counts
    names = F.regexp_extract("host", "([a-z]+-[a-z]+)[.]example[.]", 1).alias("name")
    held = model.is_bad(split_url(labelled.filter("held").withColumnRenamed("bad", "label")))
    shares = {r.name: (r.label, r.blocked) for r in held.filter(F.col("host").contains("-")).groupBy(names).agg(
        F.min("label").alias("label"), F.avg("bad").alias("blocked")).collect()}
    assert len(shares) == 6 and all(label == 1 and blocked >= 0.8 for label, blocked in shares.values()), shares


def test_columns_of_the_caller_survive(spark):
    # Made-up rows whose columns are named like helper columns of the operators.
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "en", "a", text, 5, 6, "x"), (2, "en", "a", "too short", 7, 8, "y")],
                                 "doc_id long, lang string, source string, text string, counts int, limits int, kept string")
    assert [tuple(r) for r in keep_good_documents(docs).collect()] == [(1, "en", "a", text, 5, 6, "x")]
    urls = spark.createDataFrame([(f"http://{host}.com/{i}", i, "s", 2) for i in range(30) for host in ("news", "casino")],
                                 "url string, depth int, suffix string, bad int")
    model = train_url_model(urls.select("url", F.col("url").contains("casino").cast("int").alias("bad")))
    found = filter_urls(urls, model, RULES)
    assert found.columns == ["url", "depth", "suffix", "bad", "host", "path", "rule", "verdict"]
    assert sorted(r[:4] for r in map(tuple, found.collect())) == sorted(map(tuple, urls.collect()))


def test_counts_do_not_depend_on_ansi_mode(spark):
    docs = spark.createDataFrame([(1, "one line")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert dedup_lines(docs).first().n_dropped == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_phrase_alone_has_a_score(spark):
    docs = spark.createDataFrame([(1, "Apache License"), (2, "none")], "doc_id long, text string")
    assert [r.score for r in find_licences(docs).orderBy("doc_id").collect()] == [0.5, 0.0]
