"""Finding licence notices with a positional index of their rare words.

The notices are indexed by word and position.  A document is searched for each notice
whose key phrase has its rarest word, the one that fewest documents have, in the
document; every licence word that fits the notice at the same relative position
supports it there.  A notice counts only where its key phrase stands whole.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import scratch_dir
from quarry.sources.tables import table

#: Notices in common use: label, text, key phrase.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license", "apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under the creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
]
#: Phrases reported wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PHRASE_SCORE = 0.5
#: Function words are too common to be looked up unless a key phrase needs them.
COMMON = set("a and any by except for in is may not of or that the this to use with without you are".split())

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def postings() -> list[tuple[str, int, int, str, bool, int]]:
    """(word, notice, position, label, in key phrase, length of key phrase) of every indexed notice word."""
    rows = []
    for i, (label, text, phrase) in enumerate(NOTICES):
        words, key = text.split(), phrase.split()
        start = next(p for p in range(len(words)) if words[p:p + len(key)] == key)
        for p, word in enumerate(words):
            inside = start <= p < start + len(key)
            if inside or word not in COMMON:
                rows.append((word, i, p, label, inside, len(key)))
    return rows


def licence_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``found``: position and word of each indexed word in ``text``."""
    vocabulary = sorted({row[0] for row in postings()})
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.withColumn("_words", F.regexp_extract_all(lowered, F.lit(WORD), 0))
    found = F.array_compact(F.transform("_words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word")))))
    return words.withColumn("n_words", F.size("_words").cast("long")).withColumn("found", found).drop("_words")


def phrase_places() -> Column:
    """Starts and labels of PHRASES in ``found``, in text order."""
    def label(x: Column, i: Column) -> Column:
        out = F.lit(None).cast("struct<at: int, label: string>")
        for phrase, name in PHRASES.items():
            words = phrase.split()
            here = x["word"] == words[0]
            for step, word in enumerate(words[1:], 1):
                following = F.get(F.col("found"), i + step)
                here = here & (following["word"] == word) & (following["at"] == x["at"] + step)
            out = F.when(here, F.struct(x["at"].alias("at"), F.lit(name).alias("label"))).otherwise(out)
        return out
    return F.array_compact(F.transform("found", label))


def find_licences(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``n_words``, ``places`` (phrases), ``notices`` (labels) and ``score``.

    The score is the weight of the best notice's words that stand in place, from 0
    to 1, and at least PHRASE_SCORE where a phrase stands; it is 0 without either.  Every row stays; null texts have no words.  Columns
    named like the new ones are replaced.
    """
    spark = docs.sparkSession
    new = ("n_words", "found", "places", "notices", "score")
    docs = docs.select(*[c for c in docs.columns if c.lower() not in new])
    path = scratch_dir(spark, "licence-words")
    licence_words(docs).drop("text").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    # One row for each indexed word, whatever the corpus.
    counts = stored.select(F.explode(F.array_distinct(F.col("found.word"))).alias("word")).groupBy("word").count().collect()
    total = stored.count() + 2
    rarity = {row["word"]: math.log(total / row["count"]) + 0.01 for row in counts}
    rows = postings()
    full: dict[int, float] = {}
    for word, notice, *_ in rows:
        full[notice] = full.get(notice, 0.0) + rarity.get(word, math.log(total))
    index = spark.createDataFrame(
        [(w, n, p, label, int(inside), size, rarity.get(w, math.log(total)) / full[n]) for w, n, p, label, inside, size in rows],
        "word string, notice int, place int, label string, inside int, size int, weight double")

    rarest = [max(phrase.split(), key=lambda w: rarity.get(w, math.inf)) for _, _, phrase in NOTICES]
    possible = F.array_compact(F.array(*[F.when(F.array_contains("found.word", w), F.lit(i)) for i, w in enumerate(rarest)]))
    hits = stored.withColumn("possible", possible).filter(F.size("possible") > 0).select(
        "_row", "possible", F.explode("found").alias("x")).select("_row", "possible", F.col("x.at").alias("at"), F.col("x.word").alias("word"))
    matched = hits.join(F.broadcast(index), "word").filter(F.array_contains("possible", F.col("notice"))).groupBy(
        "_row", "notice", "label", "size", (F.col("at") - F.col("place")).alias("start")).agg(
        F.sum("inside").alias("inside"), F.sum("weight").alias("weight"))
    notices = matched.filter(F.col("inside") == F.col("size")).groupBy("_row").agg(
        F.array_sort(F.collect_set("label")).alias("notices"), F.least(F.max("weight"), F.lit(1.0)).alias("score"))
    least = F.when(F.size("places") > 0, PHRASE_SCORE).otherwise(0.0)
    return stored.withColumn("places", phrase_places()).drop("found").join(notices, "_row", "left").drop("_row").withColumns({
        "notices": F.coalesce("notices", F.array().cast("array<string>")), "score": F.greatest("score", least)})


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    base = F.array_sort(F.array_distinct("places.label"))
    return find_licences(docs).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"), F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices"))), ",").alias("labels"), "score")
