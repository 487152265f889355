"""Finding stretches of words that repeat with a period, word by word, by catching squares.

A square is a word sequence that follows itself at once.  Words are read in order.
Whenever a block of 2^k words is complete, a catcher takes it and the block before,
and waits for this pair to come again within the distances that belong to its level.
If it does, the distance is a period: comparing the words before and after, for as
long as they stay equal, joins all squares of that period into one run.

A run that lasts for four periods or more always holds a whole pair of blocks of the
level that its period belongs to, so none is missed.  A word completes two blocks
on average, whatever the text's length, and each catcher reads a few blocks ahead.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.session import ship_package

#: Least length of a run, in periods and in words.
PERIODS, WORDS = 4, 6

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SquareCatchers:
    """Runs of one word sequence, found while its words are read."""

    def __init__(self, words: list[bytes]):
        numbers: dict[bytes, int] = {}
        self.words = words
        # One character for each different word lets the text search of strings find blocks.  Words may share a
        # character in a text with over a million different ones, so matches are compared word by word.
        self.letters = "".join([chr(numbers.setdefault(w, len(numbers)) % 0x110000) for w in words])
        self.shared = len(numbers) > 0x110000
        self.last: dict[int, tuple[int, int]] = {}
        self.runs: list[tuple[int, int, int]] = []

    def catch(self, start: int, half: int, seen: int) -> None:
        """Look for the ``2 * half`` words from ``start`` on again, more than ``half`` words later (or from 1, on the first level)."""
        end = start + 2 * half
        nearest = start + (1 if half == 2 else half + 1)
        pair = self.letters[start:end]
        again = self.letters.find(pair, nearest, min(end + 2 * half, seen))
        while again >= 0 and self.shared and self.words[start:end] != self.words[again:again + 2 * half]:
            again = self.letters.find(pair, again + 1, min(end + 2 * half, seen))
        if again >= 0:
            self.extend(start, again - start, again + 2 * half)

    def extend(self, start: int, period: int, end: int) -> None:
        """Widen a square to the whole run of its period, unless that run is known."""
        first, last = self.last.get(period, (0, 0))
        if first <= start and end <= last:
            return
        words, size = self.words, len(self.words)
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while end < size and words[end] == words[end - period]:
            end += 1
        self.last[period] = (start, end)
        if end - start >= max(WORDS, PERIODS * period) and not self.shorter_period(start, period):
            self.runs.append((start, end - start, period))

    def shorter_period(self, start: int, period: int) -> bool:
        """Whether the repeated part is itself a repetition."""
        part = self.words[start:start + period]
        return any(period % shorter == 0 and part[shorter:] == part[:-shorter] for shorter in range(1, period // 2 + 1))

    def read(self) -> list[tuple[int, int, int]]:
        """Read all words; returns ``(start, length, period)`` of every run, by start and period."""
        size = len(self.words)
        for seen in range(2, size + 1, 2):
            half = 2
            while seen % half == 0 and seen >= 4 * half:
                self.catch(seen - 4 * half, half, seen)
                half *= 2
        # The catchers that still wait when the text ends.
        half = 2
        while 2 * half < size:
            for start in range(max(size // half * half - 3 * half, 0), size - 2 * half, half):
                self.catch(start, half, size)
            half *= 2
        return sorted(self.runs)


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words``."""
    return SquareCatchers(words).read() if len(words) >= WORDS else []


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that some run holds after its first period."""
    kept, at = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        if last > at:
            kept += words[at:max(first, at)]
            at = last
    return kept + words[at:]


def text_runs(text: Column | str) -> Column:
    """A struct of ``runs`` (by start, then period) and ``collapsed`` for a text column.

    A word is a run of characters other than ASCII white space.  A run is a stretch of at
    least six words and four periods that no neighbouring word extends.  ``collapsed`` joins
    the words that stay with spaces.  Null and empty texts have no words and no runs.
    """
    ship_package()

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def runs(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for one in texts:
            words = one.as_py().encode().split() if one.is_valid else []
            own = find_runs(words)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in own])
            collapsed.append(b" ".join(without_repeats(words, own)).decode())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return runs(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and with ``collapsed``, the text without repeated periods (see ``text_runs``).

    Every row stays.  Columns named like the new ones are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*names, text_runs("text").alias("_found")).select(*names, "_found.runs", "_found.collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document of ``docs(doc_id, text)``: its number of runs, the run with most periods, and digests.

    Ties go to the smallest start, then period.  Without a run, the four columns of the run are null.
    """
    # Lengths and periods stay below 2^31, so both products are exact.
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    none = F.lit(None).cast(RUN)
    best = F.aggregate("runs", none, lambda top, run: F.when(top.isNull() | (more(run, top) > 0), run).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return collapse_runs(docs).withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
