"""URL filters: fixed rules first, then gradient-boosted trees on the look of the address.

The trees see only lexical features: lengths, depth, digits, hyphens, parameters,
the variety of characters in the host, and how often addresses with the same
host ending were labelled bad.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table

#: Verdict by host and path; a rule holds for the host and its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in a host name that mark an address as bad when training addresses are labelled.
BAD_WORDS = ["adult", "ads", "bets", "casino", "pills", "spam"]
#: Most labelled addresses, about, that the trees are trained on.
TRAINING_ROWS = 20_000

FEATURES = ["url_chars", "host_chars", "path_chars", "depth", "host_parts", "digit_share", "hyphens", "parameters",
            "host_entropy", "suffix_bad_share"]


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``; both are empty without ``://`` or for a null ``url``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.col("url").substr(at + 3, F.char_length("url"))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def suffix(host: Column) -> Column:
    """The last two parts of a host name."""
    return F.substring_index(host, ".", -2)


def url_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``urls(url, host, path)`` with FEATURES; ``suffixes(suffix, bad_share)`` comes from training."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    letters = F.split(host, "")
    share = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters)
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    count = lambda text, chars: F.char_length(text) - F.char_length(F.translate(text, chars, ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    joined = urls.join(suffixes, suffix(host) == F.col("suffix"), "left").drop("suffix")
    return joined.withColumns({
        "url_chars": F.char_length(url), "host_chars": F.char_length(host), "path_chars": F.char_length(path),
        "depth": count(path, "/"), "host_parts": count(host, "."), "digit_share": F.try_divide(count(url, string.digits), F.char_length(url)),
        "hyphens": count(host, "-"), "parameters": F.when(query == "", 0).otherwise(count(query, "&") + 1),
        "host_entropy": entropy, "suffix_bad_share": F.coalesce("bad_share", F.lit(0.0))}).drop("bad_share").withColumns(
        {name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in FEATURES})


class UrlModel:
    """Trained trees with the suffix statistics they were trained on."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame):
        self.trees, self.suffixes = trees, suffixes

    def is_bad(self, urls: DataFrame) -> DataFrame:
        """``urls(url, host, path)`` with ``bad`` as 0.0 or 1.0."""
        if self.trees is None:
            return urls.withColumn("bad", F.lit(0.0))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(url_features(urls, self.suffixes))
        return self.trees.transform(vectors).withColumnRenamed("_bad", "bad").drop("_features", "_raw", "_chance", *FEATURES)


def train_url_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> UrlModel:
    """Train on ``labelled(url, bad)``, with ``bad`` 0 or 1, using about ``rows`` of them at most.

    Rows are chosen by a hash of the address, so a repeated run trains on the same
    ones.  Suffix statistics cover all labelled rows.  Null addresses and labels are
    left out.  Without rows of both kinds the model calls nothing bad.
    """
    spark = labelled.sparkSession
    ensure_checkpoint_dir(spark)
    labelled = split_url(labelled.select("url", F.col("bad").cast("double").alias("label")).dropna())
    grouped = labelled.groupBy(suffix(F.col("host")).alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
    suffixes = grouped.select("suffix", (F.col("bad") / (F.col("n") + 10)).alias("bad_share"))
    total, bad = labelled.agg(F.count("*"), F.sum("label")).first()
    if not bad or bad == total:
        return UrlModel(None, suffixes)
    chosen = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < F.lit(int(1_000_000 * min(1, rows / total))))
    balance = F.when(F.col("label") == 1, (total - bad) / bad).otherwise(1.0)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(
        url_features(chosen, suffixes).withColumn("weight", balance)).select("_features", "label", "weight")
    trees = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="weight", predictionCol="_bad",
                          maxIter=10, maxDepth=4, seed=7).setRawPredictionCol("_raw").setProbabilityCol("_chance").fit(vectors)
    return UrlModel(trees, suffixes)


def label_by_words(urls: DataFrame) -> DataFrame:
    """``url`` and ``bad``: whether a part of the host name is one of BAD_WORDS."""
    parts = F.split("host", "[.-]")
    return split_url(urls).select("url", F.arrays_overlap(parts, F.lit(BAD_WORDS)).cast("double").alias("bad"))


def filter_urls(urls: DataFrame, model: UrlModel, rules: dict[str, str]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (or null) and ``verdict`` (``block`` or ``allow``).

    A fitting rule decides, the longest first; otherwise the model does.  Every row
    stays; a null ``url`` has no host and no rule.  Columns named like the new ones are replaced.
    """
    others = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    # The model adds columns of its own, so those of the caller travel in one.
    rows = urls.select("url", F.struct(*others).alias("_row"))
    judged = model.is_bad(split_url(rows)).withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("bad") == 1, "block").otherwise("allow")
    for rule, own in rules.items():
        verdict = F.when(F.col("rule") == rule, own).otherwise(verdict)
    return judged.select(*[F.col("_row")[c].alias(c) for c in others], "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, train_url_model(label_by_words(pages)), RULES).select(
        "page_id", "host", "path", "rule", "verdict")
