"""Verdicts on URLs: listed rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About how many labelled URLs the trees learn from.
TRAINING_URLS = 20_000
#: Pages that a suffix counts as having seen at the average rate before its own.
SUFFIX_PRIOR = 20
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "host_length", "host_labels", "hyphens", "suffix_rate"]


def host_and_path(urls: DataFrame) -> DataFrame:
    """Adds the URL's host in lower case (A-Z) and its path; both are empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def rule_columns(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none fits.

    A rule is a host and the beginning of a path, such as ``example.org/en/``; it also fits the
    host's subdomains. Of two equally long rules the first in alphabetical order counts.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(sorted(rules, reverse=True), key=len):
        host, slash, path = text.partition("/")
        fits = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        fits &= F.startswith(F.col("path"), F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def with_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features of ``url``, ``host`` and ``path``; a null URL counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))

    def count(text: Column, letter: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, letter))

    def information(letter: Column) -> Column:
        return -count(url, letter) / length * F.log2(count(url, letter) / length)

    letters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    return urls.withColumns(
        {
            "length": F.length(url).cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
            "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
            "entropy": F.aggregate(letters, F.lit(0.0), lambda total, c: total + information(c)),
            "parameters": F.when(F.instr(url, "?") > 0, 1.0 + count(url, F.lit("&"))).otherwise(0.0),
            "host_length": F.length("host").cast("double"),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "hyphens": count(F.col("host"), F.lit("-")).cast("double"),
            "suffix": F.substring_index("host", ".", -2),
        }
    )


def with_suffix_rate(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds the share of blocked URLs among all labelled ones of the same suffix, drawn to the average."""
    mean = labelled.agg(F.avg("label")).head()[0]
    rates = labelled.groupBy(F.col("suffix").alias("_suffix")).agg(
        ((F.sum("label") + SUFFIX_PRIOR * mean) / (F.count("*") + SUFFIX_PRIOR)).alias("suffix_rate")
    )
    joined = urls.join(rates, F.col("suffix") == F.col("_suffix"), "left").drop("_suffix")
    return joined.withColumn("suffix_rate", F.coalesce("suffix_rate", F.lit(float(mean))))


def url_verdicts(pages: DataFrame, rules: dict[str, str], urls: int = TRAINING_URLS, seed: int = 7) -> DataFrame:
    """Allows or blocks every page's URL.

    The longest fitting rule decides. URLs that rules decide are also the labelled examples from
    which gradient-boosted trees learn, on about ``urls`` of them chosen by a seeded hash, to judge
    the URLs that no rule fits. If the examples are all of one kind, the others are allowed.

    Returns page_id, host, path, rule, verdict and score (the trees' probability of a block; null
    without trees). A null URL, or one without ``://``, has an empty host and path.
    """
    rule, verdict = rule_columns(rules)
    rows = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"))
    judged = with_features(host_and_path(rows).withColumns({"rule": rule, "by_rule": verdict}))
    labelled = judged.where("rule is not null").withColumn("label", (F.col("by_rule") == "block").cast("double"))
    counts = labelled.agg(F.count("*").alias("all"), F.coalesce(F.sum("label"), F.lit(0)).alias("blocked")).head()
    result = ["page_id", "host", "path", "rule"]
    if not 0 < counts.blocked < counts["all"]:
        return judged.select(
            *result, F.coalesce("by_rule", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("score")
        )
    share = int(min(1.0, urls / counts["all"]) * 1_000_000)
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "url", "page_id"), F.lit(1_000_000)) < share)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=seed, stepSize=0.3)
    model = trees.fit(vectors.transform(with_suffix_rate(chosen, labelled)).select("features", "label"))
    scored = model.transform(vectors.transform(with_suffix_rate(judged, labelled)))
    blocked = vector_to_array("probability")[1]
    by_trees = F.when(blocked >= 0.5, "block").otherwise("allow")
    return scored.select(*result, F.coalesce("by_rule", by_trees).alias("verdict"), blocked.alias("score"))
