"""Allow or block web pages by their URL.

A list of rules decides the hosts and paths that are known. The URLs that the
rules decide serve as labelled examples for gradient-boosted trees on lexical
features (length, depth, digits, entropy, parameters and statistics of the host's
suffix), and the trees decide all other URLs. Allowed and blocked examples weigh alike.

Features, rules and scores are Spark expressions and Spark's own tree learner.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.storage import cut, join_table, read_corpus
from apledger.llm.words import lower_ascii


class Rule(NamedTuple):
    """Applies to ``host`` and all hosts below it where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: The trees learn from about this many labelled URLs at most, picked by a hash of the URL.
TRAINING_ROWS = 200_000
#: Labelled URLs that the overall share of blocked ones counts for in a suffix's share.
SUFFIX_WEIGHT = 20.0
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "suffix_blocked", "suffix_seen")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (
        F.coalesce(lower_ascii(F.regexp_extract(url, form, 1)), F.lit("")),
        F.coalesce(F.regexp_extract(url, form, 2), F.lit("")),
    )


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    choice = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = choice.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return choice


def _entropy(text: Column) -> Column:
    """Bits per character of a text, 0 if it is empty."""
    n = F.char_length(text).cast("double")
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))) / n)
    return F.when(n == 0, 0.0).otherwise(F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)))


def _count(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("double")


def _suffix_counts(labelled: DataFrame) -> DataFrame:
    """Per suffix the labelled and the blocked URLs in each half of the table."""
    half = F.pmod("pick", F.lit(2))
    return labelled.groupBy("suffix").agg(*(
        F.sum(F.when(half == k, value).otherwise(0.0)).alias(f"{name}_{k}")
        for k in (0, 1) for name, value in (("blocked", F.col("label")), ("seen", F.lit(1.0)))))


def _suffix_features(rows: DataFrame, overall: float, training: bool) -> DataFrame:
    """Add the suffix's share of blocked URLs and its frequency.

    For training they come from the half of the table that the row is not in, so that no row sees its own label.
    """
    def total(name: str) -> Column:
        first, second = (F.coalesce(f"{name}_{k}", F.lit(0.0)) for k in (0, 1))
        return F.when(F.pmod("pick", F.lit(2)) == 0, 2 * second).otherwise(2 * first) if training else first + second

    return rows.withColumns({
        "suffix_blocked": (total("blocked") + SUFFIX_WEIGHT * overall) / (total("seen") + SUFFIX_WEIGHT),
        "suffix_seen": F.log1p(total("seen")),
    })


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and block_score.

    ``rule`` is null where no rule fits; the verdict is then the trees'. If the
    rules decide no URL, or all alike, the trees have nothing to learn and other
    URLs get that one verdict (``allow`` if there is none). Null and empty URLs
    are judged like others, repeated rows alike, and an empty table gives an
    empty result. Columns other than ``page_id`` and ``url`` are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    rows = cut(parts.select(
        "page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("decided"),
        F.xxhash64("url").alias("pick"),
        F.char_length("url").cast("double").alias("length"), _count(F.col("path"), "/").alias("depth"),
        (_count(F.col("url"), "0123456789") / F.greatest(F.char_length("url"), F.lit(1))).alias("digits"),
        _entropy(F.col("url")).alias("entropy"), _count(F.col("url"), "=").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
    ).withColumn("label", (F.col("decided.verdict") == "block").cast("double")))

    counted = rows.where("label is not null").agg(F.count("*").alias("n"), F.avg("label").alias("blocked")).first()
    overall = counted["blocked"] or 0.0
    if overall in (0.0, 1.0):
        scored = rows.withColumn("block_score", F.lit(overall))
    else:
        suffixes = cut(_suffix_counts(rows.where("label is not null")))
        known = join_table(rows, suffixes, "suffix")
        share = min(1.0, TRAINING_ROWS / counted["n"])
        sample = known.where("label is not null").where(F.pmod(F.shiftright("pick", 1), F.lit(1_000_000)) < int(share * 1_000_000))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        weight = F.when(F.col("label") == 1, 0.5 / overall).otherwise(0.5 / (1 - overall))
        examples = _suffix_features(sample, overall, training=True).withColumn("weight", weight)
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=17, weightCol="weight")
        model = trees.fit(cut(vectors.transform(examples).select("features", "label", "weight")))
        scored = model.transform(vectors.transform(_suffix_features(known, overall, training=False)))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", learned).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of the whole pages table."""
    return filter_urls(read_corpus(spark, data_dir, "pages"))
