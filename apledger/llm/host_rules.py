"""Quality rules per document, tightened by what is known about its host.

Simple measures of a text (word count, symbols, repeated lines and repeated
word runs) decide most cases. The failures are then counted per host. A host's
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
the hosts themselves, so that a host with few documents is judged mildly. The
documents of hosts that fail often must meet stricter limits.

All of it runs in Spark's own operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.storage import cut, join_table, read_corpus
from apledger.llm.words import words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Limits:
    """The most that a document may have, as a share of its words or lines; one repeated line is always allowed."""

    symbols: float
    duplicate_lines: float
    word_length: float


PLAIN = Limits(symbols=0.30, duplicate_lines=0.30, word_length=20.0)
STRICT = Limits(symbols=0.10, duplicate_lines=0.15, word_length=15.0)
#: A host whose shrunk failure rate is above this share is held to the strict limits.
POOR_HOST = 0.4
MIN_WORDS = 50
MAX_REPEATED = 50

# Sorted keys of the text's three-word windows: a hash in the high part, the window's position in the low part.
_WINDOW_KEYS = """
CASE WHEN size(words) < 3 THEN cast(array() AS array<bigint>)
ELSE sort_array(transform(sequence(1, size(words) - 2), i ->
    shiftrightunsigned(xxhash64(words[i - 1], words[i], words[i + 1]), 2) div size(words) * size(words) + i)) END
"""
# Neighbours with equal hashes are repeated windows; count the words that they cover.
_REPEATED_WORDS = """
size(array_distinct(flatten(zip_with(keys, slice(keys, 2, size(keys)), (x, y) ->
    CASE WHEN x div n_words = y div n_words THEN array(
        x % n_words, x % n_words + 1, x % n_words + 2, y % n_words, y % n_words + 1, y % n_words + 2)
    ELSE cast(array() AS array<bigint>) END))))
"""


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text, with its measures added as whole numbers.

    n_words; word_chars, the characters in words; n_symbols; n_lines with a
    word; n_dup_lines, those that equal an earlier line; n_repeat_words, the
    words in three-word windows that occur twice or more. All are 0 for a null
    or empty text.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    others = [c for c in documents.columns if c != text]
    split = documents.select(
        *others, words(content).alias("words"),
        F.char_length(F.translate(content, BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length(content) - F.char_length(F.translate(content, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    keyed = split.select("*", F.size("words").cast("long").alias("n_words"), F.expr(_WINDOW_KEYS).alias("keys"))
    return keyed.select(
        *others, "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).cast("long").alias("n_repeat_words"),
    )


def _over(limits: Limits) -> F.Column:
    return (
        (F.col("n_symbols") > limits.symbols * F.col("n_words"))
        | (F.col("n_dup_lines") > 1 + limits.duplicate_lines * F.col("n_lines"))
        | (F.col("word_chars") > limits.word_length * F.col("n_words"))
    )


def beta_prior(rates: DataFrame) -> tuple[float, float]:
    """The beta distribution from which the hosts' true failure rates seem to come.

    ``rates`` has per host the number of documents ``n``, the sum of their
    failures ``failed`` and the sum of the failures' squares ``squares``. The rates' spread is taken from pairs
    of documents of the same host, as one document's luck says nothing about another's. What
    hosts of few documents differ by chance alone therefore does not count. Hosts that
    agree, or have one document each, give a prior worth the documents of a thousand.
    """
    pairs = (F.col("failed") * F.col("failed") - F.col("squares")) / (F.col("n") * (F.col("n") - 1.0))
    share, several = F.col("failed") / F.col("n"), F.col("n") > 1
    mean, level, product = rates.agg(F.avg(share), F.avg(F.when(several, share)), F.avg(F.when(several, pairs))).first()
    if mean is None:
        return 1.0, 1.0
    mean = min(max(mean, 0.001), 0.999)
    spread = 0.0 if level is None else product - level**2
    weight = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1000.0)
    return mean * weight, (1 - mean) * weight


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: doc_id, its measures, base_failed, host_failure_rate and kept.

    ``base_failed`` marks texts of under 50 words or with more than half of
    their words in repeated windows. The others are kept if they meet the
    limits that their host has earned. A null host counts as one named ''. A
    null or empty text fails. Repeated rows are judged alike and all returned;
    an empty table gives an empty result. Columns other than ``doc_id``,
    ``text`` and the host are ignored.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = cut(text_measures(rows).withColumn("base_failed", failed))
    hosts = cut(measured.groupBy("host").agg(
        F.sum((F.col("base_failed") | _over(PLAIN)).cast("double")).alias("failed"), F.count("*").alias("n")))
    alpha, beta = beta_prior(hosts.withColumn("squares", F.col("failed")))
    rate = (F.col("failed") + alpha) / (F.col("n") + alpha + beta)
    verdicts = hosts.select("host", rate.alias("host_failure_rate"))
    over = F.when(F.col("host_failure_rate") > POOR_HOST, _over(STRICT)).otherwise(_over(PLAIN))
    return join_table(measured, verdicts, "host").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~over).alias("kept"), "host", "host_failure_rate",
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the whole documents table, with ``source`` as the host."""
    return judge_documents(read_corpus(spark, data_dir, "documents"))
