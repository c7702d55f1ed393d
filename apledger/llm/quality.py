"""Document quality by a classifier and the record of the document's site.

A logistic regression on measures of the text gives the evidence of a document
itself. Its average over all documents of a site (the host) and of a section
(host and path) tells how good their documents usually are. Sites with few
documents say little, so a section's average is shrunk towards its host's and a
host's towards the average of all, by weights fitted to how much hosts really
differ. That posterior is the prior with which a document's own evidence is
weighed: it decides doubtful documents and leaves clear ones alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.host_rules import beta_prior, text_measures
from apledger.llm.storage import cut, join_table, read_corpus

#: The classifier learns from about this many labelled documents at most, picked by a hash of the id.
TRAINING_ROWS = 200_000
#: Documents whose posterior chance of being good is below this are rejected.
GOOD = 0.5
#: Chances are kept this far from 0 and 1, where log-odds would be infinite.
EDGE = 1e-4
FEATURES = ("length", "symbols", "exclamations", "bars", "capitals", "repeated", "repeated_lines", "word_length")


def _features(documents: DataFrame) -> DataFrame:
    """``documents`` without the text, with the classifier's features, each between 0 and about 1."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, r"\p{Lu}", ""))
    marked = documents.withColumns({
        "text": text, "n_exclamations": F.char_length(text) - F.char_length(F.translate(text, "!", "")),
        "n_bars": F.char_length(text) - F.char_length(F.translate(text, "|", "")), "n_capitals": capitals})
    n = F.greatest("n_words", F.lit(1))
    return text_measures(marked).select(
        *(c for c in documents.columns if c != "text"),
        (F.log1p("n_words") / 10).alias("length"), F.least(F.col("n_symbols") / n, F.lit(2.0)).alias("symbols"),
        F.least(F.col("n_exclamations") / n, F.lit(2.0)).alias("exclamations"), (F.col("n_bars") / n).alias("bars"),
        (F.col("n_capitals") / F.greatest("word_chars", F.lit(1))).alias("capitals"), (F.col("n_repeat_words") / n).alias("repeated"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
        F.least(F.col("word_chars") / n / 20, F.lit(2.0)).alias("word_length"),
    )


def _log_odds(chance: Column) -> Column:
    inner = F.least(F.greatest(chance, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(inner / (1 - inner))


def classify_quality(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """One row per document: doc_id, host, path, evidence, site_quality, score and kept.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). ``evidence`` is
    the classifier's chance that the document is good, ``site_quality`` the
    posterior of its section without the document itself, ``score`` both together. Null hosts and paths count
    as ones named ''. Null and empty texts are judged by their measures, which
    are 0. If no labels, or only one kind, are given, every document is kept.
    Repeated rows are judged alike; an empty table gives an empty result; other columns are ignored.
    """
    named = documents.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), "text")
    measured = cut(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_features(named)).select("doc_id", "host", "path", "features"))
    known = measured.join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    counted = known.agg(F.count("*").alias("n"), F.avg("label").alias("good")).first()
    if counted["good"] in (None, 0.0, 1.0):
        return measured.select("doc_id", "host", "path", *(F.lit(1.0).alias(c) for c in ("evidence", "site_quality", "score")), F.lit(True).alias("kept"))
    share = min(1.0, TRAINING_ROWS / counted["n"])
    sample = cut(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("features", "label"))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(sample)
    judged = model.transform(measured).select("doc_id", "host", "path", vector_to_array("probability")[1].alias("evidence"))

    squares = F.sum(F.col("evidence") * F.col("evidence"))
    sections = cut(judged.groupBy("host", "path").agg(F.sum("evidence").alias("good"), squares.alias("squares"), F.count("*").alias("n")))
    hosts = cut(sections.groupBy("host").agg(
        F.sum("good").alias("host_good"), F.sum("squares").alias("squares"), F.sum("n").alias("host_n")))
    a, b = beta_prior(hosts.select(F.col("host_good").alias("failed"), "squares", F.col("host_n").alias("n")))
    sites = cut(join_table(sections.drop("squares"), hosts.drop("squares"), "host"))
    # The others of the site: a document's own evidence is weighed once, below.
    host_quality = (F.col("host_good") - F.col("evidence") + a) / (F.col("host_n") - 1 + a + b)
    site_quality = (F.col("good") - F.col("evidence") + (a + b) * host_quality) / (F.col("n") - 1 + a + b)
    placed = join_table(judged, sites, ["host", "path"]).select("doc_id", "host", "path", "evidence", site_quality.alias("site_quality"))
    weighed = _log_odds(F.col("evidence")) + _log_odds(F.col("site_quality")) - _log_odds(F.lit(counted["good"]))
    return placed.withColumn("score", 1 / (1 + F.exp(-weighed))).withColumn("kept", F.col("score") >= GOOD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole documents table, with ``source`` as the host and ``lang`` as the path."""
    return classify_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
