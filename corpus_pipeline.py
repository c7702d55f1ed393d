"""Prepare a text corpus for training: select, clean and mix its documents.

Each stage takes what the one before it kept. Its result is written as Parquet
to the folder that all executors share and read again, so a later stage never
repeats an earlier one. All stages but the last return the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.decontamination import without_copies
from apledger.llm.mixing import mix_documents
from apledger.llm.near_duplicates import one_of_each_group
from apledger.llm.quality import classify_quality
from apledger.llm.secrets import redact_secrets
from apledger.llm.storage import read_corpus, without_rejected
from apledger.sources.publish import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return without_rejected(docs, classify_quality(docs, read_corpus(spark, data_dir, "labels")).select("doc_id", "kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark, exact or edited."""
    return without_copies(docs, read_corpus(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that the sources reach their target weights; ``times_used`` tells how often each is read."""
    return mix_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark_copies", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``; each run writes to new folders."""
    docs, folder = read_corpus(spark, data_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
