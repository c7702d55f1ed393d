"""Loading delivered CSV files without losing or misreading a record.

A record that doesn't fit the declared schema, by its number of fields or by a
value of the wrong type, is set aside as it was delivered. Good records go to a
table and the others to a quarantine table, so both add up to what was delivered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from apledger.sources.publish import checkpointed, publish_version, read_published

RECORD = "record_text"
#: Stands for NULL while a file is read, so that an empty field in quotes stays an empty text. No delivered value has it.
_UNSET = "\x00unset\x00"


def parse_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of CSV files with a header line: the columns of ``schema``, ``malformed`` and ``record_text``.

    Fields are separated by commas and may be quoted; a quote within quotes is doubled and all
    other characters stand for themselves. A field without characters is NULL, one that is quoted and
    empty is an empty text. A malformed record has NULL in all columns and its text in ``record_text``.
    Records may span lines, so a file is read by one task: deliver many files rather than a huge one.
    """
    options = {"header": True, "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": _UNSET, "emptyValue": "",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, "enforceSchema": True}
    read = spark.read.schema(StructType([*schema.fields, StructField(RECORD, StringType())])).options(**options).csv(path)
    good = F.col(RECORD).isNull()
    return read.select(*[F.when(good, F.col(f.name)).alias(f.name) for f in schema.fields], (~good).alias("malformed"), RECORD)


def load_deliveries(spark: SparkSession, path: str, schema: StructType, target: str, version: str | None = None) -> DataFrame:
    """Write the records at ``path`` to ``target``/records and the malformed ones to ``target``/quarantine; return both as read back.

    Each write is a finished version of its table or none. The result has the columns of parse_records.
    """
    version = version or uuid.uuid4().hex
    parsed = checkpointed(parse_records(spark, path, schema))
    publish_version(parsed.where(~F.col("malformed")).drop("malformed", RECORD), f"{target}/records", version)
    publish_version(parsed.where("malformed").select(RECORD), f"{target}/quarantine", version)
    records = read_published(spark, f"{target}/records", version=version).select("*", F.lit(False).alias("malformed"), F.lit(None).cast("string").alias(RECORD))
    aside = read_published(spark, f"{target}/quarantine", version=version).withColumn("malformed", F.lit(True))
    return records.unionByName(aside, allowMissingColumns=True)
