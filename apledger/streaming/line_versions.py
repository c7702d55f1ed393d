"""Keep the newest version of every posted line in a table while versions arrive as a stream.

The table has one row per line key. Its rows are dealt over buckets by a hash of
the key. A batch reads the buckets that its keys fall into, lets the version with
the greatest ``changed_at`` win, and writes those buckets anew; all others stay as
they are. A late, older version therefore changes nothing, and a batch that is
repeated after a failure gives the same table.

New buckets go to a folder of their own. An index, published as a version of its
own once they are complete, names the folder of each bucket, so readers see the
table before a batch or after it. Folders that the index no longer names are left to the operator's retention policy.
The source offsets live in the checkpoint, so a restarted query goes on where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apledger.operators.merge import latest_line_versions
from apledger.schemas import LINE_COLUMNS, POSTED_LINES, VERSION_KEY
from apledger.sources.publish import finished_versions, publish_version, read_published

#: Buckets of a new table. Choose so many that one fits into a task's memory; a table keeps its number.
BUCKETS = 64


def _index(spark: SparkSession, table_path: str) -> tuple[int, int | None, dict[int, str]]:
    """The version of the table's index (0: none yet), the number of buckets, and the folder of each that has rows."""
    base = f"{table_path.rstrip('/')}/index"
    versions = finished_versions(spark, base)
    if not versions:
        return 0, None, {}
    rows = read_published(spark, base, version=versions[-1]).collect()
    return int(versions[-1]), rows[0]["buckets"], {r["bucket"]: r["path"] for r in rows}


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(POSTED_LINES).parquet(*paths) if paths else spark.createDataFrame([], POSTED_LINES)


def merge_line_versions(versions: DataFrame, table_path: str, buckets: int = BUCKETS) -> list[int]:
    """Bring the line table up to date with ``versions``, and return the buckets that were written."""
    spark = versions.sparkSession
    number, known, folders = _index(spark, table_path)
    buckets = known or buckets
    bucket = F.pmod(F.xxhash64(*VERSION_KEY), F.lit(buckets)).cast("int").alias("bucket")
    touched = sorted(r["bucket"] for r in versions.select(bucket).distinct().collect())
    if not touched:
        return []
    before = _read(spark, [folders[b] for b in touched if b in folders])
    newest = latest_line_versions(before.select(*LINE_COLUMNS).union(versions.select(*LINE_COLUMNS)))
    path = f"{table_path.rstrip('/')}/rows/{uuid.uuid4().hex}"
    newest.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(path)
    folders |= {b: f"{path}/bucket={b}" for b in touched}
    index = spark.createDataFrame([(b, p, buckets) for b, p in folders.items()], "bucket int, path string, buckets int")
    publish_version(index.coalesce(1), f"{table_path.rstrip('/')}/index", f"{number + 1:012d}")
    return touched


def _batch_merger(table_path: str, buckets: int) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_line_versions(batch, table_path, buckets)

    return merge


def start_line_versions(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        processing_time: str | None = None,
                        file_glob: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the stream from the files of ``source_dir`` (optionally only those
    matching ``file_glob``) into the line table at ``table_path``."""
    reader = spark.readStream.schema(POSTED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    writer = (
        reader.parquet(source_dir)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_merger(table_path, buckets))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_newest_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The line table: the newest version of every line."""
    return _read(spark, list(_index(spark, table_path)[2].values())).select(*LINE_COLUMNS)
