"""Streaming jobs over the extracts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from apledger.sources.publish import is_folder, shared_dir
from apledger.sources.tables import table_path
from apledger.streaming.line_versions import read_newest_lines, start_line_versions


def line_versions_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the newest-line-version stream over ``data_dir``'s posted lines to
    the end of the available input and return the resulting line table.

    ``state_dir`` holds the checkpoint and the line table; by default a folder
    of the cluster's shared checkpoint directory named after the input, so a
    rerun resumes from the same state and yields the same table.
    """
    source = table_path(data_dir, "posted_lines")
    if state_dir is None:
        tag = hashlib.sha1(source.encode()).hexdigest()[:12]
        state_dir = f"{shared_dir(spark)}/newest_lines_{tag}"
    if is_folder(spark, source):
        source_dir, glob = source, None
    else:
        source_dir, glob = source.rsplit("/", 1)
    query = start_line_versions(
        spark, source_dir, f"{state_dir}/table", f"{state_dir}/checkpoint", max_files_per_trigger,
        file_glob=glob,
    )
    query.awaitTermination()
    return read_newest_lines(spark, f"{state_dir}/table")
