"""Publishing a table so that readers switch from one complete version to the
next in one step.

Each run writes ``<base>/version=<id>/run=<token>`` in full, into a folder no
earlier run used; Spark's commit protocol marks a finished write with
``_SUCCESS``. Readers take the newest finished run of the greatest version,
so they see either the previous table or the new one, never a half-written
one. Rerunning a stopped run with the same version id writes a new run of
that version and yields the same table. Nothing here deletes data: old
versions and abandoned runs are left for the operator's retention policy.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(.+)$")
_RUN = re.compile(r"^run=[0-9a-f]+$")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable data (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder every executor can reach; an
    unset value is an error. Only a single-machine ``local`` session without
    the setting gets a fresh folder of its own, recorded in the session so
    later calls reuse it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder all executors share")
        path = tempfile.mkdtemp(prefix="apledger-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the folder that all executors share.

    They are kept as Parquet, which takes a small part of the disk that Spark's own checkpoints
    of wide rows take, and of which later steps read only the columns they need.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark can read."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _finished_runs(spark: SparkSession, version_dir) -> list:
    """(finish time, path) of the runs under one version folder that completed."""
    fs = version_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    jvm = spark.sparkContext._jvm
    runs = []
    for status in fs.listStatus(version_dir):
        if status.isDirectory() and _RUN.match(status.getPath().getName()):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                runs.append((fs.getFileStatus(marker).getModificationTime(), status.getPath().toString()))
    return sorted(runs)


def finished_versions(spark: SparkSession, base: str) -> list[str]:
    """Version ids under ``base`` with at least one completed run, in ascending order."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        match = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and match and _finished_runs(spark, status.getPath()):
            found.append(match.group(1))
    return sorted(found)


def published_path(spark: SparkSession, base: str, version: str | None = None) -> str:
    """Folder of the newest finished run of ``version`` (default: the greatest)."""
    versions = finished_versions(spark, base)
    if version is None:
        if not versions:
            raise FileNotFoundError(f"no finished version under {base}")
        version = versions[-1]
    elif version not in versions:
        raise FileNotFoundError(f"no finished run of version {version} under {base}")
    _, vdir = _fs(spark, f"{base.rstrip('/')}/version={version}")
    return _finished_runs(spark, vdir)[-1][1]


def publish_version(df: DataFrame, base: str, version: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new run of version ``version`` of the table at ``base``."""
    path = f"{base.rstrip('/')}/version={version}/run={uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_published(spark: SparkSession, base: str, fmt: str = "parquet",
                   version: str | None = None) -> DataFrame:
    """The newest finished run of the greatest (or the given) version at ``base``."""
    return spark.read.format(fmt).load(published_path(spark, base, version))
