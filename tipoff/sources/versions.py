"""Tables that are published again and again.

Every run writes a whole new version under the table's folder, so nothing is deleted and a stopped run leaves the
last complete version in place. Readers take the newest complete one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tipoff.session import path_exists
from tipoff.sources.sinks import read_written


def complete_tables(spark: SparkSession, path: str) -> list[str]:
    """The folders under ``path`` whose writing job has finished, by name."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(str(s.getPath().toString()) for s in fs.listStatus(root)) if fs.exists(root) else []
    return [f for f in folders if path_exists(spark, f"{f}/_SUCCESS")]


def new_version(path: str) -> str:
    """A folder for the next version of the table at ``path``; names sort by the time they were made."""
    return f"{path.rstrip('/')}/version-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def read_newest(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = [v for v in complete_tables(spark, path) if v.rsplit("/", 1)[1].startswith("version-")]
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return read_written(spark, versions[-1], schema)
