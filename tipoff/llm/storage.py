"""Reading inputs and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.session import fresh_dir
from tipoff.sources.sinks import read_written, write_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of this application in the shared folder and read it back.

    Cuts the lineage: later steps, and tasks run again after an executor is
    lost, start from the written files instead of recomputing ``df``.
    """
    path = fresh_dir(df.sparkSession, name)
    write_table(df, path)
    return read_written(df.sparkSession, path, df.schema)
