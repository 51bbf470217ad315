"""Table and file writers.

Tables are written to folders that must not exist yet: a job never deletes data
it did not write. Spark's commit protocol only publishes the files of a finished
job, so a stopped run leaves no half-written rows behind. Jobs that rebuild a
table take a new folder per run (see ``tipoff.session.fresh_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", rebalance: bool = True) -> None:
    """Write ``df`` as a new table at ``path``; fails if ``path`` already exists.

    A partitioned table is first rebalanced on its partition columns: without it
    every task writes a file into every partition it holds rows for, so the file
    count grows as tasks times partitions. Adaptive execution sizes the rebalanced
    partitions and splits a heavy one across tasks, so no output partition lands
    in a single task however many rows it holds. Rows that already lie together by those columns need no ``rebalance``.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_written(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table``; a declared schema fixes partition column types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new CSV folder with a header line; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to an append-only table."""
    df.write.mode("append").format(fmt).save(path)


def prediction_sink(df: DataFrame, root: str, mode: str, run_date: str, run_id: int) -> str:
    """Keep each run's predictions under ``root/mode=../run_date=../run_id=..`` as CSV with a header.

    Rows are appended under a run id not used before, so earlier submissions are
    kept untouched. Returns the partition folder written.
    """
    from pyspark.sql import functions as F

    out = df.withColumns({"mode": F.lit(mode), "run_date": F.lit(run_date), "run_id": F.lit(int(run_id))})
    out.write.mode("append").option("header", True).partitionBy("mode", "run_date", "run_id").csv(root)
    return f"{root.rstrip('/')}/mode={mode}/run_date={run_date}/run_id={int(run_id)}"
