"""Loading a release of raw CSV files into typed tables, with a report on every column.

A release is a folder with one CSV file, or folder of CSV files, per table. Values may hold commas,
quotes and line breaks. Files with line breaks inside values can't be cut, so each is read by one
task; a large table should come as many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.functions.columns import nan_to_null
from tipoff.schemas import DECLARED
from tipoff.sources.sinks import read_written, write_table

TYPE_NAMES = {"bigint": "long", "double": "double", "string": "string"}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header, whatever their column order, as the columns and types of ``schema``.

    Quotes inside a quoted value are doubled; backslashes are ordinary characters. Spaces and tabs around a
    value are dropped; an empty value and ``NA`` are then null, and so is a number that is NaN. Other columns are left
    out. A file that lacks a declared column, or whose header differs from the other files', is refused, and
    text where a number should be is an error.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("lineSep", "\n")
           .option("quote", '"').option("escape", '"').option("enforceSchema", False).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def value(f: T.StructField):
        text = F.btrim(F.col(f"`{f.name}`"), F.lit(" \t"))
        known = F.when((text != "") & (text != "NA"), text).cast(f.dataType)
        return (nan_to_null(known) if f.dataType == T.DoubleType() else known).alias(f.name)

    return raw.select([value(f) for f in schema.fields])


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: its type, rows, null values and distinct values, from one pass.

    Equal values are counted before they are shuffled, so a value that fills a column costs no more than another.
    """
    columns = [(name, i, f.name, TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString()))
               for i, f in enumerate(df.schema.fields)]
    listed = df.sparkSession.createDataFrame(columns, "table_name string, place int, column_name string, column_type string")

    def text(i: int, f: T.StructField):
        c = F.col(f"`{f.name}`")
        return (c + F.lit(0.0) if f.dataType == T.DoubleType() else c).cast("string").alias(str(i))  # -0.0 is 0.0

    places = [str(i) for i in range(len(columns))]
    values = df.select([text(i, f) for i, f in enumerate(df.schema.fields)]).unpivot([], places, "place", "value")
    found = (values.groupBy("place", "value").agg(F.count("*").alias("n"))
             .groupBy(F.col("place").cast("int").alias("place"))
             .agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
                  F.count("value").alias("n_distinct")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_null", "n_distinct")]
    return listed.join(found, "place", "left").select("table_name", "column_name", "column_type", *counts)


def load_csv_release(spark: SparkSession, release: str, out: str, names: list[str] | None = None) -> DataFrame:
    """Load each table ``release/<name>.csv`` to the new Parquet table ``out/<name>.parquet``; report on all columns.

    ``names`` are tables with a declared schema, by default all of them. The folder ``out`` can then serve as
    the input folder of any job.
    """
    profiles = []
    for name in names or DECLARED:
        path = f"{out.rstrip('/')}/{name}.parquet"
        write_table(read_csv_table(spark, f"{release.rstrip('/')}/{name}.csv", DECLARED[name]), path)
        profiles.append(column_profile(read_written(spark, path, DECLARED[name]), name))
    return reduce(DataFrame.unionByName, profiles)
