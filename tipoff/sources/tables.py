"""Readers for the input tables.

Parquet tables are read with their declared schema so that Catalyst prunes
columns and pushes filters into the scan; CSV files are read with a declared
schema, or with type inference for the open-ended ratings file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.columns import snake_case
from tipoff.schemas import DECLARED


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet`` with its declared schema.

    Columns present in the file but not declared are dropped; declared columns are
    cast to their declared types, so a file written with narrower integers still loads.
    A header in another style is matched by its snake-case form (``TeamID`` for ``team_id``).
    A declared column that the file lacks raises an error.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = DECLARED.get(name)
    if schema is None:
        return df
    present = {snake_case(c): c for c in reversed(df.columns)} | {c: c for c in df.columns}
    found = {f.name: present.get(f.name, present.get(snake_case(f.name))) for f in schema.fields}
    missing = [name for name, column in found.items() if column is None]
    if missing:
        raise ValueError(f"{table_path(root, name)} has no column {', '.join(missing)}")
    return df.select([F.col(f"`{found[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV with a header and a declared schema; empty and ``NA`` are null."""
    return spark.read.csv(path, schema=schema, header=True, nullValue="NA", emptyValue=None,
                          mode="PERMISSIVE")


def csv_scan_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read a wide CSV whose column types are inferred from the data."""
    return spark.read.csv(path, header=True, inferSchema=True, nullValue="NA",
                          samplingRatio=sampling_ratio)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating-point NaN into SQL NULL in every double column."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles}) if doubles else df
