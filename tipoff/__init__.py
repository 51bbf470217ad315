"""tipoff: head-to-head competition analytics on Spark.

Turns game results and ranking time series into team-season features, attaches
them to both sides of a matchup, and uses Spark MLlib to preprocess, tune,
backtest and score win-probability and margin models.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and choose join strategies. Learned steps are ``pyspark.ml`` stages.
"""

from pathlib import Path

__all__ = ["read_sql"]

_PACKAGE_ROOT = Path(__file__).resolve().parent


def read_sql(relative_path: str) -> str:
    """Return the text of a reference SQL file shipped inside the package.

    Reference SQL files state, in DuckDB's dialect, what some queries return;
    the test-suite runs them against the same tables and compares results.
    """
    return (_PACKAGE_ROOT / relative_path).read_text()
