"""The experiment registry: an append-only table of runs and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.schemas import RUN_KEY, RUNS

RUN_COLUMNS = [f.name for f in RUNS.fields]


def _notes_key(col="notes"):
    """Null and empty notes are the same configuration; both read as null."""
    return F.when(F.col(col) == "", F.lit(None).cast("string")).otherwise(F.col(col))


def best_registered_run(runs: DataFrame) -> DataFrame:
    """Per performance measure, every run with the lowest score (lower is better); null scores ignored.

    One aggregate finds each measure's minimum; a join keeps all runs tied at it.
    """
    scored = runs.filter(F.col("model_performance").isNotNull())
    best = scored.groupBy("performance_measure").agg(F.min("model_performance").alias("_best"))
    return (scored.join(best, "performance_measure", "inner")
            .filter(F.col("model_performance") == F.col("_best"))
            .select(*RUN_COLUMNS))


def registry_duplicates(runs: DataFrame) -> DataFrame:
    """Configurations recorded more than once, with their count and score range."""
    keyed = runs.withColumn("notes", _notes_key())
    return (keyed.groupBy(*RUN_KEY)
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.min("model_performance").alias("min_performance"),
                 F.max("model_performance").alias("max_performance"))
            .filter(F.col("n_runs") >= 2))


def unseen_runs(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Candidate configurations with no earlier run; any match rejects a candidate.

    Keys compare with null-safe equality, so a null key matches a null key.
    """
    c = candidates.withColumn("notes", _notes_key())
    r = runs.withColumn("notes", _notes_key()).select(*RUN_KEY).distinct()
    cond = None
    for k in RUN_KEY:
        term = c[k].eqNullSafe(r[k])
        cond = term if cond is None else cond & term
    return c.join(r, cond, "left_anti")


def earlier_runs(candidates: DataFrame, runs: DataFrame) -> DataFrame:
    """Registry rows that share a candidate's configuration (to report their scores)."""
    c = candidates.withColumn("notes", _notes_key()).select(*RUN_KEY)
    r = runs.withColumn("notes", _notes_key())
    cond = None
    for k in RUN_KEY:
        term = r[k].eqNullSafe(c[k])
        cond = term if cond is None else cond & term
    return r.join(c, cond, "left_semi")
