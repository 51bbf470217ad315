"""Column expressions shared across operators and learned stages.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and keep SQL's null semantics explicit.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` would turn it into a bound)."""
    return F.when(c > hi, F.lit(hi)).when(c < lo, F.lit(lo)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """Floating-point NaN becomes SQL NULL, so averages and counts skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def any_null(cols: list[str]) -> Column:
    """True when any of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def unite(cols: list[str], sep: str = "_") -> Column:
    """Join columns into one string key; a null part prints as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in cols])


def snake_case(name: str) -> str:
    """Convert a header to snake_case: ``TeamID`` -> ``team_id``, ``Last 3 (Off)`` -> ``last_3_off``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return s or "x"
