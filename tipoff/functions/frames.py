"""DataFrame-level helpers for reshaping steps whose intended semantics differ from Spark's defaults.

Each is a few built-in DataFrame calls. They exist where the obvious Spark call
does something subtly different: ``regexp_replace`` replaces every match,
``round`` rounds halves up, ``row_number`` drops ties, a plain ``cast`` raises
in ANSI mode, and column matching by name is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_matching(df: DataFrame, prefix: str | None = None, contains: str | None = None,
                    first: str | None = None, last: str | None = None) -> list[str]:
    """Names of the columns that start with ``prefix``, contain ``contains`` (both ignoring case)
    or lie between ``first`` and ``last`` inclusive, in table order."""
    cols = df.columns
    if first is not None or last is not None:
        lo = cols.index(first) if first is not None else 0
        hi = cols.index(last) if last is not None else len(cols) - 1
        cols = cols[lo:hi + 1]
    if prefix is not None:
        cols = [c for c in cols if c.lower().startswith(prefix.lower())]
    if contains is not None:
        cols = [c for c in cols if contains.lower() in c.lower()]
    return cols


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in one projection, so swapping two names is safe."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def rename_prefix(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace a leading ``old`` with ``new`` in every column name that has it."""
    return df.toDF(*[new + c[len(old):] if c.startswith(old) else c for c in df.columns])


def relocate(df: DataFrame, cols: list[str], after: str | None = None) -> DataFrame:
    """Move ``cols`` to the front, or to just after column ``after``."""
    rest = [c for c in df.columns if c not in cols]
    if after is None:
        return df.select(*cols, *rest)
    i = rest.index(after) + 1
    return df.select(*rest[:i], *cols, *rest[i:])


def map_columns(df: DataFrame, cols: list[str], fn) -> DataFrame:
    """Apply one column expression ``fn(col)`` to each of ``cols``."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def split_by(df: DataFrame, condition: Column, names: tuple[str, str] = ("yes", "no")) -> dict[str, DataFrame]:
    """Two tables: rows where ``condition`` holds, and the rest (including a null condition)."""
    hit = F.coalesce(condition, F.lit(False))
    return {names[0]: df.filter(hit), names[1]: df.filter(~hit)}


def pivot_mean(df: DataFrame, ids: list[str], name: str, value: str, names: list[str]) -> DataFrame:
    """Long to wide: one column per listed name holding the mean of its values; absent cells are null.

    Listing the names up front spares Spark a pass to find them.
    """
    return df.groupBy(*ids).pivot(name, names).agg(F.avg(value))


def sort_rows(df: DataFrame, keys: list[str], tie_break: list[str] | None = None) -> DataFrame:
    """Ascending multi-key sort with nulls last; ``tie_break`` columns make the order total."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in keys + list(tie_break or [])])


def top_per_group(df: DataFrame, keys: list[str], col: str, n: int = 1, descending: bool = True) -> DataFrame:
    """Each group's ``n`` best rows by ``col`` (highest when ``descending``), keeping every row
    tied with the last one kept; rows with a null ``col`` are never best.

    With ``n`` = 1 the best value per group comes from a partially aggregated
    ``max``/``min`` and a null-safe join back on the keys (one small row per group, which
    adaptive execution broadcasts when it is measured small), so a group holding a large share of
    the rows is never sorted in one task. Larger ``n`` ranks within a window.
    """
    if n == 1:
        best = (F.max if descending else F.min)(col).alias("_best")
        tops = df.groupBy(*keys).agg(best)
        tops = tops.select(*[F.col(k).alias(f"_key_{k}") for k in keys], "_best")
        same = [df[k].eqNullSafe(tops[f"_key_{k}"]) for k in keys]
        return (df.join(tops, same, "inner").filter(F.col(col) == F.col("_best"))
                .drop("_best", *[f"_key_{k}" for k in keys]))
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.filter(F.col(col).isNotNull()).withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") <= n).drop("_rank"))


def replace_first(c: Column, pattern: str, repl: str = "") -> Column:
    """Replace only the first match of ``pattern`` with the literal text ``repl``.

    ``regexp_replace`` replaces every match; anchoring a lazy prefix to the start
    of the text makes it stop at the first one.
    """
    literal = repl.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(c, f"(?s)^(.*?)(?:{pattern})", "$1" + literal)


def safe_cast(c: Column, type_name: str) -> Column:
    """Cast to ``type_name``; text that does not parse gives null instead of an error."""
    return c.try_cast(type_name)


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round to ``digits`` places with halves going to the even neighbour."""
    return F.bround(c, digits)


def parse_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else gives null."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))

