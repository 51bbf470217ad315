"""Nearest-neighbour imputation with a Gower-style distance.

For a row with a missing predictor ``p``, donors are training rows (other than the
row itself) with ``p`` present. The distance to a donor is the mean, over the other
predictors present in both rows and with a nonzero training range, of
``|x - y| / range``. The fill is the mean of ``p`` over the ``k`` nearest donors,
ties broken by the donor key. Distances count to twelve decimals, so that equal ones
stay equal in whatever order their parts are summed.

The search is exact and distributed. Incomplete rows are cut into query chunks
and donors into blocks of bounded size; each (chunk, block) tile is one
``cogroup`` task that computes distances with NumPy, row by row, and emits only its
``k`` best donors per row and predictor. A final grouped step keeps the ``k`` best
of those candidates (at most ``k`` per block), so memory per task is bounded by
the tile size and never by the data size, and no donor pair is materialised as a
row. ``KnnImputer(donor_fraction=...)`` searches a hash sample of the donors
instead, an approximate mode for scoring tables too large for exact search.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.functions.columns import any_null
from tipoff.ml.preprocess import _StatsParams

QUERY_CHUNK_ROWS = 20_000
DONOR_BLOCK_ROWS = 50_000
# Fewer query rows are still cut into up to this many chunks, of 500 rows or more, to keep a cluster busy.
SMALL_CHUNKS = 24


QID = ["_qid1", "_qid2"]


def _row_id(cols: list[str]):
    """128-bit row identity from two independent 64-bit hashes of the key columns."""
    keys = [F.col(c) for c in cols]
    return [F.xxhash64(F.lit("row-id-1"), *keys).alias(QID[0]), F.xxhash64(F.lit("row-id-2"), *keys).alias(QID[1])]


def _nearest(dist: np.ndarray, n: int, slack: float) -> tuple[np.ndarray, float]:
    """Positions of all distances up to ``slack`` above a limit that at least ``n`` of them keep to, and that limit."""
    if len(dist) > n:
        # Of many distances, the smallest of every sixteen do: n of these keep to the limit too.
        few = dist[: len(dist) // 16 * 16].reshape(16, -1).min(0) if len(dist) > 64 * n else dist
        largest = np.partition(few, n - 1)[n - 1]  # NaN sorts last
        if largest < np.inf:
            return np.flatnonzero(dist <= largest + slack), largest
    return np.flatnonzero(~np.isnan(dist)), np.inf


def _tile_topk(cols: list[str], key: list[str], ranges: list[float], k: int):
    """Build the per-tile function: top-k donors per (query row, missing predictor).

    Query rows carry their row identity; donors carry the same identity (to skip
    the row itself) and their key columns (to break distance ties). A predictor that a query row lacks plays no
    part in its distances, so they are computed once for all its missing predictors.

    Distances to all donors are summed in small integers, several times faster than in doubles. Each is off by one
    step at most, so the nearest donors are among those within two steps, and only these are measured exactly.
    """
    steps = 32_000 // (2 * len(cols))  # per range of a predictor; sums of up to two ranges each fit into 16 bits
    rng = np.array([r if r is not None else 0.0 for r in ranges], dtype=float)
    usable = rng > 0

    def run(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        # Donors in key order: a stable sort by distance then breaks ties by key.
        d = d.iloc[np.lexsort([d[c].to_numpy() for c in reversed(key)])]
        qx = q[cols].to_numpy(dtype=float, na_value=np.nan)
        dx = np.ascontiguousarray(d[cols].to_numpy(dtype=float, na_value=np.nan).T)
        qid, did = (x[QID].to_numpy(dtype=np.int64) for x in (q, d))
        by_id = np.argsort(did[:, 0], kind="stable")
        low_id, high_id = (np.searchsorted(did[by_id, 0], qid[:, 0], side) for side in ("left", "right"))
        present = ~np.isnan(dx)
        scale = 1 / np.where(usable, rng, 1.0)
        low = np.nan_to_num(np.fmin.reduce(dx, 1, initial=np.nan))

        def exact(i: int, at: np.ndarray) -> np.ndarray:
            compared = np.flatnonzero(~np.isnan(qx[i]) & usable)[:, None]
            both = present[compared, at]
            parts = np.abs(dx[compared, at] - qx[i, compared]) * scale[compared]
            n = both.sum(0)
            return np.where(n > 0, np.where(both, parts, 0.0).sum(0) / np.maximum(n, 1), np.inf)

        with np.errstate(invalid="ignore", over="ignore"):
            places = np.where(present, (dx - low[:, None]) * scale[:, None] * steps, 0.0)[usable]
            asked = np.where(np.isnan(qx), 0.0, (qx - low) * scale * steps)[:, usable]
        even = bool((places <= steps + 1).all())  # not with infinite values, or donors outside the ranges
        inside = even & (np.abs(asked - steps / 2) <= 1.5 * steps).all(1)
        places = np.rint(places if even else 0 * present[usable]).astype(np.int16)
        asked = np.rint(np.where(inside[:, None], asked, 0.0)).astype(np.int16)
        mask = -present[usable].astype(np.int16)
        whole = present[usable].all(1)
        total, part = np.empty(len(d), np.int16), np.empty(len(d), np.int16)
        found = []
        known = ~np.isnan(qx)
        pattern = None
        # Rows that lack the same predictors follow each other: they share the number of predictors compared.
        for i in np.lexsort(known.T) if len(d) else []:
            if pattern is None or (known[i] != pattern).any():
                pattern = known[i]
                n = (pattern & usable).astype(np.float32) @ present.astype(np.float32)
                share, apart = 1 / (steps * np.maximum(n, 1)), np.flatnonzero(n == 0)
            if inside[i]:
                total[:] = 0
                for f in np.flatnonzero(pattern[usable]):
                    np.subtract(places[f], asked[i, f], out=part)
                    np.abs(part, out=part)
                    if not whole[f]:
                        np.bitwise_and(part, mask[f], out=part)
                    np.add(total, part, out=total)
                rough, slack = total * share, 2.01 / steps
                rough[apart] = np.inf
            else:
                rough, slack = exact(i, np.arange(len(d))), 2e-12
            own = by_id[low_id[i]:high_id[i]]
            rough[own[did[own, 1] == qid[i, 1]]] = np.nan
            near, largest = _nearest(rough, 8 * k, slack)
            dist = exact(i, near)
            for j in np.flatnonzero(~pattern):
                has = present[j, near]
                donors, best = near[has], dist[has]
                if np.count_nonzero(best <= largest) < k:
                    donors = np.flatnonzero(present[j])
                    donors = donors[_nearest(rough[donors], k, slack)[0]]
                    best = exact(i, donors)
                best = best.round(12)
                order = np.argsort(best, kind="stable")[:k]
                found.append((np.full(len(order), i), np.full(len(order), j), donors[order], best[order]))
        none = np.zeros(0, np.int64)
        i, j, at, best = (np.concatenate(x) for x in zip((none, none, none, np.zeros(0)), *found))
        return pd.DataFrame({**{c: qid[i, n] for n, c in enumerate(QID)},
                             "predictor": np.array(cols, dtype=object)[j], "dist": best,
                             **{f"d_{c}": d[c].to_numpy(dtype=np.int64)[at] for c in key}, "value": dx[j, at]})

    return run


def tile_counts(queries: int, donors: int) -> tuple[int, int]:
    """How many chunks of query rows and blocks of donors a search is cut into."""
    return (max(1, math.ceil(queries / QUERY_CHUNK_ROWS), min(SMALL_CHUNKS, queries // 500)),
            max(1, math.ceil(donors / DONOR_BLOCK_ROWS)))


def knn_fill_values(queries: DataFrame, donors: DataFrame, cols: list[str], key: list[str],
                    ranges: dict, k: int = 5, query_key: list[str] | None = None) -> DataFrame:
    """Fill values per (query row identity, predictor): the mean over the ``k`` nearest donors.

    ``donors`` carry ``key`` and ``cols``; ``queries`` carry ``query_key`` (by default
    ``key``) and ``cols``. When both use the same key, a row is never its own donor.
    Only queries with a missing predictor take part.
    """
    query_key = list(query_key or key)
    vals = [F.col(c).cast("double").alias(c) for c in cols]
    q = queries.filter(any_null(cols)).select(*_row_id(query_key), *vals)
    if query_key == list(key):
        d = donors.select(*_row_id(key), *[F.col(c) for c in key], *vals)
    else:
        d = donors.select(*[F.lit(None).cast("long").alias(c) for c in QID], *[F.col(c) for c in key], *vals)
    n_chunks, n_blocks = tile_counts(q.count(), d.count())
    qx = (q.withColumn("_qc", F.pmod(F.col(QID[0]), F.lit(n_chunks)))
          .withColumn("_db", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>"))))
    dx = (d.withColumn("_db", F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(n_blocks)))
          .withColumn("_qc", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)).cast("array<long>"))))
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in QID]
        + [T.StructField("predictor", T.StringType()), T.StructField("dist", T.DoubleType())]
        + [T.StructField(f"d_{c}", T.LongType()) for c in key]
        + [T.StructField("value", T.DoubleType())]
    )
    fn = _tile_topk(cols, key, [ranges.get(c) for c in cols], k)

    def tile(qpdf: pd.DataFrame, dpdf: pd.DataFrame) -> pd.DataFrame:
        return fn(qpdf.drop(columns=["_qc", "_db"]), dpdf.drop(columns=["_qc", "_db"]))

    # Tiles are small in bytes but long to compute. A fixed number of partitions keeps Spark from merging them.
    qx, dx = (x.repartition(2 * n_chunks * n_blocks, "_qc", "_db") for x in (qx, dx))
    cands = (qx.groupBy("_qc", "_db").cogroup(dx.groupBy("_qc", "_db"))
             .applyInPandas(tile, schema))
    best = Window.partitionBy(*QID, "predictor").orderBy(F.col("dist").asc_nulls_last(),
                                                         *[F.col(f"d_{c}") for c in key])
    kept = cands.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") <= k)
    return kept.groupBy(*QID, "predictor").agg(F.avg("value").alias("fill"))


def apply_fills(df: DataFrame, fills: DataFrame, cols: list[str], query_key: list[str]) -> DataFrame:
    """Replace nulls in ``cols`` with the fills; present values stay; output doubles."""
    wide = fills.groupBy(*QID).pivot("predictor", cols).agg(F.first("fill"))
    wide = wide.select(*QID, *[F.col(c).alias(f"_fill_{c}") for c in cols])
    out = df.select("*", *_row_id(query_key)).join(wide, QID, "left")
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_fill_{c}")) for c in cols})
    return out.drop(*[f"_fill_{c}" for c in cols], *QID)


def training_ranges(train: DataFrame, cols: list[str]) -> dict:
    row = train.agg(*[(F.max(F.col(c).cast("double")) - F.min(F.col(c).cast("double"))).alias(c)
                      for c in cols]).first()
    return {c: row[c] for c in cols}


class _KnnParams(Params):
    keyCols = Param(Params._dummy(), "keyCols", "row key columns", TypeConverters.toListString)
    k = Param(Params._dummy(), "k", "number of neighbours", TypeConverters.toInt)
    donorFraction = Param(Params._dummy(), "donorFraction", "share of donors searched (1 = exact)",
                          TypeConverters.toFloat)
    donorPath = Param(Params._dummy(), "donorPath", "where the fitted donor table is kept",
                      TypeConverters.toString)


class KnnImputerModel(Model, _StatsParams, _KnnParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills missing predictors from the nearest stored training donors."""

    def __init__(self, inputCols=None, stats=None, keyCols=None, k=5, donorFraction=1.0, donorPath=""):
        super().__init__()
        self._set(inputCols=inputCols or [], stats=stats or "{}", keyCols=keyCols or [], k=k,
                  donorFraction=donorFraction, donorPath=donorPath)

    def donors(self, spark: SparkSession) -> DataFrame:
        """The training rows that the model was fitted with."""
        return spark.read.parquet(self.getOrDefault(self.donorPath))

    def with_donors(self, path: str) -> "KnnImputerModel":
        """A copy of this model that finds its training rows at ``path``."""
        return self.copy()._set(donorPath=path)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols, key = self.getInputCols(), self.getOrDefault(self.keyCols)
        # Rows to be scored may lack the training key; they are identified by ID then.
        query_key = key if all(c in df.columns for c in key) else ["ID"]
        donors = self.donors(df.sparkSession)
        fills = knn_fill_values(df, donors, cols, key, self.getStats(), self.getOrDefault(self.k), query_key)
        return apply_fills(df, fills, cols, query_key)


class KnnImputer(Estimator, _KnnParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns training ranges and keeps the training rows as donors.

    ``donorFraction`` below 1 keeps a repeatable hash sample of the donors (approximate).
    Donors are written to ``donorPath`` so the fitted model is self-contained.
    """

    inputCols = Param(Params._dummy(), "inputCols", "predictor columns", TypeConverters.toListString)

    def __init__(self, inputCols=None, keyCols=None, k=5, donorFraction=1.0, donorPath=""):
        super().__init__()
        self._set(inputCols=inputCols or [], keyCols=keyCols or ["game_id", "ATeamID"], k=k,
                  donorFraction=donorFraction, donorPath=donorPath)

    def _fit(self, df: DataFrame) -> KnnImputerModel:
        cols = self.getOrDefault(self.inputCols)
        key = self.getOrDefault(self.keyCols)
        frac = self.getOrDefault(self.donorFraction)
        ranges = training_ranges(df, cols)
        donors = df.select(*key, *[F.col(c).cast("double").alias(c) for c in cols])
        if frac < 1.0:
            h = F.xxhash64(F.lit("donor-sample"), *[F.col(c) for c in key])
            donors = donors.filter(F.pmod(h, F.lit(1_000_000)) < F.lit(int(frac * 1_000_000)))
        path = self.getOrDefault(self.donorPath)
        donors.write.mode("errorifexists").parquet(path)
        return KnnImputerModel(cols, json.dumps(ranges), key, self.getOrDefault(self.k), frac, path)
