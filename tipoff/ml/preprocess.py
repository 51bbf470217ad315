"""Preprocessing stages learned from training rows only.

Each stage is a ``pyspark.ml`` Estimator whose fitted Model applies plain column
expressions, so transforms stay inside whole-stage code generation. Learned
statistics are a handful of numbers per predictor: they are computed with one
distributed aggregate, kept as a JSON parameter and saved with the model.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _PredictorParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "predictor columns", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _StatsParams(_PredictorParams):
    stats = Param(Params._dummy(), "stats", "learned statistics as JSON", TypeConverters.toString)

    def getStats(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))


def conference_interaction(df: DataFrame) -> DataFrame:
    """Add ``conf_interaction_A/_B``: conference wins times conference losses for each side."""
    return df.withColumns({
        f"conf_interaction_{s}": (F.col(f"conf_wins_against_{s}") * F.col(f"conf_loss_against_{s}")).cast("long")
        for s in ("A", "B")
    })


# --- near-zero variance -------------------------------------------------------

def near_zero_variance_stats(df: DataFrame, cols: list[str], freq_cut: float = 19.0,
                             unique_cut: float = 10.0) -> DataFrame:
    """Per predictor over its non-null values: distinct count, top-two frequency ratio,
    percent unique and whether it is kept.

    A predictor is dropped when it has at most one distinct value, or when its most
    common value is more than ``freq_cut`` times as common as the second and at most
    ``unique_cut`` percent of its values are distinct. Counting is a grouped
    aggregate per (predictor, value); the top two counts come from a second small
    aggregate, so no predictor's values are ever gathered in one place.
    """
    long = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], cols, "predictor", "value")
            .filter(F.col("value").isNotNull()))
    counts = long.groupBy("predictor", "value").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("cnt").alias("n_values"),
        F.max_by("value", F.struct("cnt", F.col("value"))).alias("_top_value"),
        F.max("cnt").alias("_c1"),
    )
    second = (counts.join(top.select("predictor", "_top_value"), "predictor")
              .filter(F.col("value") != F.col("_top_value"))
              .groupBy("predictor").agg(F.max("cnt").alias("_c2")))
    stats = top.join(second, "predictor", "left")
    freq_ratio = F.when(F.col("_c2").isNotNull(), F.col("_c1") / F.col("_c2"))
    pct = F.lit(100.0) * F.col("n_distinct") / F.col("n_values")
    out = stats.select("predictor", F.col("n_distinct").cast("long").alias("n_distinct"),
                       freq_ratio.alias("freq_ratio"), pct.alias("percent_unique"))
    dropped = (F.col("n_distinct") <= 1) | ((F.col("freq_ratio") > freq_cut) & (F.col("percent_unique") <= unique_cut))
    out = out.withColumn("kept", ~F.coalesce(dropped, F.lit(False)))
    # Predictors with no non-null value at all are constant: report them as dropped.
    spark = df.sparkSession
    listed = spark.createDataFrame([(c,) for c in cols], "predictor string")
    return (listed.join(out, "predictor", "left")
            .select("predictor", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    "freq_ratio", "percent_unique", F.coalesce("kept", F.lit(False)).alias("kept")))


class NearZeroVarianceModel(Model, _StatsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Drops the predictors the fitted rule rejected."""

    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(inputCols=inputCols or [], stats=stats or "{}")

    def kept(self) -> list[str]:
        return self.getStats()["kept"]

    def dropped(self) -> list[str]:
        return [c for c in self.getInputCols() if c not in set(self.kept())]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped())


class NearZeroVariance(Estimator, _PredictorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns which predictors are constant or nearly so on the training rows."""

    def __init__(self, inputCols=None):
        super().__init__()
        self._set(inputCols=inputCols or [])

    def _fit(self, df: DataFrame) -> NearZeroVarianceModel:
        rows = near_zero_variance_stats(df, self.getInputCols()).collect()
        kept = [r["predictor"] for r in rows if r["kept"]]
        order = self.getInputCols()
        kept = [c for c in order if c in set(kept)]
        return NearZeroVarianceModel(self.getInputCols(), json.dumps({"kept": kept}))


# --- mean imputation ----------------------------------------------------------

class MeanImputerModel(Model, _StatsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with the learned training means; a predictor with no mean stays null."""

    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(inputCols=inputCols or [], stats=stats or "{}")

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getStats()
        return df.withColumns({
            c: F.coalesce(F.col(c).cast("double"), F.lit(means.get(c)).cast("double")) for c in self.getInputCols()
        })


class MeanImputer(Estimator, _PredictorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each predictor's mean over its non-null training values."""

    def __init__(self, inputCols=None):
        super().__init__()
        self._set(inputCols=inputCols or [])

    def _fit(self, df: DataFrame) -> MeanImputerModel:
        cols = self.getInputCols()
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
        return MeanImputerModel(cols, json.dumps({c: row[c] for c in cols}))


# --- centring and scaling -----------------------------------------------------

class CenterScaleModel(Model, _StatsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies ``(x - mean) / sd``; a predictor with zero or undefined sd is only centred.

    With ``fillMissing`` a value still missing becomes 0, the training mean.
    """

    fillMissing = Param(Params._dummy(), "fillMissing", "replace missing values by 0 after scaling",
                        TypeConverters.toBoolean)

    def __init__(self, inputCols=None, stats=None, fillMissing=False):
        super().__init__()
        self._set(inputCols=inputCols or [], stats=stats or "{}", fillMissing=fillMissing)

    def setFillMissing(self, value: bool) -> "CenterScaleModel":
        return self._set(fillMissing=value)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.getStats()
        out = {}
        for c in self.getInputCols():
            mean, sd = st[c]["mean"], st[c]["sd"]
            x = F.col(c).cast("double")
            centred = x - F.lit(mean) if mean is not None else x
            out[c] = centred / F.lit(sd) if sd not in (None, 0.0) else centred
            if self.getOrDefault(self.fillMissing):
                out[c] = F.coalesce(out[c], F.lit(0.0))
        return df.withColumns(out)


class CenterScale(Estimator, _PredictorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns each predictor's mean and sample standard deviation over non-null training values."""

    def __init__(self, inputCols=None):
        super().__init__()
        self._set(inputCols=inputCols or [])

    def _fit(self, df: DataFrame) -> CenterScaleModel:
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_samp(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        stats = {}
        for c in cols:
            sd = row[f"s_{c}"]
            if sd is not None and sd != sd:
                sd = None
            stats[c] = {"mean": row[f"m_{c}"], "sd": sd}
        return CenterScaleModel(cols, json.dumps(stats))
