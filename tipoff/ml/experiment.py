"""Tuning, refitting, scoring and recording experiments.

``run_experiment`` checks a configuration against the registry, splits the
labelled matchups, tunes a space-filling sample of parameter candidates on a
validation split, refits the best candidate, predicts the test rows, scores them
season by season and appends the score to the registry. ``score_tournament``
trains on every labelled season and writes a dated submission.

Preprocessing has no tuned parameter, so it is fitted once per split and the
assembled feature vectors are persisted; candidates then train in parallel
threads, each fit a distributed MLlib job over the same cached vectors.
"""

from __future__ import annotations

import datetime as _dt
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml import metrics
from tipoff.ml.models import (
    finish_preprocessing,
    fit_boosted,
    fit_preprocessing,
    kept_predictors,
    make_estimator,
    prediction_columns,
    with_label,
)
from tipoff.ml.preprocess import NearZeroVarianceModel
from tipoff.ml.sampling import stratified_split, validation_split
from tipoff.ml.tuning import candidate_predictions, space_filling_grid
from tipoff.operators.registry import earlier_runs, unseen_runs
from tipoff.schemas import RUN_KEY, RUNS, SHIPPED_PREDICTORS
from tipoff.sources.runs import RunRegistry
from tipoff.sources.sinks import prediction_sink, read_written, write_table

@dataclass
class Experiment:
    """One experiment configuration, in the registry's vocabulary."""

    type_of_model: str = "rand_forest"
    mode: str = "classification"
    predictors: list[str] = field(default_factory=lambda: list(SHIPPED_PREDICTORS))
    grid_size: int = 100
    notes: str = ""
    seed: int = 345
    parallelism: int = 4
    ranges: dict = field(default_factory=dict)
    interactions: list[tuple[str, str]] = field(default_factory=list)

    @property
    def label(self) -> str:
        return "win" if self.mode == "classification" else "win_by"

    @property
    def formula(self) -> str:
        return f"{self.label} ~ " + " + ".join([*self.predictors, *(f"{a}:{b}" for a, b in self.interactions)])

    def registry_row(self, spark: SparkSession, performance, measure: str) -> DataFrame:
        return spark.createDataFrame(
            [(self.type_of_model, self.mode, self.formula, int(self.grid_size), self.notes or None,
              None if performance is None else float(performance), measure)], RUNS)


class AlreadyRun(Exception):
    """The configuration is already in the registry."""

    def __init__(self, earlier: DataFrame):
        super().__init__("this configuration has been run before")
        self.earlier = earlier


# A prepared fitting table is cut into partitions of at most MOST_FIT_ROWS rows. Tree learners go
# through all rows once per tree and level, so a smaller table is spread as well, over up to
# FIT_PARTITIONS tasks of about LEAST_FIT_ROWS rows or more. Each further partition adds a copy of the split
# statistics. The count depends on the rows alone, so a refit gives the same model on any cluster.
MOST_FIT_ROWS, LEAST_FIT_ROWS, FIT_PARTITIONS = 200_000, 4_000, 24


def fit_partitions(rows: int) -> int:
    """How many partitions a fitting table of ``rows`` rows gets."""
    return max(1, math.ceil(rows / MOST_FIT_ROWS), min(FIT_PARTITIONS, rows // LEAST_FIT_ROWS))


def _staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, read it back and cache it over as many partitions as it needs.

    Writing cuts the lineage: the many fits, scorings and metric queries of a
    search then plan over a plain Parquet scan instead of the whole feature and
    imputation pipeline, and a lost executor recomputes from the written files.
    """
    df.write.mode("errorifexists").parquet(path)
    back = df.sparkSession.read.parquet(path)
    n = back.count()
    # Place and order rows by their key, so seeded learners see the same rows in
    # the same order whatever the file layout, and a refit gives the same model.
    key = [c for c in ("ID", "game_id", "ATeamID") if c in back.columns]
    parts = fit_partitions(n)
    placed = back.repartition(parts, *key).sortWithinPartitions(*key) if key else back.repartition(parts)
    return placed.persist(StorageLevel.MEMORY_AND_DISK)


def _persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def prepare(train: DataFrame, rows: DataFrame | None, exp: Experiment, work_dir: str, tag: str,
            donor_fraction: float = 1.0, varied: NearZeroVarianceModel | None = None):
    """Fit preprocessing on ``train`` and return (model, prepared train, prepared rows).

    ``varied`` is a filter of near-constant predictors that was fitted elsewhere.
    """
    imputed_path = f"{work_dir}/imputed_{tag}"
    prep = fit_preprocessing(train, exp.predictors, f"{work_dir}/donors_{tag}", donor_fraction=donor_fraction,
                             imputed_path=imputed_path, interactions=exp.interactions, varied=varied)
    imputed = train.sparkSession.read.parquet(imputed_path)
    tr = _staged(with_label(finish_preprocessing(prep, imputed), exp.mode), f"{work_dir}/prepared_{tag}/train")
    ro = (_staged(with_label(prep.transform(rows), exp.mode), f"{work_dir}/prepared_{tag}/rows")
          if rows is not None else None)
    return prep, tr, ro


def _fit(exp: Experiment, params: dict, train: DataFrame, n_features: int):
    if exp.type_of_model == "boost_tree":
        return fit_boosted(exp.mode, params, train, n_features, exp.seed)
    return make_estimator(exp.type_of_model, exp.mode, params, n_features, exp.seed).fit(train)


def _metric_columns(mode: str) -> dict:
    if mode == "classification":
        return {"accuracy": metrics.accuracy_column(), "kappa": metrics.kappa_column()}
    return {"rmse": metrics.rmse_column(), "rsq": metrics.rsq_column(), "ccc": metrics.ccc_column()}


def _validation_metrics(exp: Experiment, scored: DataFrame) -> dict:
    """All validation metrics of scored rows from one aggregation."""
    return scored.agg(*(c.alias(name) for name, c in _metric_columns(exp.mode).items())).first().asDict()


def tuning_predictions(prepared: tuple, exp: Experiment, path: str) -> DataFrame:
    """Fit every candidate on the analysis rows and keep its predictions for each assessment row.

    ``prepared`` is what ``prepare`` returned for the two. One row per candidate and assessment row: ``candidate``,
    its parameters, the row's key, season and outcome, and the prediction; written to the new table ``path``.
    """
    prep, tr, va = prepared
    n_features = len(kept_predictors(prep))
    grid = space_filling_grid(exp.type_of_model, exp.grid_size, n_features, exp.seed, exp.ranges)
    keep = ["game_id", "ATeamID", "Season", exp.label]
    return candidate_predictions(tr, va, exp.type_of_model, exp.mode, grid, n_features, path, keep, exp.seed,
                                 exp.parallelism)


def candidate_metrics(predictions: DataFrame, mode: str) -> DataFrame:
    """Each candidate's parameters and validation metrics from its predictions."""
    known = {"game_id", "ATeamID", "Season", "win", "win_by", "pred", "pred_win", "pred_lose", "pred_class"}
    params = [c for c in predictions.columns if c not in known]
    return predictions.groupBy(*params).agg(*(c.alias(name) for name, c in _metric_columns(mode).items()))


def tune_grid(analysis: DataFrame, assessment: DataFrame, exp: Experiment, work_dir: str) -> DataFrame:
    """Fit every candidate on the analysis rows and measure it on the assessment rows.

    Returns one row per candidate: its id, parameters and validation metrics.
    """
    prepared = prepare(analysis, assessment, exp, work_dir, "tune")
    found = candidate_metrics(tuning_predictions(prepared, exp, f"{work_dir}/candidates"), exp.mode).persist()
    found.count()
    for rows in prepared[1:]:
        rows.unpersist()
    return found


def select_best(results: DataFrame, metric: str) -> dict:
    """The candidate with the highest accuracy/kappa/rsq or the lowest rmse; ties by id."""
    order = F.col(metric).asc_nulls_last() if metric == "rmse" else F.col(metric).desc_nulls_last()
    row = results.orderBy(order, F.col("candidate")).first()
    return {k: v for k, v in row.asDict().items()
            if k not in ("candidate", "accuracy", "kappa", "rmse", "rsq", "ccc")}


@dataclass
class Fitted:
    """A fitted model with its preprocessing and the scored rows.

    ``scored`` reads the cached prepared rows; ``release`` frees them once the
    predictions have been consumed or written.
    """

    scored: DataFrame
    model: object
    prep: object
    prepared_rows: DataFrame

    def release(self) -> None:
        self.prepared_rows.unpersist()


def fit_predict(train: DataFrame, rows: DataFrame, exp: Experiment, params: dict, work_dir: str, tag: str,
                donor_fraction: float = 1.0) -> Fitted:
    """Fit preprocessing and the model on ``train`` and score ``rows``."""
    prep, tr, ro = prepare(train, rows, exp, work_dir, tag, donor_fraction)
    n_features = len(kept_predictors(prep))
    model = _fit(exp, params, tr, n_features)
    tr.unpersist()
    return Fitted(prediction_columns(model.transform(ro), exp.mode), model, prep, ro)


def fit_workflow(train: DataFrame, exp: Experiment, params: dict, work_dir: str, tag: str):
    """Fit preprocessing and the model on ``train``; returns both, ready to be saved together."""
    prep, tr, _ = prepare(train, None, exp, work_dir, tag)
    model = _fit(exp, params, tr, len(kept_predictors(prep)))
    tr.unpersist()
    return prep, model


def season_score(exp: Experiment, predictions: DataFrame):
    """(score, measure): season log loss for classification, season RMSE for regression."""
    if exp.mode == "classification":
        return metrics.season_log_loss(predictions).first()["season_log_loss"], "kaggle"
    return metrics.season_rmse(predictions).first()["season_rmse"], "rmse"


def configuration(spark: SparkSession, exp: Experiment) -> DataFrame:
    """The columns that identify an experiment in the registry."""
    return exp.registry_row(spark, None, "").select(*RUN_KEY)


def check_registry(spark: SparkSession, exp: Experiment, runs: DataFrame) -> None:
    """Raise ``AlreadyRun`` when the configuration is already recorded."""
    if unseen_runs(configuration(spark, exp), runs).isEmpty():
        raise AlreadyRun(earlier_runs(configuration(spark, exp), runs))


def tuning_split(data: DataFrame, key: list[str], prop: float = 0.75, seed: int = 123):
    """Split each season's rows at random: (rows to fit and measure candidates, the rest, fitting rows, measured rows)."""
    split = stratified_split(data, "Season", prop, seed, key)
    kept, rest = (split.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    roles = validation_split(kept, "Season", 0.8, 234, key)
    return kept, rest, *(roles.filter(F.col("role") == role).drop("role") for role in ("analysis", "assessment"))


def best_parameters(candidates: DataFrame, mode: str) -> dict:
    """The parameters with the highest validation accuracy or lowest RMSE among ``candidate_metrics``."""
    return select_best(candidates, "accuracy" if mode == "classification" else "rmse")


def backtest(spark: SparkSession, train: DataFrame, test: DataFrame, exps: list[tuple[Experiment, dict]], work_dir: str,
             registry: RunRegistry | None = None) -> list[DataFrame]:
    """Fit each experiment with its parameters on ``train`` and predict ``test``.

    The experiments share mode and predictors, so rows are prepared once for all. Each one's season score goes to
    ``registry``, unless the configuration is recorded there. Returns a written table of predictions per experiment.
    """
    mode = exps[0][0].mode
    prep, tr, te = prepare(train, test, exps[0][0], work_dir, "final")
    found = []
    for exp, params in exps:
        scored = prediction_columns(_fit(exp, params, tr, len(kept_predictors(prep))).transform(te), mode)
        pred = ["pred_win", "pred_class"] if mode == "classification" else ["pred"]
        path = f"{work_dir}/predictions_{exp.type_of_model}"
        write_table(scored.select("game_id", "ATeamID", "Season", exp.label, *pred), path)
        found.append(read_written(spark, path))
        if registry and not unseen_runs(configuration(spark, exp), registry.runs()).isEmpty():
            registry.record(exp.registry_row(spark, *season_score(exp, found[-1])))
    tr.unpersist()
    te.unpersist()
    return found


def run_experiment(spark: SparkSession, data: DataFrame, prediction_data: DataFrame, exp: Experiment,
                   registry: RunRegistry | None, work_dir: str, submission_mode: bool = False,
                   tuning: DataFrame | None = None) -> dict:
    """Split, tune, refit and predict; record the season score unless in submission mode.

    ``tuning`` gives the candidates' validation metrics where the same data was tuned before.

    Returns a dict with ``predictions`` (DataFrame), ``tuning`` (DataFrame), ``best``
    parameters, ``holdout`` metrics of the refit on the initial split, and, when
    recorded, ``score`` and ``measure``.
    """
    if not submission_mode and registry:
        check_registry(spark, exp, registry.runs())
    key = ["game_id", "ATeamID"] if "game_id" in data.columns else ["ID"]
    train_part, test_part, analysis, assessment = tuning_split(_persist(data), key)
    tuning = tuning or tune_grid(analysis, assessment, exp, work_dir)
    best = best_parameters(tuning, exp.mode)
    held = fit_predict(train_part, test_part, exp, best, work_dir, "holdout")
    holdout = _validation_metrics(exp, held.scored)
    held.release()
    final = fit_predict(data, prediction_data, exp, best, work_dir, "final")
    predictions = final.scored
    out = {"predictions": predictions, "tuning": tuning, "best": best, "holdout": holdout,
           "model": final.model, "preprocessing": final.prep, "fitted": final}
    if not submission_mode:
        score, measure = season_score(exp, predictions)
        out.update(score=score, measure=measure)
        if registry:
            registry.record(exp.registry_row(spark, score, measure))
    data.unpersist()
    return out


def next_run_id(spark: SparkSession, root: str, mode: str, run_date: str) -> int:
    """One more than the largest run id already written for this mode and date."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/mode={mode}/run_date={run_date}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 1
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("run_id="):
            try:
                ids.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return max(ids, default=0) + 1


def write_submission(spark: SparkSession, predictions: DataFrame, mode: str, root: str,
                     run_date: str | None = None) -> str:
    """Project predictions to ``ID, Pred`` and keep them as a new dated run; returns its folder."""
    pred = "pred_win" if mode == "classification" else "pred"
    sub = predictions.select("ID", F.col(pred).alias("Pred"))
    day = run_date or _dt.date.today().isoformat()
    return prediction_sink(sub, root, mode, day, next_run_id(spark, root, mode, day))
