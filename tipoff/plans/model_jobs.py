"""Runnable model jobs over the labelled tournament matchups.

The matchup feature table is built from the input folder and written once per
application and input folder into the application's own folder (cutting the
long feature lineage so every fit reads a small materialised table); every
model job then learns from the training seasons only.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml import experiment as ex
from tipoff.ml.knn import KnnImputer
from tipoff.ml.metrics import compared_models, season_scores
from tipoff.ml.models import make_estimator
from tipoff.ml.preprocess import (
    CenterScale,
    MeanImputer,
    NearZeroVariance,
    conference_interaction,
    near_zero_variance_stats,
)
from tipoff.ml.sampling import stratified_split, validation_split
from tipoff.ml.workflow import is_workflow, load_workflow, save_workflow
from tipoff.operators import matchups as mu
from tipoff.operators.games import temporal_split
from tipoff.operators.registry import earlier_runs
from tipoff.plans.inputs import FeatureSet, Inputs, input_stamp, written_once
from tipoff.plans.jobs import FULL_SIDE_COLUMNS
from tipoff.schemas import MARGIN_PREDICTORS, SHIPPED_PREDICTORS
from tipoff.session import fresh_dir, path_exists, run_dir, shared_dir
from tipoff.sources.runs import RunRegistry
from tipoff.sources.sinks import write_table
from tipoff.sources.tables import table_path
from tipoff.sources.versions import new_version
from tipoff.streaming.scoring import run_scoring_stream

KEY = ["game_id", "ATeamID"]
# Tables the matchup features are built from.
INPUT_TABLES = ["regular_games", "tourney_games", "ordinals", "seeds", "conferences", "team_ratings", "matchup_ids"]

FOREST_PARAMS = {"mtry": 5, "min_n": 20, "trees": 200}
BOOST_PARAMS = {"mtry": 10, "trees": 100, "min_n": 10, "tree_depth": 3, "learn_rate": 0.05,
                "loss_reduction": 1e-6, "sample_size": 0.8}
ELASTIC_NET_PARAMS = {"penalty": 0.05, "mixture": 0.5}


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's intermediate tables."""
    return fresh_dir(spark, f"work/{name}")


def _once(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per application and state of the input folder; read it back."""
    stamp = "|".join(input_stamp(spark, table_path(root, t)) for t in INPUT_TABLES)
    return written_once(spark, stamp, name, build)


def materialised_matchups(spark: SparkSession, root: str, cutoff: int = 2015) -> DataFrame:
    """The full matchup feature table with its Train/Test split, written once and read back."""
    return _once(spark, root, f"labelled_{cutoff}", lambda: temporal_split(
        FeatureSet(Inputs(spark, root), shared_games=True).matchup_features(FULL_SIDE_COLUMNS), cutoff))


def materialised_scoring(spark: SparkSession, root: str) -> DataFrame:
    return _once(spark, root, "scoring",
                 lambda: FeatureSet(Inputs(spark, root), shared_games=True).scoring_matchups(FULL_SIDE_COLUMNS))


def _train(mf: DataFrame) -> DataFrame:
    return mf.filter(F.col("split") == "Train")


def _predictor_table(df: DataFrame) -> DataFrame:
    return df.select(*KEY, *[F.col(c).cast("double").alias(c) for c in SHIPPED_PREDICTORS])


# --- preprocessing queries ----------------------------------------------------

def near_zero_variance(spark: SparkSession, root: str) -> DataFrame:
    mf = materialised_matchups(spark, root)
    return near_zero_variance_stats(_train(mf), SHIPPED_PREDICTORS)


def knn_impute(spark: SparkSession, root: str, donor_fraction: float = 1.0, k: int = 5) -> DataFrame:
    mf = materialised_matchups(spark, root)
    name = "donors_exact" if donor_fraction >= 1.0 else "donors_sampled"
    model = KnnImputer(inputCols=SHIPPED_PREDICTORS, keyCols=KEY, k=k, donorFraction=donor_fraction,
                       donorPath=f"{work_dir(spark, 'knn')}/{name}").fit(_train(mf))
    return _predictor_table(model.transform(mf))


def knn_impute_sampled(spark: SparkSession, root: str) -> DataFrame:
    """kNN imputation searching a repeatable half sample of the training donors."""
    return knn_impute(spark, root, donor_fraction=0.5)


def center_scale(spark: SparkSession, root: str) -> DataFrame:
    mf = materialised_matchups(spark, root)
    return _predictor_table(CenterScale(inputCols=SHIPPED_PREDICTORS).fit(_train(mf)).transform(mf))


def mean_impute(spark: SparkSession, root: str) -> DataFrame:
    mf = materialised_matchups(spark, root)
    return _predictor_table(MeanImputer(inputCols=SHIPPED_PREDICTORS).fit(_train(mf)).transform(mf))


def conference_interaction_terms(spark: SparkSession, root: str) -> DataFrame:
    fs = FeatureSet(Inputs(spark, root))
    return conference_interaction(fs.matchup_features()).select(*KEY, "conf_interaction_A", "conf_interaction_B")


def stratified_split_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = FeatureSet(Inputs(spark, root)).labelled_matchups.select(*KEY, "Season")
    return stratified_split(rows, "Season", 0.75, 123, KEY).select(*KEY, "Season", "split")


def validation_split_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = FeatureSet(Inputs(spark, root)).labelled_matchups.select(*KEY, "Season")
    train = stratified_split(rows, "Season", 0.75, 123, KEY).filter(F.col("split") == "train").drop("split")
    return validation_split(train, "Season", 0.8, 234, KEY).select(*KEY, "Season", "role")


# --- models -------------------------------------------------------------------

def _predict_test(spark: SparkSession, root: str, family: str, mode: str, params: dict) -> DataFrame:
    mf = materialised_matchups(spark, root)
    exp = ex.Experiment(type_of_model=family, mode=mode)
    scored = ex.fit_predict(_train(mf), mf.filter(F.col("split") == "Test"), exp, params,
                            work_dir(spark, f"{family}_{mode}"), "test").scored
    if mode == "classification":
        return scored.select(*KEY, "Season", "pred_win", "pred_lose", "pred_class")
    return scored.select(*KEY, "Season", "pred")


def forest_classifier(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    return _predict_test(spark, root, "rand_forest", "classification", params or FOREST_PARAMS)


def forest_regressor(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    return _predict_test(spark, root, "rand_forest", "regression", params or FOREST_PARAMS)


def elastic_net_classifier(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    return _predict_test(spark, root, "logistic_reg", "classification", params or ELASTIC_NET_PARAMS)


def boosted_classifier(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    return _predict_test(spark, root, "boost_tree", "classification", params or BOOST_PARAMS)


def boosted_regressor(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    return _predict_test(spark, root, "boost_tree", "regression", params or BOOST_PARAMS)


def _candidates(spark: SparkSession, root: str, exp: ex.Experiment) -> DataFrame:
    """The validation predictions of every candidate of ``exp``, tuned within the training seasons.

    Kept for this application and state of the input folder: jobs that tune the same way share one search.
    """
    def search() -> DataFrame:
        *_, analysis, assessment = ex.tuning_split(_train(materialised_matchups(spark, root)), KEY)
        work = work_dir(spark, "tuning")
        return ex.tuning_predictions(ex.prepare(analysis, assessment, exp, work, "tune"), exp, f"{work}/candidates")

    searched = (exp.type_of_model, exp.mode, exp.predictors, exp.interactions, exp.grid_size, exp.seed, exp.ranges)
    return _once(spark, root, f"candidates_{hashlib.sha1(repr(searched).encode()).hexdigest()[:16]}", search)


def tune_grid(spark: SparkSession, root: str, grid_size: int = 100, family: str = "rand_forest",
              mode: str = "classification") -> DataFrame:
    """Validation metrics of a space-filling candidate sample, tuned as an experiment would."""
    exp = ex.Experiment(type_of_model=family, mode=mode, grid_size=grid_size)
    return ex.candidate_metrics(_candidates(spark, root, exp), mode)


BACKTEST = "game_id long, ATeamID long, Season long, win string, n_train long, pred_win double, pred_class string"
TUNING_COLUMNS = ["candidate", "game_id", "ATeamID", "Season", "mtry", "min_n", "trees", "win", "pred_win", "pred_class"]


def tuning_predictions(spark: SparkSession, root: str, grid_size: int = 100) -> DataFrame:
    """Every forest candidate's win predictions for the validation rows, to compare candidates by any measure."""
    return _candidates(spark, root, ex.Experiment(grid_size=grid_size)).select(*TUNING_COLUMNS)


def _tuned_backtest(spark: SparkSession, root: str, exps: list[ex.Experiment], registry: str | None) -> list[DataFrame]:
    """Refit each experiment's best candidate on all training seasons, predict the test seasons and record the score."""
    mf = materialised_matchups(spark, root)
    tuned = [(e, ex.best_parameters(ex.candidate_metrics(_candidates(spark, root, e), e.mode), e.mode)) for e in exps]
    return ex.backtest(spark, _train(mf), mf.filter(F.col("split") == "Test"), tuned, work_dir(spark, "backtest"),
                       run_registry(spark, root, registry))


def compare_models(spark: SparkSession, root: str, grid_size: int = 100, registry: str | None = None) -> DataFrame:
    """Tune all model families on the training seasons and compare their season log loss on the test seasons."""
    exps = [ex.Experiment(type_of_model=f, grid_size=grid_size, notes="comparison of model families")
            for f in ("rand_forest", "logistic_reg", "boost_tree")]
    found = _tuned_backtest(spark, root, exps, registry)
    labelled = [p.withColumn("type_of_model", F.lit(e.type_of_model)) for e, p in zip(exps, found)]
    return compared_models(reduce(DataFrame.unionByName, labelled))


def margin_model(spark: SparkSession, root: str, grid_size: int = 100, registry: str | None = None) -> DataFrame:
    """Tune a forest for the margin on its own predictors and predict every matchup of the test seasons."""
    exp = ex.Experiment(mode="regression", predictors=MARGIN_PREDICTORS, grid_size=grid_size, notes="margin model")
    return _tuned_backtest(spark, root, [exp], registry)[0].select(*KEY, "Season", "win_by", "pred")


def _side_by_side(jobs: list, parallelism: int = 4) -> list:
    """Run jobs that each fit a small model in parallel threads; results in order."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda job: job(), jobs))


def season_backtest(spark: SparkSession, root: str, params: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Predict every season's tournament with a forest that learned from earlier seasons only.

    Returns each predicted matchup with the number of rows learned from. The log loss and accuracy of each season are
    written to ``season_scores`` in ``out_dir``, or in a new folder of this application.
    """
    mf = materialised_matchups(spark, root).drop("split")
    rows = dict(mf.groupBy("Season").count().collect())  # a row per season
    exp, work = ex.Experiment(), work_dir(spark, "season_backtest")

    def forecast(season: int):
        earlier = sum(n for s, n in rows.items() if s < season)
        found = ex.backtest(spark, mf.filter(F.col("Season") < season), mf.filter(F.col("Season") == season),
                            [(exp, params or FOREST_PARAMS)], f"{work}/{season}")[0]
        return found.withColumn("n_train", F.lit(earlier).cast("long"))

    forecasts = _side_by_side([partial(forecast, s) for s in sorted(rows)[1:]])
    if not forecasts:
        return spark.createDataFrame([], BACKTEST)
    found = reduce(DataFrame.unionByName, forecasts)
    write_table(season_scores(found), new_version(f"{out_dir.rstrip('/') if out_dir else work}/season_scores"))
    return found.select(*KEY, "Season", "win", "n_train", "pred_win", "pred_class")


def feature_ablation(spark: SparkSession, root: str, params: dict | None = None, registry: str | None = None) -> DataFrame:
    """What each feature is worth: the test seasons' log loss of a forest that does without it.

    A feature is a predictor's values for both teams. ``loss_change`` is the loss without it minus that with all
    predictors; above 0 the feature helps. Every model goes to the registry with its predictors and loss.
    """
    mf = materialised_matchups(spark, root)
    train, test = _train(mf), mf.filter(F.col("split") == "Test")
    runs, work = run_registry(spark, root, registry), work_dir(spark, "feature_ablation")
    features = list(dict.fromkeys(p[:-2] for p in SHIPPED_PREDICTORS))

    def without(feature: str):
        left = [p for p in SHIPPED_PREDICTORS if p[:-2] != feature]
        exp = ex.Experiment(predictors=left, grid_size=1, notes="feature ablation")
        found = ex.backtest(spark, train, test, [(exp, params or FOREST_PARAMS)], f"{work}/{feature}", runs)[0]
        return feature, len(left), ex.season_score(exp, found)[0]

    losses = _side_by_side([partial(without, f) for f in ["none", *features]])
    every = losses[0][2]
    return spark.createDataFrame([(f, n, loss, None if loss is None else loss - every) for f, n, loss in losses],
                                 "left_out string, n_predictors long, season_log_loss double, loss_change double")


def feature_importance(spark: SparkSession, root: str, params: dict | None = None) -> DataFrame:
    """Impurity importance of a random forest fitted on every labelled matchup, for the predictors that vary in training."""
    mf = materialised_matchups(spark, root)
    varied = NearZeroVariance(inputCols=SHIPPED_PREDICTORS).fit(_train(mf))
    kept = varied.kept()
    _, rows, _ = ex.prepare(mf, None, ex.Experiment(), work_dir(spark, "importance"), "all", varied=varied)
    forest = make_estimator("rand_forest", "classification", dict(FOREST_PARAMS, **(params or {})), len(kept))
    importance = forest.fit(rows).featureImportances.toArray().tolist()
    rows.unpersist()
    return spark.createDataFrame(list(zip(kept, importance)), "predictor string, importance double")


# --- scoring a stream with a saved model ---------------------------------------

def saved_forest(spark: SparkSession, root: str, params: dict | None = None, path: str | None = None) -> str:
    """Where the win forest of all labelled seasons is saved, with its preprocessing; fitted only if it isn't yet.

    Without ``path`` it is kept for this application and state of the input folder.
    """
    params = params or FOREST_PARAMS
    stamp = "|".join(input_stamp(spark, table_path(root, t)) for t in INPUT_TABLES) + str(sorted(params.items()))
    base = path or f"{run_dir(spark)}/workflows/{hashlib.sha1(stamp.encode()).hexdigest()[:16]}"
    folder, attempt = base, 0
    while path_exists(spark, folder) and not is_workflow(spark, folder):  # a save that was stopped
        attempt += 1
        folder = f"{base}-retry{attempt}"
    if not is_workflow(spark, folder):
        prep, model = ex.fit_workflow(materialised_matchups(spark, root).drop("split"), ex.Experiment(), params,
                                      work_dir(spark, "saved_forest"), "all")
        save_workflow(spark, prep, model, folder)
    return folder


def score_matchup_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                         params: dict | None = None) -> DataFrame:
    """Stream the matchup ids and return each one's win probability by the saved forest.

    With ``out_dir`` the model, scores and checkpoint last: a later call loads the model and scores new files only.
    """
    base = out_dir.rstrip("/") if out_dir else fresh_dir(spark, "tables/matchup_scores")
    workflow = load_workflow(spark, saved_forest(spark, root, params, f"{base}/workflow" if out_dir else None))
    features = FeatureSet(Inputs(spark, root), shared_games=True)
    teams = _once(spark, root, "team_dimension", lambda: features.dimension(mu.ALL_TEAM_COLUMNS))
    conferences = _once(spark, root, "conference_records", lambda: features.conference_records)
    return run_scoring_stream(spark, table_path(root, "matchup_ids"), workflow, teams, conferences, FULL_SIDE_COLUMNS,
                              f"{base}/scores", f"{base}/checkpoint")


# --- experiments --------------------------------------------------------------

def run_registry(spark: SparkSession, root: str, path: str | None = None) -> RunRegistry:
    """The runs of the input folder's ``runs`` table and those recorded since, at ``path`` or in the shared folder.

    It outlives the application, so that later ones know what was run.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return RunRegistry(spark, path or f"{shared_dir(spark)}/registry/{tag}", Inputs(spark, root).runs)


def evaluate_experiment(spark: SparkSession, root: str, exp: ex.Experiment | None = None,
                        registry: str | None = None) -> DataFrame:
    """Run one experiment on the training seasons, predict the test seasons and record the score.

    Returns the registry rows of this configuration: the new one, or the earlier
    ones when the configuration was already run (then nothing is refitted).
    """
    exp = exp or ex.Experiment(notes="backtest: forest on shipped predictors")
    runs = run_registry(spark, root, registry)
    mf = materialised_matchups(spark, root)
    try:
        ex.check_registry(spark, exp, runs.runs())
        tuning = ex.candidate_metrics(_candidates(spark, root, exp), exp.mode)
        res = ex.run_experiment(spark, _train(mf), mf.filter(F.col("split") == "Test"), exp, runs,
                                work_dir(spark, "evaluate"), tuning=tuning)
        res["fitted"].release()
    except ex.AlreadyRun as found:
        return found.earlier
    return earlier_runs(ex.configuration(spark, exp), runs.runs())


def score_tournament(spark: SparkSession, root: str, grid_size: int = 100, out_dir: str | None = None) -> DataFrame:
    """Tune and train the forest on every labelled season; write and return a win probability per matchup."""
    mf = materialised_matchups(spark, root)
    scoring = materialised_scoring(spark, root)
    exp = ex.Experiment(grid_size=grid_size, notes="submission")
    res = ex.run_experiment(spark, mf.drop("split"), scoring, exp, None, work_dir(spark, "submission"),
                            submission_mode=True)
    folder = ex.write_submission(spark, res["predictions"], exp.mode,
                                 out_dir or f"{shared_dir(spark)}/submissions")
    res["fitted"].release()
    return spark.read.option("header", True).schema("ID string, Pred double").csv(folder)
