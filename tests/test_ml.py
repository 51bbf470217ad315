"""Learned steps and metrics against brute-force versions on small rows built here."""

import math
import time

import numpy as np
import pandas as pd
import pytest

from tipoff.ml import metrics
from tipoff.ml.experiment import fit_partitions
from tipoff.ml.knn import KnnImputer, _tile_topk, tile_counts
from tipoff.ml.preprocess import CenterScale, MeanImputer, NearZeroVariance, near_zero_variance_stats

KEY = ["game_id", "ATeamID"]


def _frame(spark, pdf):
    return spark.createDataFrame(pdf)


# --- metrics ------------------------------------------------------------------

@pytest.fixture(scope="module")
def predictions(spark):
    rng = np.random.default_rng(7)
    n = 240
    season = rng.choice([2015, 2016, 2017, 2018], n, p=[0.1, 0.2, 0.3, 0.4])
    win_by = rng.integers(-30, 31, n).astype(float)
    win_by[win_by == 0] = 1.0
    pred = win_by + rng.normal(0, 9, n)
    pred_win = np.clip(0.5 + pred / 40, -0.1, 1.1)  # out-of-range on purpose, to exercise clipping
    pdf = pd.DataFrame({
        "game_id": np.arange(n, dtype=np.int64), "ATeamID": np.arange(n, dtype=np.int64) + 1000,
        "Season": season.astype(np.int64), "win_by": win_by, "pred": pred, "pred_win": pred_win,
        "win": np.where(win_by > 0, "win", "lose"), "pred_class": np.where(pred_win > 0.5, "win", "lose"),
    })
    return pdf, _frame(spark, pdf)


def test_class_metrics(predictions):
    pdf, df = predictions
    po = float((pdf.win == pdf.pred_class).mean())
    pe = sum(float((pdf.win == c).mean()) * float((pdf.pred_class == c).mean()) for c in ("win", "lose"))
    assert math.isclose(metrics.accuracy(df).first()["accuracy"], po)
    assert math.isclose(metrics.kappa(df).first()["kappa"], (po - pe) / (1 - pe), rel_tol=1e-9)


def test_margin_metrics(predictions):
    pdf, df = predictions
    x, y = pdf.win_by.to_numpy(), pdf.pred.to_numpy()
    assert math.isclose(metrics.rmse(df).first()["rmse"], math.sqrt(np.mean((x - y) ** 2)), rel_tol=1e-9)
    assert math.isclose(metrics.rsq(df).first()["rsq"], np.corrcoef(x, y)[0, 1] ** 2, rel_tol=1e-9)
    cov = np.cov(x, y, ddof=1)[0, 1]
    want = 2 * cov / (x.var(ddof=1) + y.var(ddof=1) + (x.mean() - y.mean()) ** 2)
    assert math.isclose(metrics.ccc(df).first()["ccc"], want, rel_tol=1e-9)


def test_season_metrics_average_seasons_equally(predictions):
    pdf, df = predictions
    by = pdf.groupby("Season")
    rmse = by.apply(lambda g: math.sqrt(np.mean((g.win_by - g.pred) ** 2)), include_groups=False).mean()
    acc = by.apply(lambda g: float((g.win == g.pred_class).mean()), include_groups=False).mean()
    p = pdf.pred_win.clip(0.001, 0.999)
    pdf = pdf.assign(loss=np.where(pdf.win == "win", -np.log(p), -np.log(1 - p)))
    ll = pdf.groupby("Season").loss.mean().mean()
    assert math.isclose(metrics.season_rmse(df).first()["season_rmse"], rmse, rel_tol=1e-9)
    assert math.isclose(metrics.season_accuracy(df).first()["season_accuracy"], acc, rel_tol=1e-9)
    row = metrics.season_log_loss(df).first()
    assert math.isclose(row["season_log_loss"], ll, rel_tol=1e-9)
    assert row["n_seasons"] == 4


# --- splits -------------------------------------------------------------------

@pytest.fixture(scope="module")
def keyed_rows(spark):
    # one large stratum holding most rows, a few small ones, and a one-row stratum
    sizes = {2010: 700, 2011: 37, 2012: 12, 2013: 1}
    rows = [(i * 7 + 3, 100 + (i % 5), s) for s, n in sizes.items() for i in range(n)]
    return sizes, _frame(spark, pd.DataFrame(rows, columns=["game_id", "ATeamID", "Season"]))


# --- preprocessing ------------------------------------------------------------

@pytest.fixture(scope="module")
def predictor_rows(spark):
    rng = np.random.default_rng(11)
    n = 60
    pdf = pd.DataFrame({
        "game_id": np.arange(n, dtype=np.int64) // 2, "ATeamID": np.arange(n, dtype=np.int64) % 2 + 500,
        "a": rng.normal(0, 1, n).round(2), "b": rng.integers(0, 4, n).astype(float),
        "c": np.where(np.arange(n) < 58, 1.0, 2.0),  # 58 of one value: near-zero variance
        "d": np.full(n, 3.0),  # constant
    })
    for col, frac in (("a", 0.15), ("b", 0.1)):
        pdf.loc[rng.random(n) < frac, col] = np.nan
    return pdf, _frame(spark, pdf).replace(float("nan"), None)


def _nzv_brute(values: pd.Series):
    v = values.dropna()
    counts = v.value_counts()
    if len(counts) <= 1:
        return False
    ratio = counts.iloc[0] / counts.iloc[1]
    pct = 100.0 * len(counts) / len(v)
    return not (ratio > 19 and pct <= 10)


def test_near_zero_variance_matches_brute_force(predictor_rows):
    pdf, df = predictor_rows
    cols = ["a", "b", "c", "d"]
    got = {r["predictor"]: r["kept"] for r in near_zero_variance_stats(df, cols).collect()}
    assert got == {c: _nzv_brute(pdf[c]) for c in cols}
    assert NearZeroVariance(inputCols=cols).fit(df).kept() == [c for c in cols if got[c]]


def test_center_scale_and_mean_impute(predictor_rows):
    pdf, df = predictor_rows
    cols = ["a", "b"]
    scaled = CenterScale(inputCols=cols).fit(df).transform(df).toPandas().sort_values(KEY)
    imputed = MeanImputer(inputCols=cols).fit(df).transform(df).toPandas().sort_values(KEY)
    src = pdf.sort_values(KEY)
    for c in cols:
        want = (src[c] - src[c].mean()) / src[c].std(ddof=1)
        np.testing.assert_allclose(scaled[c].to_numpy(dtype=float), want.to_numpy(), rtol=1e-9)
        np.testing.assert_allclose(imputed[c].to_numpy(dtype=float), src[c].fillna(src[c].mean()).to_numpy(),
                                   rtol=1e-9)


def _knn_brute(pdf: pd.DataFrame, cols, k):
    """Gower-style kNN fill computed row by row with plain Python loops."""
    ranges = {c: pdf[c].max() - pdf[c].min() for c in cols}
    out = pdf.copy()
    for i, row in pdf.iterrows():
        for p in cols:
            if not pd.isna(row[p]):
                continue
            cands = []
            for j, don in pdf.iterrows():
                if j == i or pd.isna(don[p]):
                    continue
                parts = [abs(row[q] - don[q]) / ranges[q] for q in cols
                         if q != p and ranges[q] > 0 and not pd.isna(row[q]) and not pd.isna(don[q])]
                dist = sum(parts) / len(parts) if parts else math.inf
                cands.append((dist, don["game_id"], don["ATeamID"], don[p]))
            cands.sort()
            out.at[i, p] = float(np.mean([c[3] for c in cands[:k]]))
    return out


@pytest.mark.parametrize("k", [1, 5])
def test_knn_impute_matches_brute_force(spark, predictor_rows, tmp_path, k):
    pdf, df = predictor_rows
    cols = ["a", "b", "c"]
    model = KnnImputer(inputCols=cols, keyCols=KEY, k=k, donorPath=str(tmp_path / "donors")).fit(df)
    got = model.transform(df).toPandas().sort_values(KEY).reset_index(drop=True)
    want = _knn_brute(pdf, cols, k).sort_values(KEY).reset_index(drop=True)
    for c in cols:
        np.testing.assert_allclose(got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float), rtol=1e-9)
    assert len(got) == len(pdf)


def test_distances_of_a_row_serve_all_its_missing_predictors():
    rng = np.random.default_rng(3)
    cols = [f"x{i}" for i in range(20)]

    def rows(n, missing):
        x = rng.normal(size=(n, len(cols)))
        x[:, :missing] = np.nan
        return pd.DataFrame(x, columns=cols).assign(_qid1=np.arange(n), _qid2=missing, game_id=np.arange(n), ATeamID=1)

    search, donors = _tile_topk(cols, KEY, [1.0] * len(cols), 5), rows(10_000, 0)

    def seconds(missing):
        queries, taken = rows(32, missing), []
        for _ in range(3):
            start = time.perf_counter()
            assert len(search(queries, donors)) == 32 * missing * 5
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(10) < 3 * seconds(1)


def test_donors_that_are_hardly_apart_are_told_apart():
    rng = np.random.default_rng(5)
    cols = ["a", "b", "c"]
    x = np.column_stack([rng.random((4_000, 2)), np.arange(4_000.0)])
    x[:, :2] *= 1e-6  # far closer than the steps that donors are screened by
    x[0, :2], x[1, :2], x[2:6, 0] = 0, 1, np.nan
    donors = pd.DataFrame(x, columns=cols).assign(_qid1=np.arange(4_000), _qid2=0, game_id=np.arange(4_000), ATeamID=1)
    queries = donors.iloc[10:20].assign(c=np.nan)
    got = _tile_topk(cols, KEY, [1.0, 1.0, 3_999.0], 5)(queries, donors)
    for i in range(10, 20):
        apart = np.nanmean(np.abs(x[:, :2] - x[i, :2]), axis=1).round(12)
        apart[i] = np.inf
        assert got[got["_qid1"] == i]["value"].tolist() == np.argsort(apart, kind="stable")[:5].tolist()


def test_searches_of_some_thousand_rows_use_several_tasks():
    assert tile_counts(10_000, 20_000) == (20, 1) and tile_counts(400, 2_000) == (1, 1)
    assert tile_counts(1_000_000, 2_000_000) == (50, 40)


def test_fits_of_some_thousand_rows_use_several_tasks():
    assert [fit_partitions(n) for n in (0, 2_000, 20_000, 200_000, 10_000_000)] == [1, 1, 5, 24, 50]


def test_round_contributions_sum_to_the_season_log_loss(spark):
    rows = [(1, 2001, 1, "win", 0.9), (1, 2001, 1, "lose", 0.1), (2, 2001, 2, "win", 0.4), (3, 2002, None, "lose", 1.0),
            (4, 2002, 1, "win", 0.5)]
    df = spark.createDataFrame(rows, "game_id long, Season long, GameRound long, win string, pred_win double")
    got = {r["GameRound"]: r for r in metrics.season_log_loss_by_round(df).collect()}
    assert {k: (r["games"], r["n_seasons"]) for k, r in got.items()} == {1: (2, 2), 2: (1, 1), None: (1, 1)}
    assert math.isclose(got[2]["contribution"], -math.log(0.4) / 3 / 2)
    assert math.isclose(sum(r["contribution"] for r in got.values()),
                        metrics.season_log_loss(df).first()["season_log_loss"])
