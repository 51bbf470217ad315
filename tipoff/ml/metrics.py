"""Model metrics as one-row aggregates.

Each metric is a single distributed aggregation over a predictions table, so
scoring a billion predictions costs one pass and returns one row; nothing is
collected to compute it. Season metrics are macro averages: the metric is
computed per season and the seasons are then averaged with equal weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions.columns import clip


def accuracy_column(truth: str = "win", pred: str = "pred_class") -> Column:
    """Aggregate expression: share of rows whose predicted class equals the true class."""
    return F.avg((F.col(truth) == F.col(pred)).cast("double"))


def kappa_column(truth: str = "win", pred: str = "pred_class", classes=("win", "lose")) -> Column:
    """Aggregate expression: Cohen's kappa, ``(po - pe) / (1 - pe)``; null when ``pe`` is 1."""
    n = F.count(F.lit(1))
    po = accuracy_column(truth, pred)
    pe = None
    for c in classes:
        term = F.try_divide(F.count_if(F.col(truth) == c), n) * F.try_divide(F.count_if(F.col(pred) == c), n)
        pe = term if pe is None else pe + term
    return F.try_divide(po - pe, 1 - pe)


def rmse_column(truth: str = "win_by", pred: str = "pred") -> Column:
    """Aggregate expression: root mean squared error."""
    err = F.col(truth) - F.col(pred)
    return F.sqrt(F.avg(err * err))


def rsq_column(truth: str = "win_by", pred: str = "pred") -> Column:
    """Aggregate expression: squared Pearson correlation (not ``1 - SSE/SST``); null when a side is constant."""
    x, y = F.col(truth).cast("double"), F.col(pred).cast("double")
    shared = F.covar_pop(x, y)
    return F.try_divide(shared * shared, F.var_pop(x) * F.var_pop(y))


def ccc_column(truth: str = "win_by", pred: str = "pred") -> Column:
    """Aggregate expression: Lin's concordance correlation with sample (n - 1) moments; null if both sides are one constant."""
    x, y = F.col(truth).cast("double"), F.col(pred).cast("double")
    return F.try_divide(2 * F.covar_samp(x, y),
                        (F.var_samp(x) + F.var_samp(y) + (F.avg(x) - F.avg(y)) * (F.avg(x) - F.avg(y))))


def accuracy(df: DataFrame, truth: str = "win", pred: str = "pred_class") -> DataFrame:
    """Share of rows whose predicted class equals the true class, and the row count."""
    return df.agg(accuracy_column(truth, pred).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def kappa(df: DataFrame, truth: str = "win", pred: str = "pred_class", classes=("win", "lose")) -> DataFrame:
    """Cohen's kappa, ``(po - pe) / (1 - pe)``; null when ``pe`` is 1."""
    return df.agg(kappa_column(truth, pred, classes).alias("kappa"))


def rmse(df: DataFrame, truth: str = "win_by", pred: str = "pred") -> DataFrame:
    """Root mean squared error."""
    return df.agg(rmse_column(truth, pred).alias("rmse"))


def rsq(df: DataFrame, truth: str = "win_by", pred: str = "pred") -> DataFrame:
    """Squared Pearson correlation (not ``1 - SSE/SST``); null when either side is constant."""
    return df.agg(rsq_column(truth, pred).alias("rsq"))


def ccc(df: DataFrame, truth: str = "win_by", pred: str = "pred") -> DataFrame:
    """Lin's concordance correlation with sample (n - 1) moments."""
    return df.agg(ccc_column(truth, pred).alias("ccc"))


def season_rmse(df: DataFrame, truth: str = "win_by", pred: str = "pred", season: str = "Season") -> DataFrame:
    """RMSE within each season, averaged over seasons with equal weight."""
    err = F.col(truth) - F.col(pred)
    per = df.groupBy(season).agg(F.sqrt(F.avg(err * err)).alias("_m"))
    return per.agg(F.avg("_m").alias("season_rmse"), F.count(F.lit(1)).alias("n_seasons"))


def season_log_loss(df: DataFrame, truth: str = "win", prob: str = "pred_win", season: str = "Season",
                    lo: float = 0.001, hi: float = 0.999, positive: str = "win") -> DataFrame:
    """Log loss of clipped win probabilities per season, averaged over seasons."""
    p = clip(F.col(prob).cast("double"), lo, hi)
    loss = F.when(F.col(truth) == positive, -F.log(p)).otherwise(-F.log(1 - p))
    per = df.groupBy(season).agg(F.avg(loss).alias("_m"))
    return per.agg(F.avg("_m").alias("season_log_loss"), F.count(F.lit(1)).alias("n_seasons"))


def season_log_loss_by_round(df: DataFrame, rounds: str = "GameRound", lo: float = 0.001, hi: float = 0.999) -> DataFrame:
    """The season log loss split by tournament round; rows without a round form one group.

    ``log_loss`` is the mean over the round's seasons of the season's mean loss in that round. ``contribution`` is the
    part of the season log loss that the round accounts for: contributions sum to ``season_log_loss``.
    """
    p = clip(F.col("pred_win").cast("double"), lo, hi)
    rows = df.withColumn("_loss", F.when(F.col("win") == "win", -F.log(p)).otherwise(-F.log(1 - p)))
    per = rows.groupBy("Season", rounds).agg(F.sum("_loss").alias("_loss"), F.count("_loss").alias("_rows"),
                                             F.countDistinct("game_id").alias("_games"))
    season = df.groupBy("Season").agg(F.count("*").alias("_all"))
    n_seasons = df.agg(F.countDistinct("Season")).scalar()
    return (per.join(season, "Season").groupBy(rounds)
            .agg(F.sum("_games").alias("games"), F.count("*").alias("n_seasons"),
                 F.avg(F.col("_loss") / F.col("_rows")).alias("log_loss"),
                 F.sum(F.col("_loss") / F.col("_all")).alias("_sum"))
            .select(rounds, "games", "n_seasons", "log_loss", (F.col("_sum") / n_seasons).alias("contribution")))


def season_accuracy(df: DataFrame, truth: str = "win", pred: str = "pred_class", season: str = "Season") -> DataFrame:
    """Class accuracy per season, averaged over seasons."""
    per = df.groupBy(season).agg(F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("_m"))
    return per.agg(F.avg("_m").alias("season_accuracy"), F.count(F.lit(1)).alias("n_seasons"))


def season_scores(predictions: DataFrame, *by: str) -> DataFrame:
    """Matchups, log loss and accuracy of win predictions per season, for each value of the columns ``by``."""
    p = clip(F.col("pred_win").cast("double"), 0.001, 0.999)
    loss = F.when(F.col("win") == "win", -F.log(p)).otherwise(-F.log(1 - p))
    return predictions.groupBy(*by, "Season").agg(F.count("*").alias("n_matchups"), F.avg(loss).alias("log_loss"),
                                                  accuracy_column().alias("accuracy"))


def compared_models(predictions: DataFrame, model: str = "type_of_model") -> DataFrame:
    """Season log loss and accuracy of each model's win predictions, and whether its log loss is the lowest.

    One row per value of ``model`` with the number of matchups and seasons it predicted; equal losses are all chosen.
    """
    scores = season_scores(predictions, model).groupBy(model).agg(
        F.sum("n_matchups").alias("n_matchups"), F.count("*").alias("n_seasons"),
        F.avg("log_loss").alias("season_log_loss"), F.avg("accuracy").alias("season_accuracy"))
    lowest = F.min("season_log_loss").over(Window.partitionBy(F.lit(1)))  # a row per model
    return scores.withColumn("chosen", F.col("season_log_loss") == lowest)
