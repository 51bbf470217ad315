"""External team ratings: header cleaning and one row per team-season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.columns import snake_case
from tipoff.operators.form import cluster_styles, efficiency, recent_form, schedule_strength
from tipoff.operators.rankings import rank_figures
from tipoff.schemas import RATING_FEATURES, RATING_FEATURES_RAW
from tipoff.session import shared_dir

# Raw header -> model name, for the columns renamed on load.
RENAMED = {
    "team_id": "TeamID",
    "season": "Season",
    "overalloffensive_efficiency": "OE",
    "overalldefensive_efficiency": "DE",
}


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake_case (a repeated name gets ``_2``, ``_3``...)."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        base = snake_case(c)
        seen[base] = seen.get(base, 0) + 1
        names.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return df.toDF(*names)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """One row per (Season, TeamID) with the 13 rating features under model names.

    NaN counts as missing. A repeated team-season collapses to the mean of each
    double's non-missing values (null if none) and the smallest ``clust``.
    """
    df = clean_names(raw)
    aggs = []
    for c in RATING_FEATURES_RAW:
        out = RENAMED.get(c, c)
        if c == "clust":
            aggs.append(F.min(F.col(c)).cast("long").alias(out))
        else:
            x = F.col(c).cast("double")
            aggs.append(F.avg(F.nanvl(x, F.lit(None).cast("double"))).alias(out))
    return (df.groupBy(F.col("season").cast("long").alias("Season"), F.col("team_id").cast("long").alias("TeamID"))
            .agg(*aggs)
            .select("TeamID", "Season", *[RENAMED.get(c, c) for c in RATING_FEATURES_RAW]))


def build_ratings(games: DataFrame, ordinals: DataFrame) -> DataFrame:
    """The ratings table from regular-season games and published ranks alone, in the form of ``clean_ratings``.

    One row per (Season, TeamID) that played or was ranked; what its games or ranks can't tell is null. A
    schedule's strength is the mean ``rank_avg`` of the opponents met.
    """
    shared_dir(games.sparkSession)
    key = ["Season", "TeamID"]
    figures = efficiency(games).checkpoint()  # the clusters' many passes and the table itself read this copy
    ranks = rank_figures(ordinals).checkpoint()
    season = figures.select(*key, F.col("offensive_efficiency").alias("OE"), F.col("defensive_efficiency").alias("DE"),
                            F.col("free_throw_rate").alias("overallfree_throw_rate"),
                            F.col("percent_of_points_from_3_pointers").alias("overallpercent_of_points_from_3_pointers"))
    last = recent_form(games).select(*key, *(F.col(c).alias(f"last3{c}") for c in (
        "offensive_efficiency", "possessions_per_game", "defensive_efficiency")))
    schedule = schedule_strength(games, ranks).select(*key, F.col("opp_rank_avg").alias("ratingschedule_strength_by_other"))
    styles = cluster_styles(figures).select(*key, "clust")
    return (season.join(last, key, "left").join(schedule, key, "left").join(styles, key, "left")
            .join(ranks, key, "full").select("TeamID", "Season", *RATING_FEATURES))
