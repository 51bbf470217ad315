"""Declared schemas of the input tables and shared column lists.

Inputs are read with these schemas rather than inferred, so a column that
drifts in type fails fast instead of silently changing results.
"""

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()

# The 13 box-score statistics, in the order the game files carry them.
BOX_STATS = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]

GAME_KEYS = ["game_id", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"]

GAMES = T.StructType(
    [T.StructField(c, S if c == "WLoc" else L) for c in GAME_KEYS]
    + [T.StructField("W" + s, L) for s in BOX_STATS]
    + [T.StructField("L" + s, L) for s in BOX_STATS]
)

ORDINALS = T.StructType([
    T.StructField("Season", L), T.StructField("RankingDayNum", L),
    T.StructField("SystemName", S), T.StructField("TeamID", L), T.StructField("OrdinalRank", L),
])

SEEDS = T.StructType([T.StructField("Season", L), T.StructField("Seed", S), T.StructField("TeamID", L)])

CONFERENCES = T.StructType([
    T.StructField("Season", L), T.StructField("TeamID", L), T.StructField("ConfAbbrev", S),
])

# Raw external ratings, with headers as the file has them.
RATING_FEATURES_RAW = [
    "rank_avg", "overalloffensive_efficiency", "overalldefensive_efficiency", "clust",
    "last3offensive_efficiency", "last3possessions_per_game", "last3defensive_efficiency",
    "overallfree_throw_rate", "col", "ratingschedule_strength_by_other",
    "overallpercent_of_points_from_3_pointers", "last3_change", "t3_week_rank_avg",
]
TEAM_RATINGS = T.StructType(
    [T.StructField("team_id", L), T.StructField("season", L)]
    + [T.StructField(c, L if c == "clust" else D) for c in RATING_FEATURES_RAW]
)

# Ratings after cleaning: model names, in model order.
RATING_FEATURES = [
    "rank_avg", "OE", "DE", "clust", "last3offensive_efficiency", "last3possessions_per_game",
    "last3defensive_efficiency", "overallfree_throw_rate", "col", "ratingschedule_strength_by_other",
    "overallpercent_of_points_from_3_pointers", "last3_change", "t3_week_rank_avg",
]

MATCHUP_IDS = T.StructType([T.StructField("ID", S), T.StructField("Pred", D)])

RUNS = T.StructType([
    T.StructField("type_of_model", S), T.StructField("mode", S),
    T.StructField("regression_formula", S), T.StructField("grid_size", L),
    T.StructField("notes", S), T.StructField("model_performance", D),
    T.StructField("performance_measure", S),
])

# Configuration columns that identify an experiment in the registry.
RUN_KEY = ["type_of_model", "mode", "regression_formula", "grid_size", "notes"]

DECLARED = {
    "regular_games": GAMES,
    "tourney_games": GAMES,
    "ordinals": ORDINALS,
    "seeds": SEEDS,
    "conferences": CONFERENCES,
    "team_ratings": TEAM_RATINGS,
    "matchup_ids": MATCHUP_IDS,
    "runs": RUNS,
}

# Ranking systems kept for the daily and latest rankings, in output order.
RANK_SYSTEMS = ["SAG", "POM", "MOR", "WLK", "RPI"]

# The 23 predictors of the shipped classification model.
SHIPPED_PREDICTORS = [
    "last3defensive_efficiency_B",
    "clust_A", "clust_B",
    "avg_win_A", "avg_win_B",
    "overallfree_throw_rate_A", "overallfree_throw_rate_B",
    "col_A", "col_B",
    "conf_wins_against_A", "conf_wins_against_B",
    "conf_loss_against_A", "conf_loss_against_B",
    "quad_wins_A", "quad_wins_B",
    "quad_loss_A", "quad_loss_B",
    "Seed_A", "Seed_B",
    "ratingschedule_strength_by_other_A", "ratingschedule_strength_by_other_B",
    "t3_week_rank_avg_A", "t3_week_rank_avg_B",
]

# Pairs whose products a model may take as further predictors: each side's conference wins and losses.
CONFERENCE_INTERACTIONS = [("conf_wins_against_A", "conf_loss_against_A"), ("conf_wins_against_B", "conf_loss_against_B")]

# The 30 predictors of the margin (regression) variant.
MARGIN_PREDICTORS = [
    "rank_avg_A", "rank_avg_B",
    "last3offensive_efficiency_A", "last3offensive_efficiency_B",
    "last3possessions_per_game_A", "last3possessions_per_game_B",
    "last3defensive_efficiency_A", "last3defensive_efficiency_B",
    "clust_A", "clust_B", "avg_win_A", "avg_win_B",
    "overallfree_throw_rate_A", "overallfree_throw_rate_B",
    "col_A", "col_B", "conf_wins_against_A", "conf_wins_against_B",
    "conf_loss_against_A", "conf_loss_against_B",
    "quad_wins_A", "quad_wins_B", "quad_loss_A", "quad_loss_B", "Seed_A", "Seed_B",
    "ratingschedule_strength_by_other_A", "ratingschedule_strength_by_other_B",
    "t3_week_rank_avg_A", "t3_week_rank_avg_B",
]
