"""Tournament record of each pair of seed lines, a prior for scoring new matchups.

A tournament game between seed lines 3 and 14 says something about every
future 3-14 game. This operator counts, over all seasons, how often the team
on the better (lower) line won and by how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.games import distinct_games
from tipoff.operators.rankings import parse_seeds


def seed_line_history(tourney_games: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per (line_a, line_b) with line_a <= line_b: games, wins and mean margin of the line_a team.

    Each game counts once; both teams need a known seed line that season (the
    smallest one when a team-season has several). For games between equal lines
    the wins, win rate and margin are null, since neither side is the better line.
    The seed lookup is one row per team-season, so adaptive execution broadcasts
    it when measured small; the final aggregate has at most 136 keys and is
    combined map-side, so a line pair holding most games costs no single task more
    than its partial rows.
    """
    lines = (parse_seeds(seeds).filter(F.col("Seed").isNotNull())
             .groupBy("Season", "TeamID").agg(F.min("Seed").alias("line")))
    g = distinct_games(tourney_games).select("game_id", "Season", "WTeamID", "LTeamID", "WScore", "LScore")
    w = lines.select("Season", F.col("TeamID").alias("WTeamID"), F.col("line").alias("w_line"))
    lo = lines.select("Season", F.col("TeamID").alias("LTeamID"), F.col("line").alias("l_line"))
    played = g.join(w, ["Season", "WTeamID"], "inner").join(lo, ["Season", "LTeamID"], "inner")
    differ = F.col("w_line") != F.col("l_line")
    a_won = F.col("w_line") < F.col("l_line")
    margin = F.col("WScore") - F.col("LScore")
    rows = played.select(
        F.least("w_line", "l_line").alias("line_a"), F.greatest("w_line", "l_line").alias("line_b"),
        F.when(differ, a_won.cast("long")).alias("a_win"),
        F.when(differ, F.when(a_won, margin).otherwise(-margin)).alias("a_margin"),
    )
    return (rows.groupBy("line_a", "line_b")
            .agg(F.count(F.lit(1)).alias("games"), F.sum("a_win").alias("line_a_wins"),
                 F.avg("a_win").alias("line_a_win_rate"), F.avg("a_margin").cast("double").alias("line_a_avg_margin")))
