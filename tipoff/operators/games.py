"""Game-level operators: de-duplication, mirroring and per-team averages.

A game row carries both participants (winner ``W*`` and loser ``L*`` columns).
Most features need one row per team and game; ``F.inline`` over an array of
two structs mirrors a game in a single pass over the scan, with no union and
no second read of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.schemas import BOX_STATS


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per ``game_id``; repeated rows of a game are exact copies.

    This hash-partitions on ``game_id`` (skew-free: a key has only its copies)
    and keeps one row per key with map-side partial de-duplication.
    """
    return games.dropDuplicates(["game_id"])


def clean_loc(col: Column) -> Column:
    """Venue code trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(col))


def flip_loc(loc: Column) -> Column:
    """The loser's venue: home and away swap, other codes are kept."""
    return F.when(loc == "H", F.lit("A")).when(loc == "A", F.lit("H")).otherwise(loc)


def team_game_stats(games: DataFrame, dedupe: bool = True) -> DataFrame:
    """Two rows per game: each team's own score and box score, result, margin and venue.

    The recorded ``W`` side is the winner (``win`` 1) even when its score is lower;
    ``win_by`` is the team's own score minus the opponent's, so it sums to zero per game.
    """
    g = distinct_games(games) if dedupe else games
    loc = clean_loc(F.col("WLoc"))

    def side(prefix: str, other: str, won: int, venue: Column) -> Column:
        fields = [F.col(f"{prefix}TeamID").alias("TeamID"), F.col(f"{prefix}Score").alias("Score")]
        fields += [F.col(prefix + s).alias(s) for s in BOX_STATS]
        fields += [F.lit(won).cast("long").alias("win"),
                   (F.col(f"{prefix}Score") - F.col(f"{other}Score")).alias("win_by"),
                   venue.alias("Loc")]
        return F.struct(*fields)

    return g.select(
        "game_id", "Season", "DayNum",
        F.inline(F.array(side("W", "L", 1, loc), side("L", "W", 0, flip_loc(loc)))),
    )


def season_averages(games: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per (Season, TeamID): mean score and box score, win rate and mean margin.

    Means skip nulls and are null when every value is null. The aggregate runs
    map-side first, so only one partial row per team and task is shuffled, and a
    team holding a large share of the rows does not concentrate the work.
    ``dedupe=False`` skips the copy removal for games already unique per game_id.
    """
    rows = team_game_stats(games, dedupe)
    aggs = [F.avg("Score").alias("Score")] + [F.avg(s).alias(s) for s in BOX_STATS]
    aggs += [F.avg("win").alias("avg_win"), F.avg("win_by").alias("avg_win_by")]
    return rows.groupBy("Season", "TeamID").agg(*aggs)


def tourney_averages(tourney_games: DataFrame) -> DataFrame:
    """``season_averages`` over tournament games."""
    return season_averages(tourney_games)


def box_score_long(games: DataFrame) -> DataFrame:
    """One row per game, side (W or L) and box-score statistic; null counts are kept."""
    g = distinct_games(games)
    cells = [
        F.struct(F.lit(side).alias("side"), F.col(f"{side}TeamID").alias("TeamID"),
                 F.lit(stat).alias("stat"), F.col(side + stat).alias("value"))
        for side in ("W", "L") for stat in BOX_STATS
    ]
    return g.select("game_id", "Season", F.inline(F.array(*cells)))


def season_participants(games: DataFrame) -> DataFrame:
    """Distinct (Season, TeamID) over both roles of every game."""
    return (games.select("Season", F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID"))
            .distinct())


def game_log(games: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each game once from each team's side, with opponent, both scores, result and margin.

    ``win_by`` is the winner's margin on both rows; it is not negated on the loser's row.
    ``dedupe=False`` skips the copy removal for games already unique per game_id.
    """
    g = distinct_games(games) if dedupe else games
    margin = F.col("WScore") - F.col("LScore")

    def side(a: str, b: str, won: int) -> Column:
        return F.struct(
            F.col(f"{a}TeamID").alias("ATeamID"), F.col(f"{a}Score").alias("AScore"),
            F.col(f"{b}TeamID").alias("BTeamID"), F.col(f"{b}Score").alias("BScore"),
            F.lit(won).cast("long").alias("win"), margin.alias("win_by"),
        )

    return g.select("game_id", "Season", "DayNum", F.inline(F.array(side("W", "L", 1), side("L", "W", 0))))


def labelled_matchups(tourney_games: DataFrame) -> DataFrame:
    """Each tournament game twice: as played and with the teams swapped.

    The as-played row is labelled ``win`` when its margin is positive, else ``lose``;
    the swapped row has the margin negated and the opposite label.
    """
    g = distinct_games(tourney_games)
    margin = F.col("WScore") - F.col("LScore")
    label = F.when(margin > 0, F.lit("win")).otherwise(F.lit("lose"))
    other = F.when(margin > 0, F.lit("lose")).otherwise(F.lit("win"))
    played = F.struct(F.col("WTeamID").alias("ATeamID"), F.col("LTeamID").alias("BTeamID"),
                      label.alias("win"), margin.alias("win_by"))
    swapped = F.struct(F.col("LTeamID").alias("ATeamID"), F.col("WTeamID").alias("BTeamID"),
                       other.alias("win"), (-margin).alias("win_by"))
    return g.select("game_id", "Season", "DayNum", F.inline(F.array(played, swapped)))


def temporal_split(df: DataFrame, cutoff: int = 2015, col: str = "split") -> DataFrame:
    """Tag rows ``Train`` when ``Season < cutoff`` and ``Test`` otherwise."""
    return df.withColumn(col, F.when(F.col("Season") < cutoff, F.lit("Train")).otherwise(F.lit("Test")))
