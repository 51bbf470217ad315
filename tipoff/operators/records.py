"""Season-to-date records, quality wins and opponent-tier counts.

A team plays a few dozen games a season however many teams there are, so running
totals are plain windows over a team-season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.games import game_log


def _running(log: DataFrame, team: str, won: Column, prefix: str) -> DataFrame:
    """Attach ``{prefix}_games/_wins/_losses/_win_rate`` for the team in column ``team``.

    Order within a team-season: DayNum, then rows with ``win`` = 1 first, then game_id.
    ``won`` says whether ``team`` won the row's game (a function of ``win`` only).
    """
    season = (Window.partitionBy("Season", team).orderBy("DayNum", F.col("win").desc(), "game_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    games, wins = F.count("*").over(season), F.sum(won.cast("long")).over(season)
    return (log.withColumns({f"{prefix}_games": games, f"{prefix}_wins": wins})
            .withColumns({f"{prefix}_losses": F.col(f"{prefix}_games") - F.col(f"{prefix}_wins"),
                          f"{prefix}_win_rate": F.col(f"{prefix}_wins") / F.col(f"{prefix}_games")}))


def running_records(games: DataFrame, dedupe: bool = True) -> DataFrame:
    """Game-log rows with both teams' season-to-date games, wins, losses and win rate.

    Counts include the row's own game. A's record runs over rows with that
    ATeamID, B's over rows with that BTeamID (B wins a row when ``win`` is 0).
    """
    log = game_log(games, dedupe).select("game_id", "Season", "DayNum", "ATeamID", "BTeamID", "win")
    with_a = _running(log, "ATeamID", F.col("win") == 1, "A")
    with_b = _running(with_a, "BTeamID", F.col("win") == 0, "B")
    return with_b.select(
        "game_id", "Season", "ATeamID", "BTeamID", "win",
        "A_games", "A_wins", "A_losses", "A_win_rate",
        "B_games", "B_wins", "B_losses", "B_win_rate",
    )


def quality_wins(games: DataFrame, min_games: int = 10, good: float = 0.6, bad: float = 0.3,
                 corrected_losses: bool = False, dedupe: bool = True) -> DataFrame:
    """Wins over strong opponents and losses to weak ones, once both teams have played enough.

    Keeps running-record rows where both sides have at least ``min_games`` games.
    ``good_wins`` counts wins with the opponent's rate strictly above ``good``;
    ``bad_loss`` counts losses with the opponent's rate strictly below ``bad``;
    ``wins`` is the team's largest running win count. ``losses`` is the largest
    running loss count among its opponents, as the original feature set defines it;
    ``corrected_losses=True`` gives the team's own largest running loss count.
    """
    rec = running_records(games, dedupe).filter((F.col("A_games") >= min_games) & (F.col("B_games") >= min_games))
    loss_col = F.max("A_losses") if corrected_losses else F.max("B_losses")
    return (rec.groupBy("Season", F.col("ATeamID").alias("TeamID"))
            .agg(F.count_if((F.col("win") == 1) & (F.col("B_win_rate") > F.lit(float(good)))).alias("good_wins"),
                 F.count_if((F.col("win") == 0) & (F.col("B_win_rate") < F.lit(float(bad)))).alias("bad_loss"),
                 F.max("A_wins").alias("wins"),
                 loss_col.alias("losses")))


def opponent_tiers(games: DataFrame, ratings: DataFrame, top: float = 30, bottom: float = 75,
                   dedupe: bool = True) -> DataFrame:
    """Flag each game-log row by the opponent's rating tier.

    ``ratings`` is the cleaned ratings table (one row per Season, TeamID).
    ``top_tier`` is ``B_rank_avg < top`` and ``bottom_tier`` is ``B_rank_avg > bottom``;
    both are null when the opponent is unrated. The ratings side is small next to
    the game log, so adaptive execution broadcasts it when its measured size allows.
    """
    log = game_log(games, dedupe).select("game_id", "Season", "ATeamID", "BTeamID", "win")
    opp = ratings.select("Season", F.col("TeamID").alias("BTeamID"), F.col("rank_avg").alias("B_rank_avg"))
    return (log.join(opp, ["Season", "BTeamID"], "left")
            .select("game_id", "Season", "ATeamID", "BTeamID", "win", "B_rank_avg",
                    (F.col("B_rank_avg") < F.lit(float(top))).alias("top_tier"),
                    (F.col("B_rank_avg") > F.lit(float(bottom))).alias("bottom_tier")))


def quadrant_records(tiers: DataFrame, corrected: bool = False) -> DataFrame:
    """Top-tier wins and the quadrant-loss figure per (Season, TeamID).

    ``quad_wins`` counts rows won by A over a top-tier opponent. ``quad_loss`` counts
    rows lost by A to a bottom-tier opponent, credited to the opponent B as the
    original feature set does (so it counts B's wins while B is rated in the
    bottom tier); ``corrected=True`` credits A instead. Teams with neither count are
    absent. Both counts come from one pass and one partially aggregated shuffle.
    """
    is_win = (F.col("win") == 1) & F.coalesce(F.col("top_tier"), F.lit(False))
    is_loss = (F.col("win") == 0) & F.coalesce(F.col("bottom_tier"), F.lit(False))
    loss_team = F.col("ATeamID") if corrected else F.col("BTeamID")
    entries = tiers.select("Season", F.inline(F.array(
        F.struct(F.col("ATeamID").alias("TeamID"), is_win.cast("long").alias("qw"), F.lit(0).cast("long").alias("ql")),
        F.struct(loss_team.alias("TeamID"), F.lit(0).cast("long").alias("qw"), is_loss.cast("long").alias("ql")),
    )))
    return (entries.groupBy("Season", "TeamID")
            .agg(F.sum("qw").alias("quad_wins"), F.sum("ql").alias("quad_loss"))
            .filter((F.col("quad_wins") > 0) | (F.col("quad_loss") > 0)))
