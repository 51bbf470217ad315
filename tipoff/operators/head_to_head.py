"""Regular-season meetings of the two teams in each tournament matchup.

Two teams that already met in the season carry direct evidence about each
other: how often each won and by how much. The raw games are first cut to the
pairs that appear in tournament matchups (a semi join with the small matchup
pair table, broadcast once measured small) and only then de-duplicated and
aggregated, so the shuffles carry just the games between tournament teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.games import game_log, labelled_matchups


def head_to_head(tourney_games: DataFrame, regular_games: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per labelled matchup (game_id, ATeamID): A's regular-season record against B that season.

    ``h2h_games`` counts distinct regular-season games between the two, ``h2h_wins``
    those A won (the recorded winner), ``h2h_avg_margin`` A's mean score minus B's
    (null when they never met; the counts are 0 then).
    """
    pairs = labelled_matchups(tourney_games).select("game_id", "Season", "ATeamID", "BTeamID")
    # Both orientations of every pair are in ``pairs``, so this keeps every game between
    # two tournament opponents whichever side won. Copies are exact, so filtering before
    # the de-duplication leaves the same games and shuffles only the kept ones.
    wanted = pairs.select("Season", F.col("ATeamID").alias("WTeamID"), F.col("BTeamID").alias("LTeamID")).distinct()
    between = regular_games.join(wanted, ["Season", "WTeamID", "LTeamID"], "left_semi")
    log = game_log(between, dedupe).select("Season", "ATeamID", "BTeamID", "win",
                                           (F.col("AScore") - F.col("BScore")).alias("margin"))
    met = (log.groupBy("Season", "ATeamID", "BTeamID")
           .agg(F.count(F.lit(1)).alias("h2h_games"), F.sum("win").alias("h2h_wins"),
                F.avg("margin").cast("double").alias("h2h_avg_margin")))
    out = pairs.join(met, ["Season", "ATeamID", "BTeamID"], "left")
    return out.select("game_id", "Season", "ATeamID", "BTeamID",
                      F.coalesce("h2h_games", F.lit(0)).cast("long").alias("h2h_games"),
                      F.coalesce("h2h_wins", F.lit(0)).cast("long").alias("h2h_wins"),
                      "h2h_avg_margin")
