"""Conference membership and conference-over-conference results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def clean_conferences(conferences: DataFrame) -> DataFrame:
    """One row per (Season, TeamID): the smallest trimmed, lower-cased known name.

    Names differing only in case or surrounding spaces are equal; a team-season
    with no known name keeps a row with a null ``ConfAbbrev``.
    """
    return (conferences.groupBy("Season", "TeamID")
            .agg(F.min(F.lower(F.trim(F.col("ConfAbbrev")))).alias("ConfAbbrev")))


def conference_edges(games: DataFrame, conferences: DataFrame) -> DataFrame:
    """Per season, one row per (winning conference, losing conference) pair that occurred.

    ``n`` is 0 within a conference and 1 across conferences: a flag, not a count.
    Games with an unknown conference on either side are dropped. Repeated copies
    of a game cannot change a set of pairs, so the games are not de-duplicated
    first: the only shuffle is the partially aggregated distinct. Each game side is
    looked up with an equi-join on (Season, TeamID); the membership table is
    per team-season, so adaptive execution broadcasts it once it is measured small.
    """
    conf = clean_conferences(conferences).filter(F.col("ConfAbbrev").isNotNull())
    g = games.select("Season", "WTeamID", "LTeamID")
    w = conf.select("Season", F.col("TeamID").alias("WTeamID"), F.col("ConfAbbrev").alias("WConf"))
    lc = conf.select("Season", F.col("TeamID").alias("LTeamID"), F.col("ConfAbbrev").alias("LConf"))
    pairs = (g.join(w, ["Season", "WTeamID"], "inner").join(lc, ["Season", "LTeamID"], "inner")
             .select("Season", "WConf", "LConf").distinct())
    return pairs.withColumn("n", F.when(F.col("WConf") == F.col("LConf"), F.lit(0)).otherwise(F.lit(1)).cast("long"))


def conference_records(edges: DataFrame, full: bool = False) -> DataFrame:
    """Each directed conference pair's win flag and the reverse pair's flag.

    ``conf_loss`` is the reverse edge's ``n``, or 0 when the opponent conference never
    beat this one. With ``full=True`` pairs that only occur in reverse get a row too.
    """
    fwd = edges.select("Season", F.col("WConf").alias("conf"), F.col("LConf").alias("opp_conf"),
                       F.col("n").alias("conf_wins"))
    rev = edges.select("Season", F.col("LConf").alias("conf"), F.col("WConf").alias("opp_conf"),
                       F.col("n").alias("conf_loss"))
    how = "full" if full else "left"
    return (fwd.join(rev, ["Season", "conf", "opp_conf"], how)
            .select("Season", "conf", "opp_conf",
                    F.coalesce("conf_wins", F.lit(0)).cast("long").alias("conf_wins"),
                    F.coalesce("conf_loss", F.lit(0)).cast("long").alias("conf_loss")))


def conference_standings(games: DataFrame, conferences: DataFrame) -> DataFrame:
    """Each conference's season record against all other conferences, counted in games.

    Games within a conference, or with a team of unknown conference, don't count; copies of a game count once.
    """
    conf = clean_conferences(conferences).filter(F.col("ConfAbbrev").isNotNull())
    g = games.select("game_id", "Season", "WTeamID", "LTeamID").dropDuplicates(["game_id"])
    w = conf.toDF("Season", "WTeamID", "WConf")
    lc = conf.toDF("Season", "LTeamID", "LConf")
    across = (g.join(w, ["Season", "WTeamID"]).join(lc, ["Season", "LTeamID"]).filter("WConf <> LConf"))
    sides = F.inline(F.array(F.struct(F.col("WConf").alias("conf"), F.lit(1).alias("won")),
                             F.struct(F.col("LConf").alias("conf"), F.lit(0).alias("won"))))
    return (across.select("Season", sides).groupBy("Season", "conf")
            .agg(F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses"), F.avg("won").alias("win_rate")))
