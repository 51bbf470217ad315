"""Seeds and ranking time series: cleaning, daily densification and latest ranks.

Ranking observations are sparse: each system publishes on its own days. The
daily table is produced by expanding each observation over the days until the
system's next one (a window over one team-season, at most days x systems rows),
and the latest rank is a plain aggregate, so no season x day x team x system grid
is ever materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.schemas import RANK_SYSTEMS

OBS_KEY = ["Season", "RankingDayNum", "SystemName", "TeamID"]
# Observations that one task groups, some 500 MB of memory. Their columns compress so well that partitions sized by
# their bytes on disk would hold many times more.
ROWS_PER_TASK = 400_000


def parse_seeds(seeds: DataFrame) -> DataFrame:
    """Seed line from characters 2-3 of the trimmed seed code (``W01`` -> 1, ``X16a`` -> 16).

    A code whose characters 2-3 are not two digits gives null.
    """
    two = F.substring(F.trim(F.col("Seed")), 2, 2)
    line = F.when(two.rlike("^[0-9]{2}$"), two.cast("long"))
    return seeds.select("Season", "TeamID", line.alias("Seed"))


def ranked_teams(ordinals: DataFrame) -> DataFrame:
    """Every team any system ranked at least once."""
    return ordinals.select("TeamID").distinct()


def task_count(ordinals: DataFrame) -> int:
    """In how many partitions to group rank observations: one for each ``ROWS_PER_TASK``, and work for every core."""
    return max(ordinals.sparkSession.sparkContext.defaultParallelism, math.ceil(ordinals.count() / ROWS_PER_TASK))


def clean_observations(ordinals: DataFrame, in_order: bool = False) -> DataFrame:
    """One averaged rank per (Season, RankingDayNum, SystemName, TeamID).

    System names are trimmed and upper-cased. Exact copies count once, so the
    rank is the mean of a key's distinct ranks. Rows are dealt out by team-season once;
    this and every later step by team-season then needs no further shuffle. The number of partitions
    follows the number of rows, so that a task's memory doesn't grow with the table. With ``in_order`` each task gets a
    range of team-seasons, so that a table written by season has few files.
    """
    obs = ordinals.select(
        "Season", "RankingDayNum", F.upper(F.trim(F.col("SystemName"))).alias("SystemName"),
        "TeamID", "OrdinalRank",
    )
    deal = obs.repartitionByRange if in_order else obs.repartition
    obs = deal(task_count(ordinals), "Season", "TeamID")
    return obs.groupBy(*OBS_KEY).agg(F.expr("avg(DISTINCT OrdinalRank)").alias("OrdinalRank"))


def _in_scope(obs: DataFrame, systems, first_season, last_season, first_day, last_day) -> DataFrame:
    return obs.filter(
        F.col("SystemName").isin(list(systems))
        & F.col("Season").between(first_season, last_season)
        & F.col("RankingDayNum").between(first_day, last_day)
    )


def _scoped_raw(ordinals, systems, first_season, last_season, first_day, last_day) -> DataFrame:
    # Filters on the raw columns reach the Parquet scan; the name filter is
    # applied again after trimming and upper-casing.
    pre = ordinals.filter(F.col("Season").between(first_season, last_season)
                          & F.col("RankingDayNum").between(first_day, last_day))
    return _in_scope(clean_observations(pre), systems, first_season, last_season, first_day, last_day)


def daily_rankings(ordinals: DataFrame, systems=tuple(RANK_SYSTEMS), first_season: int = 2003,
                   last_season: int = 2021, first_day: int = 1, last_day: int = 154) -> DataFrame:
    """Each team-season's rank from each system for every day ``first_day..last_day``.

    A system's value on a day is its latest observation on or before that day;
    before its first observation it takes that first rank; with no observation in
    the team-season it is null. Team-seasons with no kept observation are absent.
    """
    obs = _scoped_raw(ordinals, systems, first_season, last_season, first_day, last_day)
    team = Window.partitionBy("Season", "TeamID").orderBy("SystemName", "RankingDayNum")
    nxt = F.lead(F.struct("SystemName", "RankingDayNum")).over(team)
    first_of_system = F.lag("SystemName").over(team)
    spans = obs.select(
        "Season", "TeamID", "SystemName", "OrdinalRank",
        F.when(first_of_system.eqNullSafe(F.col("SystemName")), F.col("RankingDayNum"))
        .otherwise(F.lit(first_day)).alias("start"),
        F.when(nxt["SystemName"].eqNullSafe(F.col("SystemName")), nxt["RankingDayNum"] - 1)
        .otherwise(F.lit(last_day)).alias("stop"),
    )
    days = spans.select("Season", "TeamID", "SystemName", "OrdinalRank",
                        F.explode(F.sequence(F.col("start"), F.col("stop"))).alias("DayNum"))
    cols = [F.max(F.when(F.col("SystemName") == s, F.col("OrdinalRank"))).alias(s) for s in systems]
    return (days.groupBy("Season", "TeamID", F.col("DayNum").cast("long").alias("DayNum")).agg(*cols))


def latest_rankings(ordinals: DataFrame, systems=tuple(RANK_SYSTEMS), first_season: int = 2003,
                    last_season: int = 2021, first_day: int = 1, last_day: int = 154) -> DataFrame:
    """Each team-season's rank from each system on that system's last day in range.

    Equals ``daily_rankings`` on its last day, computed as one aggregate.
    """
    obs = _scoped_raw(ordinals, systems, first_season, last_season, first_day, last_day)
    cols = [
        F.max(F.when(F.col("SystemName") == s, F.struct("RankingDayNum", "OrdinalRank")))["OrdinalRank"].alias(s)
        for s in systems
    ]
    return obs.groupBy("Season", "TeamID").agg(*cols)


def _pre_tournament(ordinals: DataFrame, first_day: int, last_day: int) -> DataFrame:
    return clean_observations(ordinals.filter(F.col("RankingDayNum").between(first_day, last_day)))


def rank_figures(ordinals: DataFrame, days: int = 21, first_day: int = 1, last_day: int = 133) -> DataFrame:
    """Every rank figure of a team-season before the tournament, from one pass over the observations.

    ``rank_avg`` is the mean over systems of each system's latest rank, ``n_systems`` their number and ``col`` the
    COL system's. ``t3_week_rank_avg`` is the mean of all ranks of the ``days`` days up to the team-season's last
    observation, and ``last3_change`` its difference from ``rank_avg``.
    """
    team = Window.partitionBy("Season", "TeamID")
    system = Window.partitionBy("Season", "TeamID", "SystemName")
    day = F.col("RankingDayNum")
    obs = _pre_tournament(ordinals, first_day, last_day).withColumns({
        "_latest": day == F.max(day).over(system), "_recent": day > F.max(day).over(team) - days})
    return obs.groupBy("Season", "TeamID").agg(
        F.avg(F.when(F.col("_latest"), F.col("OrdinalRank"))).alias("rank_avg"),
        F.max(F.when(F.col("_latest") & (F.col("SystemName") == "COL"), F.col("OrdinalRank"))).alias("col"),
        F.count_if("_latest").alias("n_systems"),
        F.avg(F.when(F.col("_recent"), F.col("OrdinalRank"))).alias("t3_week_rank_avg"),
    ).withColumn("last3_change", F.col("t3_week_rank_avg") - F.col("rank_avg"))


def consensus_rank(ordinals: DataFrame, first_day: int = 1, last_day: int = 133) -> DataFrame:
    """Mean over systems of each system's latest pre-tournament rank, plus the COL system's rank."""
    figures = rank_figures(ordinals, first_day=first_day, last_day=last_day)
    return figures.select("Season", "TeamID", "rank_avg", "col", "n_systems")


def recent_rank(ordinals: DataFrame, days: int = 21, first_day: int = 1, last_day: int = 133) -> DataFrame:
    """Mean rank over the last ``days`` days before the tournament, and its change from the consensus."""
    figures = rank_figures(ordinals, days, first_day, last_day)
    return figures.select("Season", "TeamID", "t3_week_rank_avg", "last3_change")
