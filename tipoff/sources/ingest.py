"""Ingest jobs: typed reads, validation, de-duplication and table publishing.

Each job reads raw input with declared types, cleans it, writes the clean table
(games and rankings partitioned by Season so later jobs prune whole seasons)
into a new folder, and returns the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.operators.conferences import clean_conferences
from tipoff.operators.games import clean_loc
from tipoff.operators.rankings import clean_observations
from tipoff.operators.ratings import clean_ratings
from tipoff.schemas import GAMES
from tipoff.session import fresh_dir
from tipoff.sources.sinks import read_written, write_table

GAME_COLUMNS = (["game_id", "Season", "DayNum", "phase"]
                + [f.name for f in GAMES.fields if f.name not in ("game_id", "Season", "DayNum")])


def _game_schema() -> T.StructType:
    types = {f.name: f.dataType for f in GAMES.fields}
    types["phase"] = T.StringType()
    return T.StructType([T.StructField(c, types[c]) for c in GAME_COLUMNS])


def validate_games(regular: DataFrame, tourney: DataFrame) -> DataFrame:
    """One row per distinct game_id over both phases with the ``_reason`` it is invalid for, if any.

    A game that both inputs hold counts as a regular-season game.
    A game is valid when WScore > LScore, the two teams differ, and the cleaned
    venue is H, A, N or null. ``WLoc_raw`` keeps the venue as received.
    """
    both = (regular.withColumn("phase", F.lit("regular"))
            .unionByName(tourney.withColumn("phase", F.lit("tourney"))))
    games = both.groupBy("game_id").agg(F.min_by(F.struct(*both.columns), "phase").alias("game")).select("game.*")
    loc = clean_loc(F.col("WLoc"))
    reason = (F.when(F.col("WScore").isNull() | F.col("LScore").isNull(), F.lit("missing score"))
              .when(F.col("WScore") <= F.col("LScore"), F.lit("winner score not above loser score"))
              .when(F.col("WTeamID").isNull() | F.col("LTeamID").isNull(), F.lit("missing team"))
              .when(F.col("WTeamID") == F.col("LTeamID"), F.lit("team plays itself"))
              .when(loc.isNotNull() & ~loc.isin("H", "A", "N"), F.lit("unknown venue")))
    return games.withColumns({"WLoc_raw": F.col("WLoc"), "WLoc": loc, "_reason": reason})


def ingest_games(spark: SparkSession, regular: DataFrame, tourney: DataFrame, path: str,
                 quarantine_path: str) -> DataFrame:
    """Publish valid games partitioned by Season and set invalid ones aside.

    The checked table is written once to this application's own folder
    so validation runs once; both outputs are then split from that copy.
    """
    checked = validate_games(regular, tourney)
    staging = fresh_dir(spark, "checked_games")
    write_table(checked, staging)
    staged = spark.read.parquet(staging)
    bad = staged.filter(F.col("_reason").isNotNull())
    write_table(bad.select(*[c for c in GAME_COLUMNS if c != "WLoc"], F.col("WLoc_raw").alias("WLoc"),
                           F.col("_reason").alias("reason")), quarantine_path)
    good = staged.filter(F.col("_reason").isNull()).select(*GAME_COLUMNS)
    write_table(good, path, ["Season"])
    return read_written(spark, path, _game_schema()).select(*GAME_COLUMNS)


RANKING_SCHEMA = T.StructType([
    T.StructField("Season", T.LongType()), T.StructField("RankingDayNum", T.LongType()),
    T.StructField("SystemName", T.StringType()), T.StructField("TeamID", T.LongType()),
    T.StructField("OrdinalRank", T.DoubleType()),
])


def ingest_rankings(spark: SparkSession, ordinals: DataFrame, path: str) -> DataFrame:
    """Publish one averaged rank per (Season, RankingDayNum, SystemName, TeamID), all days kept."""
    write_table(clean_observations(ordinals, in_order=True), path, ["Season"], rebalance=False)
    return read_written(spark, path, RANKING_SCHEMA).select(*[f.name for f in RANKING_SCHEMA.fields])


def ingest_team_ratings(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Publish the ratings with snake_case headers, model names and one row per team-season."""
    cleaned = clean_ratings(raw)
    write_table(cleaned, path)
    return read_written(spark, path).select(*cleaned.columns)


def ingest_conferences(spark: SparkSession, conferences: DataFrame, path: str) -> DataFrame:
    """Publish normalised conference membership, one row per team-season."""
    write_table(clean_conferences(conferences), path)
    return read_written(spark, path).select("Season", "TeamID", "ConfAbbrev")
