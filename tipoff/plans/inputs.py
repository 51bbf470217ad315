"""Loading the input tables and deriving the shared feature tables once.

``Inputs`` reads each table lazily with its declared schema. ``FeatureSet``
derives the cleaned and per-team tables from them; each property is built on
first use and reused, so one job that needs several of them plans them once.

Several features read the regular-season games (season averages, running
records twice, quality wins, opponent tiers, conference edges). A job that
composes them sets ``shared_games``: the games are then de-duplicated once,
written to the application's folder and read back, so the largest game table
is shuffled on ``game_id`` once per job instead of once per feature, each
feature reads only its columns from the written copy, and the feature lineage
restarts from files after a lost executor.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import conferences as conf_ops
from tipoff.operators import games as game_ops
from tipoff.operators import matchups as mu
from tipoff.operators import rankings as rank_ops
from tipoff.operators import ratings as rating_ops
from tipoff.operators import records as rec_ops
from tipoff.session import path_exists, run_dir
from tipoff.sources.sinks import read_written, write_table
from tipoff.sources.tables import read_table, table_path


def input_stamp(spark: SparkSession, path: str) -> str:
    """Path, total size and modification time of an input, so a replaced input is not mistaken for a written copy."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hp):
        return path
    size = fs.getContentSummary(hp).getLength()
    return f"{path}|{size}|{fs.getFileStatus(hp).getModificationTime()}"


def written_once(spark: SparkSession, stamp: str, name: str, build) -> DataFrame:
    """Write ``build()`` once per application and input ``stamp`` into the application's folder; read it back.

    Spark publishes ``_SUCCESS`` only when the write commits, so a failed write is
    rebuilt into a new folder by the next call rather than read half-written.
    """
    tag = hashlib.sha1(stamp.encode()).hexdigest()[:16]
    base = f"{run_dir(spark)}/written/{tag}/{name}"
    path = base
    attempt = 0
    while path_exists(spark, path) and not path_exists(spark, f"{path}/_SUCCESS"):
        attempt += 1
        path = f"{base}-retry{attempt}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(build(), path)
    return read_written(spark, path)


@dataclass
class Inputs:
    """The raw input tables under one folder, read on first access."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def regular_games(self) -> DataFrame:
        return self.table("regular_games")

    @property
    def tourney_games(self) -> DataFrame:
        return self.table("tourney_games")

    @property
    def ordinals(self) -> DataFrame:
        return self.table("ordinals")

    @property
    def seeds(self) -> DataFrame:
        return self.table("seeds")

    @property
    def conferences(self) -> DataFrame:
        return self.table("conferences")

    @property
    def team_ratings(self) -> DataFrame:
        return self.table("team_ratings")

    @property
    def matchup_ids(self) -> DataFrame:
        return self.table("matchup_ids")

    @property
    def runs(self) -> DataFrame:
        return self.table("runs")


class FeatureSet:
    """Cleaned tables and team-season features derived from one set of inputs."""

    def __init__(self, inputs: Inputs, quality_min_games: int = 10, top_tier: float = 30,
                 bottom_tier: float = 75, shared_games: bool = False, ratings: DataFrame | None = None):
        """``ratings`` takes the place of the input ``team_ratings``; it has the columns of ``clean_ratings``."""
        self.inputs = inputs
        self.quality_min_games = quality_min_games
        self.top_tier = top_tier
        self.bottom_tier = bottom_tier
        self.shared_games = shared_games
        self.given_ratings = ratings

    @cached_property
    def _games(self) -> tuple[DataFrame, bool]:
        """The regular-season games and whether a consumer must still remove copies."""
        if not self.shared_games:
            return self.inputs.regular_games, True
        spark, root = self.inputs.spark, self.inputs.root
        stamp = input_stamp(spark, table_path(root, "regular_games"))
        games = written_once(spark, stamp, "distinct_regular_games",
                             lambda: game_ops.distinct_games(self.inputs.regular_games))
        return games, False

    @cached_property
    def ratings(self) -> DataFrame:
        return self.given_ratings or rating_ops.clean_ratings(self.inputs.team_ratings)

    @cached_property
    def conferences(self) -> DataFrame:
        return conf_ops.clean_conferences(self.inputs.conferences)

    @cached_property
    def season_averages(self) -> DataFrame:
        games, dedupe = self._games
        return game_ops.season_averages(games, dedupe)

    @cached_property
    def quality_wins(self) -> DataFrame:
        games, dedupe = self._games
        return rec_ops.quality_wins(games, min_games=self.quality_min_games, dedupe=dedupe)

    @cached_property
    def opponent_tiers(self) -> DataFrame:
        games, dedupe = self._games
        return rec_ops.opponent_tiers(games, self.ratings, self.top_tier, self.bottom_tier, dedupe)

    @cached_property
    def quadrant_records(self) -> DataFrame:
        return rec_ops.quadrant_records(self.opponent_tiers)

    @cached_property
    def conference_edges(self) -> DataFrame:
        return conf_ops.conference_edges(self._games[0], self.inputs.conferences)

    @cached_property
    def conference_records(self) -> DataFrame:
        return conf_ops.conference_records(self.conference_edges)

    @cached_property
    def latest_rankings(self) -> DataFrame:
        return rank_ops.latest_rankings(self.inputs.ordinals)

    @cached_property
    def seeds(self) -> DataFrame:
        return rank_ops.parse_seeds(self.inputs.seeds)

    @cached_property
    def team_features(self) -> DataFrame:
        return mu.team_features(self.ratings, self.season_averages, self.quality_wins, self.conferences)

    def dimension(self, feature_columns=None) -> DataFrame:
        return mu.team_dimension(self.team_features, self.latest_rankings, self.seeds, self.quadrant_records,
                                 feature_columns)

    @cached_property
    def labelled_matchups(self) -> DataFrame:
        return game_ops.labelled_matchups(self.inputs.tourney_games)

    def matchup_features(self, side_columns=None) -> DataFrame:
        feature_columns = None
        if side_columns is not None:
            feature_columns = [c for c in mu.ALL_TEAM_COLUMNS if c in side_columns]
        dim = self.dimension(feature_columns)
        return mu.matchup_features(self.labelled_matchups, dim, self.conference_records, side_columns)

    def scoring_matchups(self, side_columns=None) -> DataFrame:
        feature_columns = None
        if side_columns is not None:
            feature_columns = [c for c in mu.ALL_TEAM_COLUMNS if c in side_columns]
        dim = self.dimension(feature_columns)
        return mu.scoring_matchups(self.inputs.matchup_ids, dim, self.conference_records, side_columns)
