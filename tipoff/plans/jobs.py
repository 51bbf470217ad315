"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function reads the Parquet tables under ``root`` and returns a lazy
DataFrame; jobs that publish tables write them under ``out_dir`` (by default the
session's shared checkpoint folder) and return the table as written. A job that runs
again with the same ``out_dir`` replaces its table by a new version, which
``tipoff.sources.versions.read_newest`` finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import adjusted, game_day
from tipoff.operators import conferences as conf_ops
from tipoff.operators import form as form_ops
from tipoff.operators import games as game_ops
from tipoff.operators import matchups as mu
from tipoff.operators import rankings as rank_ops
from tipoff.operators import ratings as rating_ops
from tipoff.operators import records as rec_ops
from tipoff.operators import registry as reg_ops
from tipoff.operators import head_to_head as h2h
from tipoff.operators import seed_lines
from tipoff.plans.inputs import FeatureSet, Inputs
from tipoff.schemas import RANK_SYSTEMS
from tipoff.session import fresh_dir
from tipoff.sources import ingest
from tipoff.sources.sinks import read_written, write_table
from tipoff.sources.tables import table_path
from tipoff.sources.versions import new_version


def _inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir/name`` when the caller names a folder, else a new folder of this run."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return fresh_dir(spark, f"tables/{name}")


def _version(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The folder for this run's version of the published table ``name``."""
    return new_version(_out(spark, out_dir, name))


# --- seeds and rankings -------------------------------------------------------

def parse_seeds(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.parse_seeds(_inputs(spark, root).seeds)


def seed_line_history(spark: SparkSession, root: str) -> DataFrame:
    """Each seed-line pair's tournament record over all seasons."""
    inp = _inputs(spark, root)
    return seed_lines.seed_line_history(inp.tourney_games, inp.seeds)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled tournament matchup with the two teams' regular-season meetings that season."""
    inp = _inputs(spark, root)
    return h2h.head_to_head(inp.tourney_games, inp.regular_games)


def ranked_teams(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.ranked_teams(_inputs(spark, root).ordinals)


def daily_rankings(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.daily_rankings(_inputs(spark, root).ordinals)


def latest_rankings(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.latest_rankings(_inputs(spark, root).ordinals)


def consensus_rank(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.consensus_rank(_inputs(spark, root).ordinals)


def recent_rank(spark: SparkSession, root: str) -> DataFrame:
    return rank_ops.recent_rank(_inputs(spark, root).ordinals)


# --- conference play ----------------------------------------------------------

def conference_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each conference's season record against all other conferences."""
    inp = _inputs(spark, root)
    return conf_ops.conference_standings(inp.regular_games, inp.conferences)


# --- games --------------------------------------------------------------------

def season_participants(spark: SparkSession, root: str) -> DataFrame:
    return game_ops.season_participants(_inputs(spark, root).regular_games)


def team_game_stats(spark: SparkSession, root: str) -> DataFrame:
    return game_ops.team_game_stats(_inputs(spark, root).regular_games)


def season_averages(spark: SparkSession, root: str) -> DataFrame:
    return game_ops.season_averages(_inputs(spark, root).regular_games)


def tourney_averages(spark: SparkSession, root: str) -> DataFrame:
    return game_ops.tourney_averages(_inputs(spark, root).tourney_games)


def box_score_long(spark: SparkSession, root: str) -> DataFrame:
    return game_ops.box_score_long(_inputs(spark, root).regular_games)


def game_log(spark: SparkSession, root: str) -> DataFrame:
    return game_ops.game_log(_inputs(spark, root).regular_games)


def labelled_matchups(spark: SparkSession, root: str) -> DataFrame:
    return game_ops.labelled_matchups(_inputs(spark, root).tourney_games)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    lab = game_ops.labelled_matchups(_inputs(spark, root).tourney_games)
    return game_ops.temporal_split(lab).select("game_id", "ATeamID", "Season", "split")


# --- records ------------------------------------------------------------------

def running_records(spark: SparkSession, root: str) -> DataFrame:
    return rec_ops.running_records(_inputs(spark, root).regular_games)


def live_running_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the regular-season games and return both teams' records on every game, late games included.

    With ``out_dir`` a later call goes on from its checkpoint and takes in new files only.
    """
    from tipoff.streaming.records import run_records_stream

    base = _out(spark, out_dir, "live_running_records")
    return run_records_stream(spark, table_path(root, "regular_games"), f"{base}/table", f"{base}/checkpoint")


def build_game_day_matchups(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the matchups of all regular-season games with what was known before each, and return them."""
    inp = _inputs(spark, root)
    path = _version(spark, out_dir, "game_day_matchups")
    write_table(game_day.game_day_matchups(inp.regular_games, inp.ordinals), path)
    return read_written(spark, path)


def ranking_system_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often each ranking system's better-ranked team wins."""
    inp = _inputs(spark, root)
    return game_day.ranking_system_accuracy(inp.regular_games, inp.tourney_games, inp.ordinals)


def adjusted_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Each team's offence and defence per possession, adjusted for its opponents."""
    return adjusted.adjusted_efficiency(_inputs(spark, root).regular_games)


def quality_wins(spark: SparkSession, root: str) -> DataFrame:
    return rec_ops.quality_wins(_inputs(spark, root).regular_games)


def opponent_tiers(spark: SparkSession, root: str) -> DataFrame:
    fs = FeatureSet(_inputs(spark, root))
    return fs.opponent_tiers


def quadrant_records(spark: SparkSession, root: str) -> DataFrame:
    fs = FeatureSet(_inputs(spark, root))
    return fs.quadrant_records


def conference_edges(spark: SparkSession, root: str) -> DataFrame:
    return FeatureSet(_inputs(spark, root)).conference_edges


def conference_records(spark: SparkSession, root: str) -> DataFrame:
    return FeatureSet(_inputs(spark, root)).conference_records


# --- derived ratings ----------------------------------------------------------

def efficiency(spark: SparkSession, root: str) -> DataFrame:
    return form_ops.efficiency(_inputs(spark, root).regular_games)


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    return form_ops.recent_form(_inputs(spark, root).regular_games)


def schedule_strength(spark: SparkSession, root: str) -> DataFrame:
    fs = FeatureSet(_inputs(spark, root))
    return form_ops.schedule_strength(fs.inputs.regular_games, fs.ratings)


def style_clusters(spark: SparkSession, root: str) -> DataFrame:
    return form_ops.style_clusters(_inputs(spark, root).regular_games)


def build_team_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the ratings table built from games and ranks, and return it; other jobs take it as ``ratings``."""
    inp = _inputs(spark, root)
    path = _version(spark, out_dir, "built_ratings")
    write_table(rating_ops.build_ratings(inp.regular_games, inp.ordinals), path)
    return read_written(spark, path)


# --- matchup tables -----------------------------------------------------------

def matchup_features(spark: SparkSession, root: str, ratings: DataFrame | None = None) -> DataFrame:
    """Labelled matchups with both teams' features; ``ratings`` replaces the input's ``team_ratings``."""
    return FeatureSet(_inputs(spark, root), shared_games=True, ratings=ratings).matchup_features()


def scoring_matchups(spark: SparkSession, root: str) -> DataFrame:
    return FeatureSet(_inputs(spark, root), shared_games=True).scoring_matchups()


FULL_SIDE_COLUMNS = mu.ALL_TEAM_COLUMNS + list(RANK_SYSTEMS) + ["Seed", "quad_wins", "quad_loss"]

TEAM_FEATURE_OUTPUT = ["Season", "TeamID"] + mu.TEAM_FEATURE_COLUMNS


def build_team_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the team-season feature table (all rating and average columns) and return it."""
    fs = FeatureSet(_inputs(spark, root), shared_games=True)
    path = _version(spark, out_dir, "team_features")
    write_table(mu.team_feature_table(fs.team_features), path, ["Season"])
    written = read_written(spark, path)
    return written.withColumn("Season", written["Season"].cast("long")).select(*TEAM_FEATURE_OUTPUT)


TRAINING_OUTPUT = ["game_id", "Season", "ATeamID", "BTeamID", "win", "win_by", "split", "Seed_A", "Seed_B",
                   "avg_win_A", "avg_win_B", "conf_wins_against_A", "conf_wins_against_B"]


def build_training_matchups(spark: SparkSession, root: str, out_dir: str | None = None,
                            cutoff: int = 2015) -> DataFrame:
    """Write the labelled matchup table, split into Train and Test partitions, and return it."""
    fs = FeatureSet(_inputs(spark, root), shared_games=True)
    table = game_ops.temporal_split(fs.matchup_features(FULL_SIDE_COLUMNS), cutoff)
    path = _version(spark, out_dir, "training_matchups")
    write_table(table, path, ["split"])
    return read_written(spark, path).select(*TRAINING_OUTPUT)


SCORING_OUTPUT = ["ID", "Season", "ATeamID", "BTeamID", "Seed_A", "Seed_B", "avg_win_A", "avg_win_B"]


def build_scoring_matchups(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the scoring table with every matchup feature column and return it."""
    fs = FeatureSet(_inputs(spark, root), shared_games=True)
    path = _version(spark, out_dir, "scoring_matchups")
    write_table(fs.scoring_matchups(FULL_SIDE_COLUMNS), path)
    return read_written(spark, path).select(*SCORING_OUTPUT)


# --- ingest -------------------------------------------------------------------

def ingest_games(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return ingest.ingest_games(spark, inp.regular_games, inp.tourney_games,
                               _version(spark, out_dir, "games"), _version(spark, out_dir, "games_quarantine"))


def ingest_rankings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_rankings(spark, _inputs(spark, root).ordinals, _version(spark, out_dir, "rankings"))


def ingest_team_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_team_ratings(spark, _inputs(spark, root).team_ratings, _version(spark, out_dir, "team_ratings"))


def ingest_conferences(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return ingest.ingest_conferences(spark, _inputs(spark, root).conferences, _version(spark, out_dir, "conferences"))


# --- registry -----------------------------------------------------------------

def best_registered_run(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.best_registered_run(_inputs(spark, root).runs)


def registry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.registry_duplicates(_inputs(spark, root).runs)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the live standings: the same figures over the whole table."""
    from tipoff.streaming.standings import standings_from_games

    return standings_from_games(game_ops.distinct_games(_inputs(spark, root).regular_games))


def live_season_standings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the regular-season games and return the standings after the input is drained.

    With ``out_dir`` the checkpoint and table live under a folder named for the
    source, so a rerun on the same source resumes from its checkpoint instead of
    counting its games again; without it each call streams into a new folder of
    this application.
    """
    import hashlib

    from tipoff.streaming.standings import run_standings_stream

    source = f"{root.rstrip('/')}/regular_games.parquet"
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    base = _out(spark, out_dir, f"live_season_standings/{tag}")
    return run_standings_stream(spark, source, f"{base}/table", f"{base}/checkpoint")
