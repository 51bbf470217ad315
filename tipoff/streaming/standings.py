"""Live season standings from a stream of regular-season games.

Games arrive as files in a folder. The stream de-duplicates games by
``game_id`` (the key set is kept in the state store, spread over its
partitions, so a repeated game is never counted twice even across restarts),
mirrors each game into its two teams and keeps a running aggregate per
(Season, TeamID). Each micro-batch publishes the full current state (complete
output) as its own folder ``batch_id=N-...`` of the standings table. A batch replayed
after a failure writes another folder with the same state, so no file is ever
rewritten or deleted. Readers take the newest committed batch.
Late games count like any other: no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.schemas import GAMES
from tipoff.sources.sinks import read_written
from tipoff.streaming.batches import batch_folders, drain, stream_files, write_batch

STANDINGS_COLUMNS = ["Season", "TeamID", "games", "wins", "losses", "points_for", "points_against"]


def standings_from_games(games: DataFrame) -> DataFrame:
    """Games, wins, losses and points per (Season, TeamID) from distinct games.

    The recorded W side is the winner. Works on a batch or a streaming DataFrame.
    """
    sides = games.select("Season", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.lit(1).alias("won"),
                 F.col("WScore").alias("pf"), F.col("LScore").alias("pa")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.lit(0).alias("won"),
                 F.col("LScore").alias("pf"), F.col("WScore").alias("pa")),
    )))
    return (sides.groupBy("Season", "TeamID")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum("won").cast("long").alias("wins"),
                 F.sum(1 - F.col("won")).cast("long").alias("losses"),
                 F.sum("pf").cast("long").alias("points_for"),
                 F.sum("pa").cast("long").alias("points_against")))


def run_standings_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every game file available at ``source_dir`` and return the standings table.

    ``source_dir`` is a folder of Parquet files or a single Parquet file.

    The query runs with an available-now trigger and stops when the input is
    drained; rerunning with the same checkpoint resumes from the last committed
    batch and only reads new files.
    """
    distinct = stream_files(spark, source_dir, GAMES, max_files_per_trigger).dropDuplicates(["game_id"])
    drain(standings_from_games(distinct).select(*STANDINGS_COLUMNS),
          lambda batch, batch_id: write_batch(batch, table_path, batch_id), checkpoint_dir, "complete")
    return latest_standings(spark, table_path)


def latest_standings(spark: SparkSession, table_path: str) -> DataFrame:
    """The standings of the newest committed micro-batch in ``table_path``."""
    folders = batch_folders(spark, table_path)
    if not folders:
        raise FileNotFoundError(f"no committed standings batch under {table_path}")
    return read_written(spark, folders[max(folders)]).select(*STANDINGS_COLUMNS)
