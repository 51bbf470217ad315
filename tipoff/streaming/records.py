"""Season-to-date records kept current while games arrive in any order.

The state of a team-season is its list of games, a few dozen at most. When one arrives, late or not, the team's
records are numbered again and sent out, which corrects the rows delivered before. The table takes each side's
newest figures.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tipoff.schemas import GAMES
from tipoff.streaming.batches import batch_folders, drain, stream_files, write_batch

FIGURES = ["a_games", "a_wins", "b_games", "b_wins"]
RECORDS = ("Season long, TeamID long, game_id long, won long, " + ", ".join(f"{c} long" for c in FIGURES))
STATE = "day array<long>, won array<long>, game_id array<long>"


def number_games(day: np.ndarray, won: np.ndarray, game_id: np.ndarray) -> dict[str, np.ndarray]:
    """A team's games and wins up to each of its games, as they count where it stands as A and where it stands as B.

    Both follow the order of day, rows won by A first, and game; on a day with several games the two can differ.
    """
    found = {}
    for side, a_won in (("a", won), ("b", 1 - won)):
        order = np.lexsort([game_id, -a_won, day])
        games, wins = np.empty(len(day), np.int64), np.empty(len(day), np.int64)
        games[order] = np.arange(1, len(day) + 1)
        wins[order] = np.cumsum(won[order])
        found |= {f"{side}_games": games, f"{side}_wins": wins}
    return found


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    days, won, ids = (list(c) for c in state.get) if state.exists else ([], [], [])
    known, before = set(zip(ids, won)), len(ids)
    for frame in frames:
        for day, w, game in zip(frame["DayNum"].tolist(), frame["won"].tolist(), frame["game_id"].tolist()):
            if (game, w) not in known:
                known.add((game, w))
                days.append(day)
                won.append(w)
                ids.append(game)
    if len(ids) > before:
        state.update((days, won, ids))
        figures = number_games(*(np.array(c, np.int64) for c in (days, won, ids)))
        yield pd.DataFrame({"Season": key[0], "TeamID": key[1], "game_id": ids, "won": won, **figures})


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """Both teams' records on every game delivered so far, with the rows and columns of ``running_records``."""
    parts = [spark.read.schema(RECORDS).parquet(folder).withColumn("batch", F.lit(n))
             for n, folder in batch_folders(spark, table).items()]
    sent = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RECORDS + ", batch int")
    newest = [F.max_by(F.struct("TeamID", *FIGURES), F.when(F.col("won") == won, F.col("batch"))).alias(side)
              for side, won in (("W", 1), ("L", 0))]

    def row(a: str, b: str, win: int):
        games, wins = {"A": F.col(a)["a_games"], "B": F.col(b)["b_games"]}, {"A": F.col(a)["a_wins"], "B": F.col(b)["b_wins"]}
        return F.struct(F.col(a)["TeamID"].alias("ATeamID"), F.col(b)["TeamID"].alias("BTeamID"), F.lit(win).cast("long").alias("win"),
                        *(c for s in "AB" for c in (games[s].alias(f"{s}_games"), wins[s].alias(f"{s}_wins"),
                                                    (games[s] - wins[s]).alias(f"{s}_losses"), (wins[s] / games[s]).alias(f"{s}_win_rate"))))

    return sent.groupBy("game_id", "Season").agg(*newest).select(
        "game_id", "Season", F.inline(F.array(row("W", "L", 1), row("L", "W", 0))))


def run_records_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every game file at ``source`` that ``checkpoint`` doesn't know yet; return all current records.

    A game that arrives again counts once, and no game is too late.
    """
    sides = stream_files(spark, source, GAMES, max_files_per_trigger).select("Season", "game_id", "DayNum", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.lit(1).cast("long").alias("won")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.lit(0).cast("long").alias("won")))))
    updates = sides.groupBy("Season", "TeamID").applyInPandasWithState(
        _update, RECORDS, STATE, "update", GroupStateTimeout.NoTimeout)
    drain(updates, lambda batch, batch_id: write_batch(batch, table, batch_id), checkpoint, "update")
    return current_records(spark, table)
