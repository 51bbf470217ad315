"""Published tables can be built again in the same place. All games are made up."""

import pytest
from pyspark.sql import functions as F

from tipoff.plans import jobs
from tipoff.schemas import GAMES
from tipoff.sources.ingest import validate_games
from tipoff.sources.sinks import write_table
from tipoff.sources.versions import complete_tables, new_version, read_newest

from .conftest import data_dir


def games(spark, *rows):
    base = spark.createDataFrame(rows, "game_id long, WTeamID long, WScore long, LTeamID long, LScore long")
    given = {f.name for f in base.schema}
    rest = {f.name: F.lit("H" if f.name == "WLoc" else 2019).cast(f.dataType) for f in GAMES.fields if f.name not in given}
    return base.withColumns(rest).select(*GAMES.names)


@pytest.mark.parametrize("job, table", [
    (jobs.ingest_games, "games"), (jobs.ingest_rankings, "rankings"), (jobs.ingest_team_ratings, "team_ratings"),
    (jobs.ingest_conferences, "conferences")])
def test_a_second_run_replaces_the_table(spark, tmp_path, job, table):
    out = str(tmp_path)
    first = job(spark, data_dir("sf0.001"), out)
    second = job(spark, data_dir("sf0.001"), out)
    assert first.count() == second.count() == read_newest(spark, f"{out}/{table}").count() > 0
    assert second.exceptAll(first).isEmpty()
    assert len(complete_tables(spark, f"{out}/{table}")) == 2


def test_readers_take_the_newest_complete_version(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        read_newest(spark, path)
    for n in (5, 3):
        write_table(spark.range(n), new_version(path))
    (tmp_path / "t" / new_version(path).rsplit("/", 1)[1]).mkdir()  # a run that was stopped before its end
    assert read_newest(spark, path).count() == 3


def test_a_game_in_both_phases_counts_once_as_a_regular_one(spark):
    regular = games(spark, (1, 10, 70, 20, 60), (1, 10, 70, 20, 60), (2, 10, 50, 20, 60))
    tourney = games(spark, (1, 10, 70, 20, 60), (3, 10, 70, 10, 60))
    got = {r.game_id: (r.phase, r._reason) for r in validate_games(regular, tourney).collect()}
    assert got == {1: ("regular", None), 2: ("regular", "winner score not above loser score"),
                   3: ("tourney", "team plays itself")}
