"""Streams: a restart from the checkpoint never counts a game or scores a matchup twice."""

import random
from collections import defaultdict
from tipoff.operators.matchups import ALL_TEAM_COLUMNS
from tipoff.operators.records import running_records
from tipoff.schemas import GAMES
from tipoff.streaming.records import run_records_stream
from tipoff.streaming.standings import run_standings_stream


def _game(game_id, season, day, w, ws, lo, ls):
    row = {f.name: None for f in GAMES.fields}
    row.update(game_id=game_id, Season=season, DayNum=day, WTeamID=w, WScore=ws, LTeamID=lo, LScore=ls, NumOT=0)
    return tuple(row[f.name] for f in GAMES.fields)


def _brute(rows):
    seen, table = set(), defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        g = dict(zip([f.name for f in GAMES.fields], r))
        if g["game_id"] in seen:
            continue
        seen.add(g["game_id"])
        for team, won, pf, pa in ((g["WTeamID"], 1, g["WScore"], g["LScore"]),
                                  (g["LTeamID"], 0, g["LScore"], g["WScore"])):
            t = table[(g["Season"], team)]
            t[0] += 1
            t[1] += won
            t[2] += 1 - won
            t[3] += pf
            t[4] += pa
    return {k: tuple(v) for k, v in table.items()}


def test_restart_does_not_count_a_game_twice(spark, tmp_path):
    first = [_game(1, 2020, 10, 100, 70, 200, 60), _game(2, 2020, 12, 200, 80, 300, 75),
             _game(3, 2021, 8, 300, 66, 100, 64)]
    # Second delivery: a repeat of game 2, a late game from day 5 and one with swapped scores.
    second = [_game(2, 2020, 12, 200, 80, 300, 75), _game(4, 2020, 5, 100, 55, 300, 50),
              _game(5, 2021, 20, 200, 61, 300, 63)]
    src, table, ckpt = str(tmp_path / "games"), str(tmp_path / "standings"), str(tmp_path / "ckpt")
    spark.createDataFrame(first, GAMES).coalesce(1).write.parquet(f"{src}/part=1")
    run_standings_stream(spark, src, table, ckpt, max_files_per_trigger=1)
    spark.createDataFrame(second, GAMES).coalesce(1).write.parquet(f"{src}/part=2")
    out = run_standings_stream(spark, src, table, ckpt, max_files_per_trigger=1)
    got = {(r["Season"], r["TeamID"]): (r["games"], r["wins"], r["losses"], r["points_for"], r["points_against"])
           for r in out.collect()}
    assert got == _brute(first + second)
    assert all(v[0] == v[1] + v[2] for v in got.values())


def test_late_games_correct_the_records_delivered_before(spark, tmp_path):
    """Any order and division of the games, repeats included, ends in the batch job's records."""
    r = random.Random(4)
    games = []
    for i in range(60):
        w, lo = r.sample(range(1, 7), 2)
        games.append(_game(i, 2019 + i % 2, r.randrange(1, 12), w, 70, lo, 60))
    want = sorted(map(tuple, running_records(spark.createDataFrame(games, GAMES)).collect()))
    for attempt, parts in enumerate((1, 3)):
        base = str(tmp_path / str(attempt))
        r.shuffle(games)
        for part in range(parts):
            some = games[part::parts] + games[:5]
            spark.createDataFrame(some, GAMES).coalesce(1).write.parquet(f"{base}/games/part={part}")
            got = run_records_stream(spark, f"{base}/games", f"{base}/table", f"{base}/checkpoint")
        assert sorted(map(tuple, got.collect())) == want
