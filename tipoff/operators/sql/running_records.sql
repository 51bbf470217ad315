-- Game-log rows with both teams' season-to-date records, including the row's game.
-- Order within a team-season: DayNum, then rows with win = 1 first, then game_id.
WITH g AS (SELECT DISTINCT * FROM regular_games),
log AS (
  SELECT game_id, Season, DayNum, WTeamID AS ATeamID, LTeamID AS BTeamID, CAST(1 AS BIGINT) AS win FROM g
  UNION ALL
  SELECT game_id, Season, DayNum, LTeamID, WTeamID, CAST(0 AS BIGINT) FROM g),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY Season, ATeamID ORDER BY DayNum, win DESC, game_id) AS A_games,
    sum(win) OVER (PARTITION BY Season, ATeamID ORDER BY DayNum, win DESC, game_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS A_wins,
    row_number() OVER (PARTITION BY Season, BTeamID ORDER BY DayNum, win DESC, game_id) AS B_games,
    sum(1 - win) OVER (PARTITION BY Season, BTeamID ORDER BY DayNum, win DESC, game_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS B_wins
  FROM log)
SELECT game_id, Season, ATeamID, BTeamID, win,
       CAST(A_games AS BIGINT) AS A_games, CAST(A_wins AS BIGINT) AS A_wins,
       CAST(A_games - A_wins AS BIGINT) AS A_losses, A_wins / A_games AS A_win_rate,
       CAST(B_games AS BIGINT) AS B_games, CAST(B_wins AS BIGINT) AS B_wins,
       CAST(B_games - B_wins AS BIGINT) AS B_losses, B_wins / B_games AS B_win_rate
FROM r
