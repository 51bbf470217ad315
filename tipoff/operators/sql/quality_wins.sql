-- Wins over opponents above a 0.6 rate and losses to ones below 0.3, once both sides
-- have 10 games; wins is the team's largest running win count, losses the largest
-- running loss count of its opponents.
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
    sum(win) OVER (PARTITION BY Season, BTeamID ORDER BY DayNum, win DESC, game_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS B_losses
  FROM log),
k AS (SELECT *, (B_games - B_losses) / B_games AS B_win_rate FROM r WHERE A_games >= 10 AND B_games >= 10)
SELECT Season, ATeamID AS TeamID,
       CAST(count(*) FILTER (WHERE win = 1 AND B_win_rate > CAST(0.6 AS DOUBLE)) AS BIGINT) AS good_wins,
       CAST(count(*) FILTER (WHERE win = 0 AND B_win_rate < CAST(0.3 AS DOUBLE)) AS BIGINT) AS bad_loss,
       CAST(max(A_wins) AS BIGINT) AS wins, CAST(max(B_losses) AS BIGINT) AS losses
FROM k GROUP BY Season, ATeamID
