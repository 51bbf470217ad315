-- Game-log rows flagged by the opponent's rating tier (top: rank_avg < 30, bottom: > 75).
WITH g AS (SELECT DISTINCT * FROM regular_games),
log AS (
  SELECT game_id, Season, WTeamID AS ATeamID, LTeamID AS BTeamID, CAST(1 AS BIGINT) AS win FROM g
  UNION ALL
  SELECT game_id, Season, LTeamID, WTeamID, CAST(0 AS BIGINT) FROM g),
rt AS (SELECT season, team_id, avg(CASE WHEN isnan(rank_avg) THEN NULL ELSE rank_avg END) AS rank_avg
       FROM team_ratings GROUP BY season, team_id)
SELECT l.game_id, l.Season, l.ATeamID, l.BTeamID, l.win, rt.rank_avg AS B_rank_avg,
       rt.rank_avg < 30 AS top_tier, rt.rank_avg > 75 AS bottom_tier
FROM log l LEFT JOIN rt ON rt.season = l.Season AND rt.team_id = l.BTeamID
