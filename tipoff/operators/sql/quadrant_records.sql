-- quad_wins: A's wins over top-tier opponents. quad_loss: rows lost by A to a bottom-tier
-- B, credited to B. Teams with neither count are absent.
WITH g AS (SELECT DISTINCT * FROM regular_games),
log AS (
  SELECT game_id, Season, WTeamID AS ATeamID, LTeamID AS BTeamID, CAST(1 AS BIGINT) AS win FROM g
  UNION ALL
  SELECT game_id, Season, LTeamID, WTeamID, CAST(0 AS BIGINT) FROM g),
rt AS (SELECT season, team_id, avg(CASE WHEN isnan(rank_avg) THEN NULL ELSE rank_avg END) AS rank_avg
       FROM team_ratings GROUP BY season, team_id),
t AS (SELECT l.*, rt.rank_avg < 30 AS top_tier, rt.rank_avg > 75 AS bottom_tier
      FROM log l LEFT JOIN rt ON rt.season = l.Season AND rt.team_id = l.BTeamID),
qw AS (SELECT Season, ATeamID AS TeamID, count(*) AS quad_wins FROM t WHERE win = 1 AND top_tier GROUP BY ALL),
ql AS (SELECT Season, BTeamID AS TeamID, count(*) AS quad_loss FROM t WHERE win = 0 AND bottom_tier GROUP BY ALL)
SELECT coalesce(qw.Season, ql.Season) AS Season, coalesce(qw.TeamID, ql.TeamID) AS TeamID,
       CAST(coalesce(quad_wins, 0) AS BIGINT) AS quad_wins, CAST(coalesce(quad_loss, 0) AS BIGINT) AS quad_loss
FROM qw FULL OUTER JOIN ql ON qw.Season = ql.Season AND qw.TeamID = ql.TeamID
