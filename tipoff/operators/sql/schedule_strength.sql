-- Mean opponent rank_avg over each team's games, skipping unrated opponents.
WITH g AS (SELECT DISTINCT * FROM regular_games),
log AS (SELECT Season, WTeamID AS ATeamID, LTeamID AS BTeamID FROM g
        UNION ALL SELECT Season, LTeamID, WTeamID FROM g),
rt AS (SELECT season, team_id, avg(CASE WHEN isnan(rank_avg) THEN NULL ELSE rank_avg END) AS rank_avg
       FROM team_ratings GROUP BY season, team_id)
SELECT l.Season, l.ATeamID AS TeamID, avg(rt.rank_avg) AS opp_rank_avg, CAST(count(rt.rank_avg) AS BIGINT) AS rated_games
FROM log l LEFT JOIN rt ON rt.season = l.Season AND rt.team_id = l.BTeamID
GROUP BY l.Season, l.ATeamID
