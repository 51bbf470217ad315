-- Each labelled tournament matchup with A's regular-season record against B in that season.
WITH t AS (SELECT DISTINCT * FROM tourney_games),
pairs AS (
    SELECT game_id, Season, WTeamID AS ATeamID, LTeamID AS BTeamID FROM t
    UNION ALL
    SELECT game_id, Season, LTeamID, WTeamID FROM t
),
g AS (SELECT DISTINCT ON (game_id) * FROM regular_games),
log AS (
    SELECT Season, WTeamID AS ATeamID, LTeamID AS BTeamID, 1 AS win, WScore - LScore AS margin FROM g
    UNION ALL
    SELECT Season, LTeamID, WTeamID, 0, LScore - WScore FROM g
),
met AS (
    SELECT Season, ATeamID, BTeamID, count(*) AS n, sum(win) AS w, avg(margin) AS m
    FROM log GROUP BY Season, ATeamID, BTeamID
)
SELECT p.game_id, CAST(p.Season AS BIGINT) AS Season, CAST(p.ATeamID AS BIGINT) AS ATeamID,
       CAST(p.BTeamID AS BIGINT) AS BTeamID,
       CAST(coalesce(m.n, 0) AS BIGINT) AS h2h_games, CAST(coalesce(m.w, 0) AS BIGINT) AS h2h_wins,
       CAST(m.m AS DOUBLE) AS h2h_avg_margin
FROM pairs p LEFT JOIN met m ON m.Season = p.Season AND m.ATeamID = p.ATeamID AND m.BTeamID = p.BTeamID
