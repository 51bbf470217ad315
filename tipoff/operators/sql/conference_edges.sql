-- Per season, each (winning conference, losing conference) pair that occurred; n flags
-- a cross-conference pair. Names are trimmed and lower-cased; the smallest known name
-- of a team-season counts; games with an unknown side are dropped.
WITH g AS (SELECT DISTINCT * FROM regular_games),
c AS (SELECT Season, TeamID, min(lower(trim(ConfAbbrev))) AS conf FROM conferences GROUP BY Season, TeamID)
SELECT DISTINCT g.Season, w.conf AS WConf, l.conf AS LConf,
       CAST(CASE WHEN w.conf = l.conf THEN 0 ELSE 1 END AS BIGINT) AS n
FROM g JOIN c w ON w.Season = g.Season AND w.TeamID = g.WTeamID
       JOIN c l ON l.Season = g.Season AND l.TeamID = g.LTeamID
WHERE w.conf IS NOT NULL AND l.conf IS NOT NULL
