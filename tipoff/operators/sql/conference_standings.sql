-- Each conference's season record against other conferences, in games.
WITH c AS (SELECT Season, TeamID, min(lower(trim(ConfAbbrev))) AS conf FROM conferences GROUP BY ALL),
g AS (SELECT DISTINCT game_id, Season, WTeamID, LTeamID FROM regular_games),
x AS (SELECT g.Season, w.conf AS wconf, l.conf AS lconf FROM g
      JOIN c w ON w.Season = g.Season AND w.TeamID = g.WTeamID
      JOIN c l ON l.Season = g.Season AND l.TeamID = g.LTeamID
      WHERE w.conf <> l.conf),
s AS (SELECT Season, wconf AS conf, 1 AS won FROM x UNION ALL SELECT Season, lconf, 0 FROM x)
SELECT Season, conf, CAST(sum(won) AS BIGINT) AS wins, CAST(sum(1 - won) AS BIGINT) AS losses,
       avg(won) AS win_rate
FROM s GROUP BY Season, conf
