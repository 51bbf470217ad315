-- Final standings over all distinct regular-season games: games, wins, losses, points.
WITH g AS (SELECT DISTINCT * FROM regular_games),
s AS (SELECT Season, WTeamID AS TeamID, 1 AS won, WScore AS pf, LScore AS pa FROM g
      UNION ALL SELECT Season, LTeamID, 0, LScore, WScore FROM g)
SELECT Season, TeamID, CAST(count(*) AS BIGINT) AS games, CAST(sum(won) AS BIGINT) AS wins,
       CAST(sum(1 - won) AS BIGINT) AS losses, CAST(sum(pf) AS BIGINT) AS points_for,
       CAST(sum(pa) AS BIGINT) AS points_against
FROM s GROUP BY Season, TeamID
