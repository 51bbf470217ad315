-- Mean over systems of each system's rank on its latest day in 1-133, the COL system's
-- rank, and the number of systems.
WITH o AS (SELECT DISTINCT Season, RankingDayNum, upper(trim(SystemName)) AS SystemName, TeamID, OrdinalRank
           FROM ordinals),
obs AS (SELECT Season, RankingDayNum, SystemName, TeamID, avg(OrdinalRank) AS r FROM o
        WHERE RankingDayNum BETWEEN 1 AND 133 GROUP BY ALL),
s AS (SELECT Season, TeamID, SystemName, arg_max(r, RankingDayNum) AS r FROM obs GROUP BY ALL)
SELECT Season, TeamID, avg(r) AS rank_avg, max(r) FILTER (WHERE SystemName = 'COL') AS col,
       CAST(count(*) AS BIGINT) AS n_systems
FROM s GROUP BY Season, TeamID
