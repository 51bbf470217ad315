-- One averaged rank per (Season, RankingDayNum, SystemName, TeamID); copies count once.
WITH o AS (SELECT DISTINCT Season, RankingDayNum, upper(trim(SystemName)) AS SystemName, TeamID, OrdinalRank
           FROM ordinals)
SELECT Season, RankingDayNum, SystemName, TeamID, avg(OrdinalRank) AS OrdinalRank FROM o GROUP BY ALL
