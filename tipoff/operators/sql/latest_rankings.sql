-- Each team-season's rank from SAG, POM, MOR, WLK and RPI on that system's last day in
-- days 1-154 of seasons 2003-2021, after averaging a key's distinct ranks.
WITH o AS (SELECT DISTINCT Season, RankingDayNum, upper(trim(SystemName)) AS SystemName, TeamID, OrdinalRank
           FROM ordinals),
obs AS (SELECT Season, RankingDayNum, SystemName, TeamID, avg(OrdinalRank) AS r FROM o
        WHERE SystemName IN ('SAG', 'POM', 'MOR', 'WLK', 'RPI') AND Season BETWEEN 2003 AND 2021
          AND RankingDayNum BETWEEN 1 AND 154
        GROUP BY ALL)
SELECT Season, TeamID,
  arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'SAG') AS SAG,
  arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'POM') AS POM,
  arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'MOR') AS MOR,
  arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'WLK') AS WLK,
  arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'RPI') AS RPI
FROM obs GROUP BY Season, TeamID
