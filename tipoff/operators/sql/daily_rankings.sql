-- Each team-season's daily rank from five systems on days 1-154: the latest observation
-- on or before the day, before the first one that first rank, null with none.
WITH o AS (SELECT DISTINCT Season, RankingDayNum, upper(trim(SystemName)) AS SystemName, TeamID, OrdinalRank
           FROM ordinals),
obs AS (SELECT Season, RankingDayNum, SystemName, TeamID, avg(OrdinalRank) AS r FROM o
        WHERE SystemName IN ('SAG', 'POM', 'MOR', 'WLK', 'RPI') AND Season BETWEEN 2003 AND 2021
          AND RankingDayNum BETWEEN 1 AND 154
        GROUP BY ALL),
firsts AS (SELECT Season, TeamID, SystemName, arg_min(r, RankingDayNum) AS r0 FROM obs GROUP BY ALL),
grid AS (SELECT Season, TeamID, CAST(d AS BIGINT) AS DayNum
         FROM (SELECT DISTINCT Season, TeamID FROM obs) t, range(1, 155) AS days(d))
SELECT g.Season, g.TeamID, g.DayNum, coalesce(sag.r, sag0.r0) AS SAG, coalesce(pom.r, pom0.r0) AS POM, coalesce(mor.r, mor0.r0) AS MOR, coalesce(wlk.r, wlk0.r0) AS WLK, coalesce(rpi.r, rpi0.r0) AS RPI
FROM grid g
ASOF LEFT JOIN (SELECT * FROM obs WHERE SystemName = 'SAG') sag
  ON sag.Season = g.Season AND sag.TeamID = g.TeamID AND g.DayNum >= sag.RankingDayNum
LEFT JOIN (SELECT * FROM firsts WHERE SystemName = 'SAG') sag0
  ON sag0.Season = g.Season AND sag0.TeamID = g.TeamID
ASOF LEFT JOIN (SELECT * FROM obs WHERE SystemName = 'POM') pom
  ON pom.Season = g.Season AND pom.TeamID = g.TeamID AND g.DayNum >= pom.RankingDayNum
LEFT JOIN (SELECT * FROM firsts WHERE SystemName = 'POM') pom0
  ON pom0.Season = g.Season AND pom0.TeamID = g.TeamID
ASOF LEFT JOIN (SELECT * FROM obs WHERE SystemName = 'MOR') mor
  ON mor.Season = g.Season AND mor.TeamID = g.TeamID AND g.DayNum >= mor.RankingDayNum
LEFT JOIN (SELECT * FROM firsts WHERE SystemName = 'MOR') mor0
  ON mor0.Season = g.Season AND mor0.TeamID = g.TeamID
ASOF LEFT JOIN (SELECT * FROM obs WHERE SystemName = 'WLK') wlk
  ON wlk.Season = g.Season AND wlk.TeamID = g.TeamID AND g.DayNum >= wlk.RankingDayNum
LEFT JOIN (SELECT * FROM firsts WHERE SystemName = 'WLK') wlk0
  ON wlk0.Season = g.Season AND wlk0.TeamID = g.TeamID
ASOF LEFT JOIN (SELECT * FROM obs WHERE SystemName = 'RPI') rpi
  ON rpi.Season = g.Season AND rpi.TeamID = g.TeamID AND g.DayNum >= rpi.RankingDayNum
LEFT JOIN (SELECT * FROM firsts WHERE SystemName = 'RPI') rpi0
  ON rpi0.Season = g.Season AND rpi0.TeamID = g.TeamID
