-- Mean rank over kept observations with day > (latest kept day - 21), days 1-133, and
-- its difference from the consensus rank.
WITH o AS (SELECT DISTINCT Season, RankingDayNum, upper(trim(SystemName)) AS SystemName, TeamID, OrdinalRank
           FROM ordinals),
obs AS (SELECT Season, RankingDayNum, SystemName, TeamID, avg(OrdinalRank) AS r FROM o
        WHERE RankingDayNum BETWEEN 1 AND 133 GROUP BY ALL),
s AS (SELECT Season, TeamID, SystemName, arg_max(r, RankingDayNum) AS r FROM obs GROUP BY ALL),
cons AS (SELECT Season, TeamID, avg(r) AS rank_avg FROM s GROUP BY ALL),
last AS (SELECT Season, TeamID, max(RankingDayNum) AS last FROM obs GROUP BY ALL),
t3 AS (SELECT obs.Season, obs.TeamID, avg(r) AS t3_week_rank_avg
       FROM obs JOIN last USING (Season, TeamID) WHERE RankingDayNum > last - 21 GROUP BY ALL)
SELECT Season, TeamID, t3_week_rank_avg, t3_week_rank_avg - rank_avg AS last3_change
FROM t3 JOIN cons USING (Season, TeamID)
