-- Each regular-season game from both sides, with each team's record and latest ranks of earlier days.
WITH g AS (SELECT DISTINCT * FROM regular_games),
s AS (
  SELECT game_id, Season, DayNum, WTeamID AS ATeamID, LTeamID AS BTeamID, 'win' AS win, WScore - LScore AS win_by,
         upper(trim(WLoc)) AS Loc FROM g
  UNION ALL
  SELECT game_id, Season, DayNum, LTeamID, WTeamID, 'lose', LScore - WScore,
         CASE upper(trim(WLoc)) WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE upper(trim(WLoc)) END FROM g),
d AS (SELECT DISTINCT Season, DayNum, ATeamID AS TeamID FROM s),
rec AS (
  SELECT d.Season, d.DayNum, d.TeamID, count(p.game_id) AS games, avg((p.win = 'win')::INT) AS avg_win, avg(p.win_by) AS avg_win_by
  FROM d LEFT JOIN s p ON p.Season = d.Season AND p.ATeamID = d.TeamID AND p.DayNum < d.DayNum GROUP BY ALL),
o AS (
  SELECT Season, RankingDayNum AS day, upper(trim(SystemName)) AS sys, TeamID, avg(DISTINCT OrdinalRank) AS r
  FROM ordinals WHERE RankingDayNum BETWEEN 1 AND 154 GROUP BY ALL),
rk AS (
  SELECT d.Season, d.DayNum, d.TeamID,
         arg_max(r, day) FILTER (sys = 'SAG') AS SAG, arg_max(r, day) FILTER (sys = 'POM') AS POM,
         arg_max(r, day) FILTER (sys = 'MOR') AS MOR, arg_max(r, day) FILTER (sys = 'WLK') AS WLK,
         arg_max(r, day) FILTER (sys = 'RPI') AS RPI
  FROM d JOIN o ON o.Season = d.Season AND o.TeamID = d.TeamID AND o.day < d.DayNum GROUP BY ALL),
k AS (SELECT rec.*, SAG, POM, MOR, WLK, RPI FROM rec LEFT JOIN rk USING (Season, DayNum, TeamID))
SELECT s.game_id, s.Season, s.DayNum, s.ATeamID, s.BTeamID, s.win, s.win_by, s.Loc,
       a.games AS games_A, a.avg_win AS avg_win_A, a.avg_win_by AS avg_win_by_A,
       a.SAG AS SAG_A, a.POM AS POM_A, a.MOR AS MOR_A, a.WLK AS WLK_A, a.RPI AS RPI_A,
       b.games AS games_B, b.avg_win AS avg_win_B, b.avg_win_by AS avg_win_by_B,
       b.SAG AS SAG_B, b.POM AS POM_B, b.MOR AS MOR_B, b.WLK AS WLK_B, b.RPI AS RPI_B
FROM s JOIN k a ON a.Season = s.Season AND a.DayNum = s.DayNum AND a.TeamID = s.ATeamID
JOIN k b ON b.Season = s.Season AND b.DayNum = s.DayNum AND b.TeamID = s.BTeamID
