-- Per (Season, TeamID) means over regular-season games: score, box score, win rate, margin.
WITH t AS (
WITH g AS (SELECT DISTINCT * FROM regular_games)
SELECT game_id, Season, DayNum, WTeamID AS TeamID, WScore AS Score, WFGM AS "FGM", WFGA AS "FGA", WFGM3 AS "FGM3", WFGA3 AS "FGA3", WFTM AS "FTM", WFTA AS "FTA", WOR AS "OR", WDR AS "DR", WAst AS "Ast", WTO AS "TO", WStl AS "Stl", WBlk AS "Blk", WPF AS "PF",
       CAST(1 AS BIGINT) AS win, WScore - LScore AS win_by, upper(trim(WLoc)) AS Loc
FROM g
UNION ALL
SELECT game_id, Season, DayNum, LTeamID AS TeamID, LScore AS Score, LFGM AS "FGM", LFGA AS "FGA", LFGM3 AS "FGM3", LFGA3 AS "FGA3", LFTM AS "FTM", LFTA AS "FTA", LOR AS "OR", LDR AS "DR", LAst AS "Ast", LTO AS "TO", LStl AS "Stl", LBlk AS "Blk", LPF AS "PF",
       CAST(0 AS BIGINT) AS win, LScore - WScore AS win_by, CASE upper(trim(WLoc)) WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE upper(trim(WLoc)) END AS Loc
FROM g
)
SELECT Season, TeamID, avg(Score) AS Score,
       avg("FGM") AS "FGM",
       avg("FGA") AS "FGA",
       avg("FGM3") AS "FGM3",
       avg("FGA3") AS "FGA3",
       avg("FTM") AS "FTM",
       avg("FTA") AS "FTA",
       avg("OR") AS "OR",
       avg("DR") AS "DR",
       avg("Ast") AS "Ast",
       avg("TO") AS "TO",
       avg("Stl") AS "Stl",
       avg("Blk") AS "Blk",
       avg("PF") AS "PF",
       avg(win) AS avg_win, avg(win_by) AS avg_win_by
FROM t GROUP BY Season, TeamID
