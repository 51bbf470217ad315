-- One row per distinct game, side and box-score statistic; null counts kept.
WITH g AS (SELECT DISTINCT * FROM regular_games),
s AS (SELECT game_id, Season, 'W' AS side, WTeamID AS TeamID, WFGM AS "FGM", WFGA AS "FGA", WFGM3 AS "FGM3", WFGA3 AS "FGA3", WFTM AS "FTM", WFTA AS "FTA", WOR AS "OR", WDR AS "DR", WAst AS "Ast", WTO AS "TO", WStl AS "Stl", WBlk AS "Blk", WPF AS "PF" FROM g
      UNION ALL
      SELECT game_id, Season, 'L' AS side, LTeamID AS TeamID, LFGM AS "FGM", LFGA AS "FGA", LFGM3 AS "FGM3", LFGA3 AS "FGA3", LFTM AS "FTM", LFTA AS "FTA", LOR AS "OR", LDR AS "DR", LAst AS "Ast", LTO AS "TO", LStl AS "Stl", LBlk AS "Blk", LPF AS "PF" FROM g)
SELECT game_id, Season, side, TeamID, stat, CAST(value AS BIGINT) AS value
FROM s UNPIVOT INCLUDE NULLS (value FOR stat IN ("FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"))
