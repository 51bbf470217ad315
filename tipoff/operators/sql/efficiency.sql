-- Season pace and efficiency per (Season, TeamID): ratios of totals over the games whose
-- inputs are known; possessions are FGA - OR + TO + 0.475 FTA.
WITH g AS (SELECT DISTINCT * FROM regular_games),
s AS (
  SELECT game_id, Season, DayNum, WTeamID AS TeamID, WScore AS pts, WFGA - WOR + WTO + 0.475 * WFTA AS poss,
         LScore AS opp_pts, LFGA - LOR + LTO + 0.475 * LFTA AS opp_poss,
         WFGM3 AS fgm3, WFGA AS fga, WFTA AS fta, WAst AS ast, WTO AS tov FROM g
  UNION ALL
  SELECT game_id, Season, DayNum, LTeamID, LScore, LFGA - LOR + LTO + 0.475 * LFTA,
         WScore, WFGA - WOR + WTO + 0.475 * WFTA, LFGM3, LFGA, LFTA, LAst, LTO FROM g)
SELECT Season, TeamID, CAST(count(*) AS BIGINT) AS games, avg(poss) AS possessions_per_game,
       CASE WHEN sum(CASE WHEN pts IS NOT NULL AND poss IS NOT NULL THEN poss END) <> 0 THEN sum(CASE WHEN pts IS NOT NULL AND poss IS NOT NULL THEN pts END) / sum(CASE WHEN pts IS NOT NULL AND poss IS NOT NULL THEN poss END) END AS offensive_efficiency,
       CASE WHEN sum(CASE WHEN opp_pts IS NOT NULL AND opp_poss IS NOT NULL THEN opp_poss END) <> 0 THEN sum(CASE WHEN opp_pts IS NOT NULL AND opp_poss IS NOT NULL THEN opp_pts END) / sum(CASE WHEN opp_pts IS NOT NULL AND opp_poss IS NOT NULL THEN opp_poss END) END AS defensive_efficiency,
       CASE WHEN sum(CASE WHEN fgm3 IS NOT NULL AND pts IS NOT NULL THEN pts END) <> 0 THEN sum(CASE WHEN fgm3 IS NOT NULL AND pts IS NOT NULL THEN 3 * fgm3 END) / sum(CASE WHEN fgm3 IS NOT NULL AND pts IS NOT NULL THEN pts END) END AS percent_of_points_from_3_pointers,
       CASE WHEN sum(CASE WHEN fta IS NOT NULL AND fga IS NOT NULL THEN fga END) <> 0 THEN sum(CASE WHEN fta IS NOT NULL AND fga IS NOT NULL THEN fta END) / sum(CASE WHEN fta IS NOT NULL AND fga IS NOT NULL THEN fga END) END AS free_throw_rate,
       CASE WHEN sum(CASE WHEN ast IS NOT NULL AND tov IS NOT NULL THEN tov END) <> 0 THEN sum(CASE WHEN ast IS NOT NULL AND tov IS NOT NULL THEN ast END) / sum(CASE WHEN ast IS NOT NULL AND tov IS NOT NULL THEN tov END) END AS assist_turnover_ratio
FROM s GROUP BY Season, TeamID
