-- Distinct games of both phases that pass validation, with the venue cleaned.
WITH g AS (SELECT DISTINCT 'regular' AS phase, * FROM regular_games
           UNION ALL SELECT DISTINCT 'tourney' AS phase, * FROM tourney_games)
SELECT game_id, Season, DayNum, phase, WTeamID, WScore, LTeamID, LScore, upper(trim(WLoc)) AS WLoc, NumOT,
       WFGM, WFGA, WFGM3, WFGA3, WFTM, WFTA, WOR, WDR, WAst, WTO, WStl, WBlk, WPF,
       LFGM, LFGA, LFGM3, LFGA3, LFTM, LFTA, LOR, LDR, LAst, LTO, LStl, LBlk, LPF
FROM g
WHERE WScore > LScore AND WTeamID <> LTeamID
  AND (WLoc IS NULL OR upper(trim(WLoc)) IN ('H', 'A', 'N'))
