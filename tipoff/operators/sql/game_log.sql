-- Each distinct game once from each side; win_by is the winner's margin on both rows.
WITH g AS (SELECT DISTINCT * FROM regular_games)
SELECT game_id, Season, DayNum, WTeamID AS ATeamID, WScore AS AScore, LTeamID AS BTeamID, LScore AS BScore,
       CAST(1 AS BIGINT) AS win, WScore - LScore AS win_by FROM g
UNION ALL
SELECT game_id, Season, DayNum, LTeamID, LScore, WTeamID, WScore, CAST(0 AS BIGINT), WScore - LScore FROM g
