-- Each tournament game as played and swapped, labelled win/lose by the margin.
WITH g AS (SELECT DISTINCT * FROM tourney_games)
SELECT game_id, Season, DayNum, WTeamID AS ATeamID, LTeamID AS BTeamID,
       CASE WHEN WScore - LScore > 0 THEN 'win' ELSE 'lose' END AS win, WScore - LScore AS win_by FROM g
UNION ALL
SELECT game_id, Season, DayNum, LTeamID, WTeamID,
       CASE WHEN WScore - LScore > 0 THEN 'lose' ELSE 'win' END, LScore - WScore FROM g
