-- Labelled tournament matchups tagged Train before 2015 and Test from 2015.
WITH g AS (SELECT DISTINCT * FROM tourney_games),
m AS (SELECT game_id, Season, WTeamID AS ATeamID FROM g UNION ALL SELECT game_id, Season, LTeamID FROM g)
SELECT game_id, ATeamID, Season, CASE WHEN Season < 2015 THEN 'Train' ELSE 'Test' END AS split FROM m
