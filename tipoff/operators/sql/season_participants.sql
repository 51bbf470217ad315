-- Distinct (Season, TeamID) over both roles of every regular-season game.
SELECT CAST(Season AS BIGINT) AS Season, CAST(WTeamID AS BIGINT) AS TeamID FROM regular_games
UNION
SELECT CAST(Season AS BIGINT), CAST(LTeamID AS BIGINT) FROM regular_games
