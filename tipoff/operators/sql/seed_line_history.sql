-- Tournament record of each seed-line pair over all seasons; equal lines have no better side.
WITH lines AS (
    SELECT Season, TeamID, min(CAST(substr(trim(Seed), 2, 2) AS BIGINT)) AS line
    FROM seeds
    WHERE regexp_matches(substr(trim(Seed), 2, 2), '^[0-9]{2}$')
    GROUP BY Season, TeamID
), games AS (
    SELECT DISTINCT ON (game_id) game_id, Season, WTeamID, LTeamID, WScore, LScore FROM tourney_games
), played AS (
    SELECT w.line AS w_line, l.line AS l_line, g.WScore - g.LScore AS margin
    FROM games g
    JOIN lines w ON w.Season = g.Season AND w.TeamID = g.WTeamID
    JOIN lines l ON l.Season = g.Season AND l.TeamID = g.LTeamID
)
SELECT CAST(least(w_line, l_line) AS BIGINT) AS line_a,
       CAST(greatest(w_line, l_line) AS BIGINT) AS line_b,
       CAST(count(*) AS BIGINT) AS games,
       CAST(sum(CASE WHEN w_line < l_line THEN 1 WHEN w_line > l_line THEN 0 END) AS BIGINT) AS line_a_wins,
       avg(CASE WHEN w_line < l_line THEN 1.0 WHEN w_line > l_line THEN 0.0 END) AS line_a_win_rate,
       avg(CASE WHEN w_line < l_line THEN margin WHEN w_line > l_line THEN -margin END)::DOUBLE AS line_a_avg_margin
FROM played
GROUP BY 1, 2
