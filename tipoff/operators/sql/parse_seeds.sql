-- Seed line from characters 2-3 of the trimmed seed code; null unless two digits.
SELECT CAST(Season AS BIGINT) AS Season, CAST(TeamID AS BIGINT) AS TeamID,
       CASE WHEN regexp_matches(substr(trim(Seed), 2, 2), '^[0-9]{2}$')
            THEN CAST(substr(trim(Seed), 2, 2) AS BIGINT) END AS Seed
FROM seeds
