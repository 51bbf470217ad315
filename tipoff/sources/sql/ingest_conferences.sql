-- One conference per (Season, TeamID): the smallest trimmed, lower-cased known name.
SELECT Season, TeamID, min(lower(trim(ConfAbbrev))) AS ConfAbbrev FROM conferences GROUP BY Season, TeamID
