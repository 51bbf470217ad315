-- Every team ranked at least once by any system.
SELECT DISTINCT CAST(TeamID AS BIGINT) AS TeamID FROM ordinals
