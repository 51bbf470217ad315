-- Configurations recorded at least twice; null and empty notes are one configuration.
SELECT type_of_model, mode, regression_formula, grid_size, nullif(notes, '') AS notes,
       CAST(count(*) AS BIGINT) AS n_runs, min(model_performance) AS min_performance,
       max(model_performance) AS max_performance
FROM runs GROUP BY type_of_model, mode, regression_formula, grid_size, nullif(notes, '')
HAVING count(*) >= 2
