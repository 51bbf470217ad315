-- Per performance measure, every run tied at the lowest non-null score.
SELECT type_of_model, mode, regression_formula, grid_size, notes, model_performance, performance_measure
FROM runs r
WHERE model_performance IS NOT NULL
  AND model_performance = (SELECT min(model_performance) FROM runs s
                           WHERE s.performance_measure = r.performance_measure)
