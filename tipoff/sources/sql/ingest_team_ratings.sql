-- Ratings per (Season, TeamID): mean of each double's non-null, non-NaN values; smallest clust.
SELECT team_id AS TeamID, season AS Season,
  avg(CASE WHEN isnan(rank_avg) THEN NULL ELSE rank_avg END) AS rank_avg,
  avg(CASE WHEN isnan(overalloffensive_efficiency) THEN NULL ELSE overalloffensive_efficiency END) AS OE,
  avg(CASE WHEN isnan(overalldefensive_efficiency) THEN NULL ELSE overalldefensive_efficiency END) AS DE,
  CAST(min(clust) AS BIGINT) AS clust,
  avg(CASE WHEN isnan(last3offensive_efficiency) THEN NULL ELSE last3offensive_efficiency END) AS last3offensive_efficiency,
  avg(CASE WHEN isnan(last3possessions_per_game) THEN NULL ELSE last3possessions_per_game END) AS last3possessions_per_game,
  avg(CASE WHEN isnan(last3defensive_efficiency) THEN NULL ELSE last3defensive_efficiency END) AS last3defensive_efficiency,
  avg(CASE WHEN isnan(overallfree_throw_rate) THEN NULL ELSE overallfree_throw_rate END) AS overallfree_throw_rate,
  avg(CASE WHEN isnan(col) THEN NULL ELSE col END) AS col,
  avg(CASE WHEN isnan(ratingschedule_strength_by_other) THEN NULL ELSE ratingschedule_strength_by_other END) AS ratingschedule_strength_by_other,
  avg(CASE WHEN isnan(overallpercent_of_points_from_3_pointers) THEN NULL ELSE overallpercent_of_points_from_3_pointers END) AS overallpercent_of_points_from_3_pointers,
  avg(CASE WHEN isnan(last3_change) THEN NULL ELSE last3_change END) AS last3_change,
  avg(CASE WHEN isnan(t3_week_rank_avg) THEN NULL ELSE t3_week_rank_avg END) AS t3_week_rank_avg
FROM team_ratings GROUP BY season, team_id
