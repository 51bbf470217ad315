-- Labelled tournament matchups with both teams' features, rankings, seeds, quadrant
-- counts and conference flags (flags zero-filled, everything else null when absent).
WITH g AS (SELECT DISTINCT * FROM regular_games),
rt AS (SELECT team_id AS TeamID, season AS Season,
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
       FROM team_ratings GROUP BY season, team_id),
tgs AS (SELECT Season, WTeamID AS TeamID, WScore AS Score, WFGM AS "FGM", WFGA AS "FGA", WFGM3 AS "FGM3", WFGA3 AS "FGA3", WFTM AS "FTM", WFTA AS "FTA", WOR AS "OR", WDR AS "DR", WAst AS "Ast", WTO AS "TO", WStl AS "Stl", WBlk AS "Blk", WPF AS "PF", 1 AS win, WScore - LScore AS win_by FROM g
        UNION ALL SELECT Season, LTeamID, LScore, LFGM, LFGA, LFGM3, LFGA3, LFTM, LFTA, LOR, LDR, LAst, LTO, LStl, LBlk, LPF, 0, LScore - WScore FROM g),
av AS (SELECT Season, TeamID, avg(Score) AS Score, avg("FGM") AS "FGM", avg("FGA") AS "FGA", avg("FGM3") AS "FGM3", avg("FGA3") AS "FGA3", avg("FTM") AS "FTM", avg("FTA") AS "FTA", avg("OR") AS "OR", avg("DR") AS "DR", avg("Ast") AS "Ast", avg("TO") AS "TO", avg("Stl") AS "Stl", avg("Blk") AS "Blk", avg("PF") AS "PF", avg(win) AS avg_win, avg(win_by) AS avg_win_by
       FROM tgs GROUP BY Season, TeamID),
log AS (SELECT game_id, Season, DayNum, WTeamID AS ATeamID, LTeamID AS BTeamID, 1 AS win FROM g
        UNION ALL SELECT game_id, Season, DayNum, LTeamID, WTeamID, 0 FROM g),
rr AS (SELECT *,
         row_number() OVER (PARTITION BY Season, ATeamID ORDER BY DayNum, win DESC, game_id) AS A_games,
         sum(win) OVER (PARTITION BY Season, ATeamID ORDER BY DayNum, win DESC, game_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS A_wins,
         row_number() OVER (PARTITION BY Season, BTeamID ORDER BY DayNum, win DESC, game_id) AS B_games,
         sum(win) OVER (PARTITION BY Season, BTeamID ORDER BY DayNum, win DESC, game_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS B_losses
       FROM log),
qw AS (SELECT Season, ATeamID AS TeamID,
         CAST(count(*) FILTER (WHERE win = 1 AND (B_games - B_losses) / B_games > CAST(0.6 AS DOUBLE)) AS BIGINT) AS good_wins,
         CAST(count(*) FILTER (WHERE win = 0 AND (B_games - B_losses) / B_games < CAST(0.3 AS DOUBLE)) AS BIGINT) AS bad_loss,
         CAST(max(A_wins) AS BIGINT) AS wins, CAST(max(B_losses) AS BIGINT) AS losses
       FROM rr WHERE A_games >= 10 AND B_games >= 10 GROUP BY Season, ATeamID),
c AS (SELECT Season, TeamID, min(lower(trim(ConfAbbrev))) AS ConfAbbrev FROM conferences GROUP BY Season, TeamID),
tf AS (SELECT rt.*, av.* EXCLUDE (Season, TeamID), qw.* EXCLUDE (Season, TeamID), c.ConfAbbrev
       FROM rt LEFT JOIN av USING (Season, TeamID) LEFT JOIN qw USING (Season, TeamID)
               LEFT JOIN c USING (Season, TeamID)),
o AS (SELECT DISTINCT Season, RankingDayNum, upper(trim(SystemName)) AS SystemName, TeamID, OrdinalRank FROM ordinals),
obs AS (SELECT Season, RankingDayNum, SystemName, TeamID, avg(OrdinalRank) AS r FROM o
        WHERE SystemName IN ('SAG', 'POM', 'MOR', 'WLK', 'RPI') AND Season BETWEEN 2003 AND 2021
          AND RankingDayNum BETWEEN 1 AND 154 GROUP BY ALL),
lr AS (SELECT Season, TeamID, arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'SAG') AS SAG, arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'POM') AS POM, arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'MOR') AS MOR, arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'WLK') AS WLK, arg_max(r, RankingDayNum) FILTER (WHERE SystemName = 'RPI') AS RPI
       FROM obs GROUP BY Season, TeamID),
sd AS (SELECT Season, TeamID, CASE WHEN regexp_matches(substr(trim(Seed), 2, 2), '^[0-9]{2}$')
                                   THEN CAST(substr(trim(Seed), 2, 2) AS BIGINT) END AS Seed FROM seeds),
tiers AS (SELECT log.*, rt.rank_avg < 30 AS top_tier, rt.rank_avg > 75 AS bottom_tier
          FROM log LEFT JOIN rt ON rt.Season = log.Season AND rt.TeamID = log.BTeamID),
qwin AS (SELECT Season, ATeamID AS TeamID, count(*) AS quad_wins FROM tiers WHERE win = 1 AND top_tier GROUP BY ALL),
qloss AS (SELECT Season, BTeamID AS TeamID, count(*) AS quad_loss FROM tiers WHERE win = 0 AND bottom_tier GROUP BY ALL),
qr AS (SELECT coalesce(qwin.Season, qloss.Season) AS Season, coalesce(qwin.TeamID, qloss.TeamID) AS TeamID,
              CAST(coalesce(quad_wins, 0) AS BIGINT) AS quad_wins, CAST(coalesce(quad_loss, 0) AS BIGINT) AS quad_loss
       FROM qwin FULL OUTER JOIN qloss ON qwin.Season = qloss.Season AND qwin.TeamID = qloss.TeamID),
e AS (SELECT DISTINCT g.Season, w.ConfAbbrev AS WConf, l.ConfAbbrev AS LConf,
             CASE WHEN w.ConfAbbrev = l.ConfAbbrev THEN 0 ELSE 1 END AS n
      FROM g JOIN c w ON w.Season = g.Season AND w.TeamID = g.WTeamID
             JOIN c l ON l.Season = g.Season AND l.TeamID = g.LTeamID
      WHERE w.ConfAbbrev IS NOT NULL AND l.ConfAbbrev IS NOT NULL),
cr AS (SELECT a.Season, a.WConf AS conf, a.LConf AS opp_conf, a.n AS conf_wins, coalesce(b.n, 0) AS conf_loss
       FROM e a LEFT JOIN e b ON b.Season = a.Season AND b.WConf = a.LConf AND b.LConf = a.WConf),
keys AS (SELECT Season, TeamID FROM tf UNION SELECT Season, TeamID FROM lr
         UNION SELECT Season, TeamID FROM sd UNION SELECT Season, TeamID FROM qr),
dim AS (SELECT keys.Season, keys.TeamID, tf.last3defensive_efficiency, tf.rank_avg, tf.OE, tf.DE, tf.clust, tf.col, tf.t3_week_rank_avg, tf.ratingschedule_strength_by_other, tf.overallfree_throw_rate, tf.Score, tf.avg_win, tf.avg_win_by, tf.good_wins, tf.bad_loss, tf.wins, tf.losses, tf.ConfAbbrev, lr.SAG, lr.POM, lr.MOR, lr.WLK, lr.RPI, sd.Seed, qr.quad_wins, qr.quad_loss
        FROM keys LEFT JOIN tf USING (Season, TeamID) LEFT JOIN lr USING (Season, TeamID)
                  LEFT JOIN sd USING (Season, TeamID) LEFT JOIN qr USING (Season, TeamID)),
t AS (SELECT DISTINCT * FROM tourney_games),
p AS (SELECT game_id, Season, WTeamID AS ATeamID, LTeamID AS BTeamID,
             CASE WHEN WScore - LScore > 0 THEN 'win' ELSE 'lose' END AS win, WScore - LScore AS win_by FROM t
      UNION ALL
      SELECT game_id, Season, LTeamID, WTeamID,
             CASE WHEN WScore - LScore > 0 THEN 'lose' ELSE 'win' END, LScore - WScore FROM t)
SELECT p.game_id, p.Season, p.ATeamID, p.BTeamID, p.win, p.win_by,
       a.last3defensive_efficiency AS last3defensive_efficiency_A,
       a.rank_avg AS rank_avg_A,
       a.OE AS OE_A,
       a.DE AS DE_A,
       a.clust AS clust_A,
       a.col AS col_A,
       a.t3_week_rank_avg AS t3_week_rank_avg_A,
       a.ratingschedule_strength_by_other AS ratingschedule_strength_by_other_A,
       a.overallfree_throw_rate AS overallfree_throw_rate_A,
       a.Score AS Score_A,
       a.avg_win AS avg_win_A,
       a.avg_win_by AS avg_win_by_A,
       a.good_wins AS good_wins_A,
       a.bad_loss AS bad_loss_A,
       a.wins AS wins_A,
       a.losses AS losses_A,
       a.ConfAbbrev AS ConfAbbrev_A,
       a.SAG AS SAG_A,
       a.POM AS POM_A,
       a.MOR AS MOR_A,
       a.WLK AS WLK_A,
       a.RPI AS RPI_A,
       a.Seed AS Seed_A,
       a.quad_wins AS quad_wins_A,
       a.quad_loss AS quad_loss_A,
       b.last3defensive_efficiency AS last3defensive_efficiency_B,
       b.rank_avg AS rank_avg_B,
       b.OE AS OE_B,
       b.DE AS DE_B,
       b.clust AS clust_B,
       b.col AS col_B,
       b.t3_week_rank_avg AS t3_week_rank_avg_B,
       b.ratingschedule_strength_by_other AS ratingschedule_strength_by_other_B,
       b.overallfree_throw_rate AS overallfree_throw_rate_B,
       b.Score AS Score_B,
       b.avg_win AS avg_win_B,
       b.avg_win_by AS avg_win_by_B,
       b.good_wins AS good_wins_B,
       b.bad_loss AS bad_loss_B,
       b.wins AS wins_B,
       b.losses AS losses_B,
       b.ConfAbbrev AS ConfAbbrev_B,
       b.SAG AS SAG_B,
       b.POM AS POM_B,
       b.MOR AS MOR_B,
       b.WLK AS WLK_B,
       b.RPI AS RPI_B,
       b.Seed AS Seed_B,
       b.quad_wins AS quad_wins_B,
       b.quad_loss AS quad_loss_B,
       CAST(coalesce(ca.conf_wins, 0) AS BIGINT) AS conf_wins_against_A,
       CAST(coalesce(cb.conf_wins, 0) AS BIGINT) AS conf_wins_against_B,
       CAST(coalesce(ca.conf_loss, 0) AS BIGINT) AS conf_loss_against_A,
       CAST(coalesce(cb.conf_loss, 0) AS BIGINT) AS conf_loss_against_B
FROM p
LEFT JOIN dim a ON a.Season = p.Season AND a.TeamID = p.ATeamID
LEFT JOIN dim b ON b.Season = p.Season AND b.TeamID = p.BTeamID
LEFT JOIN cr cb ON cb.Season = p.Season AND cb.conf = a.ConfAbbrev AND cb.opp_conf = b.ConfAbbrev
LEFT JOIN cr ca ON ca.Season = p.Season AND ca.conf = b.ConfAbbrev AND ca.opp_conf = a.ConfAbbrev
