-- Wide-receiver and tight-end feature table, stated as plain joins and windows.
SELECT c.year AS player_year, c.player AS player_name, c.player_link, c.fantasy_pos, c.age,
  c.g AS games_played, avg(c.g) OVER w AS games_played_avg,
  c.gs AS games_started, avg(c.gs) OVER w AS games_started_avg,
  c.rush_att, CAST(sum(c.rush_att) OVER w AS BIGINT) AS career_rush_att,
  c.rush_yds, CAST(sum(c.rush_yds) OVER w AS BIGINT) AS career_rush_yds,
  coalesce(c.rush_yds_per_att, 0) AS rush_yds_per_att,
  c.rush_td, CAST(sum(c.rush_td) OVER w AS BIGINT) AS career_rush_td,
  c.targets, avg(c.targets) OVER w AS career_avg_targets, CAST(sum(c.targets) OVER w AS BIGINT) AS career_targets,
  c.rec, CAST(sum(c.rec) OVER w AS BIGINT) AS career_rec, avg(c.rec) OVER w AS career_avg_rec,
  c.rec_yds, CAST(sum(c.rec_yds) OVER w AS BIGINT) AS career_rec_yds, avg(c.rec_yds) OVER w AS career_avg_rec_yds,
  c.rec_yds_per_rec,
  sum(c.rec_yds) OVER w / CASE WHEN sum(c.rec) OVER w = 0 THEN 1 ELSE sum(c.rec) OVER w END AS career_rec_yds_per_rec,
  c.rec_td, avg(c.rec_td) OVER w AS career_avg_rec_td, CAST(sum(c.rec_td) OVER w AS BIGINT) AS career_rec_td,
  c.fumbles, coalesce(c.fumbles_lost, 0) AS fumbles_lost, c.all_td,
  c.rec_yds / nullif(t.passing_yds, 0) * 100 AS player_rec_yds_pct,
  c.rec / nullif(t.passes_completed, 0) * 100 AS player_rec_att_pct,
  t.wins AS team_wins, t.points_per_game AS tm_pts_per_game,
  t.points_against_per_game AS tm_pts_per_against, t.yds AS tm_total_yds,
  t.yards_per_offensive_play, t.rushing_yds AS tm_rush_yds, t.passing_yds AS tm_pass_yds,
  t.first_downs_by_rushing AS tm_first_downs_rush, t.first_downs_by_passing AS tm_first_downs_pass,
  t.first_downs_by_passing / nullif(t._1st_downs, 0) * 100 AS tm_first_downs_pass_pct,
  t._1st_downs AS tm_first_downs,
  p.fantasy_rank_pos AS prev_year_rank,
  CASE WHEN q.coach_link = t.coach_link THEN 1 ELSE 0 END AS same_head_coach,
  CASE WHEN q.off_coach_link = t.off_coach_link THEN 1 ELSE 0 END AS same_off_coach,
  coalesce(c.fantasy_rank_pos - p.fantasy_rank_pos, 0) AS pos_rank_change,
  avg(c.fantasy_rank_pos) OVER w AS fantasy_rank_pos_avg,
  stddev_samp(c.fantasy_rank_pos) OVER w AS fantasy_rank_pos_stddev,
  count(*) OVER w AS years_active,
  CAST(sum(CASE WHEN c.fantasy_rank_pos < 10 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS in_top_10,
  CAST(sum(CASE WHEN c.fantasy_rank_pos < 25 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS in_top_25,
  stddev_samp(c.fantasy_points) OVER w AS fantasy_points_stdev,
  c.fantasy_rank_pos, n.fantasy_points, n.fantasy_points_ppr
FROM fantasy_seasons c
LEFT JOIN fantasy_seasons n ON n.player_link = c.player_link AND n.year = c.year + 1
LEFT JOIN fantasy_seasons p ON p.player_link = c.player_link AND p.year = c.year - 1
LEFT JOIN team_seasons t ON t.team_link = c.team_link
LEFT JOIN team_seasons q ON q.team_link = p.team_link
WHERE (c.fantasy_pos IN ('WR', 'TE') OR (c.fantasy_pos IS NULL AND c.rec > 40))
  AND n.fantasy_points IS NOT NULL
WINDOW w AS (PARTITION BY c.player_link ORDER BY c.year)
