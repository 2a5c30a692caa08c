-- Career-to-date aggregates over the whole season table.
SELECT player_link, year,
  CAST(sum(rush_att) OVER w AS BIGINT) AS career_rush_att,
  avg(rush_yds) OVER w AS career_avg_rush_yds,
  stddev_samp(fantasy_points) OVER w AS fantasy_points_stdev,
  count(*) OVER w AS years_active,
  CAST(sum(CASE WHEN fantasy_rank_pos < 10 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS in_top_10,
  sum(rec_yds) OVER w / CASE WHEN sum(rec) OVER w = 0 THEN 1 ELSE sum(rec) OVER w END AS career_rec_yds_per_rec
FROM fantasy_seasons
WINDOW w AS (PARTITION BY player_link ORDER BY year)
