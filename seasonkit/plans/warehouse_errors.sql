WITH versions AS (  -- distinct rows of each player season, with how often each is stored
    SELECT player_link, year, count(*) AS copies FROM fantasy_seasons GROUP BY player_link, year, player, team_link, fantasy_pos, age, g, gs,
        rush_att, rush_yds, rush_td, targets, rec, rec_yds, rec_td, rush_yds_per_att, rec_yds_per_rec, fumbles,
        fumbles_lost, all_td, fantasy_rank_pos, fantasy_points, fantasy_points_ppr
), seasons AS (
    SELECT player_link, year, sum(copies)::BIGINT AS n, count(*) AS versions, max(copies) AS copies FROM versions GROUP BY 1, 2
)
SELECT 'repeated_season' AS error, player_link AS link, year, n AS rows FROM seasons WHERE copies > 1
UNION ALL
SELECT 'conflicting_season', player_link, year, n FROM seasons WHERE versions > 1
UNION ALL
SELECT 'unknown_team', team_link, NULL, count(*) FROM fantasy_seasons
WHERE contains(team_link, '.htm') AND team_link NOT IN (SELECT team_link FROM team_seasons WHERE team_link IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'repeated_team', team_link, NULL, count(*) FROM team_seasons GROUP BY 2 HAVING count(*) > 1
