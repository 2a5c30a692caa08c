-- Distinct team-season page links numbered in descending binary order.
SELECT team_link, row_number() OVER (ORDER BY team_link DESC) AS ordinal
FROM (SELECT DISTINCT team_link FROM fantasy_seasons WHERE contains(team_link, '.htm'))
