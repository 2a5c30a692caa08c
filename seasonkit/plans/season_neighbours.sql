-- Exact next and previous season of every player season, as left self-joins.
SELECT c.player_link, c.year, c.fantasy_points,
  n.fantasy_points AS next_fantasy_points, n.fantasy_points_ppr AS next_fantasy_points_ppr,
  p.fantasy_rank_pos AS prev_fantasy_rank_pos, p.team_link AS prev_team_link
FROM fantasy_seasons c
LEFT JOIN fantasy_seasons n ON n.player_link = c.player_link AND n.year = c.year + 1
LEFT JOIN fantasy_seasons p ON p.player_link = c.player_link AND p.year = c.year - 1
