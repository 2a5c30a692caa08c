-- Path parts of each distinct (player link, team link) pair; pieces count from 0.
SELECT player_link, team_link,
  string_split(player_link, '/')[3] AS player_letter,
  regexp_replace(string_split(player_link, '/')[4], '\.htm$', '') AS player_id,
  string_split(team_link, '/')[3] AS team_code,
  TRY_CAST(regexp_replace(string_split(team_link, '/')[4], '\.htm$', '') AS BIGINT) AS team_season
FROM (SELECT DISTINCT player_link, team_link FROM fantasy_seasons)
