-- Distinct player links in ascending order cut into three contiguous runs, larger runs first.
WITH links AS (SELECT DISTINCT player_link FROM fantasy_seasons),
numbered AS (
  SELECT player_link, row_number() OVER (ORDER BY player_link) - 1 AS pos, count(*) OVER () AS n FROM links
)
SELECT player_link,
  CAST(CASE WHEN pos < (n % 3) * (n // 3 + 1) THEN pos // (n // 3 + 1)
            ELSE (n % 3) + (pos - (n % 3) * (n // 3 + 1)) // greatest(n // 3, 1) END AS BIGINT) AS shard,
  contains(player_link, '.htm') AS page_link
FROM numbered
