-- The current copy of every page of both page tables: latest non-NULL fetch, then greatest body.
SELECT page_key, url, kind, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at DESC, html DESC) AS pick
  FROM (
    SELECT page_key, url, kind, fetched_at, html FROM player_pages
    UNION ALL
    SELECT page_key, url, kind, fetched_at, html FROM team_pages
  )
  WHERE html IS NOT NULL
) WHERE pick = 1
