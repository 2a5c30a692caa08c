-- The current usable response per feed, season and page: latest stored, then smallest id.
WITH usable AS (
  SELECT * FROM feed_responses
  WHERE body IS NOT NULL AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.Total') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND json_type(body, '$.Data') = 'ARRAY'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed, season, page ORDER BY requested_at DESC, response_id) AS pick
  FROM usable
)
SELECT feed, season, page, response_id, requested_at,
  CAST(trunc(CAST(json_extract(body, '$.Total') AS DOUBLE)) AS BIGINT) AS total,
  CAST(json_array_length(body, '$.Data') AS BIGINT) AS data_count
FROM ranked WHERE pick = 1
