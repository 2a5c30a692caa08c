-- Draft-position feed records of the current usable responses, seasons 2014 to 2019, total not 0.
WITH usable AS (
  SELECT * FROM feed_responses
  WHERE feed = 'adp' AND season >= 2014 AND season < 2020
    AND body IS NOT NULL AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.Total') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND json_type(body, '$.Data') = 'ARRAY'
),
current AS (
  SELECT season, body FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, season, page ORDER BY requested_at DESC, response_id) AS pick
    FROM usable
  ) WHERE pick = 1 AND CAST(json_extract(body, '$.Total') AS DOUBLE) <> 0
),
records AS (
  SELECT season, unnest(CAST(json_extract(body, '$.Data') AS JSON[])) AS r FROM current
)
SELECT season AS year,
  json_extract_string(r, '$.Rank') AS Rank,
  json_extract_string(r, '$.PlayerID') AS PlayerID,
  json_extract_string(r, '$.Name') AS Name,
  CASE WHEN json_type(r, '$.Team') = 'OBJECT' THEN NULL ELSE json_extract_string(r, '$.Team') END AS Team,
  json_extract_string(r, '$.Position') AS Position,
  json_extract_string(r, '$.ByeWeek') AS ByeWeek,
  json_extract_string(r, '$.AverageDraftPosition') AS AverageDraftPosition,
  json_extract_string(r, '$.AverageDraftPositionPPR') AS AverageDraftPositionPPR
FROM records
