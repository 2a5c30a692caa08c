-- Team-season feed records of the current usable responses, seasons 1992 to 2019, total not 0.
WITH usable AS (
  SELECT * FROM feed_responses
  WHERE feed = 'team_year' AND season >= 1992 AND season < 2020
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
  json_extract_string(r, '$.TeamID') AS TeamID,
  json_extract_string(r, '$.Season') AS Season,
  json_extract_string(r, '$.Team.Code') AS Team_Code,
  json_extract_string(r, '$.Team.City') AS Team_City,
  json_extract_string(r, '$.Wins') AS Wins,
  json_extract_string(r, '$.Points') AS Points,
  json_extract_string(r, '$.PointsPerGame') AS PointsPerGame,
  json_extract_string(r, '$.Division') AS Division
FROM records
