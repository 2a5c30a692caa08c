-- Weekly feed records of the current usable responses, seasons 1992 to 2019, total not 0.
WITH usable AS (
  SELECT * FROM feed_responses
  WHERE feed = 'player_week' AND season >= 1992 AND season < 2020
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
  json_extract_string(r, '$.PlayerID') AS PlayerID,
  json_extract_string(r, '$.Name') AS Name,
  json_extract_string(r, '$.Position') AS Position,
  json_extract_string(r, '$.Week') AS Week,
  CASE WHEN json_type(r, '$.Team') = 'OBJECT' THEN NULL ELSE json_extract_string(r, '$.Team') END AS Team,
  json_extract_string(r, '$.Team.Code') AS Team_Code,
  json_extract_string(r, '$.Team.Name') AS Team_Name,
  json_extract_string(r, '$.Stats.RushingAttempts') AS Stats_RushingAttempts,
  json_extract_string(r, '$.Stats.RushingYards') AS Stats_RushingYards,
  json_extract_string(r, '$.Stats.Receptions') AS Stats_Receptions,
  json_extract_string(r, '$.Stats.ReceivingYards') AS Stats_ReceivingYards,
  json_extract_string(r, '$.Stats.Targets') AS Stats_Targets,
  json_extract_string(r, '$.FantasyPoints') AS FantasyPoints,
  json_extract_string(r, '$.FantasyPointsPPR') AS FantasyPointsPPR,
  json_extract_string(r, '$."' || list_filter(json_keys(r), lambda k: lower(k) = 'year')[1] || '"') AS record_year
FROM records
