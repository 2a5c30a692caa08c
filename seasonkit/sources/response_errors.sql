-- Stored responses that cannot be used, with the first reason that applies.
SELECT * FROM (
  SELECT response_id, feed, season, page, status,
    CASE WHEN body IS NULL THEN 'no_body'
         WHEN status <> 200 THEN 'http_error'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'OBJECT'
           OR coalesce(json_type(body, '$.Total') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'), true)
           OR coalesce(json_type(body, '$.Data') <> 'ARRAY', true) THEN 'bad_envelope'
    END AS reason
  FROM feed_responses
) WHERE reason IS NOT NULL
