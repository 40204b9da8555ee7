-- Every value of every object in the captured list bodies, in order.
WITH arr AS (SELECT response_id, CASE WHEN layout = 'dealer_api' THEN body::JSON ELSE json_extract(body, '$.data') END AS a
  FROM (SELECT c.*, s.layout FROM captures c JOIN sources s USING (source)) WHERE ((layout = 'bank_api' AND stage IN ('states', 'cities')) OR (layout = 'dealer_api' AND stage = 'cities'))
    AND json_valid(body))
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY e.id, f.id) - 1)::BIGINT AS ord,
  json_extract_string(f.value, '$') AS value
FROM arr, json_each(arr.a) AS e, json_each(e.value) AS f
