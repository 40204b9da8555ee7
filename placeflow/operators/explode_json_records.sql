-- Elements of the branch and dealer arrays as text maps.
WITH el AS (SELECT response_id, e.key::BIGINT AS ord, e.value AS obj FROM (SELECT c.*, s.layout FROM captures c JOIN sources s USING (source)) c, json_each(json_extract(c.body, '$.atmsAndBranches')) AS e WHERE layout = 'bank_api' AND stage = 'branches' AND json_valid(body)
  UNION ALL SELECT response_id, e.key::BIGINT AS ord, e.value AS obj FROM (SELECT c.*, s.layout FROM captures c JOIN sources s USING (source)) c, json_each(json_extract(c.body, '$.list')) AS e WHERE layout = 'dealer_api' AND stage = 'dealers' AND json_valid(body))
SELECT response_id, ord, (SELECT map_from_entries(coalesce(list((f.key, json_extract_string(f.value, '$')) ORDER BY f.id), []))
  FROM json_each(el.obj) AS f) AS fields FROM el
