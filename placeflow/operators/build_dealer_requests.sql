-- One POST dealer search per (source, lower-cased city) of the latest dealer city lists.
WITH c AS (SELECT c.source, c.domain, lower(json_extract_string(e.value, '$.CityName')) AS city
   FROM (SELECT * EXCLUDE (rn) FROM (SELECT c.*, s.layout, regexp_replace(lower(regexp_extract(s.website, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '^www\.', '') AS domain, row_number() OVER (PARTITION BY c.source, c.request_key
  ORDER BY c.fetched_at DESC, c.response_id DESC) AS rn FROM captures c JOIN sources s USING (source) WHERE s.layout = 'dealer_api' AND c.stage = 'cities') WHERE rn = 1) c, json_each(c.body::JSON) AS e
   WHERE json_valid(c.body) AND json_extract_string(e.value, '$.CityName') IS NOT NULL)
SELECT DISTINCT source, 'dealers' AS stage, 'POST' AS method, 'https://api.' || domain || '/v1/dealers?run=0' AS url,
  MAP {'city': city, 'category': 'dealer'} AS form FROM c
