-- One city-list request per distinct state value of the latest bank state lists.
SELECT DISTINCT source, 'cities' AS stage, 'GET' AS method,
  'https://api.' || domain || '/v1/cities?state=' || url_encode(v) || '&run=0' AS url, NULL::MAP(VARCHAR, VARCHAR) AS form,
  MAP {'state': v} AS context, md5('GET|https://api.' || domain || '/v1/cities?state=' || url_encode(v) || '&run=0|[]') AS request_key
FROM (SELECT source, domain, request_key, json_extract_string(f.value, '$') AS v FROM (SELECT * EXCLUDE (rn) FROM (SELECT c.*, s.layout, regexp_replace(lower(regexp_extract(s.website, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '^www\.', '') AS domain, row_number() OVER (PARTITION BY c.source, c.request_key
  ORDER BY c.fetched_at DESC, c.response_id DESC) AS rn FROM captures c JOIN sources s USING (source) WHERE s.layout = 'bank_api' AND c.stage = 'states') WHERE rn = 1) c, json_each(json_extract(c.body, '$.data')) AS e, json_each(e.value) AS f WHERE json_valid(c.body)) WHERE v IS NOT NULL
