-- One branch request per (state from the request context, city value) of the latest bank city lists.
WITH v AS (SELECT DISTINCT c.source, c.domain, r.st, c.v FROM (SELECT source, domain, request_key, json_extract_string(f.value, '$') AS v FROM (SELECT * EXCLUDE (rn) FROM (SELECT c.*, s.layout, regexp_replace(lower(regexp_extract(s.website, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '^www\.', '') AS domain, row_number() OVER (PARTITION BY c.source, c.request_key
  ORDER BY c.fetched_at DESC, c.response_id DESC) AS rn FROM captures c JOIN sources s USING (source) WHERE s.layout = 'bank_api' AND c.stage = 'cities') WHERE rn = 1) c, json_each(json_extract(c.body, '$.data')) AS e, json_each(e.value) AS f WHERE json_valid(c.body)) c
           JOIN (SELECT DISTINCT * FROM (SELECT source, request_key, context['state'] AS st FROM crawl_requests)) r USING (source, request_key) WHERE c.v IS NOT NULL AND r.st IS NOT NULL),
u AS (SELECT *, 'https://api.' || domain || '/v1/branches?state=' || url_encode(st) || '&city=' || url_encode(v) || '&run=0' AS url FROM v)
SELECT source, 'branches' AS stage, 'GET' AS method, url, NULL::MAP(VARCHAR, VARCHAR) AS form, MAP {'state': st, 'city': v} AS context,
  md5('GET|' || url || '|[]') AS request_key FROM u
