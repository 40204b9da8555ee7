-- Per source and stage: request identities, captured identities, unreadable captures and extracted record positions.
WITH ident AS (
  SELECT DISTINCT source, stage, method, regexp_replace(url, '#.*$', '') AS curl,
    list_sort(coalesce(map_entries(form), [])) AS fsig, request_key
  FROM crawl_requests),
ids AS (
  SELECT source, stage, method, curl, fsig,
    bool_or(EXISTS (SELECT 1 FROM captures c WHERE c.source = ident.source AND c.request_key = ident.request_key)) AS cap
  FROM ident GROUP BY ALL),
req AS (
  SELECT source, stage, count(*) AS requests, count(*) FILTER (WHERE cap) AS captured FROM ids GROUP BY ALL),
bad AS (
  SELECT c.source, c.stage, count(*) AS unreadable
  FROM captures c JOIN sources s USING (source)
  WHERE ((s.layout = 'bank_api' OR (s.layout = 'dealer_api' AND c.stage IN ('cities', 'dealers')))
         AND NOT coalesce(json_valid(c.body), false))
     OR (s.layout = 'shoe_feed' AND NOT coalesce(
         json_valid(CASE WHEN strpos(c.body, '[') > 0 THEN substr(c.body, strpos(c.body, '['), length(c.body) - strpos(reverse(c.body), ']') + 2 - strpos(c.body, '[')) END)
         AND json_type(CASE WHEN strpos(c.body, '[') > 0 THEN substr(c.body, strpos(c.body, '['), length(c.body) - strpos(reverse(c.body), ']') + 2 - strpos(c.body, '[')) END) = 'ARRAY', false))
  GROUP BY ALL),
rec AS (
  SELECT source, stage, count(*) AS records FROM (SELECT DISTINCT source, stage, response_id, ord FROM listing_fields) GROUP BY ALL),
keys AS (
  SELECT source, stage FROM req UNION SELECT source, stage FROM bad UNION SELECT source, stage FROM rec)
SELECT k.source, k.stage, coalesce(requests, 0)::BIGINT AS requests, coalesce(captured, 0)::BIGINT AS captured,
  coalesce(unreadable, 0)::BIGINT AS unreadable, coalesce(records, 0)::BIGINT AS records
FROM keys k JOIN sources s USING (source)
LEFT JOIN req USING (source, stage) LEFT JOIN bad USING (source, stage) LEFT JOIN rec USING (source, stage)
