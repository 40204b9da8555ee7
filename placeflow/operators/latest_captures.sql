-- The latest capture of each (source, request_key): greatest fetched_at, then response_id.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source, request_key
  ORDER BY fetched_at DESC, response_id DESC) AS rn FROM captures) WHERE rn = 1
