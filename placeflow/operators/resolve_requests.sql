-- Each request with its latest capture, or null response fields.
SELECT r.*, c.response_id, c.body, c.fetched_at FROM crawl_requests r LEFT JOIN (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source, request_key
  ORDER BY fetched_at DESC, response_id DESC) AS rn FROM captures) WHERE rn = 1) c USING (source, request_key)
