-- Captures whose JSON or embedded JSON array cannot be parsed.
SELECT c.response_id, c.source, c.stage, c.url FROM captures c JOIN sources s USING (source)
WHERE ((layout = 'bank_api' OR (layout = 'dealer_api' AND stage IN ('cities', 'dealers'))) AND NOT coalesce(json_valid(body), false))
   OR (layout = 'shoe_feed' AND NOT coalesce(json_valid(CASE WHEN strpos(body, '[') > 0 THEN substr(body, strpos(body, '['), length(body) - strpos(reverse(body), ']') + 2 - strpos(body, '[')) END) AND json_type(CASE WHEN strpos(body, '[') > 0 THEN substr(body, strpos(body, '['), length(body) - strpos(reverse(body), ']') + 2 - strpos(body, '[')) END) = 'ARRAY', false))
