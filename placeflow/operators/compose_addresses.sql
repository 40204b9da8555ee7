-- Bakery addresses behind their heading; bank addresses with the postcode appended.
SELECT response_id, ord, nullif(CASE layout
  WHEN 'bakery_sections' THEN concat_ws(', ', nullif(regexp_replace(heading, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), ''), nullif(regexp_replace(address, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), ''))
  ELSE concat_ws(' ', nullif(regexp_replace(address, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), ''), nullif(regexp_replace(postcode, '[\s\x{85}\p{Z}\x0B]', '', 'g'), '')) END, '') AS addr_full
FROM listing_fields l JOIN sources s USING (source) WHERE layout IN ('bakery_sections', 'bank_api')
