-- Postcodes from addresses by each layout's rule.
SELECT response_id, ord, nullif(CASE layout
  WHEN 'shoe_feed' THEN regexp_extract(regexp_replace(address, '\r?\n|\r', ' ', 'g'), '(?:^|[^\p{L}\p{M}\p{N}_])([0-9]{6})(?:$|[^\p{L}\p{M}\p{N}_])', 1)
  WHEN 'jeweller_tree' THEN regexp_extract(regexp_replace(address, '<[^>]*>', ' ', 'g'), '(?:^|[^\p{L}\p{M}\p{N}_])([0-9]{6})(?:$|[^\p{L}\p{M}\p{N}_])', 1)
  WHEN 'fuel_tables' THEN right(address, 5)
  ELSE CASE WHEN strpos(string_split(address, ', ')[-1], ' - ') > 0 THEN
       regexp_replace(substr(string_split(address, ', ')[-1], strpos(string_split(address, ', ')[-1], ' - ') + 3), '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g') END END, '') AS postcode
FROM listing_fields l JOIN sources s USING (source) WHERE layout IN ('shoe_feed', 'jeweller_tree', 'fuel_tables', 'hotel_cards')
