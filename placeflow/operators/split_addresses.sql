-- Street and city from comma positions by each layout's rule.
WITH p AS (SELECT response_id, ord, layout, address,
   list_transform(string_split(address, ','), lambda x: regexp_replace(x, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')) AS c,
   list_transform(string_split(address, ', '), lambda x: regexp_replace(x, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')) AS h
 FROM listing_fields l JOIN sources s USING (source) WHERE layout IN ('bakery_sections', 'fuel_tables', 'hotel_cards', 'shoe_feed'))
SELECT response_id, ord,
  CASE WHEN coalesce(regexp_replace(address, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') = '' THEN NULL ELSE CASE layout
    WHEN 'bakery_sections' THEN CASE WHEN len(c) >= 3 THEN c[-3] END
    WHEN 'fuel_tables' THEN CASE WHEN len(c) >= 1 THEN c[1] END
    WHEN 'hotel_cards' THEN CASE WHEN len(h) >= 3 THEN h[1] || ' ' || h[2] END
    ELSE string_split(regexp_replace(address, '\r?\n|\r', ' ', 'g'), ',')[1] END END AS street,
  CASE WHEN coalesce(regexp_replace(address, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') = '' THEN NULL ELSE CASE layout
    WHEN 'bakery_sections' THEN CASE WHEN len(c) >= 2 THEN c[-2] END
    WHEN 'fuel_tables' THEN lower(CASE WHEN len(c) >= 3 THEN c[-3] END)
    WHEN 'hotel_cards' THEN regexp_replace(CASE WHEN strpos(h[-1], ' - ') > 0 THEN substr(h[-1], 1, strpos(h[-1], ' - ') - 1) ELSE h[-1] END, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g')
    END END AS city FROM p
