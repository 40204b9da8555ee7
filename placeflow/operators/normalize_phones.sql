-- Phone lists by each layout's cleaning rule, empty pieces dropped.
SELECT response_id, ord, list_filter(CASE
   WHEN phone_text IS NULL THEN []
   WHEN layout IN ('bakery_sections', 'fuel_tables') THEN [regexp_replace(phone_text, '[^0-9]', '', 'g')]
   WHEN layout = 'hotel_cards' THEN list_transform(string_split(phone_text, '/'), lambda x: regexp_replace(x, '[-/ ]', '', 'g'))
   WHEN layout = 'gas_table' THEN [replace(phone_text, ' ', '')]
   ELSE [phone_text] END, lambda x: x IS NOT NULL AND x <> '') AS phone
FROM listing_fields l JOIN sources s USING (source) WHERE layout IN ('bakery_sections', 'fuel_tables', 'hotel_cards', 'gas_table', 'shoe_feed', 'branch_table')
