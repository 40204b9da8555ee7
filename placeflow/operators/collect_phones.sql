-- Phones found in jeweller free text (distinct, first seen first) or taken from dealer phone columns.
SELECT response_id, ord, CASE WHEN layout = 'jeweller_tree' THEN
    list_filter(m, lambda x, i: list_position(m, x) = i)
  ELSE list_filter(coalesce(phone_cols, []), lambda x: x IS NOT NULL AND x <> '') END AS phone
FROM (SELECT l.*, layout, list_transform(regexp_extract_all(coalesce(phone_text, ''),
   '(?:^|[^\p{L}\p{M}\p{N}_])([0-9]{3,5}[- ][0-9]{6,8})(?:$|[^\p{L}\p{M}\p{N}_])', 1),
   lambda x: regexp_replace(x, '[^0-9]', '', 'g')) AS m
  FROM listing_fields l JOIN sources s USING (source) WHERE layout IN ('jeweller_tree', 'dealer_api'))
