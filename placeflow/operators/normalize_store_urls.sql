-- Dealer websites completed to full links.
SELECT response_id, ord, CASE WHEN w IS NULL OR w = '' THEN NULL
  WHEN regexp_matches(w, '^(?i)https?://') THEN w WHEN regexp_matches(w, '^(?i)www\.') THEN 'http://' || w
  ELSE 'http://www.' || w END AS store_url
FROM (SELECT l.*, regexp_replace(l.website, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g') AS w FROM listing_fields l JOIN sources s USING (source) WHERE layout = 'dealer_api')
