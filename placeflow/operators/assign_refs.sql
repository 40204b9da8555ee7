-- Upstream id for API layouts, else the MD5 of source, response_id and ord.
SELECT response_id, ord, l.source, CASE WHEN layout IN ('bank_api', 'dealer_api') AND coalesce(regexp_replace(upstream_id, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') <> ''
  THEN regexp_replace(upstream_id, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g') ELSE md5(l.source || ':' || response_id || ':' || ord) END AS ref
FROM listing_fields l LEFT JOIN sources s USING (source)
