-- Blank emails and empty phone lists replaced by the chain's fallback values.
SELECT p.ref, p.source, p.response_id, p.ord,
  CASE WHEN s.source IS NOT NULL AND coalesce(regexp_replace(p.email, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') = '' THEN s.fallback_email ELSE p.email END AS email,
  CASE WHEN s.source IS NOT NULL AND coalesce(len(p.phone), 0) = 0 THEN
     CASE WHEN s.fallback_phone IS NULL THEN [] ELSE [s.fallback_phone] END ELSE p.phone END AS phone
FROM place_records p LEFT JOIN sources s USING (source)
