-- Trimmed names, collapsed addresses and their lower-case punctuation-free word form.
SELECT response_id, ord, nullif(regexp_replace(name, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') AS name, nullif(regexp_replace(regexp_replace(address, '[\s\x{85}\p{Z}\x0B]+', ' ', 'g'), '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') AS address,
  regexp_replace(regexp_replace(regexp_replace(lower(nullif(regexp_replace(regexp_replace(address, '[\s\x{85}\p{Z}\x0B]+', ' ', 'g'), '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '')), '[^\p{L}\p{M}\p{Nd}_\s\x{85}\p{Z}\x0B]', ' ', 'g'), '[\s\x{85}\p{Z}\x0B]+', ' ', 'g'), '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g') AS address_words
FROM listing_fields
