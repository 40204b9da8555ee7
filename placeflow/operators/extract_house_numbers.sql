-- First word of each non-blank address and whether it holds an ASCII digit.
SELECT response_id, ord, w AS first_word, regexp_matches(w, '[0-9]') AS has_digit FROM (
  SELECT response_id, ord, regexp_extract(regexp_replace(address, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '^([^\s\x{85}\p{Z}\x0B]+)', 1) AS w FROM listing_fields
  WHERE coalesce(regexp_replace(address, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') <> '')
