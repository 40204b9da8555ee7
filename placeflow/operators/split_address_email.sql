-- Branch-table addresses split once at 'Email:' after tags become spaces.
SELECT response_id, ord,
  regexp_replace(regexp_replace(CASE WHEN strpos(t, 'Email:') > 0 THEN substr(t, 1, strpos(t, 'Email:') - 1) ELSE t END, '[\s\x{85}\p{Z}\x0B]+', ' ', 'g'), '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g') AS address,
  nullif(regexp_replace(CASE WHEN strpos(t, 'Email:') > 0 THEN substr(t, strpos(t, 'Email:') + 6) END, '^[\s\x{85}\p{Z}\x0B]+|[\s\x{85}\p{Z}\x0B]+$', '', 'g'), '') AS email
FROM (SELECT l.*, regexp_replace(address, '<[^>]*>', ' ', 'g') AS t FROM listing_fields l JOIN sources s USING (source) WHERE layout = 'branch_table')
