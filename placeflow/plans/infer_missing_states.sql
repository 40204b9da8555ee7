-- The state that most places of the same city and postal district name, for each place without one.
WITH firsts AS (
  SELECT source, ref, nullif(regexp_replace(state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS state,
    nullif(lower(regexp_replace(city, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS city,
    CASE WHEN length(trim(postcode)) >= 3 THEN left(trim(postcode), 3) END AS district
  FROM (SELECT *, row_number() OVER (PARTITION BY source, ref ORDER BY response_id, ord, seen_at) AS rn FROM place_records) WHERE rn = 1),
named AS (SELECT city, district, state, count(*) AS n FROM firsts WHERE state IS NOT NULL AND city IS NOT NULL AND district IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, district ORDER BY n DESC, state) AS place, sum(n) OVER (PARTITION BY city, district) AS witnesses FROM named)
SELECT source, ref, r.state, coalesce(r.n, 0)::BIGINT AS agreeing, coalesce(r.witnesses, 0)::BIGINT AS witnesses
FROM firsts f LEFT JOIN ranked r ON f.city = r.city AND f.district = r.district AND r.place = 1
WHERE f.state IS NULL
