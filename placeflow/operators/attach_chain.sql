-- Chain id, name and brand of the source, and the alpha-3 code of its first country.
WITH cc AS (SELECT lower(trim(name)) AS k, min(alpha_3) AS a3 FROM country_codes GROUP BY 1)
SELECT p.ref, p.source, p.response_id, p.ord, s.chain_id, s.chain_name, s.brand, cc.a3 AS country
FROM place_records p LEFT JOIN sources s USING (source) LEFT JOIN cc ON cc.k = lower(trim(s.countries[1]))
