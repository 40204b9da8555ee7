-- The source's known category codes, sorted, with their labels.
WITH sc AS (SELECT source, list(code ORDER BY code) AS categories, list(label ORDER BY code) AS category_labels FROM (
   SELECT DISTINCT u.source, c.code, c.label FROM (SELECT source, unnest(category_codes) AS code FROM sources) u
   JOIN category_codes c USING (code)) GROUP BY source)
SELECT p.ref, p.source, p.response_id, p.ord, coalesce(sc.categories, []) AS categories,
  coalesce(sc.category_labels, []) AS category_labels FROM place_records p LEFT JOIN sc USING (source)
