-- Per bounded source: count, bound check, fields some record lacks, and overall completeness.
WITH n AS (SELECT source, count(*) AS items FROM place_records GROUP BY source),
req AS (SELECT b.source, unnest(b.required) AS field FROM item_bounds b),
miss AS (SELECT req.source, req.field FROM req WHERE EXISTS (SELECT 1 FROM (SELECT to_json(p) AS j FROM place_records p WHERE p.source = req.source) x
           WHERE json_extract(x.j, '$.' || req.field) IS NULL OR json_type(json_extract(x.j, '$.' || req.field)) = 'NULL'))
SELECT b.source, coalesce(n.items, 0)::BIGINT AS items, coalesce(n.items, 0) BETWEEN b.min_items AND b.max_items AS passed,
  coalesce((SELECT list(DISTINCT m.field ORDER BY m.field) FROM miss m WHERE m.source = b.source), []) AS lacking,
  (coalesce(n.items, 0) BETWEEN b.min_items AND b.max_items) AND coalesce((SELECT count(*) FROM miss m WHERE m.source = b.source), 0) = 0 AS complete
FROM item_bounds b LEFT JOIN n USING (source)
