-- Requests whose host equals or lies under an allowed domain of their source.
WITH dom AS (SELECT source, allowed_domains IS NULL AS open,
   list_transform(coalesce(allowed_domains, []), lambda d: CASE WHEN d LIKE '%://%' THEN lower(regexp_extract(d, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1))
        ELSE lower(trim(d)) END) AS doms FROM sources)
SELECT r.* FROM crawl_requests r JOIN dom USING (source)
WHERE open OR (lower(regexp_extract(r.url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) <> '' AND
   len(list_filter(doms, lambda d: lower(regexp_extract(r.url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) = d OR ends_with(lower(regexp_extract(r.url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '.' || d))) > 0)
