-- Permitted request identities none of whose request keys has a capture.
WITH i AS (SELECT *, regexp_replace(url, '#.*$', '') AS curl, list_sort(coalesce(map_entries(form), [])) AS fsig FROM (SELECT * FROM (
WITH dom AS (SELECT source, allowed_domains IS NULL AS open,
   list_transform(coalesce(allowed_domains, []), lambda d: CASE WHEN d LIKE '%://%' THEN lower(regexp_extract(d, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1))
        ELSE lower(trim(d)) END) AS doms FROM sources)
SELECT r.* FROM crawl_requests r JOIN dom USING (source)
WHERE open OR (lower(regexp_extract(r.url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) <> '' AND
   len(list_filter(doms, lambda d: lower(regexp_extract(r.url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) = d OR ends_with(lower(regexp_extract(r.url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), '.' || d))) > 0)) WHERE request_key IN (SELECT request_key FROM (
WITH r AS (SELECT row_number() OVER () AS rid, *, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS h,
     CASE WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1) = '' THEN '/' WHEN starts_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1), '?') THEN '/' || regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1)
          ELSE regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1) END AS p FROM crawl_requests),
m AS (SELECT r.rid, arg_max(k.allow, length(k.pattern) * 2 + CASE WHEN k.allow THEN 1 ELSE 0 END) AS allow
      FROM r JOIN robots_rules k ON lower(k.host) = r.h AND starts_with(r.p, k.pattern) GROUP BY r.rid)
SELECT r.* EXCLUDE (rid, h, p) FROM r LEFT JOIN m USING (rid) WHERE coalesce(m.allow, true))))),
g AS (SELECT source, method, curl, fsig, min(stage) AS stage, any_value(form) AS form,
      bool_or(EXISTS (SELECT 1 FROM captures c WHERE c.source = i.source AND c.request_key = i.request_key)) AS cap FROM i GROUP BY ALL)
SELECT source, stage, method, curl AS url, form FROM g WHERE NOT cap
