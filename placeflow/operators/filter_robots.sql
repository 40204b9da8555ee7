-- Requests that their host's robots rules allow (longest prefix wins, allow wins a tie).
WITH r AS (SELECT row_number() OVER () AS rid, *, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS h,
     CASE WHEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1) = '' THEN '/' WHEN starts_with(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1), '?') THEN '/' || regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1)
          ELSE regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)', 1) END AS p FROM crawl_requests),
m AS (SELECT r.rid, arg_max(k.allow, length(k.pattern) * 2 + CASE WHEN k.allow THEN 1 ELSE 0 END) AS allow
      FROM r JOIN robots_rules k ON lower(k.host) = r.h AND starts_with(r.p, k.pattern) GROUP BY r.rid)
SELECT r.* EXCLUDE (rid, h, p) FROM r LEFT JOIN m USING (rid) WHERE coalesce(m.allow, true)
