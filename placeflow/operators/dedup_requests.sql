-- One request per identity (source, method, URL without fragment, sorted form).
SELECT source, min(stage) AS stage, method, curl AS url, any_value(form) AS form FROM (SELECT *, regexp_replace(url, '#.*$', '') AS curl,
   list_sort(coalesce(map_entries(form), [])) AS fsig FROM crawl_requests) GROUP BY source, method, curl, fsig
