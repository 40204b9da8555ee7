-- Bank latitude and longitude text as decimal degrees.
WITH v AS (
  SELECT response_id, ord, regexp_replace(latitude, '\s', '', 'g') AS a, regexp_replace(longitude, '\s', '', 'g') AS b
  FROM listing_fields l JOIN sources s USING (source) WHERE layout = 'bank_api'),
p AS (
  SELECT *, regexp_extract(a, '^(-?[0-9]+(?:\.[0-9]+)?)°(?:([0-9]+(?:\.[0-9]+)?)[''’])?(?:([0-9]+(?:\.[0-9]+)?)(["”]?))?([NSEWnsew])?$', ['d', 'm', 's', 'mark', 'h']) AS pa,
    regexp_extract(b, '^(-?[0-9]+(?:\.[0-9]+)?)°(?:([0-9]+(?:\.[0-9]+)?)[''’])?(?:([0-9]+(?:\.[0-9]+)?)(["”]?))?([NSEWnsew])?$', ['d', 'm', 's', 'mark', 'h']) AS pb FROM v)
SELECT response_id, ord,
  CASE WHEN a IS NULL OR a = '' THEN NULL
    WHEN strpos(a, '°') > 0 THEN CASE WHEN pa.d <> '' THEN round(
      (CASE WHEN starts_with(pa.d, '-') THEN -1 ELSE 1 END) * (CASE WHEN upper(pa.h) IN ('S', 'W') THEN -1 ELSE 1 END)
      * (abs(TRY_CAST(pa.d AS DOUBLE)) + coalesce(nullif(pa.m, '')::DOUBLE, 0) / 60 + coalesce(nullif(pa.s, '')::DOUBLE, 0) / CASE WHEN pa.m = '' AND pa.mark = '' THEN 60 ELSE 3600 END), 6) END
    WHEN regexp_matches(a, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(a AS DOUBLE) END AS lat,
  CASE WHEN b IS NULL OR b = '' THEN NULL
    WHEN strpos(b, '°') > 0 THEN CASE WHEN pb.d <> '' THEN round(
      (CASE WHEN starts_with(pb.d, '-') THEN -1 ELSE 1 END) * (CASE WHEN upper(pb.h) IN ('S', 'W') THEN -1 ELSE 1 END)
      * (abs(TRY_CAST(pb.d AS DOUBLE)) + coalesce(nullif(pb.m, '')::DOUBLE, 0) / 60 + coalesce(nullif(pb.s, '')::DOUBLE, 0) / CASE WHEN pb.m = '' AND pb.mark = '' THEN 60 ELSE 3600 END), 6) END
    WHEN regexp_matches(b, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(b AS DOUBLE) END AS lon
FROM p
