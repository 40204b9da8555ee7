-- Latitude and longitude by layout: map links, a 'lat, lon' attribute or two fields.
WITH r AS (
  SELECT response_id, ord, layout, map_link, latitude, longitude, split_part(map_link, '/', 6) AS piece
  FROM listing_fields l JOIN sources s USING (source)
  WHERE layout IN ('fuel_tables', 'gas_table', 'hotel_cards', 'jeweller_tree', 'shoe_feed')),
t AS (
  SELECT response_id, ord,
    CASE WHEN layout = 'gas_table' AND strpos(piece, '°') > 0
      THEN string_split(replace(piece, '\', ''), ' ') END AS dms,
    CASE WHEN layout IN ('jeweller_tree', 'shoe_feed') THEN latitude ELSE trim(CASE layout
      WHEN 'fuel_tables' THEN regexp_extract(map_link, '@([^,@/]*),([^,@/]*)', 1)
      WHEN 'gas_table' THEN split_part(piece, ',', 1)
      WHEN 'hotel_cards' THEN split_part(latitude, ',', 1)
      END) END AS a,
    CASE WHEN layout IN ('jeweller_tree', 'shoe_feed') THEN longitude ELSE trim(CASE layout
      WHEN 'fuel_tables' THEN regexp_extract(map_link, '@([^,@/]*),([^,@/]*)', 2)
      WHEN 'gas_table' THEN split_part(piece, ',', 2)
      WHEN 'hotel_cards' THEN split_part(latitude, ',', 2)
      END) END AS b
  FROM r),
d AS (
  SELECT *, regexp_replace(dms[1], '\s', '', 'g') AS da, regexp_replace(dms[2], '\s', '', 'g') AS db FROM t),
p AS (
  SELECT *, regexp_extract(da, '^(-?[0-9]+(?:\.[0-9]+)?)°(?:([0-9]+(?:\.[0-9]+)?)[''’])?(?:([0-9]+(?:\.[0-9]+)?)(["”]?))?([NSEWnsew])?$', ['d', 'm', 's', 'mark', 'h']) AS pa,
    regexp_extract(db, '^(-?[0-9]+(?:\.[0-9]+)?)°(?:([0-9]+(?:\.[0-9]+)?)[''’])?(?:([0-9]+(?:\.[0-9]+)?)(["”]?))?([NSEWnsew])?$', ['d', 'm', 's', 'mark', 'h']) AS pb FROM d),
x AS (
  SELECT response_id, ord,
    CASE WHEN dms IS NULL THEN CASE WHEN regexp_matches(a, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(a AS DOUBLE) END
         WHEN len(dms) = 2 THEN CASE WHEN da IS NULL OR da = '' THEN NULL
    WHEN strpos(da, '°') > 0 THEN CASE WHEN pa.d <> '' THEN round(
      (CASE WHEN starts_with(pa.d, '-') THEN -1 ELSE 1 END) * (CASE WHEN upper(pa.h) IN ('S', 'W') THEN -1 ELSE 1 END)
      * (abs(TRY_CAST(pa.d AS DOUBLE)) + coalesce(nullif(pa.m, '')::DOUBLE, 0) / 60 + coalesce(nullif(pa.s, '')::DOUBLE, 0) / CASE WHEN pa.m = '' AND pa.mark = '' THEN 60 ELSE 3600 END), 6) END
    WHEN regexp_matches(da, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(da AS DOUBLE) END END AS lat,
    CASE WHEN dms IS NULL THEN CASE WHEN regexp_matches(b, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(b AS DOUBLE) END
         WHEN len(dms) = 2 THEN CASE WHEN db IS NULL OR db = '' THEN NULL
    WHEN strpos(db, '°') > 0 THEN CASE WHEN pb.d <> '' THEN round(
      (CASE WHEN starts_with(pb.d, '-') THEN -1 ELSE 1 END) * (CASE WHEN upper(pb.h) IN ('S', 'W') THEN -1 ELSE 1 END)
      * (abs(TRY_CAST(pb.d AS DOUBLE)) + coalesce(nullif(pb.m, '')::DOUBLE, 0) / 60 + coalesce(nullif(pb.s, '')::DOUBLE, 0) / CASE WHEN pb.m = '' AND pb.mark = '' THEN 60 ELSE 3600 END), 6) END
    WHEN regexp_matches(db, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(db AS DOUBLE) END END AS lon
  FROM p)
SELECT response_id, ord,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END AS lat,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END AS lon
FROM x
