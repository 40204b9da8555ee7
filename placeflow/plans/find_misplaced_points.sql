-- Places whose point is off the earth, (0, 0), or more than 25 km from the median point of the chain's places in the city.
WITH firsts AS (
  SELECT source, ref, city, lat, lon,
    nullif(lower(regexp_replace(city, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS place_city
  FROM (SELECT *, row_number() OVER (PARTITION BY source, ref ORDER BY response_id, ord, seen_at) AS rn FROM place_records)
  WHERE rn = 1 AND lat IS NOT NULL AND lon IS NOT NULL),
judged AS (
  SELECT *, CASE WHEN isnan(lat) OR isnan(lon) OR abs(lat) > 90 OR abs(lon) > 180 THEN 'range'
                 WHEN lat = 0 AND lon = 0 THEN 'zero' END AS plain_reason FROM firsts),
centres AS (
  SELECT source, place_city, median(lat) AS mid_lat, median(lon) AS mid_lon FROM judged
  WHERE plain_reason IS NULL AND place_city IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
away AS (
  SELECT j.*, CASE WHEN plain_reason IS NULL THEN 2 * 6371.0088 * asin(sqrt(
      pow(sin(radians(mid_lat - lat) / 2), 2) + cos(radians(lat)) * cos(radians(mid_lat)) * pow(sin(radians(mid_lon - lon) / 2), 2))) END AS distance_km
  FROM judged j LEFT JOIN centres USING (source, place_city))
SELECT source, ref, city, lat, lon, coalesce(plain_reason, 'far') AS reason, distance_km
FROM away WHERE plain_reason IS NOT NULL OR distance_km > 25
