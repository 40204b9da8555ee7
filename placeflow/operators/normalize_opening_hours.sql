-- 12-hour shoe-store opening times as 'Mo-Su HH:MM-HH:MM'.
SELECT response_id, ord, CASE WHEN len(ts) >= 2 THEN 'Mo-Su ' || printf('%02d:%02d', (regexp_extract(ts[1], '([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])', 1)::INT % 12) + CASE WHEN upper(regexp_extract(ts[1], '([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])', 3)) = 'PM' THEN 12 ELSE 0 END, regexp_extract(ts[1], '([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])', 2)::INT) || '-' || printf('%02d:%02d', (regexp_extract(ts[-1], '([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])', 1)::INT % 12) + CASE WHEN upper(regexp_extract(ts[-1], '([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])', 3)) = 'PM' THEN 12 ELSE 0 END, regexp_extract(ts[-1], '([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])', 2)::INT) END AS opening_hours
FROM (SELECT l.*, regexp_extract_all(hours, '([0-9]{1,2})[:.]([0-9]{1,2})\s*([AaPp][Mm])') AS ts FROM listing_fields l JOIN sources s USING (source) WHERE layout = 'shoe_feed')
