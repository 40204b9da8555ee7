-- Bank phone digit runs prefixed by the row's area code, else the chain's fallback number.
SELECT response_id, ord, CASE WHEN len(runs) > 0 THEN list_transform(runs, lambda r: coalesce(std_code, '') || r)
   WHEN fallback_phone IS NULL THEN [] ELSE [fallback_phone] END AS phone
FROM (SELECT l.*, fallback_phone, regexp_extract_all(coalesce(phone_text, ''), '[0-9]{2,}') AS runs
  FROM listing_fields l JOIN sources s USING (source) WHERE layout = 'bank_api')
