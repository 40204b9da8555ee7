-- extras with '@spider' set to the record's source.
SELECT ref, source, response_id, ord, map_concat(map_from_entries(list_filter(map_entries(coalesce(extras, MAP {}::MAP(VARCHAR, VARCHAR))), lambda e: e.key <> '@spider')),
  MAP {'@spider': source}) AS extras FROM place_records
