-- Null string fields of place records filled from the source's defaults map.
SELECT p.* REPLACE (coalesce(p.ref, s.defaults['ref']) AS ref, coalesce(p.name, s.defaults['name']) AS name, coalesce(p.addr_full, s.defaults['addr_full']) AS addr_full, coalesce(p.housenumber, s.defaults['housenumber']) AS housenumber, coalesce(p.street, s.defaults['street']) AS street, coalesce(p.city, s.defaults['city']) AS city, coalesce(p.state, s.defaults['state']) AS state, coalesce(p.postcode, s.defaults['postcode']) AS postcode, coalesce(p.country, s.defaults['country']) AS country, coalesce(p.website, s.defaults['website']) AS website, coalesce(p.store_url, s.defaults['store_url']) AS store_url, coalesce(p.email, s.defaults['email']) AS email, coalesce(p.opening_hours, s.defaults['opening_hours']) AS opening_hours, coalesce(p.brand, s.defaults['brand']) AS brand, coalesce(p.chain_id, s.defaults['chain_id']) AS chain_id, coalesce(p.chain_name, s.defaults['chain_name']) AS chain_name, coalesce(p.brand_wikidata, s.defaults['brand_wikidata']) AS brand_wikidata) FROM place_records p LEFT JOIN sources s USING (source)
