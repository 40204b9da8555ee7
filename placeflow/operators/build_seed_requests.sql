-- One seed request per distinct declared seed of each source.
SELECT DISTINCT source, 'seed' AS stage, s.seed.method AS method, s.seed.url AS url, NULL::MAP(VARCHAR, VARCHAR) AS form,
  NULL::MAP(VARCHAR, VARCHAR) AS context FROM (SELECT source, unnest(seeds) AS seed FROM sources) s
