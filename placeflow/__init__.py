"""placeflow: store-locator captures to one clean table of places, on Spark.

The library turns captured locator responses (HTML pages, JSON endpoints and
script text) into typed place records.  Every step is a DataFrame operator:
request tables are planned with joins and anti-joins, records are extracted per
capture, cleaned with built-in column expressions, deduplicated with windows,
enriched with joins to small lookup tables and checked against per-source
bounds.  Sub-packages:

* ``sources``   - reading the input tables and writing places (Parquet, CSV).
* ``functions`` - column-expression helpers and the small HTML reader used
  inside ``mapInPandas``.
* ``operators`` - the table operators (requests, extraction, cleaning, dedup,
  enrichment, quality checks).
* ``plans``     - end-to-end jobs composed from operators (one per page layout,
  reports, the crawl replay).
* ``streaming`` - Structured Streaming versions of dedup and ingest.

Many jobs have a ``<job>.sql`` file beside their code that states the same
result as a DuckDB query over the input tables; the tests compare the two.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
