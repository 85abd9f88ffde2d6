"""farebox: trip-data analytics on Spark.

Batch and streaming jobs over taxi trip records, zone lookups, message topics,
JSON feeds and paged API records, written with the DataFrame, Spark SQL and
Structured Streaming APIs so that Catalyst plans them and they scale out.

Layout:

* ``farebox.functions`` -- column expressions (casts, fingerprints, labels,
  durations, JSON field coercion).
* ``farebox.sources``   -- readers for Parquet, CSV, JSON documents, JDBC,
  paged HTTP resources, release listings and message topics.
* ``farebox.operators`` -- reusable relational operators: dedup, exact and
  approximate percentiles, per-group top-k, quality reports, insert-only
  merges, upserts, backfills and table layouts.
* ``farebox.plans``     -- the jobs themselves: staging and mart models,
  trip reports, monthly loads, feed and API jobs.
* ``farebox.streaming`` -- Structured Streaming jobs over trip topics.
"""

__version__ = "0.1.0"
