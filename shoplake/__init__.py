"""shoplake: batch and streaming analytics over e-commerce clickstream events on Spark.

The library is a set of functions over Spark DataFrames. Callers pass the session, input
DataFrames or paths, and table names; every function builds a declarative plan with the
DataFrame API so Catalyst prunes columns, pushes filters to the Parquet scan and plans
partial (map-side) aggregation before each shuffle.

Subpackages:

* ``functions`` -- column expressions: UTC calendar helpers, event-type and brand
  normalisation, exact money sums, CSV field splitting.
* ``sources``   -- readers: Parquet tables, raw CSV export lines, append batches.
* ``operators`` -- reusable relational operators: features, quality checks, sessions,
  metrics, product and user analytics, approximate statistics, models, table upkeep.
* ``plans``     -- multi-step jobs that write tables: bronze ingest, silver build,
  incremental merge, backfill, end-to-end flow.
* ``streaming`` -- Structured Streaming jobs over landing folders.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
