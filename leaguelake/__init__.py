"""leaguelake: football league history from crawled encyclopedia pages, on Spark.

The library turns stored web pages into clean, queryable league tables:

* ``sources``   – declared-schema readers for the crawl, the captured grids and the
  staged files, plus the HTML table extractor (one Python pass per page).
* ``functions`` – column expressions shared by every job (canonical team names,
  season years, integer parsing of dirty cells).
* ``operators`` – DataFrame -> DataFrame building blocks: grid normalisers,
  crawl bookkeeping, league analytics, ratings and learned models.
* ``plans``     – jobs that write: the raw store, typed files, warehouse tables,
  loads and merges.
* ``streaming`` – Structured Streaming versions of the crawl and load jobs.
* ``jobs``      – one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
