"""Continuous season-table extraction as crawled pages arrive.

Each micro-batch parses only its own usable fetches, once: the season links
of index pages and the kept table of each kind of every page. The parsed
fetches are appended to a page store keyed by batch id (a replayed batch
overwrites its own folder). The current raw store is a view over the page
store: the latest usable fetch of each URL (greatest ``fetched_at``, then
``page_id``, whatever the arrival order), season pages being the targets of
the latest fetch of each index page. A page arriving before its index is
therefore picked up as soon as the index arrives, and a newer fetch replaces
a page's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelake.operators import crawl
from leaguelake.sources.tables import CRAWL_PAGES

def current_tables(spark: SparkSession, store: str) -> DataFrame:
    """The raw store as of now: kept tables of the latest fetch of every season page."""
    fetches = spark.read.schema(f"{crawl.PARSED_FETCH}, batch_id long").parquet(store)
    return crawl.season_tables(fetches).select("url", "season", "kind", "table_idx", "header", "body")


def run(spark: SparkSession, landing: str, store: str, checkpoint: str,
        files_per_trigger: int = 1) -> None:
    """Process the crawl files in ``landing`` (availableNow) into the page store."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        crawl.parse_fetches(batch).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    stream = (spark.readStream.schema(CRAWL_PAGES)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    q = (stream.writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
