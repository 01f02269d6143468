"""Every version of each crawled page, stored once.

Fetches are kept without their HTML, and each distinct HTML text is kept once, under its
digest. Versions follow from the fetches when they are read, so it doesn't matter in what
order or how often batches arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelake.operators import crawl
from leaguelake.plans import commits
from leaguelake.plans.commits import Record

FETCHES = "url string, page_id long, fetched_at timestamp, digest string"
TEXTS = "digest string, html string"


def add_pages(spark: SparkSession, pages: DataFrame, root: str) -> Record:
    """Add the usable fetches of a batch to the store in ``root``. Known ones change nothing."""
    before = commits.current(spark, root)
    batch = crawl.usable(pages).withColumn("digest", F.sha2("html", 256))
    known = commits.read(spark, before, "fetches", FETCHES).select("page_id")
    fetches = batch.select("url", "page_id", "fetched_at", "digest").dropDuplicates(["page_id"]).join(known, "page_id", "left_anti")
    tables = {"fetches": commits.added(root, before, "fetches", fetches.select("url", "page_id", "fetched_at", "digest"))}
    # Only digests are compared and shuffled; of equal pages in the batch one keeps its HTML.
    added = commits.read(spark, Record(tables={"new": {"new": [*tables["fetches"].values()][-1]}}), "new", FETCHES)
    stored = commits.read(spark, before, "texts", TEXTS).select("digest")
    new = added.groupBy("digest").agg(F.min("page_id").alias("page_id")).join(stored, "digest", "left_anti")
    tables["texts"] = commits.added(root, before, "texts", batch.dropDuplicates(["page_id"]).join(new, ["page_id", "digest"], "left_semi").select("digest", "html"))
    for table, schema in (("fetches", FETCHES), ("texts", TEXTS)):
        tables[table] = commits.merged(spark, root, table, tables[table], schema)
    return commits.commit(spark, root, before, tables)


def page_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions of each URL: neighbouring fetches with the same HTML are one version.

    ``page_id`` and ``valid_from`` are those of a version's first fetch. It is valid until
    the next version starts; the current one has no end.
    """
    record = commits.current(spark, root)
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetches = commits.read(spark, record, "fetches", FETCHES)
    changed = F.coalesce(F.lag("digest").over(order) != F.col("digest"), F.lit(True)).cast("long")
    numbered = fetches.withColumn("changed", changed).withColumn("version_no", F.sum("changed").over(order))
    versions = numbered.groupBy("url", "version_no", "digest").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"), F.count("*").alias("fetches"))
    ended = versions.withColumn("valid_to", F.lead("first.fetched_at").over(Window.partitionBy("url").orderBy("version_no")))
    return ended.join(commits.read(spark, record, "texts", TEXTS), "digest").select(
        "url", "version_no", "first.page_id", F.col("first.fetched_at").alias("valid_from"), "valid_to", "fetches", "html")


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """(url, page_id, fetched_at, html) of the latest fetch of each URL."""
    record = commits.current(spark, root)
    latest = commits.read(spark, record, "fetches", FETCHES).groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "digest")).alias("f")).select("url", "f.*")
    return latest.join(commits.read(spark, record, "texts", TEXTS), "digest").select("url", "page_id", "fetched_at", "html")
