"""Fetches and failures per host and hour as crawled pages stream in.

Lateness follows the arrival order of individual fetches: the watermark after
a fetch is the greatest ``fetched_at`` seen so far minus the allowed delay,
and a fetch older than the watermark in force when it arrives is dropped.
Spark's built-in watermark advances per micro-batch, which would keep late
fetches that share a batch with newer ones, so each micro-batch applies the
exact rule itself: a running maximum over the batch in arrival (page_id)
order, seeded with the maximum carried from earlier batches.

State lives in two append-only datasets keyed by batch id (the running
maximum and the partial counts of each batch); a replayed batch overwrites its
own entries, so the result is the same after any restart. A window is final
once the watermark passes its end; final windows are appended once to the
output folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelake.session import path_exists
from leaguelake.sources.tables import CRAWL_PAGES


def host_of(url_col: str):
    """The URL's authority without scheme, lower-cased."""
    return F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))


def _read_or_none(spark, path, schema):
    """The dataset at ``path``, or None if nothing has been written there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def run(spark: SparkSession, landing: str, state: str, checkpoint: str,
        delay_hours: int = 6, files_per_trigger: int = 1) -> None:
    """Process every crawl file in ``landing`` (availableNow) into ``state``."""
    delay = F.expr(f"INTERVAL {int(delay_hours)} HOURS")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        marks = _read_or_none(spark, f"{state}/watermark", "batch_id long, max_seen timestamp")
        prior = None
        if marks is not None:
            row = marks.where(F.col("batch_id") < batch_id).agg(F.max("max_seen")).first()
            prior = row[0] if row else None
        counts = _hourly(_on_time(batch, delay, prior))
        counts.write.mode("overwrite").parquet(f"{state}/counts/batch_id={batch_id}")
        batch_max = batch.agg(F.max("fetched_at")).first()[0]
        new_max = max([m for m in (prior, batch_max) if m is not None], default=None)
        spark.createDataFrame([(batch_id, new_max)], "batch_id long, max_seen timestamp") \
            .write.mode("overwrite").parquet(f"{state}/watermark/batch_id={batch_id}")
        if new_max is not None:
            all_counts = totals(spark, state)
            old_mark = (prior - timedelta(hours=delay_hours)) if prior is not None else None
            new_mark = new_max - timedelta(hours=delay_hours)
            final = all_counts.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(new_mark))
            if old_mark is not None:
                final = final.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") > F.lit(old_mark))
            final.write.mode("overwrite").parquet(f"{state}/final/batch_id={batch_id}")

    stream = (spark.readStream.schema(CRAWL_PAGES)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))
    q = (stream.writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def totals(spark: SparkSession, state: str) -> DataFrame:
    """Counts per host and hour over every processed batch (final and open windows)."""
    counts = spark.read.schema("host string, window_start timestamp, fetches long, failures long, "
                               "batch_id long").parquet(f"{state}/counts")
    return (counts.groupBy("host", "window_start")
            .agg(F.sum("fetches").alias("fetches"), F.sum("failures").alias("failures")))


def _on_time(pages: DataFrame, delay: Column, prior: datetime | None = None) -> DataFrame:
    """The fetches that are not older, on arrival, than the greatest ``fetched_at`` before them
    (``prior`` counts as well) minus ``delay``.

    The running maximum over the order of arrival is a two-level scan: the maximum of each
    range of page ids, a prefix maximum over those few, then a running maximum inside each
    range.
    """
    rows = pages.select("page_id", "url", "status", "fetched_at")
    # Fix the ranges once (a lineage cut in the shared checkpoint
    # folder), so both uses below see the same ones.
    rows = rows.repartitionByRange("page_id").withColumn("bucket", F.spark_partition_id()) \
               .checkpoint(eager=True)
    part_max = rows.groupBy("bucket").agg(F.max("fetched_at").alias("pmax"))
    prefix = part_max.withColumn(
        "carried", F.max("pmax").over(Window.orderBy("bucket")
                                      .rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.join(F.broadcast(prefix.select("bucket", "carried")), "bucket")
    inside = Window.partitionBy("bucket").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("fetched_at").over(inside), F.col("carried"), F.lit(prior).cast("timestamp"))
    return rows.withColumn("seen", seen).where(F.col("seen").isNull() | (F.col("fetched_at") >= F.col("seen") - delay))


def _hourly(fetches: DataFrame) -> DataFrame:
    return (fetches.groupBy(host_of("url").alias("host"),
                            F.date_trunc("hour", "fetched_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count(F.when(F.col("status").isNull() | (F.col("status") != 200), 1))
                 .alias("failures")))


def fetch_failures_batch(pages: DataFrame, delay_hours: int = 6) -> DataFrame:
    """The same result computed over a whole table at once, for checks and backfills."""
    return _hourly(_on_time(pages, F.expr(f"INTERVAL {int(delay_hours)} HOURS")))
