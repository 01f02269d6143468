"""The raw store: captured season tables as Parquet partitioned by season and kind.

A rerun replaces only the partitions it writes (dynamic partition overwrite);
a season rewrite replaces every partition of one season, and Spark's static
partition overwrite removes the season's partitions that no longer have rows.
Other seasons are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_COLUMNS = [("grid_id", "BIGINT"), ("source_url", "STRING"), ("table_idx", "INT"),
                 ("table_class", "STRING"), ("header", "ARRAY<STRING>"),
                 ("body", "ARRAY<ARRAY<STRING>>"), ("captured_at", "TIMESTAMP"),
                 ("season", "STRING"), ("kind", "STRING")]


def create_store(spark: SparkSession, location: str, name: str | None = None) -> str:
    """Create the raw store table at ``location`` if absent; returns its name."""
    name = name or f"raw_store_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{c}` {t}" for c, t in STORE_COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({cols}) USING parquet "
              f"PARTITIONED BY (season, kind) LOCATION '{location}'")
    return name


def _store_rows(grids: DataFrame) -> DataFrame:
    return grids.select(*[F.col(c) for c, _ in STORE_COLUMNS])


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Set which partitions an overwrite replaces, and put the session's own choice back after it."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_store(spark: SparkSession, grids: DataFrame, store: str) -> None:
    """Write grids, replacing only the (season, kind) partitions present in them. Rows are
    gathered by partition first, so that each gets few files."""
    with _overwrite_mode(spark, "dynamic"):
        _store_rows(grids).hint("rebalance", "season", "kind").write.mode("overwrite").insertInto(store)


def rewrite_season(spark: SparkSession, grids: DataFrame, store: str, season: str) -> None:
    """Replace every stored partition of ``season`` with the grids of that season.

    The season is a static partition value, so Spark first clears all of the
    season's partitions (also kinds that no longer have rows) and then writes
    the new ones; partitions of other seasons are left as they were.
    """
    view = f"_season_rows_{uuid.uuid4().hex[:10]}"
    rows = _store_rows(grids.where(F.col("season") == season)).drop("season")
    rows.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c, _ in STORE_COLUMNS if c != "season")
    literal = season.replace("\\", "\\\\").replace("'", "\\'")
    with _overwrite_mode(spark, "static"):
        spark.sql(f"INSERT OVERWRITE TABLE `{store}` PARTITION (season = '{literal}', kind) "
                  f"SELECT {cols} FROM `{view}`")
    spark.catalog.dropTempView(view)


def store_contents(spark: SparkSession, store: str) -> DataFrame:
    spark.sql(f"REFRESH TABLE `{store}`")
    return spark.table(store).select("grid_id", "kind", "season")
