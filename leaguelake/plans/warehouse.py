"""The league warehouse: four catalog tables, by-name loads that skip files
already loaded, and a keyed merge of standings.

A load reads the staged records, picks fields by name, casts them to the table's
types and adds them as one more folder. Every row keeps the name of its staged file, so
rows and the list of loaded files are one thing: a commit record makes both visible at
once, and a rerun over the same files adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelake.functions.names import LEAGUE
from leaguelake.plans import commits
from leaguelake.session import path_exists

# Warehouse tables: name -> ordered (column, SQL type). The league columns
# lead, followed by the columns of the published league tables.
TABLES = {
    "historical_classification": [
        ("competition", "STRING"), ("division_group", "STRING"), ("position", "BIGINT"),
        ("pts", "BIGINT"), ("pl", "BIGINT"), ("w", "BIGINT"), ("d", "BIGINT"), ("l", "BIGINT"),
        ("f", "BIGINT"), ("a", "BIGINT"), ("team", "STRING"), ("season", "STRING")],
    "results": [
        ("competition", "STRING"), ("division_group", "STRING"), ("local", "STRING"),
        ("away", "STRING"), ("result", "STRING"), ("local_goals", "BIGINT"),
        ("away_goals", "BIGINT"), ("season", "STRING")],
    "historical_positions": [
        ("competition", "STRING"), ("division_group", "STRING"), ("team", "STRING"),
        ("fixture", "BIGINT"), ("position", "BIGINT"), ("season", "STRING")],
    "scorers": [
        ("competition", "STRING"), ("division_group", "STRING"), ("player", "STRING"),
        ("goals", "BIGINT"), ("season", "STRING"), ("real_position", "BIGINT")],
}

def create_database(spark: SparkSession, database: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")


def by_name_columns(records: DataFrame, table: str) -> list[Column]:
    """The table's fields, picked from staged records by name and cast.

    Extra fields are ignored; a field missing from the records becomes NULL.
    """
    present = set(records.columns)
    return [(F.col(c) if c in present else F.lit(None)).cast(t.lower()).alias(c) for c, t in TABLES[table]]


def load_table(spark: SparkSession, records: DataFrame, database: str, root: str,
               table: str) -> str:
    """Create ``table`` if absent and append the records of files not yet loaded.

    Loaded files are those that the table's rows name. Records without a file name count as
    those of one file. A load that stops anywhere leaves the table as it was and can be
    repeated.
    """
    create_database(spark, database, root)
    fields = [*TABLES[table], ("file_name", "STRING")]
    schema = ", ".join(f"{c} {t}" for c, t in fields)
    before = commits.current(spark, root)
    done = commits.read(spark, before, table, schema).select(F.col("file_name").alias("done")).distinct()
    new = records.join(done, F.col("file_name").eqNullSafe(F.col("done")), "left_anti")
    rows = new.select(*by_name_columns(new, table), F.col("file_name").cast("string").alias("file_name"))
    parts = commits.merged(spark, root, table, commits.added(root, before, table, rows), schema)
    now = commits.commit(spark, root, before, {table: parts})
    name = f"`{database}`.`{table}`"
    commits.publish(spark, root, now, table, name, TABLES[table])
    return name


def merge_standings(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert standings rows keyed by league, season and team as stored.

    The row with the greatest ``written_at`` wins, then the greatest file name,
    then the greatest position; rows with a NULL team are dropped. The merge is
    a single keyed aggregation over the union of the table and the updates.
    """
    value_cols = ["position", "pts", "pl", "w", "d", "l", "f", "a", "written_at"]
    key = LEAGUE + ["season", "team"]
    upd = updates.where(F.col("team").isNotNull()).select(*key, *value_cols,
                                                           "file_name")
    rows = upd
    if current is not None:
        rows = current.select(*key, *value_cols, "file_name").unionByName(upd)
    best = F.max_by(F.struct(*value_cols, "file_name"), F.struct("written_at", "file_name", "position"))
    return (rows.groupBy(*key).agg(best.alias("b"))
            .select(*key, *[F.col(f"b.{c}").alias(c) for c in [*value_cols, "file_name"]]))


STANDINGS_MERGED_SCHEMA = T.StructType([
    T.StructField(c, t, True) for c, t in [
        ("competition", T.StringType()), ("division_group", T.StringType()),
        ("season", T.StringType()), ("team", T.StringType()), ("position", T.LongType()),
        ("pts", T.LongType()), ("pl", T.LongType()), ("w", T.LongType()), ("d", T.LongType()),
        ("l", T.LongType()), ("f", T.LongType()), ("a", T.LongType()),
        ("written_at", T.TimestampType()), ("file_name", T.StringType())]])


def upsert_standings_table(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merge ``updates`` into the standings table stored at ``path`` by key.

    Each merge writes a new version folder and then adds a line naming it to the
    list of versions. Readers take the last one listed, so a merge that fails at
    any point leaves the table as it was. The stored rows keep their file name,
    which later merges need to break ties; the returned ones don't have it.
    """
    number, current_version = _current_version(spark, path)
    current = spark.read.schema(STANDINGS_MERGED_SCHEMA).parquet(current_version) \
        if current_version else None
    merged = merge_standings(current, updates)
    target = f"{path}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(target)
    spark.createDataFrame([(number + 1, target)], VERSIONS).coalesce(1) \
        .write.mode("append").parquet(f"{path}/_versions")
    return spark.read.schema(STANDINGS_MERGED_SCHEMA).parquet(target).drop("file_name")


VERSIONS = "number long, version string"


def _current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the last complete version; (0, None) for a new table."""
    if not path_exists(spark, f"{path}/_versions"):
        return 0, None
    last = spark.read.schema(VERSIONS).parquet(f"{path}/_versions").orderBy(F.desc("number")).first()
    return (last["number"], last["version"]) if last else (0, None)


UPSERT_STANDINGS_SQL = """
SELECT competition, division_group, season, team, position, pts, pl, w, d, l, f, a, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY competition, division_group, season, team
                                   ORDER BY written_at DESC, file_name DESC, position DESC) AS rn
      FROM staged_standings WHERE team IS NOT NULL)
WHERE rn = 1
"""
