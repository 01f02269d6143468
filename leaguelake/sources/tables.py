"""Declared schemas and readers for the crawl, the captured grids and the staged files.

Every scan uses an explicit schema, so no job pays for schema inference and a
file with a drifting footer cannot change a column's type silently. Column
selection and filters applied after ``read_table`` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRAWL_PAGES = _schema(("page_id", L), ("url", S), ("status", I), ("fetched_at", TS),
                      ("content_type", S), ("html", S))

RAW_GRIDS = _schema(("grid_id", L), ("source_url", S), ("season", S), ("kind", S),
                    ("table_idx", I), ("table_class", S), ("header", T.ArrayType(S)),
                    ("body", T.ArrayType(T.ArrayType(S))), ("captured_at", TS))

STAGED_STANDINGS = _schema(("competition", S), ("division_group", S), ("season", S),
                           ("position", L), ("team", S), ("pts", L), ("pl", L), ("w", L),
                           ("d", L), ("l", L), ("f", L), ("a", L), ("file_name", S),
                           ("written_at", TS))

STAGED_RESULTS = _schema(("competition", S), ("division_group", S), ("season", S),
                         ("local", S), ("away", S), ("result", S), ("local_goals", L),
                         ("away_goals", L), ("file_name", S), ("written_at", TS))

STAGED_POSITIONS = _schema(("competition", S), ("division_group", S), ("team", S),
                           ("fixture", L), ("position", L), ("season", S), ("file_name", S),
                           ("written_at", TS))

STAGED_SCORERS = _schema(("competition", S), ("division_group", S), ("season", S),
                         ("player", S), ("goals", L), ("real_position", L), ("file_name", S),
                         ("written_at", TS))

STAGED_CALENDAR = _schema(("competition", S), ("division_group", S), ("season", S), ("fixture", L),
                          ("match_date", T.DateType()), ("local", S), ("away", S), ("status", S),
                          ("file_name", S), ("written_at", TS))

SCHEMAS = {
    "crawl_pages": CRAWL_PAGES,
    "raw_grids": RAW_GRIDS,
    "staged_standings": STAGED_STANDINGS,
    "staged_results": STAGED_RESULTS,
    "staged_positions": STAGED_POSITIONS,
    "staged_scorers": STAGED_SCORERS,
    "staged_calendar": STAGED_CALENDAR,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
