"""Incremental load of staged match files: each file exactly once.

The landing folder holds one sub-folder per staged file (``file_name=...``).
The file stream source lists new files at each trigger and records them in the
checkpoint; the Parquet file sink commits each micro-batch's output in its own
metadata log, so a file is loaded once even across stops and restarts, and a
batch that crashed between writing and committing is rewritten, not
duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESULTS_STREAM_SCHEMA = T.StructType([
    T.StructField("competition", T.StringType()), T.StructField("division_group", T.StringType()),
    T.StructField("season", T.StringType()), T.StructField("local", T.StringType()),
    T.StructField("away", T.StringType()), T.StructField("result", T.StringType()),
    T.StructField("local_goals", T.LongType()), T.StructField("away_goals", T.LongType()),
    T.StructField("written_at", T.TimestampType()), T.StructField("file_name", T.StringType())])

LOADED_COLUMNS = ["competition", "division_group", "season", "local", "away", "result",
                  "local_goals", "away_goals", "file_name"]


def load_new_stage_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         files_per_trigger: int = 50) -> None:
    """Append every staged file not yet loaded to the results table at ``table_path``.

    Runs until the files present now are loaded (``availableNow``), in file
    modification order, ``files_per_trigger`` files per micro-batch.
    """
    stream = (spark.readStream.schema(RESULTS_STREAM_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    query = (stream.select(*LOADED_COLUMNS)
             .writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(table_path))
    query.awaitTermination()


def loaded_results(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded results table (only committed micro-batches are visible)."""
    return spark.read.parquet(table_path).select(*LOADED_COLUMNS)
