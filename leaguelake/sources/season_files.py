"""Read per-table Parquet files of differing schemas back into grid form.

Raw season tables are stored one file per table, with columns named after
the header and typed as a table reader inferred them, so the same column name
can be an integer in one file and text in another. Spark cannot read such a
set as one table, so each file is read whole as bytes (``binaryFile``) and
decoded by PyArrow in ``mapInArrow``: every cell becomes text again (integers
as plain decimals, whole floats without a fraction) and each file becomes one
grid row.

The original header and grid id are kept in the file's key-value metadata
(``grid_id``, ``header`` as JSON); files without them fall back to the column
names and the digits of the file name.
"""

from __future__ import annotations

import io
import json
import math
import os
import re
import sys

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import DataFrame, SparkSession

SEASON_COLUMN = "season"
GRID_SCHEMA = "grid_id bigint, season string, header array<string>, body array<array<string>>"

_OUT = pa.schema([("grid_id", pa.int64()), ("season", pa.string()),
                  ("header", pa.list_(pa.string())), ("body", pa.list_(pa.list_(pa.string())))])


def cell_text(value):
    """A typed cell as text: integers plain, whole floats without a fraction."""
    if value is None:
        return None
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return str(int(value))
        return repr(value)
    return str(value)


def decode_file(path: str, content: bytes):
    table = pq.read_table(io.BytesIO(content))
    meta = table.schema.metadata or {}
    names = table.column_names
    data_cols = [c for c in names if c != SEASON_COLUMN]
    header = json.loads(meta[b"header"]) if b"header" in meta else data_cols
    if b"grid_id" in meta:
        grid_id = int(meta[b"grid_id"])
    else:
        digits = re.findall(r"[0-9]+", os.path.basename(path))
        grid_id = int(digits[-1]) if digits else None
    season = meta.get(b"season", b"").decode() or None
    columns = [table.column(c).to_pylist() for c in data_cols]
    if SEASON_COLUMN in names and table.num_rows:
        season = table.column(SEASON_COLUMN)[0].as_py()
    body = [[cell_text(col[i]) for col in columns] for i in range(table.num_rows)]
    return grid_id, season, header, body


def _decode_batches(batches):
    for batch in batches:
        cols = {f.name: [] for f in _OUT}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for name, v in zip(("grid_id", "season", "header", "body"), decode_file(path, content)):
                cols[name].append(v)
        yield pa.RecordBatch.from_pydict(cols, schema=_OUT)


def read_season_files(spark: SparkSession, folder: str) -> DataFrame:
    """One grid row per Parquet file under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInArrow(_decode_batches, GRID_SCHEMA)


def _ship_by_value():
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # older cloudpickle: rely on the package being importable
        pass


_ship_by_value()
