"""Tables that change in one step.

A small record names the folders that hold each table now. A change writes new folders
first and then the next record, which appears by one rename. Readers take the last record,
so they see a change as a whole or not at all, in all tables at once. Folders that no
record names are left from failed runs, and nobody reads them. Older records stay, so
earlier states can be read as well.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leaguelake.session import path_exists

#: So many folders of about the same size are merged into one, in a table that only grows.
MOST_FOLDERS = 8
PART = "_part"


@dataclass
class Record:
    """``tables``: for each table, its parts and the folder that holds each of them."""

    number: int = 0
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        return sorted(self.tables.get(table, {}).values())


def _at(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def sizes(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """The names and bytes of what a folder holds; nothing if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    path, files = _at(spark, folder)
    return sorted((f.getPath().getName(), f.getLen()) for f in files.listStatus(path))


def names(spark: SparkSession, folder: str) -> list[str]:
    return [name for name, _ in sizes(spark, folder)]


def numbers(spark: SparkSession, root: str) -> list[int]:
    return [int(name[:-5]) for name in names(spark, f"{root}/_commits") if name.endswith(".json") and name[:-5].isdigit()]


def current(spark: SparkSession, root: str, number: int | None = None) -> Record:
    """The last record, or that of a given number; an empty one before the first."""
    if number is None:
        number = max(numbers(spark, root), default=0)
    if not number:
        return Record()
    path, files = _at(spark, f"{root}/_commits/{number:08d}.json")
    stream = files.open(path)
    try:
        return Record(**json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def commit(spark: SparkSession, root: str, before: Record, tables: dict[str, dict[str, str]], note: dict | None = None) -> Record:
    """Make ``tables`` the current state. Tables that aren't named stay as they are.

    Fails if another writer was first, which leaves that writer's state current.
    """
    new = Record(before.number + 1, {**before.tables, **tables}, note or {})
    draft, files = _at(spark, f"{root}/_commits/.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(new.__dict__).encode()))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    final = hadoop.Path(f"{root}/_commits/{new.number:08d}.json")
    options = spark._sc._gateway.new_array(hadoop.Options.Rename, 0)
    hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(files.makeQualified(draft), files.makeQualified(final), options)
    return new


def new_folder(root: str, table: str) -> str:
    return f"{root}/{table}/{uuid.uuid4().hex[:16]}"


def read(spark: SparkSession, record: Record, table: str, schema: str | StructType) -> DataFrame:
    """The rows of a table as of ``record``."""
    paths = record.paths(table)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def part_of(label: Column) -> Column:
    """The part that rows with a label belong to. Labels may hold any characters, so parts are
    named by hash; labels that share one are only written together."""
    return F.xxhash64(label)


def write_parts(rows: DataFrame, folder: str, label: str, also: str | None = None) -> dict[str, dict[str, str]]:
    """Write ``rows`` in one part per label, each in few files, and return the parts.

    ``also`` names a column that parts them once more, into tables of their own: the result
    maps its values (or "" without it) to the parts. It must not be NULL.
    """
    spark = rows.sparkSession
    # Rebalancing gathers the rows of a part, but cuts large ones into files of a good size.
    parted = rows.withColumn(PART, part_of(F.col(label))).hint("rebalance", PART)
    parted.write.partitionBy(*([also] if also else []), PART).parquet(folder)
    tables = {name.partition("=")[2]: f"{folder}/{name}" for name in names(spark, folder) if name.startswith(f"{also}=")} if also else {"": folder}
    return {value: {name.partition("=")[2]: f"{at}/{name}" for name in names(spark, at) if name.startswith(f"{PART}=")}
            for value, at in tables.items()}


def added(root: str, record: Record, table: str, rows: DataFrame) -> dict[str, str]:
    """The folders of ``table`` with ``rows`` as one more, for a table that only grows."""
    folder = new_folder(root, table)
    rows.write.parquet(folder)
    return {**record.tables.get(table, {}), f"0:{folder.rpartition('/')[2]}": folder}


def merged(spark: SparkSession, root: str, table: str, parts: dict[str, str], schema: str | StructType,
           reduced: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, str]:
    """``parts`` with folders merged where there are many of a size. ``reduced`` may drop rows
    that are no longer needed.

    Folders start at level 0, and merged ones are a level higher. So a table has few folders
    after any number of additions, and its rows are seldom written again.
    """
    level = 0
    while True:
        small = {part: path for part, path in parts.items() if part.startswith(f"{level}:")}
        if not small and not any(int(part.partition(":")[0]) > level for part in parts):
            return parts
        if len(small) >= MOST_FOLDERS:
            folder = new_folder(root, table)
            reduced(read(spark, Record(tables={table: small}), table, schema)).write.parquet(folder)
            parts = {part: path for part, path in parts.items() if part not in small}
            parts[f"{level + 1}:{folder.rpartition('/')[2]}"] = folder
        level += 1


def publish(spark: SparkSession, root: str, record: Record, table: str, name: str, columns: list[tuple[str, str]]) -> None:
    """Let the catalog entry ``name`` show ``table`` as of ``record``, with declared columns.

    The entry is a view that is replaced in one step, so it is never empty or half-loaded.
    """
    fields = ", ".join(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in columns)
    paths = [path.removeprefix(f"{root}/") for path in record.paths(table)]
    nothing = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in columns)
    rows = f"SELECT {fields} FROM parquet.`{root}/{{{','.join(paths)}}}`" if paths else f"SELECT {nothing} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {rows}")
