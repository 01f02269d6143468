"""A store of captured tables that takes many small additions and can be made compact.

Tables are parted by kind and season. Additions only add files. Compaction writes the
parts that have too many files anew and switches to them by a commit record, so readers
see the same tables before, during and after it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.plans import commits
from leaguelake.plans.commits import PART, Record
from leaguelake.sources.tables import RAW_GRIDS

FILE_BYTES = 128 * 1024 * 1024
#: Bytes that one step of a compaction writes, at most about; each step counts once it is done.
STEP_BYTES = 64 * 1024**3


def add_grids(grids: DataFrame, root: str) -> Record:
    """Add captured tables to the store in ``root``."""
    spark = grids.sparkSession
    before, folder = commits.current(spark, root), commits.new_folder(root, "grids")
    parts = _write(grids, folder)
    return commits.commit(spark, root, before, {"grids": before.tables.get("grids", {}) | parts})


def _write(grids: DataFrame, folder: str) -> dict[str, str]:
    grids.select(*RAW_GRIDS.names, F.xxhash64("kind", "season").alias(PART)).write.partitionBy(PART).parquet(folder)
    own = folder.rpartition("/")[2]
    return {f"{name.partition('=')[2]}:{own}": f"{folder}/{name}" for name in commits.names(grids.sparkSession, folder) if name.startswith(f"{PART}=")}


def read_grids(spark: SparkSession, root: str) -> DataFrame:
    return commits.read(spark, commits.current(spark, root), "grids", RAW_GRIDS)


def compact(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES, step_bytes: int = STEP_BYTES) -> int:
    """Leave each part with one file per started ``file_bytes`` at most; return how many parts
    were written anew. A run that stops keeps the steps it has done, and the next goes on."""
    record, held = commits.current(spark, root), defaultdict(list)
    for name, path in record.tables.get("grids", {}).items():
        held[name.partition(":")[0]].append((name, path))
    todo = []
    for part, folders in held.items():
        sizes = [size for _, path in folders for name, size in commits.sizes(spark, path) if not name.startswith(("_", "."))]
        files = max(1, -(-sum(sizes) // file_bytes))
        if len(sizes) > files:
            todo.append((part, folders, files, sum(sizes)))
    while todo:
        step, size = [], 0
        while todo and (not step or size + todo[-1][3] <= step_bytes):
            step.append(todo.pop())
            size += step[-1][3]
        old = {name: path for _, folders, _, _ in step for name, path in folders}
        rows = commits.read(spark, Record(tables={"old": old}), "old", RAW_GRIDS)
        # Large parts are dealt out to as many tasks as they may have files.
        files = F.create_map(*[F.lit(x) for part, _, n, _ in step for x in (int(part), n)])
        slice_of = F.pmod(F.xxhash64("grid_id", "captured_at"), F.element_at(files, F.xxhash64("kind", "season")))
        new = _write(rows.repartition(F.xxhash64("kind", "season"), slice_of), commits.new_folder(root, "grids"))
        kept = {name: path for name, path in record.tables["grids"].items() if name not in old}
        record = commits.commit(spark, root, record, {"grids": kept | new})
    return len([part for part in held if not any(name in record.tables["grids"] for name, _ in held[part])])


def store_report(spark: SparkSession, root: str) -> DataFrame:
    """Tables and data files of each kind and season."""
    rows = read_grids(spark, root).select("kind", "season", F.input_file_name().alias("file"))
    return rows.groupBy("kind", "season").agg(F.count("*").alias("grids"), F.countDistinct("file").alias("files"))
