"""Typed league tables from captured ones: single tables as they come, or all four as a release."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.operators import quality
from leaguelake.operators.matches import SEASON_KEY
from leaguelake.plans import commits, warehouse
from leaguelake.plans.build import OUTCOMES, write_outcomes
from leaguelake.plans.commits import Record

REFUSED = "grid_id long, kind string, season string, reason string"


def _schema(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in warehouse.TABLES[table])


def curate(grids: DataFrame, root: str, table: str, outcomes: Callable[..., DataFrame], on_bad: str = "reject") -> tuple[DataFrame, DataFrame]:
    """Write what one normaliser makes of ``grids``: typed rows to ``table`` in ``root`` and refused
    grids to its quarantine. Returns both, read back.

    Normalisers can share a table, as those for matches from results tables and from wide
    standings do. A rerun replaces what the same normaliser wrote before.
    """
    spark, own = grids.sparkSession, outcomes.__name__
    before = commits.current(spark, root)
    written = write_outcomes(outcomes(grids, on_bad=on_bad), commits.new_folder(root, table), table)
    tables = {}
    for name, parts in zip((table, f"{table}_refused"), written):
        others = {part: path for part, path in before.tables.get(name, {}).items() if not part.endswith(f":{own}")}
        tables[name] = others | {f"{part}:{own}": path for part, path in parts.items()}
    commits.commit(spark, root, before, tables)
    return tuple(commits.read(spark, Record(tables={"own": parts}), "own", schema) for parts, schema in zip(written, (_schema(table), REFUSED)))


def part_standings(standings: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write staged standings in two tables, ``clean`` and ``flagged`` with the rules that a row
    breaks, and return both, read back."""
    spark, before = standings.sparkSession, commits.current(standings.sparkSession, root)
    checked = quality.standings_sanity_flags(standings)
    checked = checked.withColumn("outcome", F.when(F.size("rules") > 0, "flagged").otherwise("clean"))
    parts = {"clean": {}, "flagged": {}} | commits.write_parts(checked, commits.new_folder(root, "standings"), "season", "outcome")
    record = commits.commit(spark, root, before, parts)
    clean, flagged = (commits.read(spark, record, name, checked.drop("outcome").schema) for name in ("clean", "flagged"))
    return clean.drop("rules"), flagged.select(*SEASON_KEY, "team", "position", "file_name", "rules")


def publish_release(grids: DataFrame, root: str, database: str | None = None, on_bad: str = "reject") -> int:
    """Build all four league tables from ``grids`` and make them current together.

    Readers of ``read_release`` see the old release or the new one. A release that fails
    leaves the old one current, and earlier ones stay readable. With ``on_bad`` set to
    ``fail``, a table that can't be read fails the release. With a ``database``, its tables
    show the new release too, each switched in one step. Returns the release's number.
    """
    spark = grids.sparkSession
    before, tables = commits.current(spark, root), {}
    for table, outcomes in OUTCOMES.items():
        tables[table], tables[f"{table}_refused"] = write_outcomes(outcomes(grids, on_bad=on_bad), commits.new_folder(root, table), table)
    record = commits.commit(spark, root, before, tables)
    if database:
        warehouse.create_database(spark, database, root)
        for table, columns in warehouse.TABLES.items():
            commits.publish(spark, root, record, table, f"`{database}`.`{table}`", columns)
    return record.number


def read_release(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """The four tables of a release, by default of the current one, all from the same release."""
    record = commits.current(spark, root, number)
    return {table: commits.read(spark, record, table, _schema(table)) for table in warehouse.TABLES}


def release_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, seasons and refused tables of each release and table."""
    numbers, out = commits.numbers(spark, root), []
    for number in numbers:
        record = commits.current(spark, root, number)
        for table, rows in read_release(spark, root, number).items():
            refused = commits.read(spark, record, f"{table}_refused", REFUSED).agg(F.count("*").alias("rejected"))
            out.append(rows.agg(F.count("*").alias("row_count"), F.countDistinct("season").alias("seasons")).crossJoin(refused).select(
                F.lit(number).alias("release"), F.lit(table).alias("table_name"), "row_count", "seasons", "rejected",
                F.lit(number == max(numbers)).alias("current")))
    return reduce(DataFrame.unionByName, out)
