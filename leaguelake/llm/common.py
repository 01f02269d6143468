"""Column and ranking helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: White space between words: space, and tab to carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a broadcast side may have. Larger sides are joined by shuffling.
BROADCAST_ROWS = 200_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the
    body mentions it, also from inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_array(text: Column) -> Column:
    """The words of a text, unchanged and in order; NULL has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def checked_broadcast(df: DataFrame) -> DataFrame:
    """Fix ``df`` in the shared checkpoint folder and mark it for broadcasting if
    it has at most ``BROADCAST_ROWS`` rows; otherwise joins shuffle it."""
    fixed = df.checkpoint()
    return F.broadcast(fixed) if fixed.count() <= BROADCAST_ROWS else fixed


def rank_in_groups(df: DataFrame, keys: Sequence[str], order: Column, rank: str, slices: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without holding a group in one task.

    ``order`` is a hash that spreads the rows. Each group is cut into slices by
    it, rows are numbered inside their slice, and the counts of the slices before
    are added. Rows of equal order are interchangeable.
    """
    part, at, before = (free_name(df, x) for x in ("slice", "slice_order", "slice_before"))
    cut = df.withColumn(at, order).withColumn(part, F.pmod(F.shiftright(at, 20), F.lit(slices)))
    counts = cut.groupBy(*keys, part).count()
    offsets = counts.select(
        *[F.col(k).alias(f"{k}__of") for k in keys], F.col(part).alias(f"{part}__of"),
        (F.sum("count").over(Window.partitionBy(*keys).orderBy(part)) - F.col("count")).alias(before))
    same = [F.col(k).eqNullSafe(F.col(f"{k}__of")) for k in [*keys, part]]
    numbered = cut.withColumn(rank, F.row_number().over(Window.partitionBy(*keys, part).orderBy(at)) - 1)
    joined = numbered.join(checked_broadcast(offsets), same)
    return joined.withColumn(rank, F.col(rank) + F.col(before)).select(*df.columns, rank)
