"""Mixing sources to target weights by entropy balancing.

Each source has a number of words that the mix should take from it. Among all
document rates that meet these totals, entropy balancing picks those closest to one
copy each: rates of the form ``exp(lambda * size)``, with one ``lambda`` a source,
solved by Newton steps on the convex dual. The rates are then rounded into whole
copies so that every source's total comes out right.

Documents of one source and size have the same rate, so the solver works on the
counts of (source, size), which a single aggregation gives. Their number depends on
how long documents get and not on how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaguelake.llm.common import checked_broadcast, free_name, rank_in_groups, table, word_count

#: Copies that a document may have in the mix.
MAX_COPIES = 3
#: Newton steps end when every source is this close to its target, or after MAX_STEPS.
TOLERANCE = 1e-4
MAX_STEPS = 30


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, to the sources in code-point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().select(
        "source", (F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with the words each source should give.

    The sources share the total by weight. None gives more than ``max_copies`` times
    its size; what it can't give is shared by the others, again by weight.
    """
    w = F.coalesce(F.col("weight"), F.lit(0.0))
    cap = (F.col("source_size") * max_copies).cast("double")
    known = sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", w.alias("weight"), cap.alias("cap"))
    # In order of cap / weight the sources that reach their cap come first. The level
    # is what one unit of weight gets once the sources before have reached theirs.
    order = Window.orderBy(F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).asc_nulls_last(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    usable = F.when(F.col("weight") > 0, F.col("cap")).otherwise(0.0)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(usable).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = known.withColumn("level", F.when(F.col("weight") > 0, level))
    # Later sources see lower levels, as they count earlier ones at more than their share.
    free = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(Window.partitionBy())
    share = F.when(free.isNull(), F.col("cap")).otherwise(F.least(F.col("cap"), free * F.col("weight")))
    return leveled.select("source", "source_size", F.when(F.col("weight") > 0, share).otherwise(0.0).alias("target"))


def _rate(size: Column, tilt: Column, mean: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(F.least(tilt * size / mean, F.lit(50.0))))


def solve_tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, tilt, mean): the tilt at which the words of each source's documents,
    times their rates, add up to its target.

    Newton steps are taken on the logarithm of the total. A step that would leave the
    interval known to hold the solution is replaced by halving the interval.
    """
    means = cells.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.greatest(F.sum("n"), F.lit(1))).alias("mean"))
    state = means.join(targets, means["source"].eqNullSafe(targets["source"])).select(
        means["source"], "target", F.greatest("mean", F.lit(1.0)).alias("mean"),
        F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), F.lit(1.0).alias("miss"))
    for _ in range(MAX_STEPS):
        state = state.checkpoint()
        at = checked_broadcast(state.withColumnRenamed("source", "of"))
        rate = _rate(F.col("size"), F.col("tilt"), F.col("mean"))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < MAX_COPIES, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = cells.join(at, F.col("source").eqNullSafe(F.col("of"))).groupBy("source").agg(
            F.first("target").alias("target"), F.first("mean").alias("mean"), F.first("tilt").alias("tilt"),
            F.first("low").alias("low"), F.first("high").alias("high"),
            F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.col("words") / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        miss = F.when(F.col("target") > 0, F.abs(F.col("words") / F.col("target") - 1)).otherwise(0.0)
        state = sums.select(
            "source", "target", "mean",
            F.when(miss <= TOLERANCE, F.col("tilt")).when(inside, step).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), miss.alias("miss"))
        state = state.checkpoint()
        if state.filter(F.col("miss") > TOLERANCE).isEmpty():
            break
    return state.select("source", "tilt", "mean", "target")


def whole_copies(cells: DataFrame, tilts: DataFrame) -> DataFrame:
    """(source, size, n, copies): whole copies for all documents of a cell together.

    Rounding the running sum of the rates, by rising size, keeps the rounding errors
    from adding up. The few words still missing or in excess are then made good with
    the shortest documents.
    """
    of = checked_broadcast(tilts.withColumnRenamed("source", "of"))
    by_size = Window.partitionBy("source").orderBy("size")
    rated = cells.join(of, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "running", F.sum(F.col("n") * _rate(F.col("size"), F.col("tilt"), F.col("mean"))).over(by_size))
    rounded = rated.withColumn("copies", F.round("running") - F.coalesce(F.round(F.lag("running").over(by_size)), F.lit(0.0)))
    rounded = rounded.withColumn("copies", F.greatest(F.lit(0.0), F.least(F.col("copies"), F.col("n") * F.lit(float(MAX_COPIES)))))
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source"))
    # Copies that a cell can still get, or lose.
    room = F.when(F.col("missing") >= 0, F.col("n") * MAX_COPIES - F.col("copies")).otherwise(F.col("copies"))
    spare = rounded.withColumn("missing", missing).withColumn("room", room)
    before = F.sum(F.col("room") * F.col("size")).over(by_size) - F.col("room") * F.col("size")
    use = F.when(F.col("size") > 0, F.least(F.col("room"), F.floor(F.greatest(F.abs("missing") - before, F.lit(0.0)) / F.col("size"))))
    change = F.coalesce(use, F.lit(0)) * F.signum("missing")
    return spare.select("source", "size", "n", (F.col("copies") + change).cast("long").alias("copies"))


def mix_documents(docs: DataFrame, copies: str, weights: DataFrame | None = None,
                  words: Column | None = None, source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with a struct column ``copies``: the document's ``size`` in words, its
    source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``weights`` has (source, weight); without it the sources are weighted 1, 2, 3,
    repeating. ``words`` is a document's size, by default the words of ``text``. Documents without a source form a source of their own. Documents
    without words stay once, as they add nothing to any total. Repeated rows are
    documents like any others. The same input gives the same copies.
    """
    # All columns travel in one struct, so that their names can't clash with those used here.
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source).alias("mix_source"),
        (word_count(F.col("text")) if words is None else words).alias("mix_size"), F.xxhash64(F.col(key), F.col(source)).alias("mix_order"))
    cells = sized.groupBy(F.col("mix_source").alias("source"), F.col("mix_size").alias("size")).agg(F.count("*").alias("n")).checkpoint()
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights if weights is not None else cycling_weights(sizes)).checkpoint()
    plan = whole_copies(cells, solve_tilts(cells, targets))
    plan = plan.join(checked_broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("plan_source"), F.col("size").alias("plan_size"), "n", F.col("copies").alias("cell_copies"), "source_size", "target")
    ranked = rank_in_groups(sized, ["mix_source", "mix_size"], F.xxhash64("mix_order", "mix_size"), "mix_rank")
    joined = ranked.join(checked_broadcast(plan), F.col("mix_source").eqNullSafe(F.col("plan_source")) & (F.col("mix_size") == F.col("plan_size")))
    # The copies of a cell are dealt out evenly; the first documents get one more.
    own = F.floor(F.col("cell_copies") / F.col("n")) + (F.col("mix_rank") < F.col("cell_copies") % F.col("n")).cast("long")
    return joined.select("doc.*", F.struct(F.col("mix_size").alias("size"), "source_size", "target", own.alias("copies")).alias(copies))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it was given copies."""
    copies, turn = free_name(docs, "copies"), free_name(docs, "turn")
    mixed = mix_documents(docs, copies).filter(F.col(f"{copies}.copies") > 0)
    return mixed.withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(f"{copies}.copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with its source's target and the words taken of it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint()
    mixed = mix_documents(docs, "mix", words=F.col("words"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
