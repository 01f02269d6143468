"""Packing documents into padded batches.

Documents of similar length share a bucket and are padded to its longest. Given the
histogram of all lengths, dynamic programming finds the bucket boundaries with the
least padding. Batches with a fixed budget of padded words form inside each bucket.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.llm.common import free_name, rank_in_groups, table, word_count

BUCKETS = 16
BATCH_WORDS = 65_536
#: Lengths up to this are told apart exactly, longer ones to one part in half of it.
EXACT_LENGTH = 2048


def length_class(length: Column) -> Column:
    """The length, rounded up so that at most ``EXACT_LENGTH`` lengths remain between
    one power of two and the next. This bounds the histogram whatever the texts are."""
    bits = F.length(F.bin(length)) - F.length(F.bin(F.lit(EXACT_LENGTH)))
    step = F.pow(F.lit(2.0), F.greatest(bits, F.lit(0))).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``histogram`` has (length, documents) by rising length. With ``N[j]`` documents up
    to the j-th length, a bucket over lengths i+1 to j pads to ``length[j] * (N[j] - N[i])``
    words. For a fixed i this is a line in ``length[j]``, so the best i comes from the
    lower hull of lines and a bucket costs one pass.
    """
    lengths = [length for length, _ in histogram]
    below = [0]
    for _, n in histogram:
        below.append(below[-1] + n)
    cost = [0.0] + [float("inf")] * len(lengths)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        hull: deque[int] = deque()
        new, choice = [float("inf")] * len(cost), [0] * len(cost)
        for j in range(1, len(cost)):
            i = j - 1
            if cost[i] < float("inf"):
                # The middle line is never lowest if the outer two cross before it.
                while len(hull) > 1 and ((cost[i] - cost[hull[-2]]) * (below[hull[-1]] - below[hull[-2]])
                                         <= (cost[hull[-1]] - cost[hull[-2]]) * (below[i] - below[hull[-2]])):
                    hull.pop()
                hull.append(i)
            x = lengths[j - 1]
            while len(hull) > 1 and cost[hull[1]] - x * below[hull[1]] <= cost[hull[0]] - x * below[hull[0]]:
                hull.popleft()
            if hull:
                new[j], choice[j] = cost[hull[0]] + x * (below[j] - below[hull[0]]), hull[0]
        cost = new
        choices.append(choice)
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        if j == 0:
            break
        bounds.append(lengths[j - 1])
        j = choice[j]
    return bounds[::-1]


def pack_documents(docs: DataFrame, pack: str, words: Column | None = None, key: str = "doc_id",
                   buckets: int = BUCKETS, batch_words: int = BATCH_WORDS) -> DataFrame:
    """``docs`` with a struct column ``pack``: ``length`` in words, ``padded`` length,
    ``batch`` number within the padded length, and ``slot`` in the batch.

    A batch holds as many documents as fit the budget once padded, and one document
    if that alone exceeds it. Only the last batch of a bucket can have free slots.
    NULL and empty texts have nothing to train on and get a NULL ``pack``. Repeated
    rows are packed like any others. ``words`` is a document's length, by default
    the words of ``text``.
    """
    length, padded, rank = (free_name(docs, x) for x in ("pack_length", "pack_padded", "pack_rank"))
    sized = docs.withColumn(length, word_count(F.col("text")) if words is None else words)
    # length_class bounds the number of rows collected here.
    histogram = sized.filter(F.col(length) > 0).groupBy(length_class(F.col(length)).alias("l")).count().orderBy("l").collect()
    bounds = best_boundaries([(r["l"], r["count"]) for r in histogram], buckets)
    fits = F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b >= F.col(length))
    placed = sized.withColumn(padded, F.when(F.col(length) > 0, F.get(fits, F.lit(0))))
    ranked = rank_in_groups(placed, [padded], F.xxhash64(F.col(key), F.col(length)), rank)
    room = F.greatest(F.floor(F.lit(batch_words) / F.col(padded)), F.lit(1)).cast("long")
    return ranked.select(*docs.columns, F.when(F.col(padded).isNotNull(), F.struct(
        F.col(length).alias("length"), F.col(padded).alias("padded"),
        F.floor(F.col(rank) / room).alias("batch"), (F.col(rank) % room).alias("slot"))).alias(pack))


def training_batches(docs: DataFrame) -> DataFrame:
    """The documents that have words, each with its place: doc_id, length, padded, batch, slot."""
    sized = docs.select("doc_id", word_count(F.col("text")).alias("words")).checkpoint()
    packed = pack_documents(sized, "pack", words=F.col("words"))
    return packed.filter(F.col("pack").isNotNull()).select("doc_id", "pack.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches of all of ``documents``."""
    return training_batches(table(spark, data_dir, "documents"))
