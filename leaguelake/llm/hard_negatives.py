"""Mining hard negatives: for an anchor and a similar vector of its own label, the vectors of
other labels that come close, but not too close.

Vectors have whole-number components, so scores are exact. They are found by the method of
the Four Russians. The components of a candidate are cut into bit planes, and the bits of
eight dimensions make one byte. For an anchor, a table holds the sum of its components for
every such byte. A score then takes one lookup per byte, and a shift and an addition per
plane, instead of multiplications.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaguelake.llm.common import table

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score in tenths of the positive's, lowest and highest.
LOW, HIGH = 3, 9
#: Candidates and anchors that meet in one task, at most about.
PART_ROWS = 50_000
#: Candidates and anchors that are scored at a time.
ROWS, ANCHORS = 2048, 64
#: Components of this size and more don't fit a whole number of 64 bits after scaling.
TOO_LARGE = 2.0**54


def packed_planes(vectors: np.ndarray) -> np.ndarray:
    """(planes, groups, rows): the bits of each eight dimensions as bytes, lowest plane first.
    The last plane counts negatively, as in two's complement."""
    high = int(max(vectors.max(initial=0), -vectors.min(initial=0) - 1, 1)).bit_length() + 1
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))
    return np.stack([np.packbits((padded >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(high)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for every byte, the sum of the components whose bits are set."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """(rows, anchors): inner products, from the highest plane down."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for k in range(len(planes) - 1, -1, -1):
        total <<= 1
        add = np.subtract if k == len(planes) - 1 else np.add
        for group, held in enumerate(sums):
            add(total, held[planes[k, group]], out=total)
    return total


def best(ids: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    places = np.arange(len(ids))
    if len(ids) > most:
        places = np.flatnonzero(score >= np.partition(score, len(score) - most)[len(score) - most])
    return places[np.lexsort((ids[places], -score[places]))][:most]


def _blocks(held: pd.DataFrame, asked: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """(anchors, scores) for a few anchors at a time and all candidates."""
    candidates, anchors = (np.stack(x).astype(np.int64) for x in (held["v"], asked["anchor_v"]))
    # Half the width makes lookups twice as fast, where no sum can overflow.
    most = float(np.abs(candidates).max()) * 2 * float(np.abs(anchors).max()) * anchors.shape[1]
    planes = [packed_planes(candidates[i:i + ROWS]) for i in range(0, len(candidates), ROWS)]
    for i in range(0, len(anchors), ANCHORS):
        sums = subset_sums(anchors[i:i + ANCHORS].astype(np.int32 if most < 2**30 else np.int64))
        yield asked[i:i + ANCHORS], np.concatenate([scores(p, sums) for p in planes]).astype(np.int64).T


def _near_in_label(held: pd.DataFrame, asked: pd.DataFrame, most: int) -> pd.DataFrame:
    out = []
    if len(held) and len(asked):
        ids = held["id"].to_numpy()
        for anchors, found in _blocks(held, asked):
            for own, score in zip(anchors["anchor_id"], found):
                other = np.flatnonzero(ids != own)
                top = other[best(ids[other], score[other], most)]
                out.append(pd.DataFrame({"anchor_id": own, "id": ids[top], "score": score[top]}))
    return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "id": [], "score": []})


def _near_elsewhere(held: pd.DataFrame, asked: pd.DataFrame, most: int) -> pd.DataFrame:
    out = []
    if len(held) and len(asked):
        ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
        for anchors, found in _blocks(held, asked):
            for own, label, positives, score in zip(anchors["anchor_id"], anchors["anchor_label"], anchors["positives"], found):
                other = np.flatnonzero(labels != label)
                other_score = score[other]
                for positive in positives:
                    # Whole tenths, rounded inwards without going beyond 64 bits.
                    tens, ones = divmod(int(positive["score"]), 10)
                    low, high = LOW * tens - (-LOW * ones // 10), HIGH * tens + HIGH * ones // 10
                    fit = np.flatnonzero((other_score >= low) & (other_score <= high))
                    top = fit[best(ids[other[fit]], other_score[fit], most)]
                    out.append(pd.DataFrame({"anchor_id": own, "positive_id": positive["id"], "positive_score": positive["score"],
                                             "negative_id": ids[other[top]], "negative_score": other_score[top]}))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pd.concat(out) if out else pd.DataFrame({c: [] for c in names})


def _top(found: DataFrame, keys: list[str], score: str, key: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row
    that ``anchors`` selects.

    Components are multiplied by ``SCALE`` and rounded down; scores are inner products, the
    higher the nearer, ties by id. An anchor's positives are the nearest rows of its label.
    For each, the nearest rows of other labels follow whose scores lie between 0.3 and 0.9 of
    the positive's, so positives with negative scores have none. All rows are compared.

    Rows without id, label or vector take no part, nor do those with a component that is
    NULL, not finite or too large for 64 bits, or with fewer or more components than most.
    Of rows with the same id, the one with the greatest label and vector counts.
    """
    fits = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))
    rows = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & fits & (F.size(vector) > 0)).select(
        F.col(key).cast("long").alias("id"), F.struct(
            F.col(label).cast("long").alias("label"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"),
            F.coalesce(anchors, F.lit(False)).alias("chosen")).alias("x"))
    rows = rows.groupBy("id").agg(F.max("x").alias("x")).select("id", "x.*").checkpoint()
    sizes = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("chosen").alias("chosen"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.filter(F.size("v") == common["n"])
    parts = max(-(-common["rows"] // PART_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, -(-common["chosen"] // PART_ROWS))

    def dealt(df: DataFrame, part: Column, block: Column) -> DataFrame:
        """Every part of the candidates meets every block of the anchors in one task."""
        return df.withColumn("part", part).withColumn("block", block)

    own, every = F.xxhash64("id"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = dealt(rows.select("id", "label", "v"), F.pmod(own, F.lit(parts)).cast("int"), every(blocks))
    # New names, since both sides of a cogroup come from the same rows.
    asked = rows.filter("chosen").select(*[F.col(c).alias(f"anchor_{c}") for c in ("id", "label", "v")])
    of = F.xxhash64("anchor_id")
    near = held.groupBy("label", "part", "block").cogroup(
        dealt(asked, every(parts), F.pmod(of, F.lit(blocks)).cast("int")).groupBy("anchor_label", "part", "block")).applyInPandas(
        lambda a, b: _near_in_label(a, b, positives), "anchor_id long, id long, score long")
    chosen = _top(near, ["anchor_id"], "score", "id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = dealt(asked.join(chosen, "anchor_id"), every(parts), F.pmod(of, F.lit(blocks)).cast("int"))
    found = held.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInPandas(
        lambda a, b: _near_elsewhere(a, b, negatives),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
