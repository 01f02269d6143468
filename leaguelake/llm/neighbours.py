"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are indexed by their nearest of a few hundred centroids. A query looks through
the lists of its nearest centroids. There, vectors are rotated at random, so that any
first dimensions are a fair sample of all, and distances are summed in blocks of
dimensions. After each block a hypothesis test drops the candidates whose partial
distance makes it implausible that they are nearer than the worst result so far. What
remains is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaguelake.llm.common import table

NEIGHBOURS = 10
#: The centroids and the rotation are fitted to this many vectors at most; all are indexed.
SAMPLE = 20_000
LEAST_LISTS, MOST_LISTS = 8, 4096
#: Share of the true neighbours that shall lie in the lists a query looks through, and
#: vectors of the sample on which the number of lists is tried out.
RECALL = 0.97
TRIALS = 256
#: Vectors of a list that are scanned in one task, and queries that it gets, at most about.
CHUNK = 5_000
QUERIES = 100_000
BLOCK = 16
#: Strictness of the test: larger drops fewer candidates. 2.1 errs about once in a thousand.
EPSILON = 2.1


def usable(vector: Column) -> Column:
    """Vectors with a direction: not NULL, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(sample: np.ndarray, lists: int, steps: int = 12) -> np.ndarray:
    """k-means on the sample. Centroids that lose all vectors keep their place."""
    centres = sample[np.random.default_rng(0).choice(len(sample), lists, replace=False)].copy()
    for _ in range(steps):
        near = nearest_centroids(sample, centres, 1)[:, 0]
        sums, sizes = np.zeros_like(centres), np.bincount(near, minlength=lists)
        np.add.at(sums, near, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def nearest_centroids(vectors: np.ndarray, centres: np.ndarray, most: int) -> np.ndarray:
    """The centroids of each vector, nearest first."""
    distance = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :most]


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, most: int, recall: float) -> int:
    """How many lists hold enough of the neighbours that a few vectors have in the sample.
    Where vectors form clusters these are few lists, elsewhere many."""
    tried = sample[:TRIALS]
    distance = (sample**2).sum(axis=1) - 2 * tried @ sample.T
    distance[np.arange(len(tried)), np.arange(len(tried))] = np.inf
    near = np.argsort(distance, axis=1)[:, :min(most, len(sample) - 1)]
    home = nearest_centroids(sample, centres, 1)[:, 0]
    place = np.argsort(nearest_centroids(tried, centres, len(centres)), axis=1)
    needed = np.sort(np.take_along_axis(place, home[near], axis=1).ravel())
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1 if len(needed) else 1


def random_rotation(dimensions: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(1).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def scan(query: np.ndarray, turned_query: np.ndarray, vectors: np.ndarray, turned: np.ndarray, ids: np.ndarray, own: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, distances) of the ``most`` nearest vectors but ``own``, nearest first."""
    all_of, dimensions = np.flatnonzero(ids != own), turned.shape[1]
    best = np.empty(0, np.int64), np.empty(0)
    # A small first part gives a bound, by which most of the rest is dropped early.
    for left in np.split(all_of, [8 * most]):
        partial = np.zeros(len(left))
        for low in range(0, dimensions, BLOCK):
            if len(best[0]) == most and low:
                bound = best[1][-1] * (1 + EPSILON / np.sqrt(low))
                keep = partial * (dimensions / low) <= bound**2
                left, partial = left[keep], partial[keep]
            partial = partial + ((turned[left, low:low + BLOCK] - turned_query[low:low + BLOCK])**2).sum(axis=1)
        exact = np.sqrt(((vectors[left] - query)**2).sum(axis=1))
        found, far = np.concatenate([best[0], ids[left]]), np.concatenate([best[1], exact])
        order = np.lexsort((found, far))[:most]
        best = found[order], far[order]
    return best


def nearest_vectors(vectors: DataFrame, queries: Column, most: int = NEIGHBOURS, recall: float = RECALL,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest ``most`` vectors found for each row
    that ``queries`` selects, by Euclidean distance, ties by id.

    Rows without an id or a usable vector take no part, nor do those whose vector has
    another length than most. Queries get all other vectors if there are no more than
    ``most``. Of rows with the same id, the one with the greatest vector counts.
    """
    rows = vectors.withColumn("chosen", F.coalesce(queries, F.lit(False))).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), "chosen").filter(F.col("id").isNotNull() & usable(F.col("v")))
    rows = rows.groupBy("id").agg(F.max(F.struct("v", "chosen")).alias("x")).select("id", "x.*")
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return empty
    rows = rows.filter(F.size("v") == common["n"])
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").collect()])
    lists = min(len(sample), MOST_LISTS, max(LEAST_LISTS, int(common["count"]**0.5)))
    centres, rotation = fit_centroids(sample, lists), random_rotation(common["n"])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(list=nearest_centroids(np.stack(batch["v"]), centres, 1)[:, 0])

    indexed = rows.mapInPandas(index, "id long, v array<double>, chosen boolean, list int").checkpoint()
    sizes = np.zeros(lists, np.int64)
    for row in indexed.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[row["list"]] = row["count"]
    chunks = np.maximum(1, -(-sizes // CHUNK))
    probes = lists_to_probe(sample, centres, most, recall)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, v, order in zip(batch["id"], batch["v"], nearest_centroids(np.stack(batch["v"]), centres, lists), strict=True):
                # Further lists are added until there are enough candidates.
                enough = int(np.searchsorted(np.cumsum(sizes[order]), most + 1)) + 1
                near = order[:max(probes, enough)]
                part = np.concatenate([np.arange(n) for n in chunks[near]])
                yield pd.DataFrame({"id": own, "v": [v] * len(part), "list": np.repeat(near, chunks[near]), "chunk": part})

    def scan_chunk(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            candidates, ids = np.stack(held["v"]), held["id"].to_numpy()
            turned = candidates @ rotation
            for own, query in zip(asked["id"], asked["v"], strict=True):
                found, far = scan(query, query @ rotation, candidates, turned, ids, own, most)
                out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": far}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    # Queries come in blocks, so a task gets a bounded number of them.
    blocks = max(1, -(-indexed.filter("chosen").count() // QUERIES))
    of = F.element_at(F.array(*[F.lit(int(n)) for n in chunks]), F.col("list") + 1)
    held = indexed.select("id", "v", "list", F.pmod(F.xxhash64("id"), of).cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = indexed.filter("chosen").select("id", "v").mapInPandas(ask, "id long, v array<double>, list int, chunk int")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    found = held.groupBy("list", "chunk", "block").cogroup(asked.groupBy("list", "chunk", "block")).applyInPandas(scan_chunk, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth of ``embeddings``."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
