"""Joining documents whose word 5-grams are similar, and keeping one of each group.

The join finds every pair of documents with a Jaccard similarity of 0.8 or more, with
Bayesian pruning: MinHash values of a candidate pair are compared a few at a time, and
the pair is dropped once the posterior probability that it reaches the threshold falls
below a tolerance. What is left is verified exactly.

Documents with equal sets of 5-grams are one class from the start. Classes that share a
MinHash band form groups, and pairs are compared block by block inside a group, so no
pair of a large group ever becomes a row. Each class gets its number of links and enough
links to connect the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leaguelake.llm.common import SPACE_CHARS, free_name, table
from leaguelake.llm.graph import connected_components
from leaguelake.llm.shingles import minhash, multipliers, window_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.8
#: A pair at SIMILARITY shares no band with probability (1 - 0.8**4)**20 = 0.00003.
BANDS = 20
ROWS = 4
#: MinHash values compared, in steps, and the posterior probability at which a pair is dropped.
COMPARED = 128
STEP = 32
TOLERANCE = 1e-6
#: Classes of a group that are compared with each other in one task.
BLOCK = 1000


def word_grams(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the 5-grams; shorter texts are one gram, empty ones none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(WORDS, max(1, len(words)))))


def _class_of(grams: np.ndarray) -> int:
    """A fingerprint of the set of 5-grams."""
    return xxh3_64_intdigest(grams.tobytes()) - 2**63


def _band_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    by, salt = multipliers(BANDS * ROWS, 1), np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        classes, keys = [], []
        for text in batch["text"]:
            grams = word_grams(text)
            classes.append(_class_of(grams) if len(grams) else None)
            rows = minhash(grams, by).reshape(BANDS, ROWS)
            keys.append((window_hashes(rows.ravel(), ROWS)[::ROWS] + salt).view(np.int64) if len(grams) else [])
        yield pd.DataFrame({"doc": batch["doc"], "row": batch["row"], "class": pd.array(classes, "Int64"), "bands": keys})


def least_matches(similarity: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the matches below which a pair is dropped.

    With a uniform prior, the probability of reaching ``similarity`` after ``m`` matches
    in ``n`` is that of at most ``m`` successes in ``n + 1`` trials.
    """
    least = {}
    for n in range(STEP, COMPARED + 1, STEP):
        chance = m = 0
        while (chance := chance + comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)) < tolerance:
            m += 1
        least[n] = m
    return least


def _surviving(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` whose MinHash values don't rule them out."""
    least, found = least_matches(SIMILARITY, TOLERANCE), []
    for at in range(0, len(a), 64):
        x, y = np.nonzero((a[at:at + 64, None, :STEP] == b[None, :, :STEP]).sum(axis=2, dtype=np.uint8) >= least[STEP])
        found.append(np.stack([x + at, y]))
    x, y = np.concatenate(found, axis=1)
    if same:
        x, y = x[x < y], y[x < y]
    matches = None
    for n in range(STEP, COMPARED, STEP):
        if matches is None:
            matches = _count(a, b, x, y, 0, n)
        matches = matches + _count(a, b, x, y, n, n + STEP)
        keep = matches >= least[n + STEP]
        x, y, matches = x[keep], y[keep], matches[keep]
    return x, y


def _count(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, low: int, high: int) -> np.ndarray:
    parts = [(a[x[at:at + 65536], low:high] == b[y[at:at + 65536], low:high]).sum(axis=1) for at in range(0, len(x), 65536)]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _verified(x: np.ndarray, y: np.ndarray, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that are similar enough, by exact Jaccard similarity. ``x`` is sorted."""
    keep = np.zeros(len(x), bool)
    for one, start, many in zip(*np.unique(x, return_index=True, return_counts=True), strict=True):
        own, others = a[one], [b[k] for k in y[start:start + many]]
        sizes = np.fromiter(map(len, others), np.int64, many)
        flat = np.concatenate(others)
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        common = np.add.reduceat((own[at] == flat).astype(np.int64), np.cumsum(sizes) - sizes)
        keep[start:start + many] = common >= SIMILARITY * (len(own) + sizes - common)
    return x[keep], y[keep]


def _connecting(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links that connect what earlier ones didn't."""
    parent: dict[int, int] = {}

    def top(k: int) -> int:
        while (up := parent.setdefault(k, k)) != k:
            parent[k] = k = parent[up]
        return k

    kept = []
    for p, q in zip(a.tolist(), b.tolist(), strict=True):
        if (r := top(p)) != (s := top(q)):
            parent[r] = s
            kept.append((p, q))
    return kept


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links per class, and connecting links, between or within the blocks of groups."""
    by, out = multipliers(COMPARED, 2), []
    for (_, one, two), pair in rows.groupby(["group", "one", "two"], sort=False):
        grams = [word_grams(t) for t in pair["text"]]
        values = np.stack([minhash(g, by) for g in grams])
        ids, copies = pair["class"].to_numpy(), pair["copies"].to_numpy()
        left = np.flatnonzero(pair["block"] == one)
        right = left if one == two else np.flatnonzero(pair["block"] == two)
        if not len(left) or not len(right):
            continue
        x, y = _surviving(values[left], values[right], one == two)
        x, y = _verified(x, y, [grams[k] for k in left], [grams[k] for k in right])
        x, y = left[x], right[y]
        links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        has = np.flatnonzero(links)
        out.append(pd.DataFrame({"a": ids[has], "b": pd.array([None] * len(has), "Int64"), "links": links[has].astype(np.int64)}))
        tree = np.array(_connecting(ids[x], ids[y]), np.int64).reshape(-1, 2)
        out.append(pd.DataFrame({"a": tree[:, 0], "b": pd.array(tree[:, 1], "Int64"), "links": 0}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")


def _row_mark(text: str, key: str) -> Column:
    """A fingerprint of key and text, which tells rows of the same key apart."""
    return F.xxhash64(F.col(key).isNull(), F.col(key).cast("long"), text)


def _classes(docs: DataFrame, text: str, key: str) -> tuple[DataFrame, DataFrame]:
    """(doc, class) of every row, and (class, first, root, links) of every class. ``first``
    is (none, doc, row) of the class's row of smallest key; ``root`` is the same for all
    classes that are connected by links."""
    source = docs.select(F.col(key).alias("doc"), _row_mark(text, key).alias("row"), F.col(text).alias("text"))
    keyed = source.mapInPandas(_band_keys, "doc long, row long, class long, bands array<long>").checkpoint()
    classes = keyed.filter("class IS NOT NULL").groupBy("class").agg(
        F.count("*").alias("copies"), F.min(F.struct(F.col("doc").isNull().alias("none"), "doc", "row")).alias("first"), F.first("bands").alias("bands"))
    banded = classes.select("class", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("class").alias("low"), F.count("*").alias("n")).filter("n > 1")
    near = connected_components(banded.join(lowest, "band").select(F.col("class").alias("a"), F.col("low").alias("b")))
    near = near.unionByName(near.select(F.col("root").alias("id"), "root").distinct())
    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    member = near.join(sizes, "root").join(classes, near["id"] == classes["class"]).select(
        F.col("root").alias("group"), "class", "copies", F.col("first.row").alias("first"), "blocks", F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("block")).checkpoint()
    # Groups of one block share tasks; each pair of blocks of a larger group has its own.
    tasks = member.count() // BLOCK + 1
    texts = source.join(member, source["row"] == member["first"]).dropDuplicates(["row"])
    paired = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))).select(
        "group", "class", "copies", "text", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group")).alias("task"))
    compared = paired.groupBy("task", "one", "two").applyInPandas(_compare_blocks, "a long, b long, links long").checkpoint()
    roots = connected_components(compared.filter("b IS NOT NULL").select("a", "b"))
    links = compared.filter("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    info = classes.drop("bands").join(links, classes["class"] == links["a"], "left").join(roots, classes["class"] == roots["id"], "left").select(
        "class", "first", F.coalesce("root", "class").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return keyed.select("doc", "class"), info


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc, class, group, links) of every row of ``docs``.

    ``links`` counts the other documents with a similarity of 0.8 or more, copies
    included. ``group`` is the smallest key among the documents that are connected by
    links. NULL and empty texts have no links and no group. Texts of fewer than five
    words are only similar to texts with the same words in the same order. Repeated rows
    are copies of each other.
    """
    keyed, info = _classes(docs, text, key)
    names = info.groupBy("root").agg(F.min("first.doc").alias("group"))
    info = info.join(names, "root").select(F.col("class").alias("of"), "group", "links")
    return keyed.join(info, keyed["class"] == info["of"], "left").select("doc", "class", "group", F.coalesce("links", F.lit(0)).alias("links"))


def drop_similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of similar ones, that of the smallest
    key; rows without a key come last. Rows without words all stay. Of rows that repeat a
    key and text, one stays."""
    row, kept = free_name(docs, "own_row"), free_name(docs, "kept_row")
    first = _classes(docs, text, key)[1].groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias(kept))
    blank = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE_CHARS)) == ""
    marked = docs.filter(~blank).withColumn(row, _row_mark(text, key))
    one = marked.join(first, F.col(row) == F.col(kept), "left_semi").dropDuplicates([row])
    return one.select(*docs.columns).union(docs.filter(blank))


def similar_document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with the group it belongs to and its number of links."""
    found = similar_documents(table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.coalesce("group", "doc").alias("class_id"), "links")
