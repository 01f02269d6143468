"""Removing passages that occur earlier in the corpus.

Every word starts a suffix of the corpus, of which the first ``WINDOW`` words are compared
by their fingerprint. Suffixes are split into groups that fit a task's memory: by their
first three words where those are rare enough, and by the fingerprint too where they
aren't. Of the suffixes with equal fingerprints in a group, all but the first in the
corpus are repeats, and their words go.

Suffixes travel as fingerprints of ``WINDOW`` words, in blocks of many thousands. A
passage that a block holds more than once is sent once, so that one found in a third of
all documents doesn't fill a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leaguelake.llm.common import table
from leaguelake.llm.shingles import window_hashes, word_hashes

WINDOW = 20
PREFIX = 3
PREFIX_CLASSES = 4096
#: Suffixes that a group may hold, and characters whose suffixes make a block.
GROUP_SUFFIXES = 2_000_000
BLOCK_CHARS = 8_000_000


def pack_rising(values: np.ndarray) -> bytes:
    """Rising integers as differences, one byte plane after another, which compress well."""
    return np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel())


def text_mark(text: str | None) -> int:
    """Tells rows with equal keys apart."""
    return xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass")) >> 33


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        block = np.cumsum(batch["text"].str.len().fillna(0).to_numpy()) // BLOCK_CHARS
        for _, part in batch.groupby(block):
            yield part


def _prefix_class(words: np.ndarray) -> np.ndarray:
    """The class of each suffix's first words."""
    return (window_hashes(words, PREFIX)[:max(0, len(words) - WINDOW + 1)] % np.uint64(PREFIX_CLASSES)).astype(np.int64)


def _count_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(PREFIX_CLASSES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total += np.bincount(_prefix_class(word_hashes(text)), minlength=PREFIX_CLASSES)
    yield pd.DataFrame({"prefix": np.arange(PREFIX_CLASSES), "n": total})


def plan_groups(counts: np.ndarray, most: int = GROUP_SUFFIXES) -> tuple[np.ndarray, np.ndarray]:
    """(first group, number of groups) of each prefix class. Small classes share a group;
    large ones have several, told apart by longer prefixes."""
    first, parts = np.zeros(len(counts), np.int64), np.maximum(1, -(-counts // most))
    group, held = 0, 0
    for k, n in enumerate(counts.tolist()):
        if held and held + n > most:
            group, held = group + 1, 0
        first[k] = group
        if parts[k] > 1:
            group += int(parts[k])
        else:
            held += n
    return first, parts


def _suffix_blocks(first: np.ndarray, parts: np.ndarray):
    """Rows (group, block, and packed arrays) for the suffixes of each block of documents."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _blocks(batches):
            part = part.assign(mark=[text_mark(t) for t in part["text"]]).sort_values(["doc", "mark"])
            words = [word_hashes(t) for t in part["text"]]
            prints = [window_hashes(w, WINDOW) for w in words]
            sizes = np.fromiter(map(len, prints), np.int64, len(prints))
            prints, prefix = np.concatenate(prints), np.concatenate([_prefix_class(w) for w in words])
            if not len(prints):
                continue
            docs, marks, begins = part["doc"].to_numpy(np.int64), part["mark"].to_numpy(np.int64), np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(docs)), sizes)
            start = np.arange(len(prints)) - begins[owner]
            _, where, which = np.unique(prints, return_index=True, return_inverse=True)
            earliest = where[which]
            # A repeated row isn't earlier than its copy.
            later = (docs[owner] != docs[owner[earliest]]) | (marks[owner] != marks[owner[earliest]]) | (start != start[earliest])
            group = first[prefix] + (prints % parts[prefix].astype(np.uint64)).astype(np.int64)
            block = int(docs[0]) ^ (len(docs) << 40) ^ int(marks[0])
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            for at in np.split(order, cuts):
                own, local = np.unique(owner[at], return_inverse=True)
                sent = earliest[at] == at
                yield pd.DataFrame({
                    "group": group[at[0]], "block": block, "docs": [pack_rising(docs[own])], "marks": [marks[own].astype("<u4").tobytes()],
                    "counts": [np.bincount(local).astype("<u4").tobytes()], "starts": [pack_rising(at)], "begins": [pack_rising(begins[own])],
                    "prints": [prints[at[sent]].tobytes()], "sent": [np.packbits(sent).tobytes()], "later": [np.packbits(later[at]).tobytes()]})

    return send


def _repeats_of_group(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block the starts of the group's suffixes that occur earlier."""
    docs, marks, starts, later, sent = [], [], [], [], []
    for r in rows.itertuples():
        counts = np.frombuffer(r.counts, "<u4")
        docs.append(np.repeat(unpack_rising(r.docs), counts))
        marks.append(np.repeat(np.frombuffer(r.marks, "<u4"), counts))
        starts.append(unpack_rising(r.starts) - np.repeat(unpack_rising(r.begins), counts))
        later.append(np.unpackbits(np.frombuffer(r.later, np.uint8), count=len(starts[-1])).astype(bool))
        sent.append(np.unpackbits(np.frombuffer(r.sent, np.uint8), count=len(starts[-1])).astype(bool))
    sizes = [len(s) for s in starts]
    docs, marks, starts, later, sent = (np.concatenate(x) for x in (docs, marks, starts, later, sent))
    prints, places = np.frombuffer(b"".join(rows["prints"]), np.uint64), np.flatnonzero(sent)
    order = np.argsort(prints)
    same = prints[order][1:] == prints[order][:-1]
    inner = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    at = places[inner]
    by = np.lexsort((starts[at], marks[at], docs[at], prints[inner]))
    at, node = at[by], prints[inner][by]
    if len(at):
        head = np.maximum.accumulate(np.where(np.concatenate([[True], node[1:] != node[:-1]]), np.arange(len(at)), 0))
        later[at] |= (docs[at] != docs[at[head]]) | (marks[at] != marks[at[head]]) | (starts[at] != starts[at[head]])
    out = []
    for block, low, n in zip(rows["block"], np.cumsum(sizes) - sizes, sizes, strict=True):
        hit = low + np.flatnonzero(later[low:low + n])
        if len(hit):
            out.append((block, pack_rising(docs[hit]), marks[hit].astype("<u4").tobytes(), starts[hit].astype("<u4").tobytes()))
    return pd.DataFrame(out, columns=["block", "docs", "marks", "starts"])


def _removals_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    """(doc, mark, runs): first and last word of each run of words to remove."""
    docs = np.concatenate([unpack_rising(x) for x in rows["docs"]])
    marks, starts = (np.frombuffer(b"".join(rows[c]), "<u4").astype(np.int64) for c in ("marks", "starts"))
    order = np.lexsort((starts, marks, docs))
    docs, marks, starts = docs[order], marks[order], starts[order]
    new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1])])
    run = np.flatnonzero(new | np.concatenate([[True], starts[1:] > starts[:-1] + WINDOW]))
    ends = starts[np.concatenate([run[1:], [len(starts)]]) - 1] + WINDOW
    pairs, cut = np.stack([starts[run], ends], axis=1), np.flatnonzero(new[run])
    return pd.DataFrame({"doc": docs[run[cut]], "mark": marks[run[cut]], "runs": [p.ravel() for p in np.split(pairs, cut[1:])]})


def _doc_order(key: str, text: str) -> Column:
    """The place of a document in the corpus. Those without a key come last, by their texts."""
    return F.coalesce(F.col(key), F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(text), 2)).cast("long")


def repeated_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc, mark, runs) of the documents with passages of ``WINDOW`` words or more that
    start earlier in the corpus; ``runs`` alternates first words and ends of what to remove."""
    source = docs.select(_doc_order(key, text).alias("doc"), F.col(text).alias("text"))
    # At most PREFIX_CLASSES rows reach the driver.
    totals = source.mapInPandas(_count_prefixes, "prefix int, n long").groupBy("prefix").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(PREFIX_CLASSES, np.int64)
    for row in totals:
        counts[row["prefix"]] = row["n"]
    first, parts = plan_groups(counts)
    packed = "group long, block long, docs binary, marks binary, counts binary, starts binary, begins binary, prints binary, sent binary, later binary"
    blocks = source.mapInPandas(_suffix_blocks(first, parts), packed)
    found = blocks.groupBy("group").applyInPandas(_repeats_of_group, "block long, docs binary, marks binary, starts binary")
    return found.groupBy("block").applyInPandas(_removals_of_block, "doc long, mark long, runs array<int>")


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, kept, n_words, n_removed): each document's words that aren't part of a passage
    starting earlier, joined by single spaces.

    Windows are judged on the input, not on what is left of it. Documents are ordered by
    key, those without one last. NULL texts have no words. Rows that repeat a key and a
    text are one document and are all treated alike.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, total, gone = [], [], []
            for doc, text, runs in zip(batch["doc"], batch["text"], batch["runs"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                total.append(len(words))
                own = next((r["runs"] for r in runs if r["mark"] == text_mark(text)), []) if runs is not None and len(runs) else []
                for low, high in reversed(list(zip(own[::2], own[1::2], strict=True))):
                    del words[low:high]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"doc": batch["doc"], "kept": kept, "n_words": total, "n_removed": gone})

    runs = repeated_runs(docs, text, key).groupBy("doc").agg(F.collect_list(F.struct("mark", "runs")).alias("runs")).withColumnRenamed("doc", "of")
    joined = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(runs, _doc_order("doc", "text") == F.col("of"), "left")
    kind = docs.schema[key].dataType.simpleString()
    return joined.select("doc", "text", "runs").mapInPandas(cut, f"doc {kind}, kept string, n_words long, n_removed long")


def repeat_free_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with its words, the words removed, and a digest of the rest."""
    left = remove_repeats(table(spark, data_dir, "documents"))
    return left.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
