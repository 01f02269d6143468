"""Finding stretches of a text whose words repeat with a fixed period, and cutting them
down to one period.

Words are appended to a growing sequence. Every completed block of a power of two of
words becomes a catcher, which waits for its own words to come again at the distances
that belong to its size. Any period then has a size whose blocks are bound to meet it,
and each appended word is compared with two catchers per size. What a catcher meets is
extended to both sides as far as the period holds. Extensions that reach the last word
stay open and go on with the next words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from leaguelake.llm.common import free_name
from leaguelake.llm.shingles import mixed

#: Words that a periodic run has at least, besides two full periods.
LEAST_WORDS = 12
#: Words that are appended at once, and that short texts share one sequence up to.
PIECE = 1 << 17
FOUND = StructType([
    StructField("runs", ArrayType(StructType([StructField(c, LongType()) for c in ("start", "length", "period")]))), StructField("collapsed", StringType())])
BASE = 0x9E3779B97F4A7C15
PRIME = 2**31 - 1


@cache
def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime, from 0."""
    out = np.ones(n, np.int64)
    size = 1
    while size < n:
        out[size:2 * size] = out[:min(size, n - size)] * pow(base, size, PRIME) % PRIME
        size *= 2
    return out


class WindowHashes:
    """Hashes of any window of a growing sequence of numbers, from sums over all before.

    The quick hash is taken modulo 2**64. Texts built in layers, like the Thue-Morse
    sequence, can make it fail, so equality also asks for a hash modulo a prime.
    """

    def __init__(self):
        self.size = 0
        self.quick_sums, self.quick_scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
        self.sums, self.scale = np.zeros(1, np.int64), np.empty(0, np.int64)

    def append(self, values: np.ndarray) -> None:
        n = len(values)
        values = mixed(values.astype(np.uint64) + np.uint64(1))
        powers = np.full(n, BASE, np.uint64).cumprod(dtype=np.uint64) * np.uint64(pow(BASE, self.size, 2**64))
        back = np.full(n, pow(BASE, -1, 2**64), np.uint64).cumprod(dtype=np.uint64)
        self.quick_sums = np.concatenate([self.quick_sums, self.quick_sums[-1] + (values * powers).cumsum(dtype=np.uint64)])
        self.quick_scale = np.concatenate([self.quick_scale, self.quick_scale[-1] * back])
        base, room = BASE % PRIME, max(PIECE, 1 << n.bit_length())
        powers, back = (_powers(b, room)[:n] * pow(b, self.size, PRIME) % PRIME for b in (base, pow(base, -1, PRIME)))
        added = (values >> np.uint64(33)).astype(np.int64) * powers % PRIME
        self.sums = np.concatenate([self.sums, (added.cumsum() + self.sums[-1]) % PRIME])
        self.scale = np.concatenate([self.scale, back])
        self.size += n

    def quick(self, at: np.ndarray, length: int) -> np.ndarray:
        return (self.quick_sums[at + length] - self.quick_sums[at]) * self.quick_scale[at]

    def sure(self, at: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.scale[at] % PRIME

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        return (self.quick(a, length) == self.quick(b, length)) & (self.sure(a, length) == self.sure(b, length))


class SquareCatcher:
    """The periodic runs of a sequence of word numbers that grows by ``append``.

    ``longest`` is the greatest period to look for; without it there is no limit.
    """

    def __init__(self, least: int = LEAST_WORDS, longest: int | None = None):
        self.least, self.longest = least, longest
        self.hashes = WindowHashes()
        self.open = np.empty((0, 2), np.int64)
        self.closed: list[np.ndarray] = []

    def _alike(self, a: np.ndarray, b: np.ndarray, onward: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or before them) are the same; a < b."""
        same = np.zeros(len(a), np.int64)
        room = self.hashes.size - b if onward else a
        size = 1 << int(room.max(initial=0)).bit_length()
        while size := size >> 1:
            fits = np.flatnonzero(same + size <= room)
            i, j = (x[fits] + same[fits] if onward else x[fits] - same[fits] - size for x in (a, b))
            same[fits[self.hashes.equal(i, j, size)]] += size
        return same

    def _keep(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Stretches up to the last word stay open; others close, if they are long enough."""
        at_end = end == self.hashes.size
        self.open = np.concatenate([self.open, np.stack([start, period], 1)[at_end]])
        done = ~at_end & (end - start >= np.maximum(self.least, 2 * period))
        self.closed.append(np.stack([start, end, period], 1)[done])

    def append(self, words: np.ndarray) -> None:
        old, n = self.hashes.size, self.hashes.size + len(words)
        self.hashes.append(words)
        start, period = self.open.T
        self.open = self.open[:0]
        here = np.full(len(start), old)
        self._keep(start, old + self._alike(here - period, here, True), period)
        size = 1
        while 3 * size - 1 <= n and 2 * size - 1 <= (self.longest or n):
            self._catch(old, size)
            size *= 2

    def _catch(self, old: int, size: int) -> None:
        """Compare the windows that the new words complete with the blocks of ``size`` words."""
        at = np.arange(max(old - size + 1, 2 * size - 1), self.hashes.size - size + 1)
        if not len(at):
            return
        new, nearest = self.hashes.quick(at, size), (at - 2 * size + 1) // size
        low = max(int(nearest[0]) - 1, 0)
        blocks = self.hashes.quick(np.arange(low, nearest[-1] + 1) * size, size)
        for block in (nearest, nearest - 1):
            met = np.flatnonzero((block >= low) & (new == blocks[np.maximum(block - low, 0)]))
            a, b = block[met] * size, at[met]
            sure = self.hashes.sure(a, size) == self.hashes.sure(b, size)
            a, b = a[sure], b[sure]
            # If the block before was met at the same distance, the stretch is known.
            known = np.flatnonzero(a >= size)
            known = known[self.hashes.equal(a[known] - size, b[known] - size, size)]
            a, b = np.delete(a, known), np.delete(b, known)
            self._keep(a - self._alike(a, b, False), b + self._alike(a, b, True), b - a)

    def runs(self) -> np.ndarray:
        """(start, end, period) of all runs so far, by start and period. A stretch found
        with several periods counts with the smallest."""
        start, period = self.open.T
        n = np.full(len(start), self.hashes.size)
        held = np.stack([start, n, period], 1)[n - start >= np.maximum(self.least, 2 * period)]
        found = np.concatenate([*self.closed, held])
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[new]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text. The texts follow each other in one sequence, parted by words
    that occur nowhere else."""
    numbers = defaultdict(count().__next__)
    parts = []
    for k, words in enumerate(texts):
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([-2 - k])]
    starts = np.cumsum([0, *[len(words) + 1 for words in texts]])
    whole, catcher = np.concatenate(parts), SquareCatcher(longest=max(map(len, texts)) // 2)
    for at in range(0, len(whole), PIECE):
        catcher.append(whole[at:at + PIECE])
    found = catcher.runs()
    cuts = np.searchsorted(found[:, 0], starts)
    return [found[i:j] - [s, s, 0] for i, j, s in zip(cuts, cuts[1:], starts)]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and those of each run's first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0)]
    return b" ".join(words)


def _runs_and_rest(text: pa.Array) -> pa.Array:
    held, size, starts, lengths, periods, sizes, rest = [], 0, [], [], [], [0], []

    def flush() -> None:
        for words, runs in zip(held, _runs_of_texts(held) if held else []):
            starts.append(runs[:, 0])
            lengths.append(runs[:, 1] - runs[:, 0])
            periods.append(runs[:, 2])
            sizes.append(sizes[-1] + len(runs))
            rest.append(_collapsed(words, runs))

    for value in text:
        held.append((value.as_py() or "").encode().split())
        size += len(held[-1])
        if size >= PIECE:
            flush()
            held, size = [], 0
    flush()
    parts = [pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in (starts, lengths, periods)]
    runs = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([runs, pa.array(rest, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_periodic_runs(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name``: ``runs``, the periodic runs of the text by start
    and period (start as word number from 0, length, period), and ``collapsed``, the text's
    words without the repeats, joined by single spaces.

    A run is a stretch of ``LEAST_WORDS`` words or more that repeats with its smallest period,
    holds two periods at least and can't be made longer. Of each run the first period stays.
    NULL texts have no words. Rows are judged one by one, so repeated rows get equal results,
    and all other columns pass through.
    """
    columns, at = docs.columns, docs.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _runs_and_rest(batch.column(at))], [*columns, name])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField(name, FOUND)]))


def _longest(runs: Column) -> Column:
    """The run with the greatest length, then the smallest start and period; NULL without any."""
    order = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    return F.array_min(order)["run"]


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of periodic runs, the longest of them, and digests of
    all runs and of the text without the repeats."""
    found = free_name(docs, "found")
    runs = F.col(f"{found}.runs")
    longest = _longest(runs)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return with_periodic_runs(docs.select("doc_id", "text"), found).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest["start"].alias("start"),
        longest["length"].alias("length"), longest["period"].alias("period"),
        F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col(f"{found}.collapsed"), 256).alias("collapsed_sha256"))
