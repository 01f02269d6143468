"""Judging URLs by rules and by a list of hosts, without a join.

The list is encoded as a cascade of Bloom filters. The first level holds the listed
names. The second holds those names of the corpus that the first takes for listed by
mistake, the third the listed ones that the second takes for mistakes, and so on until no
mistakes are left. Since every name of the corpus took part, the answer is exact for all
of them. Names are parted by hash and each part has a small cascade of its own, so no task
builds a large one.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leaguelake.llm.common import checked_broadcast, free_name
from leaguelake.llm.shingles import mixed

ALLOW, BLOCK = "allow", "block"
#: Names that share a cascade, on average.
PART_NAMES = 50_000
#: Size up to which all cascades go to every executor. Larger lists are joined.
MOST_BYTES = 64_000_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL. The host ends at the first ``/``, ``?`` or ``#`` and has its
    letters A-Z lower-cased; the path ends at the first ``?`` or ``#``. Both are empty for
    NULL and for texts without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (host and path as one text, verdict) that fits, as a struct of
    rule and verdict, or NULL. A rule fits its host and all subdomains, for paths that start
    with its own. Of rules of equal length the first counts."""
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_names(host: str, most: int) -> list[str]:
    """The host and the domains above it, those of at most ``most`` labels."""
    labels = host.rsplit(".", most)[-most:]
    return [".".join(labels[k:]) for k in range(len(labels))]


def name_hashes(names: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each name. The first is that of Spark's xxhash64."""
    data = [name.encode("utf-8", "surrogatepass") for name in names]
    return tuple(np.fromiter((xxh64_intdigest(x, seed) for x in data), np.uint64, len(data)) for seed in (42, 7))


def part_of(one: np.ndarray, parts: int) -> np.ndarray:
    return one.view(np.int64) % parts


def _spots(one: np.ndarray, two: np.ndarray, level: int, turn: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit that a name sets in a level, one for each turn."""
    step = np.uint64(level * 64 + turn + 1)
    return mixed(one + step * (two | np.uint64(1))) % np.asarray(bits, np.uint64)


def build_levels(one: np.ndarray, two: np.ndarray, listed: np.ndarray) -> list[tuple[int, bytes]]:
    """The levels of a cascade as (turns, bits), for names given by two hashes each."""
    levels, inside, outside = [], np.flatnonzero(listed), np.flatnonzero(~listed)
    while len(inside):
        # The first level lets through about as many others as there are listed names,
        # further levels halve what is left.
        rate = min(0.5, len(inside) / max(1, len(outside))) if not levels else 0.5
        turns = round(-np.log2(rate))
        bits = 8 * (int(len(inside) * turns / np.log(2)) // 8 + 1)
        held = np.zeros(bits, bool)
        for turn in range(turns):
            held[_spots(one[inside], two[inside], len(levels), turn, bits)] = True
        passed = np.ones(len(outside), bool)
        for turn in range(turns):
            passed &= held[_spots(one[outside], two[outside], len(levels), turn, bits)]
        levels.append((turns, np.packbits(held).tobytes()))
        inside, outside = outside[passed], inside
        if len(levels) > 500:
            raise ValueError("a listed name and another one have the same hashes")
    return levels


class FilterCascade:
    """All cascades in one array of bits, to look up many names at once."""

    def __init__(self, parts: int, rows: Sequence):
        self.parts, depth = parts, max((len(r["levels"]) for r in rows), default=0)
        self.start, self.bits, self.turns = (np.zeros((parts, depth), np.int64) for _ in range(3))
        held, at = [], 0
        for r in rows:
            for k, level in enumerate(r["levels"]):
                self.start[r["part"], k], self.bits[r["part"], k], self.turns[r["part"], k] = at, 8 * len(level["bits"]), level["turns"]
                held.append(level["bits"])
                at += 8 * len(level["bits"])
        self.held = np.frombuffer(b"".join(held), np.uint8)

    def contains(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether names of the corpus are listed: the last level that a name passes tells."""
        listed, left = np.zeros(len(one), bool), np.arange(len(one))
        part = part_of(one, self.parts)
        for level in range(self.start.shape[1]):
            left = left[self.turns[part[left], level] > 0]
            for turn in range(int(self.turns[:, level].max())):
                more = turn < self.turns[part[left], level]
                spot = _spots(one[left], two[left], level, turn, self.bits[part[left], level]).astype(np.int64) + self.start[part[left], level]
                left = left[~more | (self.held[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8) & 1).astype(bool)]
            listed[left] = level % 2 == 0
        return listed


def fit_cascade(names: DataFrame) -> tuple[int, DataFrame]:
    """(parts, cascades) for ``names`` (name, listed), each name once."""
    names = names.checkpoint()
    parts = max(1, -(-names.count() // PART_NAMES))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        one, two = name_hashes(group["name"])
        levels = build_levels(one, two, group["listed"].to_numpy(bool))
        return pd.DataFrame({"part": part_of(one[:1], parts), "levels": [[{"turns": t, "bits": b} for t, b in levels]]})

    part = F.pmod(F.xxhash64("name"), F.lit(parts))
    return parts, names.groupBy(part).applyInPandas(build, "part int, levels array<struct<turns:int,bits:binary>>").checkpoint()


def names_above(host: Column, most: int) -> Column:
    """``host_names`` as a column."""
    return F.pandas_udf(lambda hosts: hosts.map(lambda host: host_names(host, most)), "array<string>")(host)


def _listed_by_cascade(rows: DataFrame, host: str, most: int, parts: int, cascades: DataFrame, to: str) -> DataFrame:
    """``rows`` with a column that tells whether the host or a domain above it is listed."""
    held = rows.sparkSession.sparkContext.broadcast(FilterCascade(parts, cascades.collect()))

    def look_up(hosts: pd.Series) -> pd.Series:
        # Hosts that repeat in a batch are looked up once.
        places, once = pd.factorize(hosts)
        names = [host_names(host, most) for host in once]
        found = held.value.contains(*name_hashes(name for of_host in names for name in of_host))
        listed = np.zeros(len(once), bool)
        np.logical_or.at(listed, np.repeat(np.arange(len(once)), [len(x) for x in names]), found)
        return pd.Series(listed[places])

    return rows.withColumn(to, F.pandas_udf(look_up, "boolean")(host))


def _listed_by_join(rows: DataFrame, host: str, most: int, listed: DataFrame, to: str) -> DataFrame:
    found = rows.select(F.col(host).alias("host")).distinct().select("host", F.explode(names_above(F.col("host"), most)).alias("name"))
    found = checked_broadcast(found.join(listed, "name", "left_semi").select(F.col("host").alias(to)).distinct())
    return rows.join(found, F.col(host) == F.col(to), "left").withColumn(to, F.col(to).isNotNull())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: DataFrame, name: str, url: str = "url",
               most_bytes: int = MOST_BYTES) -> DataFrame:
    """``pages`` with a struct column ``name``: host, path, rule and verdict of each URL.

    The longest of ``rules`` that fits decides. Without one, a URL is blocked if its host or
    a domain above it is among ``listed`` (host), and allowed otherwise. URLs that are NULL
    or have no ``://`` have an empty host and are allowed. Listed NULLs and repeats don't
    matter; repeated pages get equal verdicts and all other columns pass through.
    """
    host, on_list = free_name(pages, "host_name"), free_name(pages, "on_list")
    host_of, path = url_parts(F.col(url))
    rows = pages.withColumn(host, host_of)
    listed = listed.select(F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("name")).filter("name <> ''").distinct()
    # Domains with more labels than any listed one needn't be looked up.
    most = listed.agg(F.max(F.size(F.split("name", r"\.")))).first()[0] or 1
    corpus = rows.select(host).distinct().select(F.explode(names_above(F.col(host), most)).alias("name")).distinct()
    both = reduce(DataFrame.unionByName, [corpus.withColumn("listed", F.lit(False)), listed.withColumn("listed", F.lit(True))])
    known = both.groupBy("name").agg(F.max("listed").alias("listed"), F.min("listed").alias("unseen")).filter("NOT unseen")
    parts, cascades = fit_cascade(known.select("name", "listed"))
    size = cascades.select(F.explode("levels").alias("x")).agg(F.sum(F.octet_length("x.bits"))).first()[0] or 0
    if size <= most_bytes:
        rows = _listed_by_cascade(rows, host, most, parts, cascades, on_list)
    else:
        rows = _listed_by_join(rows, host, most, listed, on_list)
    rule = longest_rule(F.col(host), path, rules)
    verdict = F.coalesce(rule["verdict"], F.when(F.col(on_list), BLOCK).otherwise(ALLOW))
    return rows.withColumn(name, F.struct(
        F.col(host).alias("host"), path.alias("path"), rule["rule"].alias("rule"), verdict.alias("verdict"))).drop(host, on_list)
