"""Hard negatives, URL verdicts and periodic runs against brute-force versions."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguelake.llm import hard_negatives, periodic, url_filter


def all_runs(words, least):
    """Every periodic run, found by trying all periods at all places."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, 2 * q) and i > start:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_catchers_find_all_runs_however_words_arrive():
    rng = random.Random(2)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 80))]
        words += (words[-rng.randint(1, 12):] * 8)[:rng.randint(0, 60)]
        catcher, at = periodic.SquareCatcher(least=rng.choice([2, 12])), 0
        while at < len(words):
            more = rng.choice([1, 1, rng.randint(1, 30), len(words)])
            catcher.append(np.array(words[at:at + more]))
            at += more
        assert [tuple(r) for r in catcher.runs().tolist()] == all_runs(words, catcher.least)


def test_layered_words_do_not_fool_the_hashes():
    words = [k.bit_count() % 2 for k in range(3000)]
    catcher = periodic.SquareCatcher()
    catcher.append(np.array(words))
    assert [tuple(r) for r in catcher.runs().tolist()] == all_runs(words, 12)


def test_run_report(spark):
    # Made-up texts: loops, loops with an end or a start, nested loops, blanks, NULL, long ones.
    rng = random.Random(4)
    loop = [f"w{rng.randrange(50)}" for _ in range(9)]
    texts = [None, "", " \n", "x " * 40, " ".join(loop * 3), " ".join(["a", *loop, *loop, *loop[:4], "b"]), " ".join(loop), "é\u00a0 b\n" * 7,
             " ".join((["y"] * 13 + ["z"]) * 3), " ".join(f"v{rng.randrange(10**6)}" for _ in range(30_000)), "long " * 200_000]
    rows = [(k, t, "kept", 1) for k, t in enumerate(texts * 2)] + [(None, "x " * 20, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, runs int").repartition(2)
    got = collections.Counter(map(tuple, periodic.run_report(docs).collect()))
    want = collections.Counter()
    for key, text, *_ in rows:
        words = [w for w in (text or "").translate(dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
        runs = [(0, len(words), 1)] if len(words) > 12 and len(set(words)) == 1 else all_runs(words, 12) if len(set(words)) < 100 else []
        gone = {i for s, e, q in runs for i in range(s + q, e)}
        best = max(runs, key=lambda r: (r[1] - r[0], -r[0], -r[2]), default=None)
        of_best = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
        digests = ("".join(f"{s},{e - s},{q}\n" for s, e, q in runs), " ".join(w for i, w in enumerate(words) if i not in gone))
        want[key, len(runs), *of_best, *[hashlib.sha256(x.encode()).hexdigest() for x in digests]] += 1
    assert got == want
    assert periodic.run_report(docs.limit(0)).count() == 0


RULES = [("org/", "allow"), ("bad.org/x/", "block"), ("a.bad.org/x/", "allow")]
#: Made-up addresses with the host, path, rule and verdict that they should get.
URLS = [
    (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("no address", "", "", None, "allow"), ("http://", "", "", None, "allow"),
    ("http://BAD.org/x/1?q=/#t", "bad.org", "/x/1", "bad.org/x/", "block"), ("http://bad.org/y", "bad.org", "/y", "org/", "allow"),
    ("http://b.a.bad.org/x/", "b.a.bad.org", "/x/", "a.bad.org/x/", "allow"), ("http://bad.org?/x/", "bad.org", "", None, "allow"),
    ("ftp://worse.net", "worse.net", "", None, "block"), ("http://www.worse.net#a://b/c", "www.worse.net", "", None, "block"),
    ("http://notworse.net/", "notworse.net", "/", None, "allow"), ("http://net/", "net", "/", None, "allow"),
    ("http://É.Net/Ä b\nc", "É.net", "/Ä b\nc", None, "block"), ("x://" + "a." * 5000 + "worse.net/", "a." * 5000 + "worse.net", "/", None, "block"),
]


@pytest.mark.parametrize("most_bytes", [url_filter.MOST_BYTES, -1])
def test_urls_are_judged(spark, most_bytes):
    rows = [(k, *row) for k, row in enumerate(URLS * 2)]
    pages = spark.createDataFrame([(k, url, "x") for k, url, *_ in rows], "page_id long, url string, host_name string")
    listed = spark.createDataFrame([("WORSE.net",), ("É.net",), ("unseen.example",), (None,), ("",), ("worse.net",)], "host string")
    judged = url_filter.judge_urls(pages, RULES, listed, "v", most_bytes=most_bytes)
    assert judged.columns == [*pages.columns, "v"]
    assert {r["page_id"]: tuple(r["v"]) for r in judged.collect()} == {k: tuple(row) for k, _, *row in rows}
    nothing = url_filter.judge_urls(pages, [], listed.limit(0), "v", most_bytes=most_bytes)
    assert {r["v"]["verdict"] for r in nothing.collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), RULES, listed, "v", most_bytes=most_bytes).count() == 0


def test_cascades_are_exact_for_all_names(spark):
    listed = {k for k in range(60_000) if k % 97 == 0 or k < 500}
    names = spark.range(60_000).select(F.col("id").cast("string").alias("name"), ((F.col("id") % 97 == 0) | (F.col("id") < 500)).alias("listed"))
    parts, cascades = url_filter.fit_cascade(names)
    rows = cascades.collect()
    found = url_filter.FilterCascade(parts, rows).contains(*url_filter.name_hashes(map(str, range(60_000))))
    assert parts == 2 and set(np.flatnonzero(found)) == listed
    # Much smaller than the names' hashes would be.
    assert sum(len(level["bits"]) for r in rows for level in r["levels"]) < 2 * len(listed)


def mined(rows, positives=5, negatives=10):
    rows = {k: (v, label) for k, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    rows = {k: ([math.floor(256 * x) for x in v], label) for k, (v, label) in rows.items() if len(v) == 11}
    for own, (v, label) in rows.items():
        if own % 10:
            continue
        score = {k: sum(a * b for a, b in zip(v, w)) for k, (w, _) in rows.items() if k != own}
        order = sorted(score, key=lambda k: (-score[k], k))
        for positive in [k for k in order if rows[k][1] == label][:positives]:
            p = score[positive]
            fitting = [k for k in order if rows[k][1] != label and 30 * p <= 100 * score[k] <= 90 * p]
            yield from ((own, positive, i + 1, k, p, score[k]) for i, k in enumerate(fitting[:negatives]))


@pytest.mark.parametrize("scale", [1, 10**6])
def test_hard_negatives(spark, scale):
    rng = random.Random(8)
    rows = [(k, [round(scale * rng.gauss(0.3, 1), 2) for _ in range(11)], rng.choice([0, 0, 1, 2])) for k in range(150)]
    # Ties, equal vectors, and rows that take no part.
    rows += [(k, rows[k % 5][1], k % 2) for k in range(150, 175)] + [
        (180, None, 1), (190, [1.0] * 11, None), (191, [None] * 11, 1), (200, [math.nan] * 11, 1), (201, [math.inf] * 11, 0), (210, [1.0], 1), (211, [], 1), (220, [0.0] * 11, 7)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + rows[:30]] + [(None, [1.0] * 11, 1, "x")], "vec_id long, embedding array<double>, label int, part string")
    got = [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == sorted(mined(rows)) and len(got) > 100
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.lit(False)).count() == 0
