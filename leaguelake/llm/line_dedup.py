"""Removing repeated and nearly repeated lines from a corpus.

Lines are compared by their runs of ``GRAM`` characters, one from every character on, so
that a change touches few runs whether or not a line has spaces. MinHash signatures, cut into
bands, bring similar lines into common buckets; their exact Jaccard similarity decides
whether they are linked; and of every connected component one line stays, the one that
comes first in the corpus.

Equal lines are merged before anything is compared, so a line that fills a third of the
corpus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaguelake.llm.common import SPACE_CHARS, free_name, let, table
from leaguelake.llm.graph import connected_components
from leaguelake.session import fresh_dir

GRAM = 8
#: Runs that are cut from one piece of a line. In a piece, the way to a character is short.
PIECE = 16
#: Longer lines are cut into pieces even if every character is one byte, so that no list of runs gets large.
LONGEST_WHOLE = 65_536
SIMILARITY = 0.8
#: Runs that are hashed in one row, so that a line's least values are touched once for all of them.
TOGETHER = 4
#: Values in a signature. They fill a square of 4 by 4, and its rows, its columns and two sets of diagonals are the
#: bands, so every value serves four of them and two bands have one value in common at most.
#: In trials a pair at SIMILARITY shared a bucket in 99 % of cases, one at 0.9 in 99.9 %.
VALUES = 16
DIAGONALS = [(0, 1, 2, 3), (0, 2, 3, 1)]
BANDS = [[4 * k + n for n in range(4)] for k in range(4)] + [[4 * n + k for n in range(4)] for k in range(4)] + [
    [4 * n + (k ^ turn[n]) for n in range(4)] for turn in DIAGONALS for k in range(4)]
#: In a bucket of up to this many lines, comparing each with the last compares all pairs.
COMPARED = 2
#: Lines are similar if the runs that only one of them has are at most this share of the runs of both, added up.
UNLIKE = (1 - SIMILARITY) / (1 + SIMILARITY)
#: Makes up for rounding where numbers of runs are compared with shares of them.
ROUNDING = 1e-6


def _pieces(line: Column) -> Column:
    """Pieces of a line that overlap by GRAM - 1 characters: each run is in one of them."""
    cut = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{GRAM},{PIECE + GRAM - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.when(F.length(line) < GRAM, F.array(line)).otherwise(cut)


def _starts(piece: Column) -> Column:
    """Where the runs of a piece start, from 1. A line shorter than GRAM is one run."""
    return F.sequence(F.lit(1), F.greatest(F.length(piece) - (GRAM - 1), F.lit(1)))


def _single_bytes(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _grams(line: Column) -> Column:
    """Distinct hashes of the line's runs."""
    return F.array_distinct(F.flatten(F.transform(_pieces(line), lambda piece: F.transform(
        _starts(piece), lambda at: F.hash(F.substr(piece, at, F.lit(GRAM)))))))


def _document(key: str, text: str) -> Column:
    """What tells documents apart, in corpus order. Those without a key come last, by their texts."""
    return F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.when(F.col(key).isNull(), F.xxhash64(text)).alias("text"))


def _corpus_lines(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(doc, at, line, hash) of every line that isn't blank."""
    lines = docs.select(_document(key, text).alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("at", "line"))
    return lines.filter(F.btrim("line", F.lit(SPACE_CHARS)) != "").withColumn("hash", F.xxhash64("line"))


def _runs(distinct: DataFrame, together: int = 1) -> DataFrame:
    """(hash, h0, h1, ...): each line's hash with the hashes of its runs, ``together`` in a row. A row
    that the line's runs don't fill repeats the last one. Where every character is one byte, runs
    are cut from the bytes, which have the same hashes and need no pieces."""
    whole = _single_bytes(F.col("line")) & (F.length("line") <= LONGEST_WHOLE)
    pieces = distinct.select("hash", F.explode(F.when(whole, F.array("line")).otherwise(_pieces(F.col("line")))).alias("piece"))
    pieces = pieces.withColumn("raw", F.when(_single_bytes(F.col("piece")), F.col("piece").cast("binary")))
    pieces = pieces.withColumn("last", F.greatest(F.length("piece") - (GRAM - 1), F.lit(1)))
    rows = pieces.select("*", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(together))).alias("at"))

    def run(k: int) -> Column:
        at = F.least(F.col("at") + k, F.col("last")) if k else F.col("at")
        return F.when(F.col("raw").isNotNull(), F.xxhash64(F.substr("raw", at, F.lit(GRAM)))).otherwise(
            F.xxhash64(F.substr("piece", at, F.lit(GRAM))))

    return rows.select("hash", *[run(k).alias(f"h{k}") for k in range(together)])


def _bands(distinct: DataFrame) -> DataFrame:
    """(hash, bucket): each line's buckets. For each value of the signature, the hashes of the
    runs are XORed with a constant, which orders the runs anew, and the least is taken."""
    least = [F.least(*[F.col(f"h{k}").bitwiseXOR(F.lit((n << 60) - (1 << 63))) for k in range(TOGETHER)]) for n in range(VALUES)]
    signed = _runs(distinct, TOGETHER).groupBy("hash").agg(*[F.min(x).alias(f"m{n}") for n, x in enumerate(least)])
    return signed.select("hash", F.explode(F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"m{n}") for n in band]) for b, band in enumerate(BANDS)])).alias("bucket"))


def _similar(a: Column, b: Column) -> Column:
    """Whether the Jaccard similarity is SIMILARITY or more, with the common runs counted once.
    They are whole numbers, so the margin only makes up for rounding. Use it outside of
    lambdas, where Spark compiles it."""
    possible = F.least(F.size(a), F.size(b)) >= SIMILARITY * F.greatest(F.size(a), F.size(b))
    enough = SIMILARITY / (1 + SIMILARITY) * (F.size(a) + F.size(b)) - 1e-6
    return F.when(possible, F.size(F.array_intersect(a, b)) >= enough).otherwise(F.lit(False))


def _links_to_ends(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links (a, b) from the lines of each bucket to its last line."""
    ends = buckets.select("hash", F.col("last").alias("end")).filter("hash <> end")
    pairs = ends.select(F.greatest("hash", "end").alias("hash"), F.least("hash", "end").alias("end"))
    # The rows are few and small but take long to compare, so they are spread over all partitions.
    pairs = pairs.repartition(int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "hash", "end").distinct()
    both = pairs.join(texts, "hash").join(texts.toDF("end", "end_line"), "end")
    # Exploding an array of one keeps the runs from being built anew wherever the filter mentions them.
    runs = F.explode(F.array(F.struct(_grams(F.col("line")).alias("a"), _grams(F.col("end_line")).alias("b"))))
    return both.select("hash", "end", runs.alias("runs")).filter(_similar(F.col("runs.a"), F.col("runs.b"))).select(
        F.col("hash").alias("a"), F.col("end").alias("b"))


def _changes(buckets: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """(hub, hash, root, hub_root, runs, changed, n, excess) for buckets whose lines are still in
    several components. The hub is the bucket's last line; ``changed`` are the ``n`` runs that either
    it or the line has, but not both. A line is similar to its hub unless ``excess`` is positive."""
    own = buckets.filter(F.col("lines") > COMPARED).join(roots.withColumnRenamed("id", "hash"), "hash", "left").withColumn("root", F.coalesce("root", "hash"))
    of = Window.partitionBy("bucket")
    mixed = own.withColumn("low", F.min("root").over(of)).withColumn("high", F.max("root").over(of)).filter("low < high")
    members = mixed.select(F.col("last").alias("hub"), "hash", "root").distinct().checkpoint()
    lines = members.select("hash").distinct().join(texts, "hash").select("hash", _grams(F.col("line")).alias("own"))
    hubs = members.filter("hub = hash").join(texts, "hash").select("hub", F.col("root").alias("hub_root"), _grams(F.col("line")).alias("hubs"))
    changed = F.concat(F.array_except("own", "hubs"), F.array_except("hubs", "own"))
    both = members.join(lines, "hash").join(hubs, "hub").select(
        "hub", "hash", "root", "hub_root", F.size("own").alias("runs"), F.size("hubs").alias("hub_runs"), F.explode(F.array(changed)).alias("changed"))
    sized = both.withColumn("n", F.size("changed"))
    return sized.withColumn("excess", F.col("n") - UNLIKE * (F.col("runs") + F.col("hub_runs")) - 2 * ROUNDING).drop("hub_runs")


def _shared_by_similar(side: str, other: str) -> Column:
    """How many changed runs two lines of one hub share at least if they are similar."""
    x, y = (lambda name, of=of: F.col(f"{of}.{name}") for of in (side, other))
    return (x("n") + y("n") - UNLIKE * (x("runs") + y("runs"))) / 2 - ROUNDING


def _candidates(changes: DataFrame) -> DataFrame:
    """(hub, a, b): lines of one hub, in different components, that may be similar.

    Of two similar lines, both are similar to the hub, or they share changed runs: without a
    shared one they would be no closer to each other than to the hub. The more a line differs
    from the hub, the more it has to share. So each line is looked up by its rarest changed
    runs only, as many as it takes to hit a shared one, and a pair is dropped if too few runs
    are left after the one that they meet in. No similar pair is lost.
    """
    each = changes.select("hub", "hash", "root", "runs", "n", "excess", F.explode("changed").alias("run"))
    held = each.groupBy("hub", "run").agg(F.count("*").alias("held")).filter("held > 1")
    line = Window.partitionBy("hub", "hash")
    # Runs that no other line has come first. They are counted, but can't be met.
    placed = each.join(held, ["hub", "run"]).withColumn(
        "at", F.col("n") - F.count("*").over(line) + F.row_number().over(line.orderBy("held", "run")))
    least = F.when(F.col("excess") > 0, F.col("excess") / (1 + UNLIKE)).otherwise((1 - UNLIKE) / 2 * F.col("n"))
    rarest = placed.filter(F.col("at") <= F.col("n") - least + 1 + 4 * ROUNDING).drop("held").checkpoint()
    x, y = rarest.filter("excess > 0").alias("x"), rarest.alias("y")
    left = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) + 1
    met = (F.col("x.hub") == F.col("y.hub")) & (F.col("x.run") == F.col("y.run")) & (F.col("x.root") != F.col("y.root"))
    once = (F.col("y.excess") <= 0) | (F.col("x.hash") > F.col("y.hash"))
    return x.join(y, met & once & (left >= _shared_by_similar("x", "y"))).select(
        "x.hub", F.col("x.hash").alias("a"), F.col("y.hash").alias("b")).distinct()


def _links_between(buckets: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """For buckets whose lines are still in several components: verified links (a, b) that
    join all components with similar lines."""
    changes = _changes(buckets, texts, roots).checkpoint()
    to_hub = changes.filter("excess <= 0 AND root <> hub_root").select(F.col("hash").alias("a"), F.col("hub").alias("b"))
    pairs = _candidates(changes).alias("p").join(changes.alias("x"), (F.col("p.hub") == F.col("x.hub")) & (F.col("p.a") == F.col("x.hash"))).join(
        changes.alias("y"), (F.col("p.hub") == F.col("y.hub")) & (F.col("p.b") == F.col("y.hash")))
    shared = F.size(F.array_intersect("x.changed", "y.changed"))
    return to_hub.union(pairs.filter(shared >= _shared_by_similar("x", "y")).select("p.a", "p.b"))


def near_line_components(lines: DataFrame, folder: str) -> DataFrame:
    """(id, root) for the hashes of lines that are linked to others, roots left out.

    The lines of a bucket are ordered by how many lines they meet in all their buckets. The last
    is then most like the others, often the one that they were copied from, so linking every
    line to the last of its buckets joins most of what belongs together.
    Only buckets that still hold several components are compared further, by how their lines
    differ from the last one. So no similar pair of a bucket stays in two components, though
    few pairs of a large bucket are looked at. ``folder`` takes the lines that share buckets.
    """
    spark = lines.sparkSession
    distinct = lines.groupBy("hash").agg(F.first("line").alias("line"))
    of = Window.partitionBy("bucket")
    shared = _bands(distinct).withColumn("lines", F.count("*").over(of)).filter("lines > 1")
    members = shared.groupBy("hash").agg(F.sum("lines").alias("met"), F.collect_list(F.struct("bucket", "lines")).alias("buckets"))
    members.join(distinct, "hash").write.parquet(f"{folder}/shared_buckets")
    stored = spark.read.parquet(f"{folder}/shared_buckets")
    order = F.struct("met", "hash")
    buckets = stored.select("hash", "met", F.inline("buckets")).select(
        "hash", "bucket", "lines", F.max(order).over(of)["hash"].alias("last"))
    texts = stored.select("hash", "line")
    roots = connected_components(_links_to_ends(buckets, texts))
    more = _links_between(buckets, texts, roots).checkpoint()
    return roots if more.isEmpty() else connected_components(roots.toDF("a", "b").union(more))


def first_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc, hashes): for each document the hashes of the lines that stay in it.

    Lines stay where they or lines linked to them first occur, by ``key`` and then by
    line number; rows without a key come last.
    """
    lines = _corpus_lines(docs, text, key)
    roots = near_line_components(lines, fresh_dir(docs.sparkSession, "line-dedup"))
    seen = lines.groupBy("hash").agg(F.min(F.struct("doc", "at")).alias("place"))
    linked = seen.join(roots, seen["hash"] == roots["id"], "left").withColumn("root", F.coalesce("root", "hash"))
    kept = linked.groupBy("root").agg(F.min(F.struct("place", "hash")).alias("line"))
    return kept.groupBy(F.col("line.place.doc").alias("doc")).agg(F.collect_list("line.hash").alias("hashes"))


def _with_kept(docs: DataFrame, kept: str, text: str, key: str) -> DataFrame:
    doc, hashes = free_name(docs, "kept_doc"), free_name(docs, "kept_hashes")
    joined = docs.join(first_lines(docs, text, key).toDF(doc, hashes), _document(key, text) == F.col(doc), "left")
    return joined.withColumn(kept, F.coalesce(F.col(hashes), F.array().cast("array<bigint>"))).drop(doc, hashes)


def _removed(hashes: Column, kept: Column) -> Column:
    """Numbers of the lines to remove, given the hash of each line, NULL if blank. A
    line goes if its hash isn't kept here or if it came before in the same document."""
    places = let(F.array_distinct(F.array_intersect(hashes, kept)), lambda x: F.transform(x, lambda h: F.array_position(hashes, h) - 1))
    return F.array_except(F.array_compact(F.transform(hashes, lambda h, i: F.when(h.isNotNull(), i.cast("long")))), places)


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.btrim(line, F.lit(SPACE_CHARS)) != "", F.xxhash64(line)))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, exactly or nearly.

    Blank lines stay between the lines that are left. Documents whose text had lines
    and has lost them all are dropped; those that had none before, or a NULL text, stay
    as they are. Rows with equal keys count as one document, and so do rows without a key
    that have equal texts: a line stays in each of them.
    """
    kept, gone = free_name(docs, "kept_lines"), free_name(docs, "removed_lines")
    marked = _with_kept(docs, kept, text, key).withColumn(gone, let(_line_hashes(F.col(text)), lambda h: _removed(h, F.col(kept))))
    left = F.array_join(let(F.split(F.col(text), "\n"), lambda lines: F.filter(
        lines, lambda _, i: ~F.array_contains(F.col(gone), i.cast("long")))), "\n")
    out = marked.withColumn(text, F.when(F.size(gone) > 0, left).otherwise(F.col(text)))
    return out.filter((F.coalesce(F.size(gone), F.lit(0)) <= 0) | (F.btrim(F.col(text), F.lit(SPACE_CHARS)) != "")).select(*docs.columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with its number of lines that aren't blank and
    the numbers, from 0, of the lines that repeat earlier ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = first_lines(docs)
    hashed = docs.select("doc_id", _document("doc_id", "text").alias("own"), F.coalesce(_line_hashes(F.col("text")), F.array().cast("array<bigint>")).alias("hashes"))
    joined = hashed.join(kept, F.col("own") == F.col("doc"), "left")
    stay = F.coalesce(kept["hashes"], F.array().cast("array<bigint>"))
    removed = let(hashed["hashes"], lambda h: _removed(h, stay))
    return joined.select("doc_id", F.size(F.array_compact(hashed["hashes"])).cast("long").alias("n_lines"), removed.alias("removed"))
