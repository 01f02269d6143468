"""Quality rules for documents, with the reputation of the host deciding doubtful ones.

Every document is measured by fixed rules. Two of them reject a document outright.
The others only raise doubt: a doubtful document is kept if its host is sound and
dropped if the host is not. A host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, so a host of three pages isn't condemned by
two bad ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelake.llm.common import SPACE_RUN, checked_broadcast, free_name, let, table, word_array

WINDOW = 5
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
#: Limits of the rules that only raise doubt.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
#: Shrunk failure rate above which a host is not trusted.
MAX_HOST_RATE = 0.5


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur twice or more in the text."""
    last = F.size(words) - WINDOW
    keys = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next repeated window, 5 at most.
        steps = F.transform(starts, lambda p, j: F.coalesce(F.least(F.lit(WINDOW), F.get(starts, j + 1) - p), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        starts = F.transform(ordered, lambda x, j: F.when(
            F.coalesce(x["k"] == F.get(ordered, j - 1)["k"], F.lit(False))
            | F.coalesce(x["k"] == F.get(ordered, j + 1)["k"], F.lit(False)), x["i"]))
        return let(F.sort_array(F.array_compact(starts)), covered)

    def count(found: Column) -> Column:
        pairs = F.transform(found, lambda k, i: F.struct(k.alias("k"), i.alias("i")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(pairs), repeated))

    return let(keys, count)


def rule_measures(text: Column) -> Column:
    """One struct with the measures and base verdict of a text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    duplicates = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))

    def judged(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).alias("n_repeat_words"))

    return F.struct(
        let(word_array(text), judged).alias("w"),
        F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        duplicates.cast("long").alias("n_dup_lines"))


def host_verdicts(failures: DataFrame) -> DataFrame:
    """``failures`` (host, failed) to (host, host_rate): failure rates shrunk with a
    beta prior whose mean and weight are fitted to the rates of all hosts."""
    hosts = failures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    prior = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"),
        F.var_pop(F.col("bad") / F.col("n")).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"))
    # Variance of the rates beyond what sampling alone would give.
    between = F.greatest(F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("noise"), F.lit(1e-4))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(1.0))
    prior = prior.select("mean", weight.alias("weight"))
    return hosts.join(F.broadcast(prior)).select(
        "host", ((F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate"))


def judge_measured(measured: DataFrame, measures: str, verdict: str, host: str) -> DataFrame:
    """Replace the struct ``measures`` of each row with its ``verdict``. The host
    rates need all rows first, so ``measured`` is evaluated twice."""
    m = measures
    n, repeated = F.col(f"{m}.w.n_words"), F.col(f"{m}.w.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > 100 * MAX_REPEATED_SHARE * n)
    doubtful = (F.col(f"{m}.n_symbols") > MAX_SYMBOLS_PER_WORD * n) | (F.col(f"{m}.n_dup_lines") > MAX_DUPLICATE_LINES * F.col(f"{m}.n_lines"))
    hosts = checked_broadcast(host_verdicts(measured.select(F.col(host).alias("host"), (failed | doubtful).alias("failed"))))
    name, rate = free_name(measured, "host_name"), free_name(measured, "host_rate")
    joined = measured.join(hosts.toDF(name, rate), F.col(host).eqNullSafe(F.col(name)), "left")
    return joined.withColumn(verdict, F.struct(
        n.alias("n_words"), F.col(f"{m}.word_chars"), F.col(f"{m}.n_symbols"), F.col(f"{m}.n_dup_lines"),
        repeated.alias("n_repeat_words"), failed.alias("base_failed"), F.col(rate).alias("host_rate"),
        (~failed & ~(doubtful & (F.col(rate) > MAX_HOST_RATE))).alias("kept"))).drop(m, name, rate)


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that the rules and their hosts' records let through, unchanged.

    NULL texts are empty and fail. Documents without a host form a host of their
    own. Repeated rows are judged alike; other columns pass through.
    """
    measures, verdict = free_name(docs, "measures"), free_name(docs, "verdict")
    judged = judge_measured(docs.withColumn(measures, rule_measures(F.col(text))), measures, verdict, host)
    return judged.filter(F.col(f"{verdict}.kept")).select(*docs.columns)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with its measures and verdict."""
    measured = table(spark, data_dir, "documents").select(
        "doc_id", "source", rule_measures(F.col("text")).alias("measures")).checkpoint()
    return judge_measured(measured, "measures", "verdict", "source").select("doc_id", "verdict.*")
