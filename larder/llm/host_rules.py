"""Quality rules judged by host as well as by document.

Every document is measured by column expressions alone. Rule failures are then
aggregated per host; hosts with few documents say little by themselves, so each
failure rate is shrunk towards the rate over all hosts by a beta prior that is
fitted to the hosts' own rates. The verdict on a host is joined back to its
documents: a document stays when it passes the rules and its host does too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_table
from larder.session import materialize

BLANKS = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]"


def split_words(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words stand in a window of ``window`` words that occurs twice or more.

    Few texts have equal windows at all, which their distinct hashes tell. In those
    that do, windows are sorted by hash, so equal ones become neighbours. Windows with
    an equal neighbour are then sorted by position, and each covers the words up to
    the next one, or all of its own."""
    # Windows that would run over the end hold a null and are left out by the slice.
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, window)])),
                     F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(0)))

    def repeats(ordered: Column) -> Column:
        def equal(value: Column, index: Column) -> Column:
            return F.coalesce(F.get(ordered, index).getField("hash") == value, F.lit(False))
        return F.array_sort(F.transform(
            F.filter(ordered, lambda w, i: equal(w["hash"], i - 1) | equal(w["hash"], i + 1)), lambda w: w["at"]))

    def covered(places: Column) -> Column:
        return F.aggregate(places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("at")),
                           lambda seen, at: F.struct((seen.n + F.least(at - seen["at"], F.lit(window))).alias("n"), at.alias("at"))).n

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            _once(_once(ordered, repeats), covered))

    return _once(hashes, count)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def measured(docs: DataFrame, host: str, text: str = "text") -> DataFrame:
    """``(row, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``; a null text has no words."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(F.col("text"), "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return (
        docs.select(others.alias("row"), F.col(f"`{host}`").cast("string").alias("host"), value.alias("text"))
        .select("row", "host", "text", split_words(F.col("text")).alias("words"))
        .select("row", "host", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                _once(F.col("words"), repeated_words).alias("n_repeat_words"))
    )


def base_failure() -> Column:
    """Too short, or mostly made of repeated word triples."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def layout_failure() -> Column:
    """Over a tenth as many symbols as words, or mostly repeated lines' worth of text."""
    return (10 * F.col("n_symbols") > F.col("n_words")) | (5 * F.col("n_dup_lines") > F.col("n_words"))


def host_verdicts(judged: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """``(host, n_docs, failure_rate, host_failed)`` from rows of ``(host, failed)``.

    The prior is the beta distribution with the mean and variance of the hosts'
    failure rates (by moments, weighted by documents); if hosts differ no more than chance would
    have it, the prior is as strong as the whole corpus and all hosts get its rate."""
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n_docs")
    corpus = hosts.agg(F.sum("n_docs").alias("n"), (F.sum("failures") / F.sum("n_docs")).alias("mean"),
                       F.count(F.lit(1)).alias("k"),
                       F.sum(F.col("n_docs") * rate * rate).alias("squares"))
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.col("squares") / F.col("n") - F.col("mean") * F.col("mean") - chance * F.col("k") / F.col("n")
    strength = F.when(spread > chance / F.col("n"), chance / spread - 1).otherwise(F.col("n").cast("double"))
    prior = corpus.select("mean", F.greatest(strength, F.lit(0.0)).alias("strength"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    # The prior is a single row, so joining it adds a constant to every host.
    return hosts.join(F.broadcast(prior)).select("host", "n_docs", shrunk.alias("failure_rate"), (shrunk > max_rate).alias("host_failed"))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = 0.5) -> DataFrame:
    """The measures of every document row with ``base_failed``, ``failure_rate`` of its host and ``kept``.

    ``row`` holds the other columns of ``docs``, without the text. Documents without a
    host are one host; repeated rows are judged and counted each; an empty table gives an empty result."""
    rows = measured(docs, host, text).withColumn("host", F.coalesce("host", F.lit("")))
    rows = materialize(rows.withColumn("base_failed", base_failure())
                       .withColumn("failed", F.col("base_failed") | layout_failure()), "rule-measures")
    verdicts = host_verdicts(rows, max_rate)
    return rows.join(verdicts, "host").withColumn("kept", ~F.col("failed") & ~F.col("host_failed"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of all documents and whether each is kept, with its source as the host."""
    judged = judge_documents(read_table(spark, data_dir, "documents", "doc_id", "source", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failure_rate")
