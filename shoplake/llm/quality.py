"""Quality rules per document and per host.

Every document is measured and held against simple rules.  Failures are then
summed by host, and each host's failure rate is pulled towards the rate of all
hosts by a beta prior fitted to them, so that a few bad documents do not
condemn a small host while a large one is judged by its own record.  A host
that fails too often takes its remaining documents with it.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import durable
from shoplake.llm.words import WORD

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
MOST_HOST_FAILURES = 0.5
BROADCAST_HOSTS = 200_000
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the array.

    Windows are compared by a 64-bit hash.  Their hashes are sorted with their
    places; those equal to a neighbour repeat, and each covers the words up to
    the next repeating window, ``width`` at most.
    """
    n = F.size(words)
    hashes = F.transform(F.sequence(F.lit(0), n - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def covered(placed: Column) -> Column:
        place = lambda i: F.get(placed, i)["place"]
        repeats = F.filter(placed, lambda window, i: (window["hash"] == F.get(placed, i - 1)["hash"])
                           | (window["hash"] == F.get(placed, i + 1)["hash"]))
        places = F.array_sort(F.transform(repeats, lambda window: window["place"]))
        total = F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
                            lambda sofar, at: F.struct(
                                (sofar["words"] + F.least(F.lit(width), at - sofar["last"])).alias("words"),
                                at.alias("last")))
        return total["words"]

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(once(placed, covered))

    return F.when(n <= width, 0).otherwise(once(hashes, count)).cast("long")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns ``MEASURES`` of ``text`` and ``base_failed``; a null text has no words.

    Columns of those names that the input already has are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = documents.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    return words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": once(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
    }).drop("_words").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT))


def host_verdicts(documents: DataFrame, host: str, most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Per ``host`` its number of documents, failures, shrunken ``failure_rate`` and ``host_failed``.

    The prior's mean is the failure rate of all documents.  Its strength
    follows from how much more host rates vary than chance explains; hosts
    that vary no more than that are all judged by the common rate.
    """
    hosts = documents.groupBy(host).agg(F.count(F.lit(1)).alias("host_documents"),
                                        F.sum(F.col("base_failed").cast("long")).alias("host_failures"))
    n, failures = F.col("host_documents"), F.col("host_failures")
    overall = hosts.agg(F.sum(failures), F.sum(n), F.count(F.lit(1)), F.sum(n * n),
                        F.sum(failures * failures / n)).first()
    total_failures, total, count, squares, between = [float(x or 0) for x in overall]
    mean = total_failures / total if total else 0.0
    chance = mean * (1 - mean)
    # Share of the variance that lies between hosts, by the method of moments.
    spread = total - squares / total if total else 0.0
    excess = between - total * mean * mean - (count - 1) * chance
    share = min(max(excess / (spread * chance), 1e-6), 1.0) if spread and chance else 1e-6
    strength = 1 / share - 1
    rate = (failures + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", F.col("failure_rate") > most_failures)


def judge(measured_documents: DataFrame, host: str = "source", most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Rows of ``measured`` with the host's ``failure_rate`` and ``kept``.

    Needs ``base_failed`` and the column named by ``host``; rows without a host
    are judged together.  The rows are written once, with all their columns, so
    drop those you do not need first.
    """
    rows = durable(measured_documents.drop("failure_rate", "kept"), "measured-documents")
    verdicts = host_verdicts(rows, host, most_failures).select(
        F.col(host).alias("_host"), "failure_rate", "host_failed")
    verdicts = durable(verdicts, "host-verdicts")
    if verdicts.count() <= BROADCAST_HOSTS:  # the documents then stay where they are
        verdicts = F.broadcast(verdicts)
    return rows.join(verdicts, F.col(host).eqNullSafe(F.col("_host"))).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_failed")).drop("_host", "host_failed")
