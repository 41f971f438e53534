"""Mixing of sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words of its source up to and
including it, in a shuffled order, divided by the source's target.  Sorted by
that time, all sources progress alike, so the mix can be cut off at any budget.
A source whose target exceeds its size is gone through again, a bounded number
of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import apply_decisions, durable, row_hash, running_totals
from shoplake.llm.words import WORD

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
NAMED_BY = ("doc_id", "source", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source its ``source_size`` and ``target``, from rows with ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight.  A target stops at ``max_passes`` times the
    source's size, and the excess is shared out again.  Sorted by size over
    weight, the sources that stop come first, so running sums find them all at
    once.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    per_source = per_source.withColumn("no_source", F.col("source").isNull())
    ranked = running_totals(per_source, ["no_source", "source"], {"rank": "one"}, "source-ranks")
    ranked = ranked.select(
        "source", "source_size", (F.col("source_size") * max_passes).alias("most"),
        F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
        .cast("long").alias("weight"))
    ranked = running_totals(ranked.withColumn("stops_at", F.col("most") / F.col("weight")),
                            ["stops_at", "source"], {"most_before": "most", "weight_before": "weight"}, "source-stops")
    ranked = durable(ranked, "source-stops")
    whole = ranked.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    if not whole["size"]:
        return ranked.select("source", "source_size", F.lit(0.0).alias("target"))
    level = (F.lit(whole["size"]) - F.col("most_before")) / (F.lit(whole["weight"]) - F.col("weight_before"))
    share = ranked.where(F.col("stops_at") >= level).agg(F.max(level).alias("level")).first()["level"]
    return ranked.select("source", "source_size",
                         F.least(F.col("most").cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                seed: int = 0) -> DataFrame:
    """Per document: ``size`` in words, ``source_size``, ``target`` of its source, ``copies`` the mix takes.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  The budget is the
    size of all documents.  The order within a source comes from a hash of id,
    text and ``seed``, so reruns agree; rows equal in all three may swap places,
    which changes nothing.  Documents without a word are never taken.  The row
    also carries ``row``, which names the document by these three, and
    ``finish``, its virtual finish time in the first pass.
    """
    sizes = documents.select(
        "doc_id", "source", row_hash(*NAMED_BY),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = durable(sizes.withColumn("shuffled", F.xxhash64(F.lit(seed), "row")), "document-sizes")
    targets = durable(source_targets(sizes, weights, max_passes), "source-targets")
    placed = running_totals(sizes.withColumn("one", F.lit(1)), ["source", "shuffled", "doc_id", "size"],
                            {"before": "size", "place": "one"}, "source-order")
    placed = durable(placed, "source-order")
    first = placed.groupBy("source").agg(F.min("before").alias("before_source"))
    sources = targets.join(first, targets["source"].eqNullSafe(first["source"])).drop(first["source"])
    placed = placed.join(sources, placed["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    done = F.col("before") - F.col("before_source") + F.col("size")
    times = [F.try_divide(done + F.col("source_size") * k, "target") for k in range(max_passes)]
    placed = durable(placed.withColumn("times", F.array(*times)), "finish-times")
    turns = placed.where("size > 0").select("size", "place", F.posexplode("times").alias("turn", "finish"))
    turns = running_totals(turns, ["finish", "turn", "place"], {"taken": "size"}, "finish-order")
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    last = turns.where(F.col("taken") + F.col("size") <= budget).agg(
        F.max(F.struct("finish", "turn", "place"))).first()[0]
    if last is None:
        copies = F.lit(0)
    else:
        end = F.struct(F.lit(last["finish"]), F.lit(last["turn"]), F.lit(last["place"]).cast("long"))
        copies = F.size(F.filter(F.transform("times", lambda time, turn: F.struct(time, turn, "place")),
                                 lambda turn: turn <= end))
    return placed.select("doc_id", "source", "row", "size", "source_size", "target",
                         F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies"),
                         F.col("times")[0].alias("finish"))


def take_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: a row for each copy, sorted by its own finish time.

    Finish times of a document's copies lie as far apart as one pass through
    its source takes, so copies are spread over the result.  Of rows equal in
    id, source and text one is repeated, evenly spread, as often as all of them
    are taken.  Sorted are ranges of rows, each written as a file of its own.
    """
    last = F.col("finish") + (F.col("copies") - 1) * F.try_divide("source_size", "target")
    decisions = mix.groupBy("row").agg(
        F.sum("copies").cast("int").alias("_copies"), F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("copies") > 0, F.col("finish"))).alias("_first"),
        F.max(F.when(F.col("copies") > 0, last)).alias("_last"))
    taken = apply_decisions(documents, list(NAMED_BY), decisions.where("_copies > 0"))
    taken = taken.withColumn("_nth", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    between = (F.col("_last") - F.col("_first")) / F.greatest(F.col("_copies") - 1, F.lit(1))
    order = ["_finish", "doc_id", "_nth"]
    taken = taken.withColumn("_finish", F.col("_first") + F.col("_nth") * between)
    return taken.repartitionByRange(*order).sortWithinPartitions(*order).select(documents.columns)
