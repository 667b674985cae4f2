"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import join_decisions, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are summed in this many bins per source before single documents are looked at.
BINS = 1 << 14


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``weight``, ``source_size``) with a ``target`` each.

    The targets share ``share`` times all sizes by weight. A target stops at ``most`` times its
    source's size; what it leaves is shared by the others, until none is above.
    """
    rate, full = 0.0, F.lit(False)
    limit = F.col("source_size") * most
    while True:
        free = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("fixed"), F.sum(F.when(~full, F.col("weight"))).alias("weights")
        ).first()
        left = share * (free["all"] or 0) - (free["fixed"] or 0)
        following = left / free["weights"] if free["weights"] else rate
        if following <= rate:
            return sources.withColumn("target", F.least(F.col("weight") * following, limit).cast("double"))
        rate, full = following, F.col("weight") * following >= limit


def pareto_rank(inclusion: Column, *keys: Column | str) -> Column:
    """Rank between 0 and 1: random odds over inclusion odds; the smallest ranks are the sample.

    The random numbers follow from ``keys``, so a rerun draws the same sample.
    """
    uniform = (F.pmod(F.xxhash64(*keys, F.lit("pareto")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = uniform / (1 - uniform) * (1 - inclusion) / inclusion
    return F.when(inclusion > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """How many copies of each document a mix with the given source weights takes.

    ``documents`` has ``doc_id``, ``source`` and ``text``; ``weights`` has one row per ``source``
    (null too) with a positive ``weight``; a source without weight is left out of the mix. A
    document's ``size`` is its number of words, 0 for a null text. Every document of a source
    is taken as many whole times as fit the target; the rest of the target is a Pareto sample
    whose words come as near to it as whole documents allow. Rows that agree in ``doc_id`` and
    text share their rank. Returns ``doc_id``, ``source``, ``content`` (the text's hash), ``size``,
    ``source_size``, ``target`` and ``copies``.
    """
    sized = stored(
        documents.select(
            F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("text").alias("content"),
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col("source").alias("of"), "weight")
    sources = totals.join(weighted, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("weight", F.coalesce("weight", F.lit(0)))
    targets = source_targets(stored(sources.drop("of")), share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", F.floor(ratio + 1e-12).alias("certain"), ratio.alias("ratio"))
    part = F.greatest(F.col("ratio") - F.col("certain"), F.lit(0.0))
    ranked = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("rank", pareto_rank(part, "doc_id", "content"))
    ranked = stored(ranked.withColumn("bin", F.floor(F.col("rank") * BINS)).withColumn("wanted", part * F.col("source_size")).drop("of", "ratio"))

    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    through = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    bins = bins.withColumn("before", through - F.col("words")).select(F.col("source").alias("of"), F.col("bin").alias("in"), "before", "words")
    placed = ranked.join(bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("in")))
    inside = F.col("before") + F.col("words") <= F.col("wanted")
    columns = ["doc_id", "source", "content", "size", "source_size", "target"]
    clear = placed.where(inside | (F.col("before") >= F.col("wanted"))).select(*columns, (F.col("certain") + inside.cast("long")).alias("copies"))
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "content")
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    border = placed.where(~inside & (F.col("before") < F.col("wanted"))).withColumn("taken", (middle <= F.col("wanted")).cast("long"))
    return clear.union(border.select(*columns, (F.col("certain") + F.col("taken")).alias("copies")))


def mixed_documents(documents: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The mix itself: each document as many times as ``mix_sources`` takes it.

    Columns are those of ``documents``.
    """
    mixed = mix_sources(documents, weights, share, most).groupBy("doc_id", "content").agg(F.max("copies").alias("copies"))
    decided = stored(mixed.where("copies > 0"))
    taken = join_decisions(documents, decided, "inner")
    copies = F.explode(F.array_repeat(F.lit(0), decided["copies"].cast("int")))
    return taken.select(*(documents[c] for c in documents.columns), copies).select(*(documents[c] for c in documents.columns))
