"""Mixing sources to target weights by weighted sampling without replacement.

A source's target is met by whole passes over it and then by part of one more
pass. For that part every document draws an exponential key that shrinks with
its quality weight (Efraimidis and Spirakis); documents are taken in the order
of their keys until the words left to take are used up. Everything is DataFrame
work. Keys are cut into ranges, so no source is sorted as a whole: range sums
tell in which single range a source's budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def quality(chars: Column, size: Column) -> Column:
    """A weight for a document: texts under 20 words, and those with an unlikely mean word length, count half."""
    return F.when((size >= 20) & (chars / F.greatest(size, F.lit(1))).between(4, 12), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, most_passes: int = 3) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources by code point, null last, weigh 1, 2, 3 and so on again. A source stops
    at ``most_passes`` times its size, and what it leaves is shared among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    weighted = weighted.withColumn("most", F.lit(float(most_passes)) * F.col("source_size"))
    # Sources reach their limit in the order of limit to weight. Those before a row are full;
    # the rest share what is left, and a row is full if its own share would pass its limit.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, whole = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / weight_left)
    full = F.col("most") <= F.col("level") * F.col("weight")
    shared = F.min(F.when(~full, F.struct(F.col("most") / F.col("weight"), F.col("level")))).over(whole)["level"]
    return level.select("source", "source_size", F.when(full, F.col("most")).otherwise(shared * F.col("weight")).alias("target"))


def by_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Add to each row what ``facts`` knows of its source; a null source is a source too.

    The facts are written first, so Spark knows their size when it decides whether to broadcast them.
    """
    facts = saved(facts.withColumnRenamed("source", "__source"), "source-facts")
    return rows.join(facts, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most_passes: int = 3, seed: int = 11, carried: tuple[str, ...] = ()) -> DataFrame:
    """Decide how often and how much of each document the mix takes.

    Returns one row per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words, repeats counted) and ``copies``
    (whole documents, the last partly taken one rounded). A null text has size 0
    and is never taken; a null source is a source of its own. Keys depend on the id, the text's
    size and ``seed``, so runs agree; repeated rows are taken one by one. Columns named in
    ``carried`` are returned as well, be it the whole document: only documents at the end of a budget are shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Unfolded from a list of one, or Spark would count the words again wherever a later filter or key needs the size.
    counted = F.inline(F.array(F.struct(F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.length(text).alias("chars"))))
    sized = docs.select(F.col(id_col).alias("__id"), F.col(source_col).alias("source"), counted, *carried)
    uniform = (F.pmod(F.xxhash64("__id", "size", F.lit(seed)), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    key = -F.log(uniform) / quality(F.col("chars"), F.col("size"))
    keyed = sized.select("__id", "source", "size", key.alias("key"), F.floor(RANGES * (1 - F.exp(-key))).alias("range"), *carried)
    rows = saved(keyed.drop(*carried), "sized-documents")

    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), most_passes)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    plan = targets.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    sums = sums.withColumn("before", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)))
    last = (by_source(sums, plan).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("in_range") >= F.col("rest")))
            .select("source", F.col("range").alias("last_range"), "before"))
    planned = by_source(keyed if carried else rows, by_source(plan, last))

    ends_here = F.col("range") == F.col("last_range")
    inside = Window.partitionBy("source").orderBy("key", "__id").rowsBetween(Window.unboundedPreceding, -1)
    ending = planned.where(ends_here).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    others = planned.where(~F.coalesce(ends_here, F.lit(False)))
    return others.withColumn("part", F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0)).unionByName(
        ending.withColumn("part", part)).select(
        F.col("__id").alias(id_col), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken"),
        (F.col("passes") + (2 * F.col("part") > F.col("size")).cast("int")).cast("int").alias("copies"), *carried)
