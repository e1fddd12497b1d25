"""Mix sources to target weights by hash thresholds, with no sort of the rows.

Each source gets a target number of words: its weight's share of all words,
at most ``most`` times what it has, with the excess going to the others by
weight. Every document is taken as often as the target holds its whole
source, and the rest of the budget is filled by documents in the order of a
hash of their id and text. Where that order must stop is read off histograms:
sizes are summed by source and hash bucket, the bucket in which the budget
runs out is summed again in finer buckets, and the threshold is the start of
the last one. A further threshold continues from there with the documents
that still fit what is left, and so on, so the mix misses its target by
little even where documents are long. Choosing is then a filter on hash and
size against one small row per source.

Sources are ordered by code point, null last. Null texts have size 0. Equal
rows have equal hashes and are taken or left together; a source without words
has the target 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import WORD, staged

HASH_BITS = 60
BUCKET_BITS = 12


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words), ``_place`` (hash) and ``_source``, a key that is never null."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)).cast("long"), F.lit(0).cast("long")),
        "_place": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS),
        "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
    })


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Per source its words and target. Sorting sources by the share at which
    they reach their limit finds all limits in one pass."""
    rank = F.row_number().over(Window.orderBy((F.col("_source") == "").asc(), "_source"))
    each = sized.groupBy("_source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int")))
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "_source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    share = (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    shared = each.withColumn("_share", share).withColumn("_full", limit / F.col("weight") < F.col("_share"))
    level = F.max(F.when(~F.col("_full"), F.col("_share"))).over(whole)
    return shared.select("_source", "source_size", F.when(
        F.col("_full"), limit.cast("double")).otherwise(F.least(limit.cast("double"), level * F.col("weight"))).alias("target"))


def _stop(sized: DataFrame, state: DataFrame, levels: int) -> DataFrame:
    """``state`` with ``stop``: the place up to which the documents from
    ``start`` on that are no longer than ``left`` fit it, and what is left then."""
    found = state.withColumns({"_from": F.col("start"), "_to": F.lit(1 << HASH_BITS), "_rest": F.col("left")})
    for level in range(1, levels + 1):
        width = HASH_BITS - level * BUCKET_BITS
        fits = (F.col("_place") >= F.col("_from")) & (F.col("_place") < F.col("_to")) & F.col("size").between(1, F.col("left"))
        names = found.columns
        # one row without a bucket keeps the sources that nothing fits
        sums = (sized.join(found, "_source").where(fits).select(*names, F.shiftright("_place", width).alias("_bucket"), "size")
                .unionByName(found.select("*", F.lit(None).cast("long").alias("_bucket"), F.lit(0).cast("long").alias("size")))
                .groupBy(*names, "_bucket").agg(F.sum("size").alias("_size")))
        total = F.sum("_size").over(Window.partitionBy("_source").orderBy("_bucket"))
        ends = sums.withColumn("_total", total).groupBy(*names).agg(
            F.min(F.when(F.col("_total") > F.col("_rest"), F.col("_bucket"))).alias("_bucket"),
            F.max(F.when(F.col("_total") <= F.col("_rest"), F.col("_total"))).alias("_used"))
        start = F.shiftleft("_bucket", width)
        found = ends.select(
            *state.columns,
            # without such a bucket all documents fit, and the next level finds none
            F.coalesce(F.greatest("_from", start), "_to").alias("_from"),
            F.coalesce(F.least("_to", start + (1 << width)), "_to").alias("_to"),
            (F.col("_rest") - F.coalesce("_used", F.lit(0))).alias("_rest"))
    return found.withColumns({"stop": F.col("_from"), "rest": F.col("_rest")}).drop("_from", "_to", "_rest")


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                thresholds: int = 4, levels: int = 2) -> DataFrame:
    """One row per source: target, whole copies, and the nested thresholds."""
    targets = source_targets(sized, weights, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long")
    plan = targets.withColumn("copies", copies).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("start"), F.array().cast("array<struct<start:bigint,stop:bigint,most:double>>").alias("steps"))
    for _ in range(thresholds):
        plan = staged(_stop(sized, plan, levels).select(
            "_source", "source_size", "target", "copies", F.col("rest").alias("left"), F.col("stop").alias("start"),
            F.concat("steps", F.array(F.struct("start", "stop", F.col("left").alias("most")))).alias("steps")), "mixing-plan")
    # one document more, slightly too long, where this comes nearer than stopping short
    nearest = (sized.join(plan, "_source").where(~_chosen(thresholds) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left")))
               .groupBy("_source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("left")), "_place"))["_place"].alias("_one")))
    last = F.struct(F.col("_one").alias("start"), (F.col("_one") + 1).alias("stop"), F.lit(float("inf")).alias("most"))
    return staged(plan.join(nearest, "_source", "left").withColumn("steps", F.concat("steps", F.array(last))).drop("_one"), "mixing-plan")


def _chosen(steps: int) -> Column:
    """Whether one of the source's thresholds takes the row once more."""
    each = [(F.col("_place") >= F.col("steps")[i]["start"]) & (F.col("_place") < F.col("steps")[i]["stop"])
            & (F.col("size") <= F.col("steps")[i]["most"]) for i in range(steps)]
    return F.coalesce(reduce(lambda a, b: a | b, each), F.lit(False))


def copies_taken(thresholds: int = 4) -> Column:
    """How often the mix takes a row, given its source's plan."""
    return F.col("copies") + F.when(_chosen(thresholds + 1) & (F.col("size") > 0), 1).otherwise(0)


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    sized = staged(with_sizes(docs.select("doc_id", "text", "source")).select("doc_id", "size", "_place", "_source"), "mixing-sizes")
    return sized.join(mixing_plan(sized), "_source").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    sized = staged(with_sizes(docs).select("size", "_place", "_source"), "mixing-sizes")
    return (with_sizes(docs).join(mixing_plan(sized), "_source")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies_taken().cast("int"))))
            .select(*docs.columns))
