"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should take it. Among all rates that give each
source its target number of words, and that no document exceeds, the ones nearest to taking every
document once (by relative entropy) have the form ``exp(tilt * size)``. A source's tilt solves a
convex problem in one unknown, found by Newton steps for all sources at once. Documents of equal
size in a source share one rate, so the steps run on the number of documents of each size, which
hardly grows with the corpus. Rates then become whole copies whose words add up to the target.

A positive tilt repeats long documents most and a negative one lets go of them first, as that
reaches the target by changing the fewest documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.rows import read_documents, stored, text_or_empty, with_rank
from tripcast.operators.joins import maybe_broadcast

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (1.0, 2.0, 3.0)  # of the sources in order, repeating
MOST_COPIES = 3
TOLERANCE = 1e-7   # of a source's target, at which its tilt is found
MOST_STEPS = 60    # halving alone would get there by then
CHANGES = 6        # rounds of correcting what whole copies leave over
PLANNED_ROWS = 200_000


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, size (words) and ``source_key``, which is never null and sorts null sources last."""
    source = F.col("source").cast("string")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"),
                       F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source)).alias("source_key"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source_key, source_size and target of each source, from the documents' ``sizes``.

    All sizes together are shared out by weight. Where that would exceed ``MOST_COPIES`` times a
    source's size, the source gets that limit and the others share the rest: going through the
    sources by limit per weight, the first that all later ones can match sets the common share.
    The windows run over one row per source.
    """
    sources = sizes.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).cast("bigint").alias("source_size"))
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = (MOST_COPIES * F.col("source_size")).cast("double")
    sources = sources.withColumn("weight", weight).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shares = sources.withColumn("share", rest / F.sum("weight").over(on))
    common = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "share"))).over(every)
    return shares.withColumn("common", common["share"]) \
        .select("source_key", "source_size", F.least(F.col("limit"), F.col("common") * F.col("weight")).alias("target"))


def rate(size: Column) -> Column:
    """How often the mix should take a document of this size."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.col("tilt") * size / F.col("scale"), F.lit(10.0))))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source_key and its tilt per ``scale`` words.

    Newton steps on the logarithm of the words taken; a step that leaves the interval known to
    hold the solution is replaced by its middle. Each round is one small aggregation. Tilts are
    rounded, as sums of fractions may differ in their last digits from run to run.
    """
    bounds = sizes.filter("size > 0").groupBy("source_key").agg(F.max("size").alias("scale"), F.min("size").alias("least"))
    steepest = F.col("scale") / F.col("least")  # per unit of log rate, where even the shortest document gets there
    share = F.log(F.col("target") / F.col("source_size"))
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    state = stored(targets.join(bounds, "source_key").select(
        "source_key", "source_size", "target", "scale",
        F.when(share < 0, share * steepest).otherwise(0.0).alias("low"),
        F.when(share > 0, F.log(F.lit(float(MOST_COPIES))) * steepest * 1.01).otherwise(0.0).alias("high"),
        F.when(full, F.log(F.lit(float(MOST_COPIES))) * steepest * 1.01).otherwise(0.0).alias("tilt")), "tilts")
    for _ in range(MOST_STEPS):
        words = F.col("n") * F.col("size") * rate(F.col("size"))
        slope = F.when(rate(F.col("size")) < MOST_COPIES, words * F.col("size") / F.col("scale")).otherwise(0.0)
        now = sizes.join(state, "source_key").groupBy("source_key").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        excess = F.col("words") - F.col("target")
        step = F.col("tilt") - F.log(F.try_divide("words", "target")) * F.try_divide("words", "slope")
        state = state.drop("found").join(now, "source_key").select(
            "source_key", "source_size", "target", "scale",
            F.when(excess < 0, F.col("tilt")).otherwise(F.col("low")).alias("low"),
            F.when(excess > 0, F.col("tilt")).otherwise(F.col("high")).alias("high"),
            F.col("tilt").alias("last"), step.alias("step"), (F.abs(excess) <= TOLERANCE * F.col("target")).alias("found"))
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        state = stored(state.withColumn("tilt", F.when(F.col("found"), F.col("last")).when(inside, F.col("step"))
                                        .otherwise((F.col("low") + F.col("high")) / 2)).drop("last", "step"), "tilts")
        if state.filter(~F.col("found")).isEmpty():
            break
    return state.select("source_key", "scale", F.round("tilt", 6).alias("tilt"))


def planned_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source_key, size, n, source_size, target and ``copies``: how many copies of all documents
    of this size the mix takes together.

    Going from long to short, rates add up and every whole number reached gives one copy. That
    leaves less than the longest document between a source and its target; then, a few times, the
    largest size that fits into what is left is taken more or less often. The windows run over the
    distinct sizes of one source.
    """
    own = Window.partitionBy("source_key")
    so_far = F.sum("expected").over(own.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0))
    plan = sizes.join(targets, "source_key").join(tilts(sizes, targets), "source_key", "left") \
        .withColumn("expected", F.col("n") * F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(rate(F.col("size")), F.lit(1.0)))) \
        .withColumn("reached", F.round(so_far).cast("bigint")) \
        .withColumn("copies", F.col("reached") - F.coalesce(F.lag("reached").over(own.orderBy(F.desc("size"))), F.lit(0)))
    for _ in range(CHANGES):
        room = F.when(F.col("gap") > 0, MOST_COPIES * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & (room > 0)
        change = F.when(F.col("size") == F.col("changed"), F.least(room, F.floor(F.try_divide(F.abs("gap"), F.col("size"))))).otherwise(0)
        plan = plan.withColumn("gap", F.round(F.col("target") - F.sum(F.col("copies") * F.col("size")).over(own)).cast("bigint")) \
            .withColumn("changed", F.max(F.when(fits, F.col("size"))).over(own)) \
            .withColumn("copies", (F.col("copies") + F.signum("gap") * change).cast("bigint"))
    return plan.select("source_key", "size", "n", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How many copies of each row of ``docs`` a mix by source ``weights`` takes.

    Returns doc_id, size, source_size, target (words of its source in the mix), copies and taken.
    Null texts have no words; documents without words are taken once and weigh nothing. Null
    sources count as one source. Which documents of equal size get a copy more depends on their
    ids alone, so reruns agree. Rows with the same id are separate documents.
    """
    rows = stored(sized_documents(docs), "sizes")
    sizes = stored(rows.groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n")), "size_counts")
    plan = stored(planned_copies(sizes, stored(source_targets(sizes, weights), "targets")), "copies")
    largest = plan.agg(F.max("n")).first()[0] or 0
    alike = rows.select("*", F.concat("size", F.lit(":"), "source_key").alias("alike"), F.xxhash64("doc_id").alias("draw"))
    ranked = with_rank(alike, "alike", ["draw", "doc_id"], largest).select("doc_id", "size", "source_key", "rank")
    copies = F.expr("copies div n + IF(rank < copies % n, 1, 0)")
    return ranked.join(maybe_broadcast(plan, PLANNED_ROWS), ["source_key", "size"]).withColumn("copies", copies) \
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    return mixed(read_documents(spark, folder))
