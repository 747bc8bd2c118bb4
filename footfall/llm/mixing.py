"""Mixing of sources to target shares along a training curriculum.

Each source has a target number of words and a weight that changes over the
training run. The integral of that weight up to a moment is the share of its
target that the run has asked of the source by then. Inverting it turns a
document's place in its source into its place in training, and one sort by
that place gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a source in which words are summed separately.
_PARTS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 0x09 to 0x0D; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Split budget x all words over sources by weight, none above most x its own words.

    sizes has one row per source (source, source_size), in which a null is a
    source too. Weights go to the sources in code point order, null last, and
    repeat. What a full source can't take is shared among the rest by weight:
    with sources ordered by the level at which they fill up, the first level
    that the remaining budget doesn't reach holds for all that follow.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = sizes.select("source", "source_size", F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).alias("kind"))
    weighed = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("kind") + 1).cast("int")).cast("double"))
    full = F.col("source_size") * F.lit(float(most))
    levels = weighed.withColumn("full_at", full / F.col("weight")).withColumn(
        "level",
        (F.sum("source_size").over(every) * F.lit(float(budget)) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    target = F.least(full, F.coalesce(F.col("weight") * level, full))
    return levels.select("source", "source_size", "kind", target.alias("target"))


def curriculum(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    slopes: tuple[float, ...] = (-0.5, 0.5, 0.0),
    budget: float = 1.5,
    most: float = 2.0,
    whole: bool = False,
) -> DataFrame:
    """Every document with what the mix takes of it, and when, in training order.

    Columns: id, size (words), source_size, target (the source's words
    in the mix), taken (this document's words in the mix, repeats counted) and
    position, from 0 to 1, of its first use; null if it isn't used. The mix
    reads each source's documents in a fixed random order, from the start again
    when they run out, up to the target, so taken sums to it within a word.

    A source's weight at moment t is its target x (1 + slope x (2t - 1)); slopes
    go round like weights. A null text has no words, a null source is a source
    of its own, and repeated rows count each time. Other columns are ignored,
    unless `whole` asks for each document's row in a last column, row.
    """
    row = ["row"] if whole else []
    rows = [F.struct(*docs.columns).alias(c) for c in row]
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), *rows)
    sized = sized.withColumn("draw", F.xxhash64("id", "source")).withColumn("part", F.pmod("draw", F.lit(_PARTS)))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    begun = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(begun), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, most)
    parts = parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    parts = parts.select("p.source", "part", "before", "source_size", "kind", "target")

    within = Window.partitionBy("source", "part").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("until", F.sum("size").over(within)).alias("d")
    placed = placed.join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part")))
    placed = placed.select("d.id", "d.source", "size", "source_size", "kind", "target", (F.col("before") + F.col("until") - F.col("size")).alias("start"), *row)

    words, rounds = F.floor("target"), F.lit(int(-(-most // 1)))
    taken = F.aggregate(
        F.sequence(F.lit(0), rounds - 1),
        F.lit(0).cast("long"),
        lambda total, k: total + F.greatest(F.lit(0), F.least(F.col("size"), words - F.col("start") - k * F.col("source_size"))),
    )
    # The share s of a target is asked for at the moment t where (1 - slope) t + slope t^2 = s.
    slope = F.element_at(F.array(*(F.lit(float(x)) for x in slopes)), (F.pmod("kind", F.lit(len(slopes))) + 1).cast("int"))
    share = F.col("start") / F.col("target")
    moment = 2 * share / (1 - slope + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))
    result = placed.withColumn("taken", taken).withColumn("position", F.when(F.col("taken") > 0, moment))
    return result.select("id", "size", "source_size", "target", "taken", "source", "position", *row).orderBy(F.col("position").asc_nulls_last(), "id")
