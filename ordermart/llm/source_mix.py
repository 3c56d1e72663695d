"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the source's target size over
its actual size. The copies are summed along a fixed order of the source's documents, a random
offset is added, and a document is emitted once for each whole number that the sum crosses while it
is added. So each document gets the expected number rounded up or down, and as the order
follows document size, the emitted size stays near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import free_name, word_count

# Expected copies are whole multiples of 1 / UNIT, so that sums don't depend on their order.
UNIT_BITS = 20
UNIT = 1 << UNIT_BITS
# Slices of documents of like size, so that one source is summed by many tasks.
SLICES = 64


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``weight``: the sources by code point, null last, take the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))


def capped_targets(sizes: DataFrame, total_share: float = 1.5, most_copies: float = 2.0) -> DataFrame:
    """Add ``target``: ``total_share`` of all sizes split by weight, no source above its cap.

    The cap is ``most_copies`` times the source's size; what a capped source can't take goes to the
    others by weight, again and again until none is above its cap. Sorted by cap per unit of weight,
    the capped sources come first, so running sums give the common rate of the others at once.
    One row per source: ``source``, ``source_size``, ``weight``.
    """
    cap = F.col("source_size") * most_copies
    order = Window.orderBy(F.col("_per_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.least(F.sum("source_size").over(everything) * total_share, F.sum("_cap").over(everything))
    rated = (
        sizes.withColumn("_cap", cap)
        .withColumn("_per_weight", F.try_divide(F.col("_cap"), F.col("weight")))
        .withColumn("_rate", (wanted - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("_free", F.col("_rate") < F.col("_per_weight"))
        .withColumn("_common", F.first(F.when(F.col("_free"), F.col("_rate")), ignorenulls=True).over(everything))
    )
    target = F.when(F.col("_common").isNull(), F.col("_cap")).otherwise(F.least(F.col("_cap"), F.col("_common") * F.col("weight")))
    return rated.select("source", "source_size", "weight", target.alias("target"))


def sampled_copies(docs: DataFrame, expected: Column, seed: int = 0) -> DataFrame:
    """Add ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    The order within a source is by size class, slice, size and ID. Classes and slices are summed
    first and only their totals are put in order, so no source is ever sorted by one task. The offset
    of a source is a hash of its name and the seed: reruns agree.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    marked = docs.select(
        "*",
        F.round(expected * UNIT).cast("long").alias("_share"),
        F.floor(F.log2(F.col("size") + 1) * 4).cast("int").alias("_class"),
        F.pmod(order, F.lit(SLICES)).cast("int").alias("_slice"),
        order.alias("_order"),
    )
    keys = ["source", "_class", "_slice"]
    through = Window.partitionBy("source").orderBy("_class", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        marked.groupBy(*keys)
        .agg(F.sum("_share").alias("_sum"))
        .select(
            F.col("source").alias("_s"), F.col("_class").alias("_c"), F.col("_slice").alias("_l"),
            (F.coalesce(F.sum("_sum").over(through), F.lit(0)) + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))).alias("_start"),
        )
    )
    within = Window.partitionBy(*keys).orderBy("size", "_order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_start") + F.col("_through")
    crossed = F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col("_share"), UNIT_BITS)
    return (
        marked.withColumn("_through", F.sum("_share").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c")) & (F.col("_slice") == F.col("_l")))
        .withColumn("copies", crossed.cast("long"))
        .select(*docs.columns, "copies")
    )


def mix_sources(docs: DataFrame, total_share: float = 1.5, most_copies: float = 2.0, seed: int = 0) -> DataFrame:
    """How often to take each document so that the sources reach their targets.

    ``docs`` has ``doc_id``, ``text`` and ``source``; more columns are ignored. Returns one row per
    document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``. A
    null source is a source of its own; null and empty texts have size 0 and are drawn like others.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets = capped_targets(
        cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), total_share, most_copies
    ).select(F.col("source").alias("_source"), "source_size", "target")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return sampled_copies(joined, F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)), seed)


def mixed_documents(docs: DataFrame, **options: float) -> DataFrame:
    """The mix itself: every column of ``docs``, each document as often as it was drawn."""
    key, copy = free_name(docs, "drawn_id"), free_name(docs, "copy_no")
    drawn = mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copy))
    return (
        docs.join(drawn, F.col("doc_id").eqNullSafe(F.col(key)))
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
        .select(*docs.columns)
    )


def mixed_source_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    return mix_sources(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
