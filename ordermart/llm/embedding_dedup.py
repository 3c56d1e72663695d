"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random directions, and each projection is sorted. Around a
vector's own value lies its window, and each other vector in it is a collision. Only the sparse ends of a
projection are searched: there a window holds few vectors, but close ones go there together. How
many directions it takes so that a pair at the threshold collides often enough follows from the normal
distribution and the wanted recall, whatever the data. Pairs that collide often enough are verified by
their exact cosine. Sign bits of the first projections rule out most others before they are counted.

Large groups of near copies are never paired. Vectors within half the threshold's angle of one vector, the
head, are all linked with each other, by the triangle inequality, so such a ball takes part as one. Only
balls that may hold linked vectors are opened and compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_root
from .near_dedup import connected_components
from .vectors import is_usable, matrices

COSINE = 0.9
# Share of the pairs at the threshold that are found; closer ones are found more often.
RECALL = 0.995
# The ends of a projection begin so many standard deviations from 0.
END = 3.3
WINDOW = 1.0
COLLISIONS = 2
SIGNS = 128
# Sign bits may differ so many standard deviations more than an angle lets expect.
MARGIN = 3.5
BLOCK = 256


def n_projections(cosine: float, recall: float = RECALL) -> int:
    """Directions needed so that pairs of this cosine collide COLLISIONS times with probability ``recall``."""
    x = np.linspace(END, END + 6, 2001)
    spread = math.sqrt(max(1 - cosine**2, 1e-12))
    below = lambda y: np.array([math.erfc((cosine * a - b) / spread / math.sqrt(2)) / 2 for a, b in zip(x, y, strict=True)])
    in_window = below(x + WINDOW) - below(np.maximum(x - WINDOW, END))
    chance = 2 * np.trapezoid(np.exp(-x * x / 2) / math.sqrt(2 * math.pi) * in_window, x)
    expected = 0.0
    while math.exp(-expected) * sum(expected**k / math.factorial(k) for k in range(COLLISIONS)) > 1 - recall:
        expected += 0.01
    return max(SIGNS, math.ceil(expected / chance))


@lru_cache(maxsize=2)
def directions(size: int, count: int) -> np.ndarray:
    """Random directions of unit variance, a column each."""
    return np.random.default_rng(size).standard_normal((size, count), np.float32)


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def project(vectors: DataFrame, count: int) -> DataFrame:
    """``node``, ``signs`` and ``ends``: the projections at whose ends the vector lies, as (slot, value)."""
    item = pa.struct([("slot", pa.int64()), ("value", pa.float32())])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows in matrices(batch.column("embedding")):
                rows = units(rows).astype(np.float32)
                for at in range(0, len(rows), BLOCK):
                    values = rows[at : at + BLOCK] @ directions(rows.shape[1], count)
                    signs = np.packbits(values[:, :SIGNS] > 0, axis=1).view(np.int64)
                    row, column = np.nonzero((values > END) | (values < -END))
                    found = values[row, column]
                    slots = (np.int64(rows.shape[1]) * count + column) * 2 + (found > 0)
                    offsets = np.searchsorted(row, np.arange(len(values) + 1))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("node").take(pa.array(places[at : at + BLOCK])),
                            pa.array(list(signs), pa.list_(pa.int64())),
                            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(slots), pa.array(np.abs(found))], fields=list(item))),
                        ],
                        ["node", "signs", "ends"],
                    )

    return vectors.select("node", "embedding").mapInArrow(ends, "node long, signs array<long>, ends array<struct<slot: long, value: float>>")


def may_be_within(angle: Column, signs: Column, others: Column) -> Column:
    """Whether two vectors' sign bits differ no more than an angle between them lets expect."""
    differ = sum((F.bit_count(F.get(signs, F.lit(k)).bitwiseXOR(F.get(others, F.lit(k)))) for k in range(1, SIGNS // 64)), F.bit_count(signs[0].bitwiseXOR(others[0])))
    share = F.least(angle / math.pi, F.lit(1.0))
    return differ <= SIGNS * share + MARGIN * F.sqrt(SIGNS * share * (1 - share))


def with_cosine(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their exact ``cosine``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = np.zeros(batch.num_rows)
            for places, rows in matrices(batch.column("vector_a")):
                others = next(matrices(batch.column("vector_b").take(pa.array(places))))[1]
                cosines[places] = np.einsum("ij,ij->i", units(rows), units(others))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(cosines)], ["a", "b", "cosine"])

    return (
        pairs.join(vectors.select(F.col("node").alias("a"), F.col("embedding").alias("vector_a")), "a")
        .join(vectors.select(F.col("node").alias("b"), F.col("embedding").alias("vector_b")), "b")
        .select("a", "b", "vector_a", "vector_b").mapInArrow(compare, "a long, b long, cosine double")
    )


def linked_embeddings(embeddings: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per row of ``embeddings``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors are linked if their cosine is at least ``cosine``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the least ID that can be reached over links, and that vector is ``kept``.
    Vectors that are null, empty, all 0, or hold null or non-finite entries are linked with nothing, and
    vectors of different lengths aren't linked. Equal vectors are linked, under the same ID too;
    rows without an ID have no ``component_id`` of their own, take part all the same, and are kept if no
    row with an ID is in their group. Vectors are told apart by 64-bit hashes.
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must be between 0 and 1")
    work_root(embeddings.sparkSession)  # checkpoints need the session's shared folder
    vector = F.col("embedding")
    usable = is_usable(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", "embedding", F.when(usable, F.xxhash64(vector)).alias("node"))
    classes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id")).checkpoint()
    signed = project(classes, n_projections(cosine, recall)).checkpoint()
    ends = signed.select("node", "signs", F.inline("ends"))

    # Balls: of the vectors that lead the slots it is in, each vector joins the least within half the angle.
    angle = math.acos(cosine)
    heads = ends.groupBy("slot").agg(F.max_by(F.struct("node", "signs"), F.struct("value", "node")).alias("head"))
    to_heads = (
        ends.join(heads, "slot").where(may_be_within(F.lit(angle / 2), F.col("signs"), F.col("head.signs")))
        .select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()
    )
    # A little less than half the angle, so that rounding can't link vectors beyond the threshold.
    within = math.cos(angle / 2) + 1e-9
    best = F.min(F.struct(F.col("b").alias("ball"), F.acos(F.least("cosine", F.lit(1.0))).alias("radius"))).alias("head")
    joined = with_cosine(to_heads, classes).where(F.col("cosine") >= within).groupBy(F.col("a").alias("node")).agg(best).checkpoint()
    # Then it follows its head into that one's ball, if it is within reach there too.
    onward = joined.join(joined.select(F.col("node").alias("next"), F.col("head.ball").alias("b")), F.col("head.ball") == F.col("next")).where("b < head.ball")
    moved = with_cosine(onward.select(F.col("node").alias("a"), "b"), classes).where(F.col("cosine") >= within).groupBy(F.col("a").alias("node")).agg(best)
    joined = joined.join(moved.withColumnRenamed("head", "onward"), "node", "left").select("node", F.coalesce("onward", "head").alias("head"))
    members = classes.select("node", "copies").join(joined, "node", "left").select(
        "node", "copies", F.coalesce("head.ball", "node").alias("ball"), F.coalesce("head.radius", F.lit(0.0)).alias("radius")
    ).checkpoint()
    balls = members.groupBy("ball").agg(F.max("radius").alias("radius"), F.sum("copies").alias("ball_copies"))

    # Collisions of balls, counted per pair.
    reach = ends.join(members.select("node", "ball"), "node").groupBy("slot", "ball").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    reach = reach.join(balls.join(signed.select(F.col("node").alias("ball"), "signs"), "ball").select("ball", "radius", "signs"), "ball").checkpoint()
    x, y = reach.alias("x"), reach.alias("y")
    in_window = (F.col("x.low") <= F.col("y.high") + WINDOW) & (F.col("y.low") <= F.col("x.high") + WINDOW)
    near = may_be_within(F.lit(angle) + F.col("x.radius") + F.col("y.radius"), F.col("x.signs"), F.col("y.signs"))
    meet = (
        x.join(y, (F.col("x.slot") == F.col("y.slot")) & (F.col("x.ball") < F.col("y.ball")) & in_window & near)
        .groupBy(F.col("x.ball").alias("ball_a"), F.col("y.ball").alias("ball_b")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= COLLISIONS)
    )
    pairs = (
        meet.join(members.select(F.col("ball").alias("ball_a"), F.col("node").alias("a")), "ball_a")
        .join(members.select(F.col("ball").alias("ball_b"), F.col("node").alias("b")), "ball_b").select("a", "b")
    )
    links = with_cosine(pairs, classes).where(F.col("cosine") >= cosine).select("a", "b").checkpoint()

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    across = both.join(members.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("across"))
    edges = links.unionByName(members.select(F.col("node").alias("a"), F.col("ball").alias("b")))
    groups = classes.select("node", "least_id").join(connected_components(edges).withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = (
        members.join(balls, "ball").join(across, "node", "left").join(groups.select("node", "component"), "node").join(ids, "component")
        .select("node", (F.col("ball_copies") - 1 + F.coalesce("across", F.lit(0))).alias("n_links"), "component_id")
    )
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return linked_embeddings(read_table(spark, tables, "embeddings"))
