"""Customer segmentation by recency, frequency and monetary value (RFM).

Per customer: days since the last order (relative to the day after the latest order in the
fact), distinct orders, and gross revenue. Each measure is scored 1 to 5 by quintile; the cut
points come from one ``percentile_approx`` pass over the customer rows, used as a scalar
subquery. Segments follow from the recency and frequency scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Segment names by recency and frequency score (1 to 5), first match wins.
SEGMENT_RULES: list[tuple[str, str]] = [
    ("Champions", "r_score >= 4 AND f_score >= 4"),
    ("Loyal", "r_score >= 3 AND f_score >= 3"),
    ("New", "r_score >= 4 AND f_score <= 2"),
    ("At risk", "r_score <= 2 AND f_score >= 3"),
    ("Lost", "r_score <= 2 AND f_score <= 2"),
]
DEFAULT_SEGMENT = "Needs attention"


def rfm_measures(fact: DataFrame, exclude_ids: tuple[str, ...] = ("Unknown",)) -> DataFrame:
    """Recency (days), frequency (distinct orders) and monetary value (gross revenue) per customer.

    Sales without a real customer ID (``Unknown``) are left out: they are not one buyer.
    """
    ref = fact.agg(F.date_add(F.max("date_key"), 1)).scalar()
    per_customer = fact.where(~F.col("customer_id").isin(*exclude_ids)).groupBy("customer_id").agg(
        F.max("date_key").alias("last_order"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        F.sum(F.col("total_revenue").cast("decimal(28,2)")).cast("double").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(ref, F.col("last_order")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _score(value: Column, cuts: Column, higher_is_better: bool) -> Column:
    # Number of quintile cut points at or below the value, plus one: 1 to 5.
    rank = F.lit(1)
    for i in range(4):
        rank = rank + F.when(value > F.element_at(cuts, i + 1), 1).otherwise(0)
    return rank if higher_is_better else F.lit(6) - rank


def customer_segments(fact: DataFrame, customers: DataFrame | None = None, accuracy: int = 10000) -> DataFrame:
    """RFM measures, scores and segment per customer.

    With the customer dimension, known customers without any sale follow as ``No purchase`` with null measures.
    """
    rfm = rfm_measures(fact)
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = rfm.agg(
        F.struct(
            F.percentile_approx("recency_days", probs, accuracy).alias("r"),
            F.percentile_approx("frequency", probs, accuracy).alias("f"),
            F.percentile_approx("monetary", probs, accuracy).alias("m"),
        )
    ).scalar()
    scored = rfm.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score(F.col("recency_days"), cuts.getField("r"), higher_is_better=False).cast("int").alias("r_score"),
        _score(F.col("frequency"), cuts.getField("f"), higher_is_better=True).cast("int").alias("f_score"),
        _score(F.col("monetary"), cuts.getField("m"), higher_is_better=True).cast("int").alias("m_score"),
    )
    segment = None
    for name, rule in SEGMENT_RULES:
        cond = F.expr(rule)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    segmented = scored.withColumn("segment", segment.otherwise(F.lit(DEFAULT_SEGMENT)))
    if customers is None:
        return segmented
    known = customers.select("customer_id").where("customer_id <> 'Unknown'").distinct()
    idle = known.join(fact, "customer_id", "left_anti").withColumn("segment", F.lit("No purchase"))
    return segmented.unionByName(idle, allowMissingColumns=True)
