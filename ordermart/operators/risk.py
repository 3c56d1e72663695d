"""Cancellation and return risk of order lines, learned from lines whose outcome is known.

Lines end delivered, cancelled or returned; the others (shipped, unknown) have no outcome yet
and are only scored. Features: quantity, unit price and discount of the line, the payment method,
the product's category and the customer's gender, age and country. The dimensions are first
reduced to one row per key, so the join cannot multiply lines. The model is a logistic
regression in a Spark ML pipeline (index, one-hot encode, assemble). A fifth of the orders, picked by
a hash of their ID, is held out to measure the area under the ROC curve.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..sources.tables import new_work_dir, work_root

BAD_OUTCOMES = ("cancelled", "canceled", "returned")
GOOD_OUTCOMES = ("delivered",)
CATEGORICAL = ["payment", "category", "gender", "country"]
NUMERIC = ["quantity", "unit_price", "discount", "customer_age"]


def _one_per_key(dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("_b")
    return dim.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def _text(c: str):
    return F.coalesce(F.lower(strip_ws(F.col(c))), F.lit("unknown"))


def line_features(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact lines with their model features and ``label`` (1 bad, 0 good, null unknown)."""
    status = F.lower(strip_ws(F.col("order_status")))
    prod = _one_per_key(products, "product_id", ["category"])
    cust = _one_per_key(customers, "customer_id", ["customer_gender", "customer_age", "country"])
    lines = fact.join(prod, "product_id", "left").join(cust, "customer_id", "left")
    return lines.select(
        "order_id", "product_id", "customer_id", "date_key",
        F.when(status.isin(*BAD_OUTCOMES), 1.0).when(status.isin(*GOOD_OUTCOMES), 0.0).alias("label"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"),
        F.coalesce(F.col("customer_age").cast("double"), F.lit(0.0)).alias("customer_age"),
        _text("payment_method").alias("payment"),
        _text("category").alias("category"),
        _text("customer_gender").alias("gender"),
        _text("country").alias("country"),
    )


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_return_risk(features: DataFrame, seed: int = 7, test_fraction: float = 0.2, model_path: str | None = None):
    """Fit the pipeline on lines with a known outcome; returns (model, held-out AUC).

    The fitted model is saved to ``model_path`` (default: a new folder under the session's shared
    work folder) and read back, which gives a model without its training summary; that summary
    holds the session, and a model carrying it cannot be shipped to tasks once the session has
    recorded an observation.
    """
    known = features.where(F.col("label").isNotNull())
    held_out = F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(1000)) < int(1000 * test_fraction)
    train, test = known.where(~held_out), known.where(held_out)
    path = model_path or new_work_dir(features.sparkSession, "return-risk-model")
    risk_pipeline().fit(train).write().overwrite().save(path)
    model = PipelineModel.load(path)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc


def score_lines(model, features: DataFrame) -> DataFrame:
    """Risk score (probability of cancellation or return) for every line."""
    scored = model.transform(features)
    return scored.select(
        "order_id", "product_id", "customer_id", "date_key", "label",
        vector_to_array("probability")[1].alias("risk_score"),
    )


def return_risk_model(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on known outcomes and score every line; the held-out AUC is kept in column ``auc``."""
    work_root(fact.sparkSession)  # checkpoints need the session's shared folder
    features = line_features(fact, products, customers).checkpoint()  # read by every step of the training
    model, auc = train_return_risk(features)
    return score_lines(model, features).withColumn("heldout_auc", F.lit(float(auc)))
