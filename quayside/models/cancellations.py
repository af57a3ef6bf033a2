"""Predict order cancellation probability with logistic regression trained on earlier orders."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
)

from quayside.functions.numbers import finite_or_null
from quayside.operators.extracts import is_cancelled, deduplicate_by_key
from quayside.operators.joins import lookup_join
from quayside.operators.reuse import materialize, materialize_with_metrics
from quayside.sources.datasets import read_extracts
from quayside.sources.scratch import new_scratch_path

SCORING_START_DATE = date(2025, 1, 1)

_CATEGORICAL_FEATURES = ["payment_method", "region", "is_premium", "has_amount"]
_MIN_PROBABILITY = 1e-6


def build_order_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per dated order, with the `cancelled` label and non-null features."""
    orders = (
        tables["orders"]
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            bool_or(is_cancelled()).alias("cancelled"),
            F.min(finite_or_null("total_amount")).alias("amount"),
            *(
                F.min(name).alias(name)
                for name in ("order_date", "customer_id", "payment_method")
            ),
        )
        .filter("order_date IS NOT NULL")
        .withColumn("has_amount", expr("(amount > 0) IS TRUE"))
    )
    customers = deduplicate_by_key(
        tables["customers"], "customer_id", "region", "is_premium"
    )
    return lookup_join(orders, customers, "customer_id").selectExpr(
        "order_id",
        "order_date",
        "cancelled",
        "IF(has_amount, rint(10 * ln(1 + amount)) / 10, 0) AS log_amount",
        *(
            f"coalesce('is ' || CAST({name} AS string), 'missing') AS {name}"
            for name in _CATEGORICAL_FEATURES
        ),
    )


def score_orders(features: DataFrame, scoring_start_date: date) -> DataFrame:
    """Train on the orders before `scoring_start_date` and predict a `probability` for the rest."""
    is_training = col("order_date") < scoring_start_date
    features, training_counts = materialize_with_metrics(
        features.withColumn("label", col("cancelled").cast("double")),
        orders=count_if(is_training),
        cancelled=count_if(is_training & col("cancelled")),
    )
    scoring_df = features.filter(~is_training)
    if 0 < training_counts["cancelled"] < training_counts["orders"]:
        model = _train(features.filter(is_training), training_counts["orders"])
        scoring_df = model.transform(_with_feature_vectors(scoring_df))
        probability = vector_to_array("probability")[1]
    else:  # Fewer than two classes to train on, so fall back to the Laplace-smoothed rate
        probability = lit(
            (training_counts["cancelled"] + 1) / (training_counts["orders"] + 2)
        )
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return scoring_df.select("order_id", "cancelled", clipped.alias("probability"))


def _train(orders: DataFrame, num_orders: int) -> LogisticRegressionModel:
    """Fit on one weighted row per distinct example, so iteration cost does not grow with duplicates."""
    weighted_df = orders.groupBy("label", "log_amount", *_CATEGORICAL_FEATURES).agg(
        count("*").alias("weight")
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=10 / num_orders, tol=1e-5
    )
    model = regression.fit(_with_feature_vectors(materialize(weighted_df)))
    # A newly fitted model references its training data and session, which cannot always be
    # serialized to executors. Save and reload it to keep only the coefficients.
    model_path = new_scratch_path(orders.sparkSession)
    model.save(model_path)
    return LogisticRegressionModel.load(model_path)


def _with_feature_vectors(orders: DataFrame) -> DataFrame:
    """Add the `features` vector. Hashing keeps the model size fixed regardless of cardinality."""
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES, outputCol="hashed", numFeatures=1 << 12
    )
    assembler = VectorAssembler(
        inputCols=["hashed", "log_amount"], outputCol="features"
    )
    return assembler.transform(hasher.transform(orders))


def order_cancellation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of orders from 2025 onwards, training on earlier ones."""
    return score_orders(
        build_order_features(read_extracts(spark, data_dir)), SCORING_START_DATE
    )
