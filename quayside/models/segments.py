"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from quayside.functions.numbers import is_finite
from quayside.operators.reuse import materialize_with_metrics
from quayside.sources.datasets import read_extract

RFM_COLUMNS = ("idle_days", "order_count", "spend")

_MAX_FITS = 10


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute `RFM_COLUMNS` per customer from distinct dated orders with finite, positive totals."""
    valid_orders = orders.dropna(subset=["customer_id", "order_date"]).filter(
        is_finite("total_amount") & (F.col("total_amount") > 0)
    )
    customers, metrics = materialize_with_metrics(
        valid_orders.distinct()
        .groupBy("customer_id")
        .agg(
            F.max(unix_date("order_date")).alias("last_day"),
            count("*").alias("order_count"),
            F.sum("total_amount").alias("spend"),
        ),
        day=F.max("last_day"),
    )
    idle_days = lit(metrics["day"]).cast("int") - F.col("last_day")
    return customers.withColumn("idle_days", idle_days).select(
        "customer_id", *RFM_COLUMNS
    )


def segment_customers(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add `segment`, the k-means cluster of standardised log features, numbered by mean spend."""
    customers = _with_scaled_features(rfm_df)
    # Collapse identical feature vectors into one weighted point so they cannot dominate seeding.
    points, metrics = materialize_with_metrics(
        customers.groupBy("point").agg(
            count("*").alias("weight"), F.sum("spend").alias("spend")
        ),
        different=count("*"),
    )
    k = min(num_segments, metrics["different"])
    if k < 2:
        return rfm_df.withColumn("segment", lit(0))

    features = array_to_vector("point")
    points = points.withColumn("features", features)
    for attempt in range(
        _MAX_FITS
    ):  # Retry with a new seed if a fit leaves a cluster empty.
        kmeans = KMeans(k=k, weightCol="weight", maxIter=100, tol=0.01, seed=attempt)
        model = kmeans.setInitSteps(2 + attempt).setSolver("row").fit(points)
        mean_spend = F.sum("spend") / F.sum("weight")
        clusters = (
            model.transform(points).groupBy("prediction").agg(mean_spend).collect()
        )
        if len(clusters) == k:
            ids_by_spend = [
                cluster_id
                for cluster_id, _ in sorted(clusters, key=lambda row: row[::-1])
            ]
            segment = (
                array_position(lit(ids_by_spend), F.col("prediction")).cast("int") - 1
            )
            predictions = model.transform(customers.withColumn("features", features))
            return predictions.select(*rfm_df.columns, segment.alias("segment"))
    raise RuntimeError(f"No fit separated the customers into {k} segments")


def _with_scaled_features(rfm_df: DataFrame) -> DataFrame:
    log_cols = [log1p(name) for name in RFM_COLUMNS]
    stats = rfm_df.agg(
        *(
            struct(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
            for col in log_cols
        )
    ).first()
    scaled_cols = (
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
    )
    return rfm_df.withColumn("point", array(*scaled_cols))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(
        compute_rfm_features(read_extract(spark, data_dir, "orders"))
    )
