"""Predict a product's category from the words in its name using multinomial naive Bayes.

The model is a table of word counts and inference is a join, so neither the vocabulary nor the
set of categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sha2,
    size,
)

from quayside.functions.text import ascii_lower
from quayside.operators.joins import lookup_join
from quayside.operators.reuse import materialize
from quayside.operators.sales_lines import sales_rows
from quayside.sources.datasets import read_dataset

_SMOOTHING = 0.1


def get_known_categories(sales: DataFrame) -> DataFrame:
    """Return each non-empty `product_name` with `known_category`, its most frequent non-empty category."""
    return (
        sales.filter("product_name != ''")
        .groupBy("product_name", "category")
        .agg(count("*").alias("n"))
        .groupBy("product_name")
        .agg(expr("min(struct(-n, category)) FILTER (WHERE category != '') AS top"))
        .selectExpr("product_name", "top.category AS known_category")
    )


def predict_categories(training_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `predicted_category` to `products`, training on `known_category` in `training_df`.

    A product is scored only against categories whose training names share a word with its name.
    If there are none, it falls back to the most common category.
    """
    training_df = training_df.withColumnRenamed("known_category", "category")
    word_counts = materialize(
        _words(training_df).groupBy("word", "category").agg(count("*").alias("uses"))
    )
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    category_stats = training_df.groupBy("category").agg(
        count("*").alias("names"), F.sum(size(_tokenize_product_name())).alias("words")
    )

    candidates = (
        _words(products.select("product_name"))
        .join(word_counts, "word")
        .groupBy("product_name", "category")
        .agg(F.sum(log1p(col("uses") / _SMOOTHING)).alias("evidence"))
    )
    log_normalizer = log(col("words") + _SMOOTHING * vocab_size)
    score = (
        log("names") + col("evidence") - size(_tokenize_product_name()) * log_normalizer
    )
    predictions = (
        lookup_join(candidates, category_stats, "category")
        .withColumn("cost", F.round(-score, 9))
        .groupBy("product_name")
        .agg(expr("min(struct(cost, category)).category AS best"))
    )
    fallback_category = category_stats.agg(
        expr("min(struct(-names, category)).category")
    ).scalar()
    return products.join(predictions, "product_name", "left").select(
        *products.columns,
        coalesce("best", fallback_category).alias("predicted_category")
    )


def _tokenize_product_name() -> Column:
    return regexp_extract_all(
        ascii_lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _words(products: DataFrame) -> DataFrame:
    return products.withColumn("word", explode(_tokenize_product_name()))


def csv_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabelled product names and for a held-out evaluation set."""
    sales = sales_rows(read_dataset(spark, data_dir, "sales_csv_lines"))
    products = materialize(get_known_categories(sales))
    is_held_out = sha2("product_name", 256) < "3"
    is_training = col("known_category").isNotNull() & ~is_held_out
    return predict_categories(
        products.filter(is_training), products.filter(~is_training)
    )
