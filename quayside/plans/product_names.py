"""Fuzzy matching of free-text product names in files and messages to warehouse products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from quayside.functions.binding import let
from quayside.functions.text import ascii_lower
from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.operators.messages import VALIDATED_MESSAGES_SQL, filter_valid_messages
from quayside.operators.reuse import materialize
from quayside.operators.sales_lines import SALES_ROWS_SQL, sales_rows
from quayside.schemas import Schema
from quayside.sources.datasets import read_dataset, read_extract
from quayside.sources.scratch import create_scratch_database
from quayside.sources.tables import Table

NAME_MATCH_SCHEMA: Schema = {
    "source": "string",
    "product_name": "string",
    "row_count": "bigint",
    "product_id": "bigint",
    "similarity": "double",
}


def match_names(
    names: DataFrame, products: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Add the `product_id` and `similarity` of the best-matching product to each `product_name`.

    Similarity is the Jaccard index of the two names' word sets, with ties broken by lowest id. Both
    columns are null below `min_similarity`. Each distinct word set is matched once, and only
    against products that share a word with it and have a compatible word count.
    """
    names = materialize(names.withColumn("_words", _words("product_name")))
    product_words = (
        products.dropna(subset=["product_id", "product_name"])
        .groupBy(_words("product_name").alias("words"))
        .agg(F.min("product_id").alias("product_id"))
        .select("product_id", _explode_words("words", "product"))
    )
    name_words = (
        names.select("_words").distinct().select(_explode_words("_words", "name"))
    )
    sizes = col("name_size"), col("product_size")
    best_matches = (
        name_words.join(broadcast_if_small(product_words), "word")
        .filter(least(*sizes) / greatest(*sizes) >= min_similarity)
        .groupBy("name_set", "product_set", "product_id", *sizes)
        .agg((count("*") / (sum(sizes) - count("*"))).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy(col("name_set").alias("_set"))
        .agg(
            expr("min_by(product_id, (-similarity, product_id)) AS product_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return lookup_join(
        names.withColumn("_set", _hash_words("_words")), best_matches, "_set"
    ).drop("_set", "_words")


def write_name_matches(
    sales: DataFrame, messages: DataFrame, products: DataFrame, table: str
) -> None:
    """Overwrite `table` with every product name in `sales` and `messages`, matched or not."""
    names = (
        sales.selectExpr("'csv' AS source", "product_name")
        .union(messages.filter("product IS NOT NULL").selectExpr("'stream'", "product"))
        .groupBy("source", "product_name")
        .agg(count("*").alias("row_count"))
    )
    Table(sales.sparkSession, table, NAME_MATCH_SCHEMA).replace(
        match_names(names, products)
    )


def _words(name_col: str) -> Column:
    words = regexp_extract_all(ascii_lower(col(name_col)), lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(words))


def _hash_words(words_col: str) -> Column:
    return unhex(sha2(array_join(words_col, " "), 256))


def _explode_words(words_col: str, prefix: str) -> Column:
    """Explode a word set into one row per `word`, with the set's hash and size."""
    set_info = struct(
        _hash_words(words_col).alias(f"{prefix}_set"),
        size(words_col).alias(f"{prefix}_size"),
    )
    rows = let(
        set_info,
        lambda row: transform(words_col, lambda word: row.withField("word", word)),
    )
    return inline(rows)


def product_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each name in the sales files and messages to a warehouse product, where possible."""
    table = f"{create_scratch_database(spark)}.product_names"
    sales = sales_rows(read_dataset(spark, data_dir, "sales_csv_lines"))
    messages = filter_valid_messages(read_dataset(spark, data_dir, "sales_messages"))
    write_name_matches(
        sales, messages, read_extract(spark, data_dir, "products"), table
    )
    return spark.table(table)


_WORDS_SQL = r"""list_distinct(regexp_extract_all(
    translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[\pL\pN]+'))"""

NAME_MATCHES_SQL = f"""
WITH filed AS (WITH {SALES_ROWS_SQL} SELECT 'csv' AS source, product_name FROM sales_rows),
streamed AS (
    WITH {VALIDATED_MESSAGES_SQL}
    SELECT 'stream', product FROM judged WHERE error IS NULL AND product IS NOT NULL
),
counted AS (SELECT *, count(*) AS row_count FROM (FROM filed UNION ALL FROM streamed) GROUP BY ALL),
asked AS (SELECT *, unnest(words) AS word FROM (SELECT *, {_WORDS_SQL} AS words FROM counted)),
offered AS (
    SELECT *, unnest(words) AS word
    FROM (SELECT DISTINCT product_id, {_WORDS_SQL} AS words FROM landing_products)
    WHERE product_id IS NOT NULL
),
scored AS (
    SELECT source, product_name, product_id,
           count(*) / (any_value(len(asked.words)) + len(offered.words) - count(*)) AS similarity
    FROM asked JOIN offered USING (word) GROUP BY 1, 2, 3, offered.words
),
best AS (
    FROM scored WHERE similarity >= 0.5
    QUALIFY row_number()
        OVER (PARTITION BY source, product_name ORDER BY similarity DESC, product_id) = 1
)
FROM counted LEFT JOIN best USING (source, product_name)
"""
