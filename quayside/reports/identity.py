"""Identity resolution for customer accounts, based on shared email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim

from quayside.functions.text import ascii_lower
from quayside.operators.components import connected_components
from quayside.operators.extracts import distinct_keys
from quayside.operators.joins import lookup_join
from quayside.sources.datasets import read_dataset, read_extract


def cluster_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Return each `customer_id` with the minimum ID and size of its cluster of linked accounts."""
    emails = (
        accounts.filter(col("customer_id").isNotNull() & col("email").contains("@"))
        .select("customer_id", ascii_lower(trim("email")).alias("address"))
        .distinct()
    )
    # Link each account to the minimum ID for its email to avoid an edge per pair of accounts.
    min_ids = emails.groupBy("address").agg(F.min("customer_id").alias("first_user"))
    edges = lookup_join(emails, min_ids, "address").select("customer_id", "first_user")
    members = connected_components(edges).toDF("customer_id", "cluster_id")

    sizes = members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    clustered = (
        distinct_keys(accounts, "customer_id")
        .join(members, "customer_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    )
    return lookup_join(clustered, sizes, "cluster_id").fillna({"cluster_size": 1})


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared email address to count people rather than accounts."""
    extract = read_extract(spark, data_dir, "customers").select("customer_id", "email")
    feed = read_dataset(spark, data_dir, "customer_feed").select("customer_id", "email")
    return cluster_linked_accounts(extract.unionByName(feed))


ACCOUNT_CLUSTERS_SQL = """
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT customer_id, translate(trim(email, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT customer_id, email FROM landing_customers
          UNION ALL SELECT customer_id, email FROM customer_feed)
    WHERE customer_id IS NOT NULL
),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b
    FROM uses WHERE contains(address, '@')
),
links AS MATERIALIZED (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT customer_id, customer_id AS origin FROM uses
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY 1
"""
