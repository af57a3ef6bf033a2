"""Tests that evaluate the models on held-out data or against a reference solution."""

import hashlib
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from quayside.models.cancellations import (
    SCORING_START_DATE,
    order_cancellation_scores,
    build_order_features,
    score_orders,
)
from quayside.models.categories import csv_category_prediction, predict_categories
from quayside.models.letter_families import dead_letter_families, cluster_dead_letters
from quayside.models.recommendations import product_recommendations, recommend
from quayside.models.revenue_forecast import forecast_revenue
from quayside.models.segments import customer_segments, segment_customers
from quayside.operators.messages import VALIDATED_MESSAGES_SQL, filter_invalid_messages
from quayside.operators.sales_lines import SALES_ROWS_SQL
from quayside.sources.datasets import read_extracts
from tests.support import assert_same_rows, at, make_dataframe, collect_rows, run_sql


@pytest.mark.parametrize("days", [13, 14, 45])
def test_forecast_matches_least_squares_fit(spark, days):
    start_date = date(2025, 1, 1)
    revenue = np.random.default_rng(0).integers(1, 99, days).astype(float)
    revenue[3:9] = 0
    rows = [
        ("Toys", start_date + timedelta(day), x)
        for day, x in enumerate(revenue.tolist())
        if x
    ]
    daily_df = make_dataframe(
        spark, rows, {"category": "string", "order_date": "date", "revenue": "double"}
    )

    day_indices = np.arange(days + 14)
    design_matrix = np.column_stack([np.eye(7)[day_indices % 7], day_indices])
    fitted = (
        design_matrix @ np.linalg.lstsq(design_matrix[:days], revenue)[0]
    ).tolist()
    expected = [
        ("Toys", start_date + timedelta(day), fitted[day])
        for day in range(days, days + 14)
    ]
    assert_same_rows(forecast_revenue(daily_df), expected if days >= 14 else [])


def test_cancellation_scores_beat_payment_method_baseline(spark, data_dir):
    _, orders = run_sql(
        """
        SELECT order_id, min(order_date), min(payment_method),
               coalesce(bool_or(lower(trim(status, ' ')) = 'cancelled'), false)
        FROM landing_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(order_date) > 0
        """,
        data_dir,
    )
    holdout_orders = sorted(order for order in orders if order[1] >= SCORING_START_DATE)
    scores = sorted(collect_rows(order_cancellation_scores(spark, data_dir)))
    assert [score[:2] for score in scores] == [
        (order[0], order[3]) for order in holdout_orders
    ]
    assert all(0 < probability < 1 for *_, probability in scores)
    if len(scores) < 1000:
        return

    def log_loss(probabilities: list[float]) -> float:
        labels = np.array([order[3] for order in holdout_orders])
        p = np.array(probabilities)
        return -np.log(np.where(labels, p, 1 - p)).mean()

    train_counts = Counter(
        order[2:] for order in orders if order[1] < SCORING_START_DATE
    )
    baseline_rates = [
        (train_counts[m, True] + 1)
        / (train_counts[m, True] + train_counts[m, False] + 2)
        for _, _, m, _ in holdout_orders
    ]
    assert log_loss([score[2] for score in scores]) < log_loss(baseline_rates)


def test_cancellation_scores_have_no_label_leakage(spark, odd_dir):
    features_df = build_order_features(read_extracts(spark, odd_dir))
    flipped_label = col("cancelled") != (col("order_date") >= SCORING_START_DATE)
    original_scores, flipped_scores = (
        dict(score_orders(df, SCORING_START_DATE).drop("cancelled").collect())
        for df in (features_df, features_df.withColumn("cancelled", flipped_label))
    )
    assert flipped_scores == pytest.approx(original_scores, abs=1e-6)


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir):
    _, expected_rfm = run_sql(
        """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(*),
               sum(total_amount)
        FROM (SELECT DISTINCT * FROM landing_orders)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
          AND isfinite(total_amount) AND total_amount > 0
        GROUP BY 1
        """,
        data_dir,
    )
    customers = sorted(
        customer_segments(spark, data_dir).collect(), key=lambda c: (c.spend, c[0])
    )
    assert_same_rows([customer[:4] for customer in customers], expected_rfm)
    if not customers:
        return

    matrix = np.array(customers)
    log_features = np.log1p(matrix[:, 1:4])
    segments = matrix[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    indices = np.arange(len(points))
    quintiles = indices * 5 // len(points)
    assert (
        np.diff([matrix[segments == segment, 3].mean() for segment in range(5)]) >= 0
    ).all()
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.98
    inertia = compute_squared_distances(segments)[indices, segments].sum()
    assert (
        inertia <= 0.8 * compute_squared_distances(quintiles)[indices, quintiles].sum()
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_rare_customer_profiles_get_separate_segments(spark, different):
    spends = [1.0] * 500 + [1.001, 1.002, 50.0, 9000.0][: different - 1]
    schema = {"customer_id": "bigint", "idle_days": "bigint", "order_count": "bigint"}
    rows = [(customer, 0, 1, spend) for customer, spend in enumerate(spends)]
    segments_df = segment_customers(
        make_dataframe(spark, rows, schema | {"spend": "double"})
    )
    assert_same_rows(
        segments_df.select("segment", "spend").distinct(),
        enumerate(sorted(set(spends))),
    )


def test_category_predictions_meet_holdout_accuracy_threshold(spark, data_dir):
    _, products = run_sql(
        f"""
        WITH {SALES_ROWS_SQL},
        votes AS (SELECT product_name, category, count(*) AS n FROM sales_rows GROUP BY 1, 2)
        SELECT product_name, first(category ORDER BY n DESC, category) FILTER (category <> '')
        FROM votes WHERE product_name <> '' GROUP BY 1
        """,
        data_dir,
    )
    predictions = csv_category_prediction(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [
            (n, c)
            for n, c in products
            if not c or hashlib.sha256(n.encode()).hexdigest()[0] in "012"
        ],
    )
    is_correct = [label == predicted for _, label, predicted in predictions if label]
    assert len(is_correct) < 200 or np.mean(is_correct) >= 0.8


def test_out_of_vocabulary_name_falls_back_to_most_common_category(spark):
    labeled_rows = [("Slim Kettle", "Kitchen"), ("Slim Kite", "Toys"), ("Top", "Toys")]
    train_df = make_dataframe(
        spark, labeled_rows, {"product_name": "string", "known_category": "string"}
    )
    names_df = make_dataframe(
        spark, zip(["slim KETTLE, 2-pack", "Spade", "!"]), {"product_name": "string"}
    )
    assert_same_rows(
        predict_categories(train_df, names_df),
        [("slim KETTLE, 2-pack", "Kitchen"), ("Spade", "Toys"), ("!", "Toys")],
    )
    assert predict_categories(train_df.limit(0), names_df).dropna().isEmpty()


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir
):
    _, purchases = run_sql(
        """
        SELECT customer_id, product_id, order_date < DATE '2025-01-01'
        FROM landing_orders JOIN landing_order_items USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
        """,
        data_dir,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_training in purchases:
        (train if is_training else holdout)[customer].add(product)
    for customer, rank, product in sorted(
        collect_rows(product_recommendations(spark, data_dir))
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        candidates = [product for product in by_popularity if product not in purchased]
        recommended_candidates = {*recommendations[customer]} & {*candidates}
        assert (
            len(recommendations[customer])
            == len(recommended_candidates)
            == len(candidates[:10])
        )
        hits += not holdout[customer].isdisjoint(recommendations[customer])
        baseline_hits += not holdout[customer].isdisjoint(candidates[:10])
    assert (
        sum(bool(holdout[customer]) for customer in train) < 500
        or hits > 1.1 * baseline_hits
    )


def test_recommendations_beat_popularity_baseline_with_product_and_customer_skew(spark):
    rng, products = Random(3), range(400)
    train, holdout = {-1: set(products)}, {-1: set()}
    for customer in range(800):
        weights = [
            (8 if key % 8 == customer % 8 else 1) / (key + 40) for key in products
        ]
        train[customer] = {0, *rng.choices(products, weights, k=15)}
        holdout[customer] = set(rng.choices(products, weights, k=3))
    rows = [
        (customer, product)
        for customer, purchased in train.items()
        for product in purchased
    ]
    recommendations = collect_rows(
        recommend(
            make_dataframe(
                spark, rows, {"customer_id": "bigint", "product_id": "bigint"}
            )
        )
    )

    hits = len(
        {
            customer
            for customer, _, product in recommendations
            if product in holdout[customer]
        }
    )
    by_popularity = [
        product for product, _ in Counter(row[1] for row in rows).most_common()
    ]
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            [key for key in by_popularity if key not in purchased][:10]
        )
        for customer, purchased in train.items()
    )
    assert hits > 1.1 * baseline_hits


def test_recommend_handles_very_few_customers(spark):
    purchases_df = spark.range(2).selectExpr("id AS customer_id", "id AS product_id")
    assert_same_rows(recommend(purchases_df), [(0, 1, 1), (1, 1, 0)])


def test_recommend_handles_many_customers_with_identical_baskets(spark):
    purchases_df = spark.range(200).selectExpr(
        "id AS customer_id", "id % 2 AS product_id"
    )
    assert_same_rows(
        recommend(purchases_df),
        [(customer, 1, 1 - customer % 2) for customer in range(200)],
    )


def test_each_dead_letter_belongs_to_exactly_one_cluster(spark, data_dir):
    _, expected = run_sql(
        f"WITH {VALIDATED_MESSAGES_SQL} SELECT error, count(*) FROM judged"
        " WHERE error IS NOT NULL GROUP BY 1",
        data_dir,
    )
    clusters_df = dead_letter_families(spark, data_dir)
    assert_same_rows(clusters_df.groupBy("error").sum("dead_letters"), expected)


def test_each_faulty_producer_maps_to_one_cluster(spark):
    # Payload formats of synthetic producers, each malformed differently, keyed by expected template.
    payload_formats = {
        '{"product":"<text>",<*><number>}': '{{"product": "Kite {0}", "amount_{0}": {0}.5}}',
        '{"product":"<cut off>': '{{"product": "Kettle, size {0}',
        "{'product':'<text>','sales':<number>}": "{{'product': 'Rug {0}', 'sales': -{0}}}",
        "product=<text>&sales=<number>": "product=Tent, {0}-pack&sales={0}.99",
    }
    dead_letters = [
        (fmt.format(n).encode(), at(n))
        for fmt in payload_formats.values()
        for n in range(9)
    ]
    deliveries_df = make_dataframe(
        spark, dead_letters, {"payload": "binary", "publish_time": "timestamp"}
    )
    clusters_df = cluster_dead_letters(filter_invalid_messages(deliveries_df))
    assert_same_rows(
        clusters_df.select("template", "dead_letters", "last_seen", "example"),
        [
            (template, 9, at(8), fmt.format(0))
            for template, fmt in payload_formats.items()
        ],
    )
