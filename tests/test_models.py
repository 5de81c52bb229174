"""Test models against held-out sales and brute-force references, and check for data leakage past the training cutoff."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests import brute_force
from tests.compare import collect_sorted_rows, sql_rows
from tests.made_up import create_source_df, sale
from tillhouse.models import demand, queries, repeat_purchase, segments
from tillhouse.models.recommendations import Recommender
from tillhouse.sources.tables import read_bronze, read_table

CUTOFF = date(2025, 11, 1)


@pytest.fixture(scope="module")
def large_dir(scales) -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(scales / "sf0.1")


@pytest.fixture(scope="module")
def bronze(spark, awkward_dir) -> DataFrame:
    return read_bronze(spark, awkward_dir)


@pytest.fixture(scope="module")
def past(bronze) -> DataFrame:
    return bronze.where(col("order_date") < CUTOFF.isoformat())


def test_forecast_outperforms_four_week_mean_baseline(spark, large_dir):
    errors = demand.sum_squared_errors(
        queries.product_demand_forecast(spark, large_dir)
    )
    assert errors.forecast <= 0.9 * errors.baseline


def test_forecast_reports_correct_actuals_without_data_leakage(
    awkward_dir, bronze, past, known
):
    forecast_df = demand.forecast_demand(bronze, known.products, CUTOFF)
    assert collect_sorted_rows(forecast_df.drop("forecast_units")) == sql_rows(
        awkward_dir,
        f"""SELECT product, DATE '{CUTOFF}' + ahead::INT AS day,
                   coalesce(sum(quantity) FILTER (sold_on = day), 0)::BIGINT,
                   coalesce(sum(quantity) FILTER (DATE '{CUTOFF}' - sold_on BETWEEN 1 AND 28), 0) / 28
            FROM dated_sales SEMI JOIN known_products USING (product), range(28) days(ahead)
            GROUP BY product, ahead HAVING min(sold_on) < DATE '{CUTOFF}'""",
    )
    train_only_forecast_df = demand.forecast_demand(past, known.products, CUTOFF)
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [row[2] for row in collect_sorted_rows(train_only_forecast_df)]
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    metrics = repeat_purchase.evaluate_predictions(
        queries.repeat_purchase_model(spark, large_dir)
    )
    assert metrics.area_under_roc >= 0.8
    assert metrics.predicted == pytest.approx(metrics.actual, abs=0.08)


def test_repeat_purchase_model_reports_correct_actuals_without_data_leakage(
    awkward_dir, bronze, past
):
    predictions_df = repeat_purchase.predict_repeat_purchases(
        bronze, CUTOFF, horizon_days=10
    )
    assert collect_sorted_rows(predictions_df.drop("probability")) == sql_rows(
        awkward_dir,
        f"""SELECT customer_id, count(*) FILTER (sold_on < DATE '{CUTOFF}') AS prior,
                   bool_or(sold_on - DATE '{CUTOFF}' BETWEEN 0 AND 9)
            FROM customer_sales GROUP BY customer_id HAVING prior > 0""",
    )
    train_only_predictions_df = repeat_purchase.predict_repeat_purchases(
        past, CUTOFF, horizon_days=10
    )
    assert [row[2] for row in collect_sorted_rows(predictions_df)] == pytest.approx(
        [row[2] for row in collect_sorted_rows(train_only_predictions_df)], abs=1e-6
    )


def test_segments_are_compact_and_ranked_by_revenue(spark, scales):
    customers = queries.customer_segments(spark, str(scales / "sf0.01")).toPandas()
    features = np.log1p(customers[["recency_days", "sale_count", "revenue"]])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers.segment - 1
    ]

    assert list(
        customers.groupby("segment").revenue.mean().sort_values(ascending=False).index
    ) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features**2).to_numpy().sum()


def test_identical_customers_share_a_segment(spark):
    matching_sales = [sale(customer_id=1), sale(customer_id=2)]
    assert collect_sorted_rows(
        segments.segment_customers(create_source_df(spark, matching_sales))
    ) == [(1, 0, 1, 10.0, 1), (2, 0, 1, 10.0, 1)]
    three_customers_df = segments.segment_customers(
        create_source_df(spark, [*matching_sales, sale(customer_id=3, amount=99.0)])
    )
    assert collect_sorted_rows(three_customers_df.select("customer_id", "segment")) == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    products_df = read_table(spark, large_dir, "known_products")
    recommender = Recommender(
        read_bronze(spark, large_dir), products_df, date(2025, 10, 1)
    )
    model, baseline = (
        recommender.hit_rate(recommendations_df)
        for recommendations_df in (recommender.recommend(), recommender.most_popular())
    )
    assert model.hits >= 1.2 * baseline.hits > 0


def test_recommendations_match_brute_force_regardless_of_slice_size(
    awkward_dir, bronze, known
):
    buyers_by_product = defaultdict(set)
    products_by_customer = defaultdict(set)
    purchases_sql = f"""SELECT customer_id, product FROM customer_sales SEMI JOIN known_products USING (product)
                    WHERE sold_on < DATE '{CUTOFF}'"""
    for customer, product in sql_rows(awkward_dir, purchases_sql):
        buyers_by_product[product].add(customer)
        products_by_customer[customer].add(product)
    by_popularity = sorted(
        buyers_by_product,
        key=lambda product: (-len(buyers_by_product[product]), product),
    )

    def get_top_recommendations(score_fn) -> list[tuple]:
        recommendations = []
        for customer, products in sorted(products_by_customer.items()):
            scores = {
                product: score_fn(product, products)
                for product in by_popularity
                if product not in products
            }
            for rank, product in enumerate(
                sorted(scores, key=scores.get, reverse=True)[:2], start=1
            ):
                recommendations.append(
                    (customer, rank, product, pytest.approx(scores[product]))
                )
        return recommendations

    def sum_cosine_similarities(product: str, products: set[str]) -> float:
        buyers = buyers_by_product[product]
        return sum(
            len(buyers & buyers_by_product[other])
            / (len(buyers) * len(buyers_by_product[other])) ** 0.5
            for other in products
        )

    recommender = Recommender(bronze, known.products, CUTOFF)
    assert collect_sorted_rows(recommender.recommend(2)) == get_top_recommendations(
        sum_cosine_similarities
    )
    assert collect_sorted_rows(
        recommender.recommend(2, slice_items=3)
    ) == get_top_recommendations(sum_cosine_similarities)
    assert collect_sorted_rows(recommender.most_popular(2)) == get_top_recommendations(
        lambda product, products: 0.0
    )


def test_journey_rank_matches_brute_force(spark, awkward_dir):
    transitions = sql_rows(
        awkward_dir,
        """SELECT coalesce(lag(product) OVER journey, product), product
           FROM customer_sales WHERE order_id IS NOT NULL AND product IS NOT NULL
           WINDOW journey AS (PARTITION BY customer_id ORDER BY sold_on, order_id, product)""",
    )
    edges = [(source, target) for source, target in transitions if source != target]
    outgoing, incoming = (Counter(endpoints) for endpoints in zip(*edges))
    scores = brute_force.exact_pagerank(
        [(source, target, int(source != target)) for source, target in transitions]
    )
    expected = [
        (name, incoming[name], outgoing[name], pytest.approx(scores[name], abs=1e-11))
        for name in scores
    ]
    assert (
        collect_sorted_rows(queries.product_journey_rank(spark, awkward_dir))
        == expected
    )


@pytest.mark.parametrize(
    "model",
    [
        queries.product_demand_forecast,
        queries.repeat_purchase_model,
        queries.customer_segments,
        queries.product_recommendations,
        queries.product_journey_rank,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
