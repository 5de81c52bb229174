"""Test business report edge cases on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import create_source_df, sale, write_tables
from tillhouse import registry
from tillhouse.reports import baskets, customers, products, revenue
from tillhouse.session import map_concurrently


def sale_on_day(day_offset: int, **overrides) -> dict:
    return sale(order_date=str(date(2025, 1, 1) + timedelta(day_offset)), **overrides)


@pytest.mark.parametrize(
    "revenues, classes",
    [
        ([80.02, 20.01], "AA"),
        ([80.0, 20.0], "AB"),
        ([80.0, 15.0, 5.0], "ABC"),
        ([95.02, 5.01], "AB"),
        ([0.001], "C"),
    ],
)
def test_abc_class_ends_at_exact_revenue_share_threshold(spark, revenues, classes):
    bronze = create_source_df(
        spark,
        [
            sale(product=f"no. {number}", amount=amount)
            for number, amount in enumerate(revenues)
        ],
    )
    assert (
        "".join(
            row[-1] for row in collect_sorted_rows(products.assign_abc_classes(bronze))
        )
        == classes
    )


def test_tied_customers_get_equal_rfm_scores(spark):
    purchases = [
        (1, 0, 10.0),
        (2, 0, 10.0),
        (3, 0, 10.01),
        (4, 9, 10.0),
        (5, 8, 20.0),
        (5, 9, 20.0),
    ]
    bronze = create_source_df(
        spark,
        [
            sale_on_day(day, customer_id=customer_id, amount=amount)
            for customer_id, day, amount in purchases
        ],
    )
    scores = [
        row[-3:] for row in collect_sorted_rows(customers.compute_rfm_scores(bronze))
    ]
    assert scores == [(1, 1, 1), (1, 1, 1), (1, 1, 4), (4, 1, 1), (4, 5, 5)]


def test_empty_deciles_are_omitted_with_fewer_than_ten_customers(spark):
    bronze = create_source_df(
        spark, [sale(customer_id=customer_id) for customer_id in (1, 1, 2, 3, None)]
    )
    assert collect_sorted_rows(customers.compute_revenue_deciles(bronze)) == [
        (1, 1, 20.0, 20.0, 20.0, 0.5),
        (4, 1, 10.0, 10.0, 10.0, 0.75),
        (7, 1, 10.0, 10.0, 10.0, 1.0),
    ]


def test_moving_totals_respect_7_day_28_day_and_ytd_boundaries(spark):
    bronze = create_source_df(
        spark, [sale_on_day(-1), sale_on_day(27, customer_id=2, amount=1.0)]
    )
    daily_totals = [
        row[2:] for row in collect_sorted_rows(revenue.compute_moving_totals(bronze))
    ]
    assert daily_totals == [
        (10, 10, 10, 10, 1),
        *[(0, 10, 10, 0, 1)] * 6,
        *[(0, 0, 10, 0, 1)] * 21,
        (1, 1, 1, 1, 1),
    ]


def test_cube_separates_null_city_from_rollup_and_counts_distinct_customers(spark):
    bronze = create_source_df(
        spark,
        [
            sale(),
            sale(city=None),
            sale(city=None, customer_id=74),
            sale(customer_id=None),
        ],
    )
    by_city = (
        revenue.revenue_cube(bronze)
        .filter("rollup_level IN (5, 7)")
        .drop("year", "product")
    )
    assert collect_sorted_rows(by_city) == [
        (5, None, 20.0, 2, 2, 2),
        (5, "AVON", 20.0, 2, 2, 1),
        (7, None, 40.0, 4, 4, 2),
    ]


def test_pair_affinity_requires_three_distinct_baskets(spark):
    basket_items = ["ab", "ab", "abbc", "ac", "a", "d"]
    bronze = create_source_df(
        spark,
        [
            sale_on_day(day, product=product)
            for day, basket in enumerate(basket_items)
            for product in basket
        ],
    )
    assert collect_sorted_rows(baskets.compute_pair_affinity(bronze)) == [
        ("a", "b", 3, 0.6, 1.0, 1.2)
    ]


def test_reports_handle_extreme_prices(spark, tmp_path):
    amounts = [10.0, 9e18, 1e19, 1e300] * 3
    bronze = [
        sale_on_day(7 * week - 40, customer_id=week, amount=amount, quantity=3)
        for week, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path, bronze_sales=bronze)
    reports = registry.get_area_queries("reports") | registry.get_area_queries(
        "monitoring"
    )
    rows = map_concurrently(
        spark,
        lambda name: collect_sorted_rows(reports[name](spark, data_dir)),
        list(reports),
    )
    results = dict(zip(reports, rows))
    assert results["product_abc_classes"] == [
        ("Cable", pytest.approx(9e300), 1, 1.0, "A")
    ]
    assert [row[-1] for row in results["customer_rfm_scores"]] == [1, 2, 3, 4] * 3
