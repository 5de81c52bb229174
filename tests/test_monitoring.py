"""Test monitoring reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta

from tests.compare import collect_sorted_rows
from tests.made_up import change, create_source_df, sale
from tillhouse.monitoring import anomalies, feeds, prices, timeliness

JANUARY = date(2025, 1, 1)


def test_decimal_shift_is_flagged_only_when_corrected_price_is_in_band(spark):
    price_band = {
        "product": "Cable",
        "category": "Parts",
        "min_price": 8.0,
        "max_price": 12.0,
    }
    sales = [
        sale(order_id=n, amount=amount, quantity=2)
        for n, amount in enumerate([0.99, 99.95, 10.0, 30.0, 999.0])
    ]
    errors_df = prices.find_decimal_shift_errors(
        create_source_df(spark, sales),
        create_source_df(spark, [price_band], "known_products"),
    )
    assert collect_sorted_rows(errors_df.drop("product", "quantity")) == [
        (0, 0.99, 9.9, 17.82),
        (1, 99.95, 10.0, -179.9),
    ]


def test_overcounted_revenue_is_attributed_to_city_of_superseded_sale(spark):
    amended_sale = sale(city="Ey", amount=12.0, ingested_at=datetime(2025, 1, 9))
    bronze_df = create_source_df(
        spark, [sale(), sale(), amended_sale, sale(order_id=None), sale(order_id=None)]
    )
    assert collect_sorted_rows(feeds.overcounted_revenue(bronze_df)) == [
        ("AVON", JANUARY, 40.0, 2, 20.0, 0.5),
        ("EY", JANUARY, 12.0, 0, 0.0, 0.0),
    ]


def test_change_feed_audit_classifies_changes_by_prior_order_state(spark):
    change_types = ["update", "update", "insert", "delete", "delete", "insert"]
    changes = [
        change(i, change_type, hour=i) for i, change_type in enumerate(change_types)
    ]
    changes += [
        changes[0],
        change(10, "update", 0, order_id=9),
        change(11, "delete", 0, order_id=2),
    ]
    findings_df = feeds.audit_change_feed(
        create_source_df(spark, changes, "sales_changes"),
        create_source_df(spark, [sale(), sale(order_id=2)]),
    )
    assert collect_sorted_rows(findings_df.drop("change_month")) == [
        ("delete", "deleted_order", 1, 1),
        ("delete", "ok", 2, 2),
        ("insert", "already_exists", 1, 1),
        ("insert", "ok", 1, 1),
        ("update", "no_effect", 1, 1),
        ("update", "ok", 1, 2),
        ("update", "unknown_order", 1, 1),
    ]


def test_daily_volume_is_compared_with_same_weekday_baseline(spark):
    daily_counts = [5] * 28 + [5, 2, 0, 11]
    timestamps = (
        datetime(2025, 1, 1) + timedelta(day)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    )
    report_rows = collect_sorted_rows(
        timeliness.check_daily_volumes(
            create_source_df(spark, [sale(ingested_at=ts) for ts in timestamps])
        )
    )
    assert [row[-1] for row in report_rows] == ["no_history"] * 28 + [
        "ok",
        "low",
        "missing",
        "high",
    ]


def test_ongoing_outage_is_reported_as_missing(spark):
    report_df = timeliness.check_daily_volumes(
        create_source_df(spark, [sale()]), as_of=date(2025, 1, 9)
    )
    assert [row[-1] for row in collect_sorted_rows(report_df)] == [
        "no_history",
        "missing",
        "missing",
    ]


def test_price_bounds_are_inclusive_and_extreme_prices_are_flagged(spark):
    price_band = {
        "product": "Cable",
        "category": "Parts",
        "min_price": 8.0,
        "max_price": 12.0,
    }
    sales = [
        sale(order_id=n, amount=amount, quantity=2)
        for n, amount in enumerate([8.0, 12.0, 7.99, 1e19, 1e300])
    ]
    violations_df = prices.find_price_violations(
        create_source_df(spark, sales),
        create_source_df(spark, [price_band], "known_products"),
    )
    gaps = collect_sorted_rows(violations_df.select("order_id", "side", "value_gap"))
    assert gaps == [(2, "low", 0.02), (3, "high", 2e19), (4, "high", 2e300)]


def test_deviation_of_exactly_five_mads_is_not_an_anomaly(spark):
    # The median is 100 and the median absolute deviation (MAD) is 1.
    amounts = [94.99, 95.0, 99.0, 100.0, 100.0, 100.0, 101.0, 101.0, 105.0]
    monday_sales = [
        sale(order_date=str(date(2025, 1, 6) + timedelta(7 * week)), amount=amount)
        for week, amount in enumerate(amounts)
    ]
    assert collect_sorted_rows(
        anomalies.detect_revenue_anomalies(create_source_df(spark, monday_sales))
    ) == [("AVON", date(2025, 1, 6), 94.99, 100, 1, -5.01)]
    assert (
        collect_sorted_rows(
            anomalies.detect_revenue_anomalies(
                create_source_df(spark, monday_sales[:1] + monday_sales[2:8])
            )
        )
        == []
    )


def test_month_closes_at_start_of_second_day_of_next_month(spark):
    close_time = datetime(2025, 2, 2)
    sales = [
        sale(ingested_at=close_time - timedelta(microseconds=1), quantity=3),
        sale(ingested_at=close_time),
    ]
    assert collect_sorted_rows(
        timeliness.compute_restated_revenue(create_source_df(spark, sales))
    ) == [("AVON", JANUARY, 30.0, 10.0, 40.0, 1, 0.25)]


def test_correction_applies_to_all_sales_with_matching_order_id(spark):
    bronze_df = create_source_df(
        spark, [sale(), sale(), sale(order_id=2), sale(order_id=3)]
    )
    changes = [
        change(1, "update", 0, city="Ey", quantity=4),
        change(2, "delete", 0, order_id=2),
    ]
    assert collect_sorted_rows(
        timeliness.corrected_revenue(
            bronze_df, create_source_df(spark, changes, "sales_changes")
        )
    ) == [
        ("AVON", JANUARY, 3, 0, 40.0, 10.0, -30.0),
        ("EY", JANUARY, 0, 1, 0.0, 40.0, 40.0),
    ]
