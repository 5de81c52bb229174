"""Tests for the warehouse load, staging view and incremental star schema, using synthetic data."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.compare import collect_sorted_rows
from tests.made_up import create_source_df, sale, write_tables
from tillhouse.errors import InvalidDateError
from tillhouse.layout import Lakehouse
from tillhouse.silver import transform
from tillhouse.silver.cleaning import clean_sales, dated_sales, typed_sales
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import VersionedStore
from tillhouse.warehouse import (
    incremental,
    key_map,
    load,
    marts,
    model_tests,
    price_history,
    queries,
    staging,
    star,
)
from tillhouse.warehouse.dictionary import build_data_dictionary


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse.under(spark, str(tmp_path))


def load_sales(lake: Lakehouse, *rows: dict) -> None:
    lake.warehouse.replace_table(
        load.CLEAN_TABLE, clean_sales(create_source_df(lake.spark, rows))
    )


def test_load_overwrites_existing_data_and_schema(spark, lake):
    lake.warehouse.replace_table(load.CLEAN_TABLE, spark.range(5))
    transform.write_silver(
        create_source_df(spark, [sale(), sale(quantity=2)]),
        lake.silver_clean,
        lake.silver_totals,
    )
    load.load_warehouse(lake.warehouse, lake.silver_clean, lake.silver_totals)
    assert collect_sorted_rows(load.compute_control_totals(lake.warehouse)) == [
        ("sales_aggregated", 1, 6, 3, 30.0),
        ("sales_clean", 2, 9, 3, 30.0),
    ]


def test_staging_view_reflects_source_table_and_raises_on_invalid_date(spark, lake):
    load_sales(lake, sale(), sale(order_date="never", quantity=0))
    assert staging.publish_staging(lake.warehouse, lake.models) == 1
    load_sales(lake, sale(order_id=2), sale(order_id=3, order_date=None))
    assert collect_sorted_rows(
        staging.read_staged_sales(lake.models).select("order_id")
    ) == [(2,), (3,)]
    load_sales(lake, sale(order_date="2025-02-30"))
    with pytest.raises(PySparkException, match="2025-02-30"):
        staging.read_staged_sales(lake.models).collect()


def test_invalid_date_fails_build_before_overwriting_models(lake):
    load_sales(lake, sale())
    star.build_models(lake.warehouse, lake.models)
    load_sales(lake, sale(city="Ey", order_date="2025-1-5"))
    with pytest.raises(InvalidDateError, match="2025-1-5"):
        star.build_models(lake.warehouse, lake.models)
    assert collect_sorted_rows(lake.models.table("dim_city")) == [(1, "AVON")]


def test_integrity_tests_detect_duplicate_natural_keys_and_orphaned_facts(spark, lake):
    load_sales(lake, sale(), sale(order_id=2, city="Ey"), sale(order_id=3, city="Ey"))
    star.build_models(lake.warehouse, lake.models)
    stale_dim_df = create_local_dataframe(
        spark, [(1, "AVON"), (3, "AVON")], "city_id bigint, city_name string"
    )
    lake.models.replace_table("dim_city", stale_dim_df)
    report_df = model_tests.run_tests(
        lake.models, lake.test_report, model_tests.INTEGRITY_TESTS
    )
    assert collect_sorted_rows(
        report_df.filter("NOT passed").drop("test_no", "passed")
    ) == [
        ("dim_city", "city_name", "unique", 1),
        ("fact_sales", "city_id", "relationship", 1),
    ]


def test_rejected_sales_keep_raw_date_and_are_excluded_from_dimensions(spark, lake):
    clean_df = clean_sales(
        create_source_df(
            spark, [sale(), sale(order_id=2, city="Ey", order_date="05/01/2025")]
        )
    )
    star.write_star_schema_with_rejects(clean_df, lake.models)
    assert collect_sorted_rows(
        lake.models.table(star.REJECTS_TABLE).select("order_id", "order_date")
    ) == [(2, "05/01/2025")]
    assert collect_sorted_rows(lake.models.table("dim_city")) == [(1, "AVON")]


def test_append_preserves_surrogate_keys_and_is_idempotent_after_failure(
    spark, tmp_path, stop_at
):
    root = str(tmp_path)
    second_batch_df = typed_sales(
        create_source_df(
            spark, [sale(order_id=2, city="Avon"), sale(order_id=3, city="Ey")]
        )
    )
    incremental.append_sales(
        typed_sales(create_source_df(spark, [sale(city="Ey")])), root, run_no=1
    )
    with stop_at(VersionedStore, "commit"):
        incremental.append_sales(second_batch_df, root, run_no=2)
    for _ in range(2):
        incremental.append_sales(second_batch_df, root, run_no=2)
    assert collect_sorted_rows(VersionedStore(spark, root).read("dim_city")) == [
        (1, "EY"),
        (2, "AVON"),
    ]
    assert collect_sorted_rows(VersionedStore(spark, root).read("dim_product")) == [
        (1, "Cable", 10.0)
    ]
    facts_df = incremental.read_facts(spark, root).select(
        "order_id", "city_id", "run_no"
    )
    assert collect_sorted_rows(facts_df) == [(1, 1, 1), (2, 2, 2), (3, 1, 2)]


def test_key_map_tracks_surrogate_keys_across_rebuilds(spark, tmp_path):
    old_models, new_models = (
        Lakehouse.under(spark, str(tmp_path / build)).models for build in ("old", "new")
    )
    for models, cities in [
        (old_models, [None, "Dun", "Ey"]),
        (new_models, [None, "Avon", "Dun"]),
    ]:
        star.write_dimensions(
            typed_sales(create_source_df(spark, [sale(city=city) for city in cities])),
            models,
        )
    assert collect_sorted_rows(
        key_map.compare_surrogate_keys(old_models, new_models)
        .filter("dimension = 'dim_city'")
        .drop("dimension")
    ) == [
        (None, 1, 1, "kept"),
        ("AVON", None, 2, "added"),
        ("DUN", 2, 3, "moved"),
        ("EY", 3, None, "dropped"),
    ]


def test_price_history_creates_version_for_price_cut_and_ignores_outlier(spark, known):
    prices_by_date = {
        "2025-01-06": [10.0],
        "2025-02-06": [10.1, 10.2, 102.0],
        "2025-04-06": [9.0],
    }
    bronze_df = create_source_df(
        spark,
        [
            sale(order_date=day, amount=amount)
            for day in prices_by_date
            for amount in prices_by_date[day]
        ],
    )
    assert collect_sorted_rows(
        price_history.build_price_history(dated_sales(bronze_df), known.products)
    ) == [
        (1, "Cable", 1, date(2025, 1, 1), date(2025, 4, 1), 10.0, 4),
        (2, "Cable", 2, date(2025, 4, 1), None, 9.0, 1),
    ]


def test_price_history_creates_versions_for_gradual_price_drift(spark, known):
    monthly_sales = [
        sale(order_date=f"2025-{month + 1:02}-10", amount=round(100 * 0.96**month, 2))
        for month in range(12)
    ]
    versions_df = price_history.build_price_history(
        dated_sales(create_source_df(spark, monthly_sales)), known.products
    )
    assert [row[-2:] for row in collect_sorted_rows(versions_df)] == [
        (price, 2) for price in (100, 92.16, 84.93, 78.28, 72.14, 66.48)
    ]


def test_price_index_is_relative_to_product_average(lake):
    load_sales(
        lake,
        sale(amount=8.0, quantity=3),
        sale(city="Ey", amount=12.0),
        sale(city="Ey", product=None),
    )
    star.build_models(lake.warehouse, lake.models)
    assert collect_sorted_rows(marts.monthly_city_sales(lake.models)) == [
        (2025, 1, "AVON", 1, 3, 24.0, 0.8),
        (2025, 1, "EY", 2, 2, 22.0, 1.2),
    ]


def test_tables_view_and_descriptions_are_recovered_after_catalog_reset(
    spark, lake, tmp_path
):
    extract_rows = [
        sale(),
        sale(order_id=2, city=None, customer_id=None),
        sale(order_id=3, quantity=None),
    ]
    data_dir = write_tables(tmp_path / "data", sales_extract=extract_rows)
    catalog_rows = collect_sorted_rows(
        queries.warehouse_catalog(spark, data_dir, str(tmp_path))
    )
    entries = {row[:2]: row[2:6] for row in catalog_rows}
    assert len(entries) == 44 and all(all(row[6:]) for row in catalog_rows)
    assert entries["stg_sales", "order_date"] == ("view", "date", 2, 0)
    assert entries["sales_clean", "order_date"] == ("table", "string", 2, 0)
    assert entries["fact_sales", "city_id"] == ("table", "bigint", 2, 1)
    assert entries["dim_product", "avg_price"] == ("table", "double", 1, 0)

    spark.sql(f"DROP VIEW {lake.models.qualified(staging.STAGING_VIEW)}")
    for namespace in (lake.warehouse, lake.models):
        for table in spark.catalog.listTables(namespace.name):
            spark.sql(f"DROP TABLE {namespace.qualified(table.name)}")
    assert (
        collect_sorted_rows(build_data_dictionary(lake.warehouse, lake.models))
        == catalog_rows
    )
    load_sales(lake, sale(order_id=8))
    assert collect_sorted_rows(
        staging.read_staged_sales(lake.models).select("order_id")
    ) == [(8,)]
