"""Test that erasure deletes all of a customer's data and preserves other customers' data. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import collect_sorted_rows
from tests.made_up import create_source_df, erasure_request, sale
from tillhouse.plans.erasure import LEDGER_TABLE, ErasableLayers
from tillhouse.silver.cleaning import clean_sales

# Customer 99 is a hot key, so some files contain only that customer's sales.
SALES = [
    sale(order_id=i, customer_id=min(i, 99), amount=10.0 if i < 99 else 70.0)
    for i in range(160)
]


def customers_by_file(root_dir: Path) -> dict[Path, set]:
    """Map each Parquet file containing sales to its set of customer IDs."""
    tables = {
        file: pq.ParquetFile(file).read().to_pydict()
        for file in root_dir.rglob("*.parquet")
    }
    return {
        file: set(columns["customer_id"])
        for file, columns in tables.items()
        if "amount" in columns
    }


def test_erasure_rewrites_only_affected_files_and_resumes_after_interruption(
    spark, tmp_path, stop_at, caplog
):
    layers = ErasableLayers(spark, str(tmp_path))
    layers.build(clean_sales(create_source_df(spark, SALES)))
    before = customers_by_file(tmp_path)
    requests_df = create_source_df(
        spark,
        [erasure_request(*args) for args in enumerate([5, None, 99, 5, 6])],
        "erasure_requests",
    )
    with stop_at(ErasableLayers, "_overwrite_parts"):
        layers.erase(requests_df.filter("request_id < 3"))
    layers.erase(requests_df)

    after = customers_by_file(tmp_path)
    erased_ids = {5, 6, 99}
    assert not any(customer_ids & erased_ids for customer_ids in after.values())
    unaffected_files = {
        file for file, customer_ids in before.items() if not customer_ids & erased_ids
    }
    assert unaffected_files and before.keys() & after.keys() == unaffected_files
    assert collect_sorted_rows(layers.sales_by_layer().groupBy("layer").count()) == [
        ("silver", 97),
        ("star", 97),
    ]
    assert collect_sorted_rows(layers.read("sales_aggregated")) == [
        ("AVON", "Cable", 970.0, 10.0, 97, 97)
    ]
    assert collect_sorted_rows(layers.read("dim_product")) == [(1, "Cable", 10.0)]
    deleted_counts = collect_sorted_rows(
        layers.read(LEDGER_TABLE).select("request_id", "silver_rows", "fact_rows")
    )
    assert deleted_counts == [(0, 1, 1), (1, 0, 0), (2, 61, 61), (3, 0, 0), (4, 1, 1)]

    assert layers.abandoned_folders() == []
    orphaned_staging_dir = tmp_path / "fact_sales" / ".spark-staging-killed"
    orphaned_staging_dir.mkdir()
    layers.erase(requests_df)
    assert customers_by_file(tmp_path) == after
    assert str(orphaned_staging_dir) in caplog.text
