"""End-to-end tests on eleven synthetic sales that cover every branch, with hand-computed expected results."""

from datetime import date

import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tillhouse.errors import ModelTestError, QualityGateError
from tillhouse.layout import Lakehouse
from tillhouse.quality import gate
from tillhouse.quality.checks import KnownNames
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.silver import transform
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.warehouse import load, model_tests, star

SALES = [
    (1, 10, "Laptop", "Jakarta", 8000.50, 1, "2026-01-01"),
    (2, 11, "Mouse", "Bandung", 100.25, 2, "2026-01-01"),
    (3, 10, "Mouse", "bandung", 149.75, 4, "2026-01-02"),
    (4, 12, "Webcam", "Medan", -5.00, 3, "2026-01-03"),
    (5, 13, "Webcam", "Medan", 400.00, 0, "2026-01-03"),
    (6, 14, "Headset", None, 300.10, 3, "2026-01-05"),
    (7, 15, "Keyboard", "Surabaya", None, 2, "2026-01-05"),
    (8, 16, "Monitor", "Makassar", 2000.00, None, "2026-01-06"),
    (None, 17, "Monitor", "Makassar", 2500.40, 5, "2026-06-30"),
    (2, 18, "Laptop", "Jakarta", 19999.90, 1, "2026-06-30"),
    (11, 19, "Tablet", "Jakarta", 50.00, 1, "2026-02-28"),
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lakehouse:
    """Build all layers, skipping the quality gate."""
    lake = Lakehouse.under(spark, str(tmp_path_factory.mktemp("lake")))
    transform.write_silver(
        create_local_dataframe(spark, SALES, SALE_SCHEMA),
        lake.silver_clean,
        lake.silver_totals,
    )
    load.load_warehouse(lake.warehouse, lake.silver_clean, lake.silver_totals)
    star.build_models(lake.warehouse, lake.models)
    return lake


def test_quality_gate_reports_all_checks_before_raising(spark, tmp_path):
    with pytest.raises(QualityGateError, match="7 of 7"):
        gate.enforce(
            create_local_dataframe(spark, SALES, SALE_SCHEMA),
            KnownNames.listed(spark),
            str(tmp_path),
        )
    report_rows = sorted(spark.read.parquet(str(tmp_path)).collect())
    assert [row.unexpected_count for row in report_rows] == [1, 2, 1, 1, 1, 1, 1]


def test_silver_totals(spark, lake):
    assert collect_sorted_rows(read_dataset(spark, lake.silver_totals)) == [
        (None, "Headset", 900.3, 300.1, 3, 1),
        ("BANDUNG", "Mouse", 799.5, 125.0, 6, 2),
        ("JAKARTA", "Laptop", 28000.4, 14000.2, 2, 2),
        ("JAKARTA", "Tablet", 50.0, 50.0, 1, 1),
        ("MAKASSAR", "Monitor", 12502.0, 2500.4, 5, 0),
    ]


def test_dimension_tables(lake):
    assert collect_sorted_rows(lake.models.table("dim_city")) == [
        (1, None),
        (2, "BANDUNG"),
        (3, "JAKARTA"),
        (4, "MAKASSAR"),
    ]
    assert collect_sorted_rows(lake.models.table("dim_product")) == [
        (1, "Headset", 300.1),
        (2, "Laptop", 14000.2),
        (3, "Monitor", 2500.4),
        (4, "Mouse", 125.0),
        (5, "Tablet", 50.0),
    ]
    assert collect_sorted_rows(lake.models.table("dim_date")) == [
        (1, date(2026, 1, 1), 2026, 1, 1, "Thursday"),
        (2, date(2026, 1, 2), 2026, 1, 2, "Friday"),
        (3, date(2026, 1, 5), 2026, 1, 5, "Monday"),
        (4, date(2026, 2, 28), 2026, 2, 28, "Saturday"),
        (5, date(2026, 6, 30), 2026, 6, 30, "Tuesday"),
    ]


def test_fact_table(lake):
    assert collect_sorted_rows(lake.models.table(star.FACT_TABLE)) == sort_rows(
        [
            (1, 10, 3, 2, 1, 8000.5, 1, 8000.5, "single"),
            (2, 11, 2, 4, 1, 100.25, 2, 200.5, "medium"),
            (3, 10, 2, 4, 2, 149.75, 4, 599.0, "bulk"),
            (6, 14, None, 1, 3, 300.1, 3, 900.3, "medium"),
            (None, 17, 4, 3, 5, 2500.4, 5, 12502.0, "bulk"),
            (2, 18, 3, 2, 5, 19999.9, 1, 19999.9, "single"),
            (11, 19, 3, 5, 4, 50.0, 1, 50.0, "single"),
        ]
    )


def test_model_test_failure_preserves_tables(spark, lake):
    with pytest.raises(ModelTestError, match="3 of 8"):
        model_tests.enforce_tests(lake.models, lake.test_report)
    assert [
        row.failures for row in sorted(read_dataset(spark, lake.test_report).collect())
    ] == [1, 1, 1, 0, 0, 0, 0, 0]
    assert lake.models.table(star.FACT_TABLE).count() == 7
