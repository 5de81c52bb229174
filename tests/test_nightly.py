"""Test the nightly incremental load and batch rollback, using synthetic data."""

from dataclasses import replace
from datetime import date

from tests.compare import collect_sorted_rows
from tests.made_up import HEADER, create_source_df, sale, write_tables
from tillhouse.cli import main
from tillhouse.plans import nightly, rollback
from tillhouse.silver.cleaning import clean_sales
from tillhouse.silver.totals import compute_city_product_totals
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.versioned import VersionedStore
from tillhouse.warehouse import model_tests

FIRST_NIGHT_SALES = [
    sale(order_id=1, batch_id=1, city="Ey"),
    sale(order_id=2, batch_id=2, city="Dun"),
]
SECOND_NIGHT_SALES = [
    sale(order_id=3, batch_id=3, city="Ey", amount=5.0),
    sale(order_id=4, batch_id=3, quantity=None),
]


def test_held_batch_loads_on_retry_after_city_is_added_to_lookup(
    spark, known, tmp_path
):
    root = str(tmp_path)
    all_sales_df = create_source_df(spark, FIRST_NIGHT_SALES + SECOND_NIGHT_SALES)
    nightly.run_nightly(
        create_source_df(spark, FIRST_NIGHT_SALES), known, root, run_no=1
    )
    updated_lookups = replace(
        known,
        cities=create_local_dataframe(spark, zip(["Avon", "Dun", "Ey"]), "city string"),
    )
    nightly.run_nightly(all_sales_df, updated_lookups, root, run_no=2)
    nightly.run_nightly(all_sales_df, updated_lookups, root, run_no=3, retry_held=True)

    expected_history = [
        (1, 1, 1, 1, 0, 10.0, 0),
        (2, 1, 0, 1, 0, 15.0, 0),
        (3, 1, 0, 1, 0, 25.0, 0),
    ]
    assert (
        collect_sorted_rows(nightly.read_run_history(spark, root)) == expected_history
    )
    assert collect_sorted_rows(nightly.read_totals(spark, root)) == collect_sorted_rows(
        compute_city_product_totals(clean_sales(all_sales_df))
    )
    assert collect_sorted_rows(VersionedStore(spark, root).read("dim_city")) == [
        (1, "EY"),
        (2, "DUN"),
    ]


def test_nightly_run_is_idempotent_across_reruns_and_failures(
    spark, known, tmp_path, stop_at
):
    root = str(tmp_path)
    bronze_df = create_source_df(spark, FIRST_NIGHT_SALES)
    with stop_at(model_tests, "evaluate"):
        nightly.run_nightly(bronze_df, known, root, run_no=1)
    assert VersionedStore(spark, root).parts(nightly.VERDICTS_TABLE) == {}

    for _ in range(2):
        nightly.run_nightly(bronze_df, known, root, run_no=1)
    assert collect_sorted_rows(nightly.read_totals(spark, root)) == [
        ("EY", "Cable", 10.0, 10.0, 1, 1)
    ]


def test_nightly_command_prints_summary_and_fails_when_model_tests_fail(
    spark, tmp_path, capsys, caplog
):
    data_dir = write_tables(
        tmp_path / "data",
        bronze_sales=[sale(city=None, product="Mouse"), sale(batch_id=2)],
    )
    location_args = [
        "--bronze",
        f"{data_dir}/bronze_sales.parquet",
        "--root",
        str(tmp_path / "lake"),
    ]
    assert main(["nightly", *location_args, "--run-no", "7"]) == 1
    assert "|7|1|1|1|0|10.0|1|" in capsys.readouterr().out.replace(" ", "")
    assert (
        caplog.text.count("PASS") == 7
        and "FAIL not_null fact_sales.city_id" in caplog.text
    )


def test_bronze_without_batch_ids_is_rejected(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", sales_extract=[sale()])
    location_args = [
        "--bronze",
        f"{data_dir}/sales_extract.parquet",
        "--root",
        str(tmp_path / "lake"),
    ]
    assert main(["nightly", *location_args, "--run-no", "1"]) == 1


def test_exports_are_upserted_into_fact_table_and_resent_batch_can_be_rolled_back(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "lake")
    bronze_path = str(tmp_path / "landed" / "bronze")
    landing_dir.mkdir()
    nightly_batches = [
        ["1,1,Mouse,Medan,10,1,2026-01-01", "2,1,Mouse,Medan,20,1,2026-01-01"],
        ["2,1,Mouse,Bandung,40,3,2026-01-01"],
    ]
    for run_no, records in enumerate(nightly_batches, start=1):
        (landing_dir / f"sales_{run_no}.csv").write_text("\n".join([HEADER, *records]))
        assert (
            main(
                [
                    "watch",
                    "--landing",
                    str(landing_dir),
                    "--root",
                    str(tmp_path / "landed"),
                ]
            )
            == 0
        )
        assert (
            main(["gate", "--bronze", bronze_path, "--root", str(tmp_path / "gate")])
            == run_no - 1
        )
        assert (
            main(
                [
                    "nightly",
                    "--bronze",
                    bronze_path,
                    "--root",
                    root,
                    "--run-no",
                    str(run_no),
                ]
            )
            == 0
        )

    def read_rows(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            VersionedStore(spark, root).read(table).select(*columns or "*")
        )

    assert read_rows("fact_sales", "order_id", "city_id", "total_value") == [
        (1, 1, 10.0),
        (2, 2, 120.0),
    ]
    assert read_rows("dim_product") == [(1, "Mouse", 25.0)]
    assert read_rows("dim_date") == [(1, date(2026, 1, 1), 2026, 1, 1, "Thursday")]
    assert [
        row[-1]
        for row in collect_sorted_rows(nightly.read_model_test_report(spark, root, 2))
    ] == [True] * 8

    assert (
        main(
            [
                "withdraw",
                "--bronze",
                bronze_path,
                "--root",
                root,
                str(max(read_rows("fact_sales", "batch_id"))[0]),
            ]
        )
        == 0
    )
    assert read_rows("fact_sales", "order_id", "city_id", "total_value") == [
        (1, 1, 10.0),
        (2, 1, 20.0),
    ]
    assert read_rows("dim_product") == [(1, "Mouse", 15.0)]
    assert collect_sorted_rows(nightly.read_totals(spark, root)) == [
        ("MEDAN", "Mouse", 30.0, 15.0, 2, 2)
    ]


def test_rollback_is_atomic_and_idempotent_and_never_restores_withdrawn_batches(
    spark, tmp_path, stop_at
):
    root = str(tmp_path)
    bronze_df = create_source_df(
        spark, [sale(batch_id=batch_id, quantity=batch_id) for batch_id in (1, 2, 3)]
    )
    rollback.run_initial_load(bronze_df, root)

    def withdraw_batch(batch_id: int) -> None:
        rollback.withdraw_deliveries(
            create_local_dataframe(spark, [(batch_id,)], "batch_id bigint"),
            bronze_df,
            root,
        )

    withdraw_batch(2)
    with stop_at(VersionedStore, "commit"):
        withdraw_batch(3)
    assert collect_sorted_rows(
        rollback.read_star_sales(spark, root).select("batch_id", "restored")
    ) == [(3, False)]
    withdraw_batch(3)
    snapshot = collect_sorted_rows(
        rollback.read_star_sales(spark, root)
    ), VersionedStore(spark, root).parts("fact_sales")
    withdraw_batch(3)
    assert (
        collect_sorted_rows(rollback.read_star_sales(spark, root)),
        VersionedStore(spark, root).parts("fact_sales"),
    ) == snapshot
    assert [(row[1], row[-1]) for row in snapshot[0]] == [(1, True)]
